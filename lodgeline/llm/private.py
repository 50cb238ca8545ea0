"""Personal data: patterns for fixed formats, and corpus statistics for the words that give them away.

E-mail, IP, card and phone numbers follow patterns. Blanking them out is not enough where
a word beside them, such as a name or an account, tells a reader whose they were. How much a
word tells is its pointwise mutual information with the protected value over the
corpus: ``log p(value | word) - log p(value)``. Divided by the value's own information,
``-log p(value)``, this is the disclosed share: 1 if the word stands nowhere but beside the value,
about 0 for everyday words. Words above ``DISCLOSED`` are personal data too where they
stand in a document with that value; sanitising generalises them, or removes them above
``IDENTIFYING``.

A word counts as beside a value within ``NEARBY`` words, once for each distinct stretch of
text, so that copies of one document prove nothing; ``SUPPORT`` such stretches are needed. All
counts cover all documents. Values and words are counted where they are, before any shuffle.

Null and empty texts hold nothing. Repeated rows have the same spans. An empty table gives no
rows. Very long texts are searched whole, each pattern in one pass.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.llm.text import read_corpus
from lodgeline.session import materialize, ship_package

KINDS = ("email", "ip", "card", "phone")
DISCLOSED, IDENTIFYING = 0.75, 0.95
NEARBY, SUPPORT = 8, 3

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# No address starts within a run of digits: what follows the run decides for all its digits alike.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_][\w'-]*")

SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"
MENTIONS = "array<struct<value: string, word: string, stretch: long>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards, so that long runs of letters are passed once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_formats(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each value with a fixed format, by kind, then place."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *match.span()) for match in IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split(".")))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if match.end() - match.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *match.span()) for match in PHONE.finditer(text)
                  if 8 <= sum(map(str.isdigit, match[0])) <= 15]
    return found


def _value(kind: str, text: str) -> str:
    """One spelling for each protected value."""
    return text.lower() if kind in ("email", "ip") else "".join(filter(str.isdigit, text))


def _beside(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[str, str, int]]:
    """``(value, word, stretch)`` for the words around each value that belong to no value themselves."""
    from xxhash import xxh3_64_intdigest

    words, free = [], 0
    for start, end in [*sorted(span[1:] for span in found), (len(text), len(text))]:
        words += [(match.start(), match[0].lower()) for match in WORD.finditer(text, free, max(free, start))]
        free = max(free, end)
    places = [place for place, _ in words]
    for kind, start, end in found:
        middle = bisect_left(places, start)
        near = [word for _, word in words[max(0, middle - NEARBY):middle + NEARBY]]
        stretch = xxh3_64_intdigest(" ".join(near)) - 2**63
        for word in set(near):
            yield _value(kind, text[start:end]), word, stretch


def find_values(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans, mentions, text)``: values with a fixed format and the words beside them.

    The text is kept only where there are any.
    """
    kinds = [pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])),
             pa.list_(pa.struct([("value", pa.string()), ("word", pa.string()), ("stretch", pa.int64())])), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, mentions, texts = [], [], []
            for text in batch.column(1).to_pylist():
                found = find_formats(text)
                spans.append([(kind, start, end, _value(kind, text[start:end])) for kind, start, end in found])
                mentions.append(list(_beside(text, found)) if found else [])
                texts.append(text if found else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(column, kind) for column, kind in zip((spans, mentions, texts), kinds)]],
                names=["doc_id", "spans", "mentions", "text"])

    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, spans {SPANS}, mentions {MENTIONS}, text string")


# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 1_000_000


def word_documents(documents: DataFrame) -> DataFrame:
    """``(word, documents)``: how many of all documents hold each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "documents"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(set(WORD.findall((text or "").lower())))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (documents.select(F.col("text").cast("string")).mapInArrow(run, "word string, documents long")
            .groupBy("word").agg(F.sum("documents").alias("documents")))


def revealing_words(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``(value, word, disclosed)`` for words that disclose enough of a protected value in ``found``."""
    beside = (found.select("doc_id", F.explode("mentions").alias("m")).groupBy("m.value", "m.word")
              .agg(F.count_distinct("m.stretch").alias("stretches"), F.count_distinct("doc_id").alias("both"))
              .filter(F.col("stretches") >= SUPPORT))
    values = (found.select(F.explode(F.array_distinct("spans.value")).alias("value"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("holders")))
    words = word_documents(documents)
    information = F.log(found.count() / F.col("holders"))
    # Rows that repeat an id count once beside a value, but each among all documents.
    shared = F.log(F.col("both") / F.col("documents")) + information
    return (beside.join(values, "value").join(words, "word")
            .select("value", "word", (shared / F.nullif(information, F.lit(0.0))).alias("disclosed"))
            .filter(F.col("disclosed") >= DISCLOSED))


TERMS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("disclosed", T.DoubleType())]))


@F.arrow_udf(TERMS)
def places_of(texts: pa.Array, words: pa.Array) -> pa.Array:
    """All places of the given ``(word, disclosed)`` in each text."""
    rows = []
    for text, known in zip(texts.to_pylist(), words.to_pylist()):
        disclosed = {entry["word"]: entry["disclosed"] for entry in known or ()}
        rows.append([("term", match.start(), match.end(), disclosed[word]) for match in WORD.finditer(text or "")
                     if (word := match[0].lower()) in disclosed] if disclosed else [])
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                              ("disclosed", pa.float64())])))


def find_private(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans, terms)``: values with a fixed format, and words that give them away, with their places."""
    found = materialize(find_values(documents), "private-values")
    holders = found.select("doc_id", F.explode(F.array_distinct("spans.value")).alias("value"))
    told = (holders.join(revealing_words(documents, found), "value").groupBy("doc_id", "word")
            .agg(F.max("disclosed").alias("disclosed"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("word", "disclosed")).alias("words")))
    return found.join(told, "doc_id", "left").select(
        "doc_id", "spans", F.when(F.col("words").isNotNull(), places_of("text", "words")).alias("terms"))


@F.arrow_udf(T.StringType())
def blank_out(texts: pa.Array, spans: pa.Array, terms: pa.Array) -> pa.Array:
    """Texts with values replaced by their kind, telling words generalised, and identifying ones removed."""
    rows = []
    for text, fixed, telling in zip(texts.to_pylist(), spans.to_pylist(), terms.to_pylist()):
        marks = [(span["start"], span["end"], f"[{span['kind']}]") for span in fixed or ()]
        for term in telling or ():
            shape = "[number]" if text[term["start"]].isdigit() else "[word]"
            marks.append((term["start"], term["end"], "" if term["disclosed"] >= IDENTIFYING else shape))
        parts, free = [], 0
        for start, end, mark in sorted(marks):
            if start >= free:
                parts += [text[free:start], mark]
            free = max(free, end)
        rows.append("".join([*parts, text[free:]]) if marks else text)
    return pa.array(rows, pa.string())


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` without personal data in ``text``; all other columns stay as they are."""
    private = find_private(documents).filter("size(spans) > 0").dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("id"), F.struct("spans", "terms").alias("private"))
    rows = documents.select(F.struct(*documents.columns).alias("row")).join(private, F.col("row.doc_id") == F.col("id"), "left")
    clean = blank_out("row.text", "private.spans", "private.terms")
    return rows.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def find_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a hash of the fixed formats, and the places of all."""
    def written(spans: str) -> Column:
        return F.transform(F.coalesce(spans, F.array()), lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    found = find_private(read_corpus(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(written("spans"), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(written("spans"), written("terms")), ",").alias("spans"))
