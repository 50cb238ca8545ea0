"""Line dedup: a fixed-depth tree of line templates finds lines that recur across documents.

Lines go down the tree by their number of words, then by their leading words; fields that
hold a digit count as one wildcard, except in stretches that are mostly such fields: rows of
numbers recur only with the same numbers. In a leaf, lines follow the same template when a whole
stretch of their words agrees. A template found in enough documents is recurring, and belongs
to the document with the smallest id. Lines are dropped from all other documents when more than
half of their stretches recur, so what varies in the rest of the line is generalised.

Lines of few words never recur in this sense. Null texts have no lines. Rows repeated
with the same id and text count as one document and are treated alike. A document left
without any word goes from the result of :func:`drop_recurring`, unless it had none before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.llm.text import BLANKS, bind, read_corpus, words
from lodgeline.session import materialize

MIN_WORDS = 5
LEADING_WORDS = 3
# A line has one to four stretches, of eight words or more each.
STRETCH_WORDS = 8
MAX_STRETCHES = 4
# Documents that make a template recurring: few for a passage, more for a short line.
PASSAGE_WORDS = 50
PASSAGE_DOCUMENTS = 2
LINE_DOCUMENTS = 10


def template_keys(line: Column) -> Column:
    """Templates that ``line`` may follow, one per stretch of words; none for short lines.

    Each has its hash ``key``, the ``stretch`` as a bit, and the line's number of ``stretches``.
    """
    wildcards = F.when(line.rlike("[0-9]"), words(F.regexp_replace(line, r"[^\s0-9]*[0-9]\S*", "*")))

    def keys(both: Column) -> Column:
        exact, tokens = both["exact"], F.coalesce(both["wildcards"], both["exact"])
        size = F.size(exact)
        count = F.greatest(F.lit(1), F.least(F.lit(MAX_STRETCHES), (size / STRETCH_WORDS).cast("int")))
        length = F.ceil(size / count).cast("int")
        leaf = [size, *[F.get(tokens, F.lit(i)) for i in range(LEADING_WORDS)]]

        def content(i: Column) -> Column:
            general = F.slice(tokens, i * length + 1, length)
            constant = F.size(F.array_remove(general, "*")) * 2 > F.size(general)
            return F.when(both["wildcards"].isNull() | constant, general).otherwise(F.slice(exact, i * length + 1, length))

        stretches = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
            F.xxhash64(*leaf, i, content(i)).alias("key"), (size >= PASSAGE_WORDS).alias("passage"),
            F.get(F.array(*[F.lit(1 << k) for k in range(MAX_STRETCHES)]), i).alias("stretch"), count.alias("stretches")))
        return F.when(size >= MIN_WORDS, stretches)

    return bind(F.struct(words(line).alias("exact"), wildcards.alias("wildcards")), keys)


def recurring_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, digest, dropped)``: positions of the lines to drop, for documents that have any.

    ``digest`` is the hash of the text, which tells rows with a repeated id apart.
    """
    lines = documents.select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keyed = materialize(lines.select("doc_id", "digest", "at", F.explode(template_keys(F.col("line"))).alias("template"))
                        .select("doc_id", "digest", "at", "template.*"), "line-templates")
    needed = F.when(F.col("passage"), PASSAGE_DOCUMENTS).otherwise(LINE_DOCUMENTS)
    first = F.min(F.struct("doc_id", "digest")).alias("first")
    recurring = (keyed.select("key", "passage", "doc_id", "digest").distinct()
                 .groupBy("key", "passage").agg(F.count("*").alias("documents"), first)
                 .filter(F.col("documents") >= needed).select("key", "first"))
    # Bits, not a count: repeated rows bring each stretch again.
    return (keyed.join(recurring, "key")
            .filter(~F.struct("doc_id", "digest").eqNullSafe(F.col("first")))
            .groupBy("doc_id", "digest", "at", "stretches").agg(F.bit_or("stretch").alias("found"))
            .filter(F.bit_count("found") * 2 > F.col("stretches"))
            .groupBy("doc_id", "digest").agg(F.collect_set("at").alias("dropped")))


def mark_recurring(documents: DataFrame) -> DataFrame:
    """``row`` (each row of ``documents`` as a struct), its ``lines``, and the ``dropped`` positions."""
    found = recurring_lines(documents.select("doc_id", "text"))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_digest"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("row_digest") == F.col("digest"))
    return rows.join(found, same, "left").select(
        "row", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def remaining(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the ``dropped`` positions."""
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")

    return F.when(F.size(dropped) == 0, text).otherwise(bind(F.split(text, "\n"), rest))


def drop_recurring(documents: DataFrame) -> DataFrame:
    """``documents`` without recurring lines; ``n_chars`` follows the shorter text."""
    marked = mark_recurring(documents).withColumn("rest", remaining(F.col("row.text"), F.col("dropped")))
    replaced = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return (marked.filter((F.size("dropped") == 0) | (F.ltrim("rest", F.lit(BLANKS)) != ""))
            .select(*[replaced.get(c, F.col("row")[c]).alias(c) for c in documents.columns]))


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines, how many were dropped, and the text that is left."""
    marked = mark_recurring(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return marked.select(
        "row.doc_id", F.coalesce(F.size(F.split("row.text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"), remaining(F.col("row.text"), F.col("dropped")).alias("text"))
