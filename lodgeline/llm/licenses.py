"""License scans: fuzzy search for short notices in whole texts.

A notice with a budget of ``k`` edits is cut into ``k + 1`` pieces. However the edits
fall, one piece stays whole, so exact hits of the pieces (one automaton for all notices)
locate every place worth a look. The fewest edits with which the notice can end there are
counted first, and where they are few enough, the regex library's bounded-error matching
verifies the place and reports its span. Version numbers and the words that tell one licence
from another allow no edits.

Texts are compared as words: A-Z lower-cased, words being runs of digits, letters and
non-ASCII characters, joined by single spaces. Null and empty texts have no words and no
notices. Texts are read whole, one at a time.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.llm.text import read_corpus
from lodgeline.session import ship_package

# Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices searched with edits, and their labels.
NOTICES = {
    "all rights reserved": "reserved",
    "creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
    "released into the public domain": "public-domain",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "mozilla public license version 2 0": "mpl-2.0",
}

# One edit (a character put in, left out or changed) is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 8

# Words of notices that must stand as they are.
EXACT_WORDS = ("2 0", "by", "cc0", "mit", "nc", "sa")

# Lower-cases A-Z and turns every ASCII character outside words into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))

PLACE = T.StructType([
    T.StructField("notice", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("edits", T.IntegerType())])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("places", T.ArrayType(PLACE))])
ARROW_PLACE = pa.struct([("notice", pa.string()), ("label", pa.string()), ("first_word", pa.int64()),
                         ("last_word", pa.int64()), ("edits", pa.int32())])


@cache
def _seeds():
    """The automaton of all pieces, and the edits allowed for each notice."""
    import ahocorasick

    pieces: dict[str, list[tuple[str, int]]] = {}
    allowed = {}
    for notice in NOTICES:
        edits = allowed[notice] = len(notice) // CHARACTERS_PER_EDIT
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        for start, end in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[start:end], []).append((notice, start))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, allowed


def _windows(text: str) -> dict[str, list[list[int]]]:
    """Stretches of ``text`` that may hold each notice; overlapping ones are joined."""
    automaton, allowed = _seeds()
    windows: dict[str, list[list[int]]] = {}
    for end, (length, places) in automaton.iter(text):
        for notice, offset in places:
            edits = allowed[notice]
            start = max(0, end + 1 - length - offset - edits)
            stop = start + len(notice) + 2 * edits
            found = windows.setdefault(notice, [])
            if found and start <= found[-1][1]:
                found[-1][1] = max(found[-1][1], stop)
            else:
                found.append([start, stop])
    return windows


@cache
def _masks(notice: str) -> dict[str, int]:
    """For each character of ``notice``, its places as bits."""
    return {c: sum(1 << i for i, other in enumerate(notice) if other == c) for c in set(notice)}


def _edits(notice: str, text: str) -> list[int]:
    """Fewest edits between ``notice`` and a stretch of ``text``, for every character where it may end.

    A column of the edit table is held as the bits of its rises and falls, so each character
    takes a few operations.
    """
    masks, last, full = _masks(notice), 1 << len(notice) - 1, (1 << len(notice)) - 1
    rises, falls, edits, found = full, 0, len(notice), []
    for c in text:
        same = masks.get(c, 0)
        across = ((same & rises) + rises ^ rises) | same
        up, down = falls | full & ~(across | rises), rises & across
        edits += bool(up & last) - bool(down & last)
        up, down, same = up << 1, down << 1, same | falls
        rises, falls = full & (down | ~(same | up)), full & up & same
        found.append(edits)
    return found


@cache
def _pattern(notice: str, edits: int):
    """``notice`` with up to ``edits`` edits, at the end of a text."""
    import regex

    return regex.compile(rf"(?:{notice}){{e<={edits}}}\Z")


def _names_licence(notice: str, text: str, begin: int, end: int) -> bool:
    """Whether the words touched by a match hold those of the notice that allow no edits."""
    whole = f" {text[text.rfind(' ', 0, begin + 1) + 1:(text + ' ').find(' ', end - 1)]} "
    return all(f" {word} " in whole for word in EXACT_WORDS if f" {word} " in f" {notice} ")


def _matches(notice: str, text: str, start: int, stop: int) -> list[tuple[int, int, int]]:
    """``(begin, end, edits)`` of the matches between ``start`` and ``stop``, closest first; none overlap."""
    text = text[start:stop]
    most, matches, taken = _seeds()[1][notice], [], bytearray(len(text))
    # Of equally close matches, those of whole words come first.
    ends = sorted((edits, text[end:end + 1] != " ", end)
                  for end, edits in enumerate(_edits(notice, text), 1) if edits <= most)
    for edits, _, end in ends:
        if taken[end - 1]:
            continue
        low = max(0, end - len(notice) - most)
        low = max(low, taken.rfind(1, low, end) + 1)
        match = _pattern(notice, edits).search(text, low, end)
        if match:
            matches.append((start + match.start(), start + end, sum(match.fuzzy_counts)))
            taken[match.start():end] = b"\1" * (end - match.start())
    return matches


def _closest(hits: list[tuple]) -> list[tuple]:
    """Of notices that overlap, those with the fewest edits: a near miss of another notice isn't one."""
    kept, group, reach = [], [], 0
    for hit in sorted(hits):
        if group and hit[0] >= reach:
            kept += [h for h in group if h[4] == min(g[4] for g in group)]
            group = []
        reach = max(reach, hit[1]) if group else hit[1]
        group.append(hit)
    return kept + [h for h in group if h[4] == min(g[4] for g in group)]


def find_notices(text: str | None) -> tuple[int, list[dict]]:
    """Number of words, and every place of a phrase or notice with its words and edits."""
    tokens = (text or "").encode().translate(WORD_BYTES).split()
    spaced = (b" " + b" ".join(tokens) + b" ").decode()
    exact, hits = [], []
    for phrase, label in PHRASES.items():
        at = spaced.find(f" {phrase} ")
        while at >= 0:
            exact.append((at + 1, at + 1 + len(phrase), phrase, label, 0))
            at = spaced.find(f" {phrase} ", at + 1)
    for notice, windows in _windows(spaced).items():
        for start, stop in windows:
            for begin, end, edits in _matches(notice, spaced, start, stop):
                # Spaces at the ends belong to no word of the notice.
                match = spaced[begin:end]
                begin += len(match) - len(match.lstrip())
                end -= len(match) - len(match.rstrip())
                if (notice not in PHRASES or edits) and _names_licence(notice, spaced, begin, end):
                    hits.append((begin, end, notice, NOTICES[notice], edits))
    places, word, seen = [], 0, 1
    for begin, end, notice, label, edits in sorted(exact + _closest(hits)):
        word += spaced.count(" ", seen, begin)
        seen = max(seen, begin)
        places.append({"notice": notice, "label": label, "first_word": word,
                       "last_word": word + spaced.count(" ", begin, end), "edits": edits})
    return len(tokens), places


@F.arrow_udf(FOUND)
def scan(text: pa.Array) -> pa.Array:
    """``n_words`` and ``places`` of a text: notice, label, first and last word, edits."""
    found = [find_notices(value) for value in text.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([n for n, _ in found], pa.int64()), pa.array([p for _, p in found], pa.list_(ARROW_PLACE))],
        names=["n_words", "places"])


def closeness(place: Column) -> Column:
    """1 for an exact notice, less by the share of its characters that were edited."""
    return 1 - place["edits"] / F.length(place["notice"])


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every document, with the places of the exact phrases.

    ``score`` is the closeness of the best match, 0 when nothing was found.
    """
    ship_package(spark)
    found = read_corpus(spark, data_dir, "documents").select("doc_id", scan(F.col("text")).alias("found"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    exact = F.filter("found.places", lambda p: p["notice"].isin(*PHRASES) & (p["edits"] == 0))
    starts = F.transform("exact", lambda p: p["first_word"])
    return found.withColumn("exact", exact).select(
        "doc_id", "found.n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"), labels(F.col("found.places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found.places", closeness)), F.lit(0.0)).alias("score"),
        F.col("found.places").alias("places"))
