"""Spelling corrections: the indexed word that a searched word without any hit most likely meant.

A word and its correction are at most two characters apart. Cut into one piece more than
characters may differ, the indexed word keeps one piece whole, moved by no more places than
characters differ. Words are joined to the index on such pieces, so only look-alikes are
compared; a word has a fixed number of pieces, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.text import tokens

MIN_LENGTH = 3
# Words up to this length may be one character away from their correction, longer ones two.
SHORT_LENGTH = 5


def searched_words(sessions: DataFrame) -> DataFrame:
    """``(word, sessions)``: distinct words of each session's ``final_query``, each session once."""
    return (sessions.select(F.explode(F.array_distinct(tokens(F.col("final_query")))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("sessions")))


def _cut(length: Column, part: Column, parts: Column) -> Column:
    """Place where piece ``part`` of ``parts`` begins in a word of ``length``."""
    return F.floor(length * part / parts).cast("int")


def _term_pieces(terms: DataFrame) -> DataFrame:
    """``(term, docs, parts, size, part, piece)``: every term cut in two and in three."""
    cuts = F.array(*[F.struct(F.lit(parts).alias("parts"), F.lit(part).alias("part")) for parts in (2, 3) for part in range(parts)])
    size, start = F.length("term"), _cut(F.col("size"), F.col("part"), F.col("parts"))
    end = _cut(F.col("size"), F.col("part") + 1, F.col("parts"))
    return (terms.select("term", "docs", size.alias("size"), F.inline(cuts))
            .filter(F.when(F.col("parts") == 2, F.col("size").between(MIN_LENGTH - 1, SHORT_LENGTH + 1))
                    .otherwise(F.col("size") >= SHORT_LENGTH - 1))
            .withColumn("piece", F.substring("term", start + 1, end - start)))


def _word_pieces(words: DataFrame) -> DataFrame:
    """``(word, parts, size, part, piece)``: pieces that a term of ``size`` may share with each word."""
    def moves(parts: int) -> Column:
        apart = range(1 - parts, parts)
        return F.array(*[F.struct(F.lit(parts).alias("parts"), F.lit(longer).alias("longer"), F.lit(part).alias("part"),
                                  F.lit(moved).alias("moved")) for longer in apart for part in range(parts) for moved in apart])

    length = F.length("word")
    placed = (words.filter(length >= MIN_LENGTH)
              .select("word", F.inline(F.when(length <= SHORT_LENGTH, moves(2)).otherwise(moves(3))))
              .withColumn("size", F.length("word") + F.col("longer"))
              .withColumn("begin", _cut(F.col("size"), F.col("part"), F.col("parts")))
              .withColumn("length", _cut(F.col("size"), F.col("part") + 1, F.col("parts")) - F.col("begin"))
              .withColumn("begin", F.col("begin") + F.col("moved")))
    return (placed.filter((F.col("begin") >= 0) & (F.col("begin") + F.col("length") <= F.length("word")))
            .select("word", "parts", "size", "part", F.substring("word", F.col("begin") + 1, F.col("length")).alias("piece")).distinct())


def corrections(words: DataFrame, postings: DataFrame) -> DataFrame:
    """``(word, sessions, correction, distance, docs)`` for every one of ``words`` that no document holds.

    The closest term wins, then the one in more documents (``docs``), then the first by code
    point. Without a term close enough, and for words under three characters, the last three are null.
    """
    terms = postings.groupBy("term").agg(F.countDistinct("doc_id").alias("docs"))
    unknown = words.join(terms, words["word"] == terms["term"], "left_anti")
    met = _word_pieces(unknown).join(_term_pieces(terms), ["parts", "size", "part", "piece"])
    close = met.withColumn("distance", F.levenshtein("word", "term", 2)).filter("distance between 0 and parts - 1")
    best = close.groupBy("word").agg(F.min(F.struct("distance", (-F.col("docs")).alias("fewer"), "term")).alias("best"))
    return unknown.join(best, "word", "left").select(
        "word", "sessions", F.col("best.term").alias("correction"), F.col("best.distance").cast("int").alias("distance"),
        (-F.col("best.fewer")).alias("docs"))
