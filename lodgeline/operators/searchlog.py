"""Search-log analytics: sessions, popular searches and distinct texts per day.

After the first search the box resends its full text on every keystroke, so a
session is a run of prefixes and extensions; its final query is the text the user
settled on. Popular texts are counted over final queries, once per session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions.text import normalise_query
from lodgeline.session import materialize, ship_package

HEAVY_HITTER_COUNTERS = 2000


def session_final_query(log: DataFrame) -> DataFrame:
    """One row per session: requests, first and last time, final query, distinct texts."""
    return (log.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min("typed_at").alias("first_at"),
                 F.max("typed_at").alias("last_at"),
                 F.max_by("query", F.struct("typed_at", "query_id")).alias("final_query"),
                 F.countDistinct("query").alias("texts")))


def final_texts(log: DataFrame) -> DataFrame:
    """(session_id, query_text): each session's normalised final query, when kept."""
    finals = (log.groupBy("session_id")
              .agg(F.max_by("query", F.struct("typed_at", "query_id")).alias("final_query")))
    return (finals.select("session_id", normalise_query(F.col("final_query")).alias("query_text"))
            .filter(F.col("query_text").isNotNull()))


def popular_queries(log: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most common final texts by sessions, ties by text (code point order)."""
    counts = final_texts(log).groupBy("query_text").agg(F.count(F.lit(1)).alias("sessions"))
    best = counts.orderBy(F.col("sessions").desc(), F.col("query_text").asc()).limit(top)
    # ``best`` has at most ``top`` rows, so the unpartitioned window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("sessions").desc(), F.col("query_text").asc()))
    return best.select(rank.cast("int").alias("rank"), "query_text", "sessions")


def suggestions(log: DataFrame, top: int = 5) -> DataFrame:
    """(typed, rank, suggestion, sessions): the most searched texts that continue each typed text.

    Every searched text is filed under its beginnings, but only those as long as some typed
    text. Each task keeps the ``top`` of a beginning before anything is shuffled, so that a
    single letter, with which many texts begin, doesn't gather them all.
    """
    typed = log.select(normalise_query(F.col("query")).alias("typed")).filter(F.col("typed").isNotNull()).distinct()
    # At most one number for each length up to the longest text's.
    lengths = [row.length for row in typed.select(F.char_length("typed").alias("length")).distinct().collect()]
    searched = final_texts(log).groupBy(F.col("query_text").alias("suggestion")).agg(F.count(F.lit(1)).alias("sessions"))
    shorter = F.filter(F.lit(lengths or [0]), lambda length: length < F.char_length("suggestion"))
    filed = searched.select("suggestion", "sessions", F.explode(shorter).alias("length")).select(
        F.substring("suggestion", F.lit(1), F.col("length")).alias("typed"), "suggestion", "sessions")
    order = Window.partitionBy("typed").orderBy(F.desc("sessions"), "suggestion")
    best = filed.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(typed, "typed", "left_semi").select("typed", "rank", "suggestion", "sessions")


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Per-partition frequent-items summary with at most ``k`` counters.

    Each kept count underestimates the true count in this partition by at most
    (rows in partition) / (k + 1), which sums to N / (k + 1) over all partitions.
    A last row with a null text holds the number of rows read.
    """
    rows = 0
    summary = pd.Series(dtype="int64")
    for batch in batches:
        rows += len(batch)
        counts = batch["query_text"].value_counts()
        summary = summary.add(counts, fill_value=0)
        if len(summary) > k:
            summary = summary.sort_values(ascending=False)
            cut = summary.iloc[k]
            summary = summary.iloc[:k] - cut
            summary = summary[summary > 0]
    yield pd.DataFrame({"query_text": summary.index.astype(str), "count": summary.values.astype("int64")})
    yield pd.DataFrame({"query_text": pd.Series([None], dtype="object"), "count": [rows]})


def popular_queries_approx(log: DataFrame, counters: int = HEAVY_HITTER_COUNTERS,
                           support: float = 0.0075) -> DataFrame:
    """Heavy-hitter final texts from mergeable frequent-items summaries.

    Every partition keeps at most ``counters`` counters; summaries merge by summing,
    which keeps the total underestimate below N / (counters + 1). Texts whose
    estimate reaches ``support`` * N are reported: with 2000 counters that keeps
    every text above 1 % of N and none below 0.5 %.
    """
    texts = final_texts(log).select("query_text")
    ship_package(log.sparkSession)
    summaries = texts.mapInPandas(lambda it: _misra_gries(it, counters),
                                  "query_text string, count long")
    merged = materialize(summaries.groupBy("query_text").agg(F.sum("count").alias("sessions_est")), "frequent-texts")
    n = merged.filter(F.col("query_text").isNull()).first()["sessions_est"] if not merged.isEmpty() else 0
    return merged.filter(F.col("query_text").isNotNull() & (F.col("sessions_est") >= F.lit(n * support))).select("query_text", "sessions_est")


def distinct_queries_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct normalised texts and the exact request count."""
    # Counted from the epoch, so the session's time zone plays no part.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("typed_at") / 86400).cast("int"))
    return (log.select(day.alias("day"), normalise_query(F.col("query")).alias("text"))
            .groupBy("day")
            .agg(F.approx_count_distinct("text", rsd).alias("texts_est"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count("text").alias("_kept"))
            .filter(F.col("_kept") > 0)
            .drop("_kept"))
