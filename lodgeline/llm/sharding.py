"""Sharding by jump consistent hashing: stable keys to shards without a ring table.

A key owns an increasing trail of shard numbers, drawn from hashes of the key alone;
with ``n`` shards it lies in the last number of its trail below ``n``. Adding a shard
therefore moves exactly the keys whose trail holds the new number, about one in
``n + 1``, and moves them into the new shard only.

Null keys share one trail. Rows with equal keys lie in the same shard. An empty table
gives empty results; columns beyond those named pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeline.llm.text import read_corpus

# A trail of 64 numbers reaches past 10^15 shards on average, so it never ends early in
# practice; were one to end, its key would stay put for good, which keeps the law.
TRAIL_STEPS = 64

# Each shard is numbered in so many independent slices, so no task holds a whole shard.
SLICES = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of ``key`` by jump consistent hashing."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def draw(step: Column) -> Column:
        """Uniform in (0, 1], fixed by the key and the step."""
        return (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))

    def jump(state: Column, step: Column) -> Column:
        reached = F.floor(F.least((state["next"] + 1) / draw(step), F.lit(float(2**40))))
        return F.when(state["next"] < shards,
                      F.struct(state["next"].alias("shard"), reached.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, TRAIL_STEPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def number_rows(frame: DataFrame, group: str, order: list[str], slices: int = SLICES) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each value of ``group``.

    Two passes: rows are counted per slice of a group (by hash of the ``order`` columns),
    and each slice starts numbering where the slices before it end. The start table has
    groups x ``slices`` rows. Rows that agree in all ``order`` columns are numbered in any
    order. ``group`` must not be null.
    """
    sliced = frame.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").count()
              .select(group, "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_slice").orderBy(*order)
    return (sliced.withColumn("_row", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), [group, "_slice"])
            .withColumn("slot", F.col("_start") + F.col("_row"))
            .drop("_slice", "_start", "_row"))


def write_shards(frame: DataFrame, key: str, shards: int, path: str, files_per_shard: int = 1) -> None:
    """Write ``frame`` as Parquet under ``path``, one folder ``shard=N`` per shard."""
    shard = jump_shard(F.col(key), shards)
    part = F.pmod(F.xxhash64(F.col(key), F.lit("file")), F.lit(files_per_shard))
    (frame.withColumn("shard", shard).repartition(F.col("shard"), part)
     .write.partitionBy("shard").mode("errorifexists").parquet(path))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Place every document in one of ``shards`` shards by its id.

    ``size`` is the UTF-8 length of the text (null: none) plus 16 bytes for the row's
    header, ``text_crc32`` the checksum of those bytes, ``slot`` the row's place in its
    shard, and ``grown_shard`` where it would lie with one more shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return number_rows(placed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
