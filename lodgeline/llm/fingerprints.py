"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every distinct shingle hash below a fixed fraction of the hash range. Its
size follows the document's, so sketches of very unequal documents still tell how much
of the smaller lies in the larger, and the union of two sketches is the sketch of both
documents together.

A document none of whose hashes falls below the threshold keeps its smallest one, so every
document with a word has a sketch. Null, empty and blank texts have an empty sketch;
two empty sketches are alike (1), an empty and a filled one are not (0). Rows that
repeat are fingerprinted alike; very long texts take time in proportion to their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeline.llm.text import bind, read_corpus, shingle_hashes, words
from lodgeline.session import materialize

# Share of all shingle hashes that a sketch keeps.
FRACTION = 1 / 4


def lowest(runs: Column, fraction: float) -> Column:
    """Sorted distinct hashes of ``runs`` below ``fraction`` of the hash range, or else the smallest one."""
    threshold = F.lit(int(-(2**63) + fraction * 2**64))
    low = F.filter(runs, lambda run: run < threshold)
    smallest = F.when(F.size(runs) > 0, F.array(F.array_min(runs))).otherwise(runs)
    return F.when(F.exists(runs, lambda run: run < threshold), F.sort_array(F.array_distinct(low))).otherwise(smallest)


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """Sketch of the shingles of ``text``."""
    return bind(words(text), lambda tokens: bind(shingle_hashes(tokens), lambda runs: lowest(runs, fraction)))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, in order, separated by spaces."""
    return F.array_join(F.transform(hashes, F.hex), " ")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of shingles that two documents have in common, of all that either has."""
    shared, union = F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    return F.when(union == 0, 1.0).otherwise(shared / union)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def merge_sketches(left: Column, right: Column, fraction: float = FRACTION) -> Column:
    """Sketch of two documents taken together, from their sketches of the same ``fraction``."""
    return bind(F.array_union(left, right), lambda hashes: lowest(hashes, fraction))


def next_ids(ids: DataFrame, key: str) -> DataFrame:
    """``(key, next_key)`` for every distinct key, in descending order; the last leads to the first.

    The keys are dealt into ranges and stored with their range, so each range finds its
    successors alone and only one row per range is looked at together.
    """
    ranges = materialize(ids.select(key).distinct().repartitionByRange(F.desc(key))
                         .withColumn("part", F.spark_partition_id()), "ranges")
    heads = ranges.groupBy("part").agg(F.max(key).alias("head"))
    everywhere = Window.orderBy("part")
    following = heads.select("part", F.coalesce(
        F.lead("head").over(everywhere),
        F.first("head").over(everywhere.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    ).alias("following"))
    inside = Window.partitionBy("part").orderBy(F.desc(key))
    return (ranges.withColumn("inner", F.lead(key).over(inside)).join(F.broadcast(following), "part")
            .select(key, F.coalesce("inner", "following").alias("next_key")))


def compare_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it.

    The edit replaces the second half of the text by the beginning of the next document,
    in descending order of ids. ``near_edited`` and ``near_next`` are the estimated
    likeness to the edited copy and to the next document. Where an id repeats, its rows
    share the next document, and the smallest of several next texts counts.
    """
    documents = read_corpus(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    successors = next_ids(documents, "doc_id")
    # What each document must hand to the one before it: its sketch and as much text as is replaced there.
    wanted = (documents.groupBy("doc_id").agg(F.max(half).alias("wanted"))
              .join(successors, "doc_id")
              .select(F.col("next_key").alias("doc_id"), F.col("doc_id").alias("reader"), "wanted"))
    # Texts are sketched after each join rather than before, so that no sketch is shuffled with its text.
    handed = (documents.join(wanted, "doc_id")
              .select(F.col("reader").alias("doc_id"),
                      F.struct(F.left("text", F.col("wanted")).alias("text"),
                               sketch(F.col("text")).alias("sketch")).alias("next"))
              .groupBy("doc_id").agg(F.min("next").alias("next")))
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next.text", half))
    return (documents.join(handed, "doc_id")
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), sketch(F.col("text")).alias("sketch"),
                    F.col("next.sketch").alias("next_sketch"), edited.alias("edited"))
            .select("*", sketch(F.col("edited")).alias("edited_sketch"))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    fingerprint(F.col("sketch")).alias("fingerprint"),
                    fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
                    likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next")))
