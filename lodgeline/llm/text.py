"""Column expressions shared by the text operators: words, shingles, one-time binding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: the space and the controls tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"

# Near-duplicate operators compare runs of so many words.
SHINGLE_WORDS = 5


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``pages``, ...) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda that mentions an outer expression computes it again for each element,
    which turns a linear pass over an array into a quadratic one; a lambda variable
    holds the computed value.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words of ``text`` in order; null or blank text has none.

    Plain replacements and a one-character split cost half of a split by pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def shingle_hashes(tokens: Column, size: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of every run of ``size`` words, in order, repeats included.

    Fewer words than ``size`` count as one run; no words give an empty array. ``tokens``
    must be a column or a bound variable, not an expression to compute (see :func:`bind`).
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(tokens) - size),
                       lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(size)]))
    return (F.when(F.size(tokens) >= size, runs)
            .when(F.size(tokens) > 0, F.array(F.xxhash64(tokens)))
            .otherwise(F.expr("cast(array() as array<bigint>)")))
