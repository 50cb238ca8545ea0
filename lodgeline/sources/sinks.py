"""Writing hotel rows out: the crawl's sink.

Hotels are written partitioned (by site and chunk for the crawl's table, by country
for exported documents) in any file format Spark or an installed connector writes,
with options passed through. Appending sets no document id, so appending the same
rows twice stores them twice; the crawl instead replaces whole partitions with
dynamic partition overwrite, which leaves every partition it does not write
untouched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def write_hotels(hotels: DataFrame, path: str, fmt: str = "parquet", mode: str = "append",
                 partition_by: Sequence[str] = ("site", "chunk"),
                 options: Mapping[str, str] | None = None) -> None:
    """Write ``hotels`` to ``path`` as ``fmt`` (parquet, json, orc or a connector's name).

    ``mode`` is a Spark save mode; with ``overwrite`` only the partitions present in
    ``hotels`` are replaced (dynamic partition overwrite).
    """
    writer = hotels.write.format(fmt).mode(mode).options(**dict(options or {}))
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
