"""Declared schemas of the input tables and their readers.

Reading with a declared schema (rather than trusting file footers) pins column
types, so a changed writer cannot silently widen a column, and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRADE_COLUMNS = (
    "hotel_clean",
    "hotel_comfort",
    "hotel_location",
    "hotel_services",
    "hotel_staff",
    "hotel_value",
    "hotel_wifi",
)

SITE_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

# The 19 columns of a stored hotel, in their order.
HOTEL_FIELDS = [
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("rate", T.FloatType()),
    T.StructField("address", T.StringType()),
    T.StructField("pictures", T.ArrayType(T.StringType())),
    T.StructField("description", T.StringType()),
    T.StructField("reviews_url", T.StringType()),
    *[T.StructField(g, T.FloatType()) for g in GRADE_COLUMNS],
    T.StructField("price", T.StringType()),
]
HOTEL_COLUMNS = [f.name for f in HOTEL_FIELDS]

HOTEL_DOCS_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), *HOTEL_FIELDS])

CRAWL_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("host", T.StringType()),
])

SEARCH_LOG_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("typed_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
])

PAGE_HEADERS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("last_modified", T.StringType()),
    T.StructField("etag", T.StringType()),
])

SCHEMAS = {
    "site_pages": SITE_PAGES_SCHEMA,
    "page_headers": PAGE_HEADERS_SCHEMA,
    "hotel_docs": HOTEL_DOCS_SCHEMA,
    "crawl_activity": CRAWL_ACTIVITY_SCHEMA,
    "search_log": SEARCH_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages")


def read_hotel_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_docs")


def read_crawl_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_activity")


def read_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Total size and modification time of table ``name``'s files.

    Jobs that keep derived tables for a session (page snapshot, search index) key
    them by this, so a table rewritten in place is derived again.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{fs.getContentSummary(path).getLength()}:{fs.getFileStatus(path).getModificationTime()}"
