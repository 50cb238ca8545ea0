"""Session settings and the shared work folder.

Jobs that write intermediate tables (the pages snapshot, staged hotel chunks,
stream checkpoints) put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
temporary folder of its own, since on one machine local disk is the shared disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings every job here is written for: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast of small sides measured at runtime), UTC time and
# Arrow batches small enough for large HTML values.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "lodgeline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a new
    temporary folder, which is then also registered as its checkpoint folder.
    Any other session without the setting is an error: a machine-local folder
    would not be visible to the other executors.
    """
    directory = _checkpoint_dir(spark)
    if directory:
        return directory.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    directory = tempfile.mkdtemp(prefix="lodgeline-")
    spark.sparkContext.setCheckpointDir(directory)
    return _checkpoint_dir(spark).rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under :func:`shared_dir` that no earlier run has used."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, name: str, partition_by: Sequence[str] = (),
                settings: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``frame`` once as Parquet under the shared folder and return it read back.

    This cuts the lineage like a reliable checkpoint, but in a single job (a
    checkpoint of an uncached plan computes it twice) and as a columnar table,
    so later reads prune columns and push filters into the scan. The shuffle files behind
    it are dropped as soon as it is written, so disk holds one step's shuffles at a time.
    Session ``settings`` hold only while it is written.
    """
    spark = frame.sparkSession
    path = new_work_path(spark, name)
    settings = {SHUFFLE_CLEANUP: "true", **(settings or {})}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        frame.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    # A partitioned table without rows has no file that tells its columns.
    return (spark.read.schema(frame.schema) if partition_by else spark.read).parquet(path)


# Tables derived from an input in this process, by (application, kind, input version).
_DERIVED: dict[tuple[str, str, str], str] = {}


def derived_path(spark: SparkSession, kind: str, version: str, build) -> str:
    """Folder of a table derived from an input version, built once per application.

    ``build(path)`` writes the table the first time; later calls with the same
    ``kind`` and ``version`` (for instance an input's size and modification time)
    get the same folder back, so several jobs of one session share it.
    """
    key = (spark.sparkContext.applicationId, kind, version)
    if key not in _DERIVED:
        path = new_work_path(spark, kind)
        build(path)
        _DERIVED[key] = path
    return _DERIVED[key]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be listed from Python."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system (local, HDFS or object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hadoop_path, files = _file_system(spark, path)
    return files.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    hadoop_path, files = _file_system(spark, path)
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``; none when it doesn't exist."""
    hadoop_path, files = _file_system(spark, path)
    return [child.getPath().getName() for child in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself in this run."""
    hadoop_path, files = _file_system(spark, path)
    files.delete(hadoop_path, True)


# Applications the package has been shipped to, so it is added once per application.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python tasks of the session's application.

    Jobs that run Python inside tasks (HTML selection, frequent-item summaries,
    fetching) need it there. When the package is imported from a source folder, it
    is zipped once and added with ``addPyFile``, which distributes it to every
    executor; an installed package (site-packages on every node) needs nothing.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in package_dir and "dist-packages" not in package_dir:
        archive = os.path.join(tempfile.mkdtemp(prefix="lodgeline-py-"), "lodgeline.zip")
        root = os.path.dirname(package_dir)
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        zf.write(path, os.path.relpath(path, root))
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
