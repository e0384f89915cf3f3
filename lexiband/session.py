"""Session settings and the shared folder that jobs write intermediate and output tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(app_name: str = "lexiband", master: str | None = None) -> SparkSession:
    """Get or create a session for the command-line jobs, with the web UI switched off.

    Everything else comes from the cluster's configuration; the jobs rely on adaptive query
    execution, which Spark enables by default.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs cut lineage and stage their outputs there, never in a machine-local folder. Only when
    the session names no checkpoint folder at all is one set, under the session's warehouse
    folder (the shared table storage of a cluster).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark)}/lexiband/{label}/{uuid.uuid4().hex}"


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Put the rows of each ``key`` in one task and spread the keys over the session's shuffle width.

    For few bytes that make much work, such as many small files. Adaptive execution would merge
    small partitions and leave the work to a few tasks; a fixed width prevents it. The key is hashed
    first, as Spark drops a second shuffle by the same columns.
    """
    return df.repartition(shuffle_width(df.sparkSession), F.xxhash64(key))


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    hadoop_path, fs = _path(spark, path)
    return bool(fs.exists(hadoop_path))


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain file path, or None if it is not on a local or mounted disk."""
    hadoop_path, fs = _path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """Whether an output partitioned by ``column`` has any partition; one without rows has none."""
    hadoop_path, fs = _path(spark, f"{path.rstrip('/')}/{column}=*")
    return bool(fs.globStatus(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster's file system."""
    hadoop_path, fs = _path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
