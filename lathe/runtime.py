"""Session-level helpers shared by the jobs: work folders, output guards, tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and job outputs.

    It is the folder the session names in ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``); every executor must be able to reach it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("no shared work folder: set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the work root, unique to this call."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def require_new_output(spark: SparkSession, path: str) -> None:
    """Refuse to write into an existing output folder, leaving it untouched."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def file_count(spark: SparkSession, folder: str) -> int:
    """Number of files below ``folder``, from one file-system metadata call."""
    fs, p = _hadoop_path(spark, folder)
    return int(fs.getContentSummary(p).getFileCount())


# Compressed input per partition of a sort or a bucketed table.
PARTITION_BYTES = 128 << 20


def partitions_for(spark: SparkSession, tables_dir: str, name: str, at_least: int = 8) -> int:
    """Partitions for dealing out a whole table, from the size of its files."""
    fs, p = _hadoop_path(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
    return max(at_least, -(-int(fs.getContentSummary(p).getLength()) // PARTITION_BYTES))


# Per-file tables (a few numbers per file) are broadcast up to this many files; beyond it
# they are joined by a shuffle.
BROADCAST_FILES = 1_000_000


def per_file_side(spark: SparkSession, folder: str, per_file: DataFrame) -> DataFrame:
    """``per_file`` marked for broadcast when ``folder`` holds few enough files."""
    from pyspark.sql import functions as F

    return F.broadcast(per_file) if file_count(spark, folder) <= BROADCAST_FILES else per_file


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder, ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
