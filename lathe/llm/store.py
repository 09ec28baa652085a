"""Intermediate tables and files in the session's shared work folder."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lathe.runtime import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage:
    later steps and retried tasks read the files instead of computing the rows again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it, for use inside tasks."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", path))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run and nothing reads any more."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
