"""Result tables kept current by streaming aggregations.

The totals live in the state store of a Structured Streaming aggregation and its
checkpoint. After every micro-batch the table of all totals is written as a new folder;
readers take the newest one that is complete. A batch repeated after a failure writes the
same totals again, so a restart neither loses nor repeats rows.

The whole table is written each time, so the trigger interval should suit its size. For
many keys, let the session keep the state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lathe.runtime import path_exists


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job reads, keeps its progress and keeps its result."""

    source: str
    checkpoint: str
    result: str
    quarantine: str | None = None


def arriving(spark: SparkSession, source: str, schema: str, files_per_batch: int) -> DataFrame:
    """The rows of the Parquet files that arrive below ``source``."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
    return reader.parquet(source)


def _started(writer, every: str | None) -> StreamingQuery:
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def keep_totals(totals: DataFrame, folders: StreamFolders, every: str | None = None) -> StreamingQuery:
    """Write the aggregation ``totals`` of a stream after each batch.

    By default all files that have arrived are processed and the call returns; with
    ``every`` (such as ``"1 minute"``) the returned query runs until the caller stops it.
    """

    def write(table: DataFrame, batch: int) -> None:
        table.write.parquet(f"{folders.result}/{batch:012d}-{uuid.uuid4().hex}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write)
    return _started(writer.option("checkpointLocation", f"{folders.checkpoint}/totals"), every)


def keep_rows(rows: DataFrame, folders: StreamFolders, every: str | None = None) -> StreamingQuery:
    """Append rows of a stream, such as malformed lines, to the quarantine folder, each once."""
    writer = rows.writeStream.format("parquet").option("path", folders.quarantine)
    return _started(writer.option("checkpointLocation", f"{folders.checkpoint}/quarantine"), every)


def read_totals(spark: SparkSession, result: str, like: Callable[[], DataFrame]) -> DataFrame:
    """The newest complete table below ``result``; before the first, an empty one ``like`` it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(result)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = sorted(x.getPath().toString() for x in system.listStatus(folder)) if system.exists(folder) else []
    for path in reversed(tables):
        if path_exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
    return spark.createDataFrame([], like().schema)
