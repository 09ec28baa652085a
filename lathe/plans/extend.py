"""Jobs that exercise the user-function surface on the test tables."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.text import token_array
from lathe.operators import extend as X
from lathe.operators import records as R
from lathe.runtime import table


def _word_shapes(row: dict):
    """Mapper: one (file_name, offset, position, word, shape) row per token, where the
    shape replaces upper-case letters by 'A', lower-case by 'a' and digits by '9'."""
    line = row["line"] or ""
    for i, w in enumerate(t for t in line.replace("\t", " ").replace("\r", " ").replace("\n", " ").replace("\f", " ").split(" ") if t):
        shape = "".join("A" if c.isupper() else "a" if c.islower() else "9" if c.isdigit() else c for c in w)
        yield row["file_name"], row["offset"], i, w, shape


def flat_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Python mapper turning each text line into one row per token with its shape."""
    lines = table(spark, tables_dir, "text_lines")
    return X.flat_map_rows(
        lines, _word_shapes, "file_name string, offset bigint, position int, word string, shape string"
    )


def _runs(first, rows):
    """Reducer: the distinct seconds of a group in ascending order with their repeats."""
    current, count = None, 0
    for r in rows:
        if count and r["second"] == current:
            count += 1
            continue
        if count:
            yield first, current, count
        current, count = r["second"], 1
    if count:
        yield first, current, count


def reduce_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An ordered reducer over integer pairs: per first, each distinct second ascending
    with the number of lines carrying it."""
    pairs = R.parse_int_pairs(table(spark, tables_dir, "pair_lines")).where(~F.col("bad"))
    return X.reduce_groups(pairs, "first", "second", _runs, "first int, second int, occurrences bigint")


class RecordChecksum(X.TaskFunction):
    """Task function: per task, the number of records, their bytes and the sum of their
    CRC-32 values, emitted once when the task's input ends."""

    def setup(self, partition_id: int) -> None:
        self.task, self.records, self.bytes, self.crc = partition_id, 0, 0, 0

    def process(self, row: dict):
        rec = row["record"] or b""
        self.records += 1
        self.bytes += len(rec)
        self.crc += zlib.crc32(rec)
        return ()

    def flush(self):
        yield self.task, self.records, self.bytes, f"{self.crc:x}"


def map_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A task function per partition of the sort input: records, bytes and CRC-32 sum per task."""
    raw = table(spark, tables_dir, "sort_input").select("record")
    return X.map_partitions(raw, RecordChecksum, "task int, records bigint, bytes bigint, checksum string")


def aggregate_by_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plug-in aggregation over text lines: token totals per file, the longest line per
    file in tokens, the number of distinct files and a histogram of first tokens."""
    lines = table(spark, tables_dir, "text_lines").select(
        "file_name", F.size(token_array("line")).alias("tokens"), F.try_element_at(token_array("line"), F.lit(1)).alias("head")
    )
    specs = [
        X.AggregateSpec("long_sum", F.concat(F.lit("tokens:"), F.col("file_name")), "tokens"),
        X.AggregateSpec("long_max", F.concat(F.lit("longest:"), F.col("file_name")), "tokens"),
        X.AggregateSpec("unique_count", F.lit("files"), "file_name"),
        X.AggregateSpec("value_histogram", F.lit("first_token"), F.coalesce("head", F.lit(""))),
    ]
    return X.aggregate_by_spec(lines, specs)
