"""Key/value jobs over ``kv_records`` (dataset, key, value): joins, unions, sorts and
container round trips. ``inputs`` names the datasets to use, in slot order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import joins as J
from lathe.operators import ordering as O
from lathe.runtime import fresh_dir, partitions_for, table

DEFAULT_INPUTS = ("in0", "in1", "in2")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "kv_records")


def _inputs(spark: SparkSession, tables_dir: str, inputs, name: str = "kv_records") -> list[DataFrame]:
    kv = table(spark, tables_dir, name)
    return [kv.where(F.col("dataset") == name).select("key", "value") for name in inputs]


def _write_tuples(df: DataFrame, output: str | None, spark: SparkSession, name: str) -> DataFrame:
    """Store joined rows as key plus a positional tuple of the value slots, and return the
    stored rows, so that the join runs once."""
    slots = [c for c in df.columns if c != "key"]
    path = output or fresh_dir(spark, name)
    df.select("key", F.struct(*slots).alias("value")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("key", "value.*")


def join_inner(spark: SparkSession, tables_dir: str, inputs=DEFAULT_INPUTS, output: str | None = None) -> DataFrame:
    """Inner join of the named inputs on the key, stored as key plus a tuple of value slots."""
    return _write_tuples(J.join_inner(_inputs(spark, tables_dir, inputs)), output, spark, "join-inner")


def join_outer(spark: SparkSession, tables_dir: str, inputs=DEFAULT_INPUTS, output: str | None = None) -> DataFrame:
    """Full outer join of the named inputs on the key, stored as key plus a tuple of value slots."""
    return _write_tuples(J.join_outer(_inputs(spark, tables_dir, inputs)), output, spark, "join-outer")


def join_outer_hot_key(
    spark: SparkSession, tables_dir: str, inputs=DEFAULT_INPUTS, output: str | None = None
) -> DataFrame:
    """The full outer join over ``hot_key_records``, where one key holds a large share of an
    input: every row of that key is present, and adaptive execution can split its partition."""
    joined = J.join_outer(_inputs(spark, tables_dir, inputs, "hot_key_records"))
    return _write_tuples(joined, output, spark, "join-outer-hot-key")


def join_override(spark: SparkSession, tables_dir: str, inputs=DEFAULT_INPUTS) -> DataFrame:
    """For each key, every row of the rightmost named input that holds it."""
    return J.join_override(_inputs(spark, tables_dir, inputs))


def _stored_alike(spark: SparkSession, tables_dir: str, inputs) -> list[DataFrame]:
    """Every input as a table bucketed and sorted by key, with equally many buckets."""
    buckets, run = partitions_for(spark, tables_dir, "kv_records"), uuid.uuid4().hex[:8]
    names = [f"kv_bucketed_{run}_{i}" for i in range(len(inputs))]
    return [
        J.store_bucketed(d, name, fresh_dir(spark, name), "key", buckets) for d, name in zip(_inputs(spark, tables_dir, inputs), names)
    ]


def join_copartitioned(spark: SparkSession, tables_dir: str, inputs=DEFAULT_INPUTS, how: str = "inner") -> DataFrame:
    """Store every input bucketed and sorted by key, then join the stored tables in place."""
    return J.join_copartitioned(_stored_alike(spark, tables_dir, inputs), how=how)


def update_stored_data(spark: SparkSession, tables_dir: str, inputs=DEFAULT_INPUTS, output: str | None = None) -> DataFrame:
    """Bring the first input up to date with the later ones and report the change per key.

    All are stored sorted and bucketed alike and joined in place; the new version is
    written to a folder of its own in the same layout, one file per bucket.
    """
    stored = _stored_alike(spark, tables_dir, inputs)
    name = f"kv_version_{uuid.uuid4().hex[:8]}"
    buckets = partitions_for(spark, tables_dir, "kv_records")
    J.store_bucketed(J.join_copartitioned(stored, how="override"), name, output or fresh_dir(spark, name), "key", buckets)
    return J.change_report(stored[0], stored[1:])


def sort_shared_ranges(
    spark: SparkSession, tables_dir: str, n: int = 8, inputs: list[str] | None = None, output: str | None = None
) -> DataFrame:
    """Sort every input by one list of key boundaries: ``dataset, file, position, key,
    value``. Equally numbered files of all inputs cover the same keys.

    The boundaries are stored beside the outputs, where :func:`sort_by_boundaries` can use
    them for further inputs. ``inputs`` are the datasets to sort, by default all.
    """
    kv = _records(spark, tables_dir)
    names = inputs or sorted(r[0] for r in kv.select("dataset").distinct().collect())
    base = output or fresh_dir(spark, "shared-ranges")
    O.store_boundaries(kv.where(F.col("dataset").isin(names)), "key", n, f"{base}/boundaries")
    results = [
        sort_by_boundaries(kv.where(F.col("dataset") == name).select("key", "value"), f"{base}/boundaries", f"{base}/sorted-{i}")
        .select(F.lit(name).alias("dataset"), "file", "position", "key", "value")
        for i, name in enumerate(names)
    ]
    return J.union_inputs(results) if results else kv.selectExpr("dataset", "0 AS file", "0L AS position", "key", "value")


def sort_by_boundaries(df: DataFrame, boundaries: str, output: str, key: str = "key") -> DataFrame:
    """Sort ``df`` into one file per range of a stored boundary list, each in key order, and
    return the stored rows with ``file`` and ``position``."""
    spark = df.sparkSession
    O.sort_into_ranges(df, key, O.read_boundaries(spark, boundaries)).write.mode("errorifexists").parquet(output)
    return O.positions_from_files(spark, output)


def union_inputs(spark: SparkSession, tables_dir: str, inputs=DEFAULT_INPUTS) -> DataFrame:
    """All rows of the named inputs, repeated rows kept."""
    kv = _records(spark, tables_dir)
    return J.union_inputs([kv.where(F.col("dataset") == name) for name in inputs]).select(
        "dataset", "key", "value"
    )


def swap_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with key and value exchanged."""
    return J.swap_key_value(_records(spark, tables_dir).select("dataset", "key", "value"))


def sort_partitioned(
    spark: SparkSession, tables_dir: str, n: int | None = None, output: str | None = None
) -> DataFrame:
    """Hash records into n parts, sort each part by key and write one file per part."""
    kv = _records(spark, tables_dir)
    placed = O.sort_partitioned(kv, "key", n or partitions_for(spark, tables_dir, "kv_records"))
    path = output or fresh_dir(spark, "sort-partitioned")
    placed.select("part", "key", "value").write.mode("errorifexists").parquet(path)
    stored = O.positions_from_files(spark, path, "_global")
    # One row per part: n rows, fixed by the caller.
    starts = stored.groupBy("part").agg(F.min("_global").alias("_first"))
    return (
        stored.join(F.broadcast(starts), "part")
        .select(
            F.col("part").cast("int"),
            (F.col("_global") - F.col("_first")).alias("position"),
            "key",
            "value",
        )
    )


def sort_total(spark: SparkSession, tables_dir: str, n: int | None = None, output: str | None = None) -> DataFrame:
    """Range-partition records by key into files whose name order is key order."""
    kv = _records(spark, tables_dir)
    ordered = O.sort_total(kv.select("key", "value"), ["key"], n or partitions_for(spark, tables_dir, "kv_records"))
    path = output or fresh_dir(spark, "sort-total")
    ordered.write.mode("errorifexists").parquet(path)
    return O.positions_from_files(spark, path).select("position", "key", "value")


# The same results stated in SQL (DuckDB dialect), over the tables registered as views
# under their names.
def _slot_sql(i: int, name: str) -> str:
    return f"(SELECT key, value AS v{i} FROM kv_records WHERE dataset = '{name}')"


JOIN_INNER_SQL = f"""
SELECT a.key, v0, v1, v2
FROM {_slot_sql(0, 'in0')} a JOIN {_slot_sql(1, 'in1')} b ON a.key = b.key
JOIN {_slot_sql(2, 'in2')} c ON a.key = c.key
"""

JOIN_COPARTITIONED_SQL = JOIN_INNER_SQL

JOIN_OUTER_SQL = f"""
SELECT coalesce(ab.key, c.key) AS key, v0, v1, v2
FROM (SELECT coalesce(a.key, b.key) AS key, v0, v1
      FROM {_slot_sql(0, 'in0')} a FULL JOIN {_slot_sql(1, 'in1')} b ON a.key = b.key) ab
FULL JOIN {_slot_sql(2, 'in2')} c ON ab.key = c.key
"""

JOIN_OUTER_HOT_KEY_SQL = JOIN_OUTER_SQL.replace("kv_records", "hot_key_records")

JOIN_OVERRIDE_SQL = """
WITH t AS (SELECT key, value, CASE dataset WHEN 'in0' THEN 0 WHEN 'in1' THEN 1 ELSE 2 END AS src
           FROM kv_records WHERE dataset IN ('in0', 'in1', 'in2'))
SELECT key, value FROM t WHERE src = (SELECT max(src) FROM t t2 WHERE t2.key = t.key)
"""

UNION_INPUTS_SQL = """
SELECT dataset, key, value FROM kv_records WHERE dataset IN ('in0', 'in1', 'in2')
"""

SWAP_KEY_VALUE_SQL = "SELECT dataset, value AS key, key AS value FROM kv_records"
