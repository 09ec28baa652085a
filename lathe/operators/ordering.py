"""Sorts, partitioners, split points and range buckets.

Sorting is left to Spark's exchange operators: hash partitioning for per-file sorts,
sampled range partitioning for total order. Ties are broken by row so that
a key holding a large share of the rows is spread over several range partitions instead
of landing in one task; equal keys may appear in any order, so this is always allowed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.binary import unsigned_prefix


def _cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def content_hash(df: DataFrame) -> Column:
    """A 64-bit hash of every column of the row, used as a deterministic tie-breaker."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def sort_partitioned(df: DataFrame, key: str, n: int) -> DataFrame:
    """Hash ``key`` into n partitions and sort each by key; no order across partitions.

    Adds ``part`` (the partition number) so a caller can see where each row went.
    """
    placed = df.repartition(n, key).sortWithinPartitions(key)
    return placed.withColumn("part", F.spark_partition_id())


def sort_total(df: DataFrame, keys, n: int, tiebreak: bool = True) -> DataFrame:
    """Range-partition by ``keys`` into n partitions, each sorted: partition order is key
    order, so files written from it in name order are globally sorted.

    With ``tiebreak`` the range key is extended by a number of the row, so a run of equal
    keys or rows larger than one partition is cut into several partitions.
    """
    ks = _cols(keys)
    if tiebreak:
        df = df.withColumn("_tie", F.xxhash64(F.monotonically_increasing_id()))
        ks = ks + [F.col("_tie")]
    out = df.repartitionByRange(n, *ks).sortWithinPartitions(*ks)
    return out.drop("_tie") if tiebreak else out


def positions_from_files(spark: SparkSession, path: str, name: str = "position") -> DataFrame:
    """Read sorted Parquet output and number its rows globally in file-name order.

    Each file's row index comes from the scan's metadata; per-file counts (one row per
    file) give each file's starting offset. The per-file table is broadcast only when the
    folder's file count is within the runtime's bound.
    """
    from lathe.runtime import per_file_side

    rows = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_idx")
    )
    per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # By number: as text, part-100000 would come before part-99999.
    part = F.regexp_extract("_file", r"part-(\d+)", 1).try_cast("bigint")
    w = Window.orderBy(part, "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    return (
        rows.join(per_file_side(spark, path, starts), "_file")
        .withColumn(name, F.col("_start") + F.col("_idx"))
        .drop("_file", "_idx", "_start")
    )


def first_per_group(df: DataFrame, group: str, order: Column) -> DataFrame:
    """First row of each group under ``order``; planned with a per-task group limit
    before the shuffle, so each task sends at most one row per group."""
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def partition_by_group(df: DataFrame, key: str, n: int) -> DataFrame:
    """Place rows into n partitions so equal keys land together; ``bucket`` tells where."""
    return df.repartition(n, key).withColumn("bucket", F.spark_partition_id())


def split_points(keys: DataFrame, key: str, n: int, sample_size: int = 100_000, seed: int = 7) -> DataFrame:
    """``index, boundary``: n-1 keys cutting the data into n nearly equal ranges.

    About ``sample_size`` keys are drawn by a seeded Bernoulli filter (one count first
    gives the fraction), ranked, and boundary i is the sampled key at 0-based rank
    round(i * m / n) for m sampled keys. More ranges than sampled keys is an error. Only
    the sample, bounded by ``sample_size``, is ever ranked without a partition key.
    """
    if n < 1:
        raise ValueError("range count must be at least 1")
    total = keys.count()
    fraction = min(1.0, sample_size / total) if total else 1.0
    sample = keys.select(F.col(key).alias("k")).sample(fraction=fraction, seed=seed)
    m = sample.count()
    if n > m:
        raise ValueError(f"{n} ranges need at least {n} sampled keys, got {m}")
    ranked = sample.withColumn("_r", F.row_number().over(Window.orderBy("k")) - 1)
    idx = keys.sparkSession.range(1, n).select(
        F.col("id").cast("int").alias("index"),
        F.round(F.col("id") * F.lit(m) / F.lit(n)).cast("bigint").alias("_want"),
    )
    return idx.join(ranked, F.col("_want") == F.col("_r")).select(
        "index", F.col("k").alias("boundary")
    )


def store_boundaries(df: DataFrame, key: str, n: int, path: str) -> None:
    """Write the key boundaries of ``n`` nearly equal ranges to a new folder, so that several
    data sets can be sorted by the same ranges. Fewer keys than ranges leave ranges empty."""
    spark, kept = df.sparkSession, df.where(F.col(key).isNotNull()).select(key)
    ranges = min(n, kept.limit(n).count())
    found = [] if ranges < 2 else [(r["index"], r.boundary) for r in split_points(kept, key, ranges).orderBy("index").collect()]
    found += [(i, None) for i in range(max(ranges, 1), n)]
    schema = f"index int, boundary {df.schema[key].dataType.simpleString()}"
    spark.createDataFrame(found, schema).coalesce(1).write.mode("errorifexists").parquet(path)


def read_boundaries(spark: SparkSession, path: str) -> list:
    """The list written by :func:`store_boundaries`; None stands for a range above all keys."""
    return [r.boundary for r in spark.read.parquet(path).orderBy("index").collect()]


def sort_into_ranges(df: DataFrame, key: str, boundaries: list) -> DataFrame:
    """``df`` with ``file``, the range of its key: one partition per range, sorted by key. A
    null key goes to range 0."""
    ranged = assign_range_bucket(df, key, [b for b in boundaries if b is not None]).withColumnRenamed("bucket", "file")
    return place_by_bucket(ranged, "file", len(boundaries) + 1).sortWithinPartitions(key)


def assign_range_bucket(df: DataFrame, key: str, boundaries: list) -> DataFrame:
    """``bucket`` = number of boundaries <= key (a key equal to a boundary goes higher).

    ``boundaries`` is the sorted list returned by :func:`split_points`; its length is the
    partition count minus one, chosen by the caller and independent of the data size. A
    null key goes to bucket 0. Each Arrow batch is sorted together with the boundaries.
    """
    shared = df.sparkSession.sparkContext.broadcast([bytes(b) if isinstance(b, bytearray) else b for b in sorted(boundaries)])

    @F.arrow_udf("int")
    def find(keys: pa.Array) -> pa.Array:
        bounds = pa.array(shared.value, keys.type)
        # The sort is stable, so boundaries come before the keys equal to them.
        order = pc.sort_indices(pa.chunked_array([bounds, keys])).to_numpy()
        buckets = np.empty(len(order), np.int32)
        buckets[order] = np.cumsum(order < len(bounds))
        return pc.if_else(keys.is_null(), pa.scalar(0, pa.int32()), pa.array(buckets[len(bounds) :]))

    return df.withColumn("bucket", find(F.col(key)))


def place_by_bucket(df: DataFrame, bucket: str, n: int) -> DataFrame:
    """Send each row to partition number ``bucket`` (0 .. n-1) without sampling or
    hashing, so partition order follows bucket order."""
    return df.repartitionById(n, F.col(bucket))


def assign_prefix_bucket(df: DataFrame, key: str, n: int) -> DataFrame:
    """``bucket`` = first three key bytes (big-endian, zero-padded) div ceil(2^24 / n)."""
    if not 1 <= n <= 1 << 24:
        raise ValueError("bucket count must be in 1 .. 2^24")
    width = -(-(1 << 24) // n)
    return df.withColumn("bucket", (unsigned_prefix(key, 3) / F.lit(width)).cast("int"))


def ranks_from_positions(positioned: DataFrame, group: str, position: str = "position", name: str = "rank") -> DataFrame:
    """1-based rank of each row in its group from global positions of a total sort by
    (group, order): position minus the group's first position, plus one.

    The group starts come from an aggregation (one row per group); the join back is an
    equi-join that adaptive execution splits when one group is very large, so no group
    is ever gathered into one task.
    """
    starts = positioned.groupBy(group).agg(F.min(position).alias("_first"))
    return positioned.join(starts, group).withColumn(
        name, (F.col(position) - F.col("_first") + 1).cast("int")
    ).drop("_first")


def running_totals(df: DataFrame, key: str, value: str, path: str, name: str = "before") -> DataFrame:
    """``df`` with ``name``, the sum of ``value`` over all rows earlier in the order of ``key``.

    The rows are stored at ``path`` in sorted key ranges; a row's number there tells its
    range and its place. Totals of the ranges (one row each) carry over to later ranges.
    """
    spark = df.sparkSession
    df.repartitionByRange(key).sortWithinPartitions(key).withColumn("_at", F.monotonically_increasing_id()).write.mode(
        "errorifexists"
    ).parquet(path)
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range").agg(F.sum(value).alias("_total"))
    carried = totals.select("_range", F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_carried"))
    inside = F.coalesce(F.sum(value).over(Window.partitionBy("_range").orderBy("_at").rowsBetween(*earlier)), F.lit(0))
    return rows.withColumn("_inside", inside).join(carried, "_range").withColumn(name, F.col("_carried") + F.col("_inside")).select(*df.columns, name)
