"""Sort benchmark jobs over ``sort_input`` (file_name, offset, record): generation, total
sort, validation, checksums, split points and range buckets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.binary import hex_checksum
from lathe.operators import generate as G
from lathe.operators import ordering as O
from lathe.operators import validate as V
from lathe.runtime import fresh_dir, table
from lathe.sources.fixed import read_fixed_records, write_fixed_records

# Target bytes per sorted output file.
SORTED_FILE_BYTES = 256 << 20


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.split_records(table(spark, tables_dir, "sort_input"))


def _good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).where(F.col("length") == V.RECORD_BYTES)


def record_count(spark: SparkSession, tables_dir: str) -> int:
    """N, the number of well-formed 100-byte records of the input."""
    return _good(spark, tables_dir).count()


def _sort_partitions(spark: SparkSession, records: int) -> int:
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, math.ceil(records * V.RECORD_BYTES / SORTED_FILE_BYTES))


def numbered_in_file_order(df: DataFrame, folder: str, name: str = "position") -> DataFrame:
    """Number records read from the fixed-length files of ``folder`` globally, in
    file-name then offset order, using per-file record counts (one row per file) as
    starting offsets; that table is broadcast only for a bounded number of files."""
    from lathe.runtime import per_file_side

    per_file = df.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("file_name", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    return df.join(per_file_side(df.sparkSession, folder, starts), "file_name").withColumn(
        name, F.col("_start") + F.floor(F.col("offset") / F.lit(V.RECORD_BYTES))
    ).drop("_start")


def teragen(spark: SparkSession, tables_dir: str, start: int = 0, output: str | None = None) -> DataFrame:
    """Generate benchmark records for ids start .. start+N-1 and write them raw."""
    n = record_count(spark, tables_dir)
    gen = G.gen_sort_records(spark, n, start)
    write_fixed_records(gen, output or fresh_dir(spark, "teragen"))
    return gen


def gensort_ascii(spark: SparkSession, tables_dir: str, start: int = 0, output: str | None = None) -> DataFrame:
    """Printable benchmark records written raw; the CRC-32 sum is stored beside them."""
    n = record_count(spark, tables_dir)
    gen = G.gen_sort_records(spark, n, start, ascii=True)
    path = output or fresh_dir(spark, "gensort")
    write_fixed_records(gen, path)
    back = read_fixed_records(spark, path)
    V.checksum(back, F.concat("key", "value")).write.mode("errorifexists").json(path + "-checksum")
    return gen


def terasort(
    spark: SparkSession, tables_dir: str, output: str | None = None, sync: bool = False, partitioner: str = "sampled"
) -> DataFrame:
    """Total-order sort of the 100-byte records into raw, range-partitioned files.

    ``partitioner`` is "sampled" (ranges of nearly equal size, from a sample of the keys)
    or "prefix" (equal ranges of the first three key bytes, which needs no sample and suits
    evenly spread keys).
    Records of other lengths are listed (file_name, offset, length) beside the output.
    """
    if partitioner not in ("sampled", "prefix"):
        raise ValueError(f"unknown partitioner: {partitioner}")
    raw = _raw(spark, tables_dir)
    path = output or fresh_dir(spark, "terasort")
    raw.where(F.col("length") != V.RECORD_BYTES).select("file_name", "offset", "length").write.mode(
        "errorifexists"
    ).parquet(path + "-bad-records")
    good = raw.where(F.col("length") == V.RECORD_BYTES).select("key", "value")
    n = _sort_partitions(spark, good.count())
    from lathe.operators.metrics import with_counters

    if partitioner == "prefix":
        placed = O.place_by_bucket(O.assign_prefix_bucket(good, "key", n), "bucket", n)
        ordered = placed.drop("bucket").sortWithinPartitions("key")
    else:
        ordered = O.sort_total(good, ["key"], n)
    counted, written = with_counters(ordered, F.concat("key", "value"), "terasort")
    write_fixed_records(counted, path, sync=sync)
    spark.createDataFrame([written.get], "records bigint, bytes bigint").write.mode("errorifexists").json(
        path + "-counters"
    )
    back = read_fixed_records(spark, path)
    return numbered_in_file_order(back, path).select("position", "key", "value")


def teravalidate(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Validation report of the input taken as sorted output; written, never failing."""
    report = V.validation_report(table(spark, tables_dir, "sort_input"))
    path = output or fresh_dir(spark, "teravalidate")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def terasum(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Records, bad records and the hex CRC-32 sum, written as a one-row report."""
    raw = _raw(spark, tables_dir)
    good = F.col("length") == V.RECORD_BYTES
    report = raw.agg(
        F.count_if(good).alias("records"),
        F.count_if(~good).alias("bad_records"),
        hex_checksum(V.checksum_sum(F.when(good, F.col("record")))).alias("checksum"),
    )
    path = output or fresh_dir(spark, "terasum")
    report.write.mode("errorifexists").json(path)
    return spark.read.schema("records bigint, bad_records bigint, checksum string").json(path)


def find_misordered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key is below the key just before them in the same file."""
    return V.misordered(_good(spark, tables_dir))


def find_boundary_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decreases along the first and last keys of the files in file-name order."""
    return V.boundary_violations(_good(spark, tables_dir))


def split_points(spark: SparkSession, tables_dir: str, n: int = 8, sample_size: int = 100_000) -> DataFrame:
    """n-1 boundary keys cutting the records into n nearly equal ranges."""
    return O.split_points(_good(spark, tables_dir), "key", n, sample_size)


def assign_range_bucket(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Range bucket of each record under boundaries chosen by :func:`split_points`.

    The n-1 boundary keys are brought to the driver: their number is set by n, not by
    the data.
    """
    bounds = [bytes(r.boundary) for r in split_points(spark, tables_dir, n).orderBy("index").collect()]
    return O.assign_range_bucket(_good(spark, tables_dir), "key", bounds).select("file_name", "offset", "bucket")


def assign_prefix_bucket(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Range bucket of every record from its first three key bytes, without sampling."""
    raw = table(spark, tables_dir, "sort_input")
    return O.assign_prefix_bucket(raw, "record", n).select("file_name", "offset", "bucket")


def record_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and summed record bytes of the input (a null record counts 0 bytes)."""
    from lathe.operators.metrics import record_metrics as metrics

    return metrics(table(spark, tables_dir, "sort_input"), "record")


def random_writer(spark: SparkSession, tables_dir: str, seed: int = 0, bytes_per_partition: int = 1 << 30) -> DataFrame:
    """Seeded random binary pairs with a byte budget equal to the input's record bytes."""
    total = record_metrics(spark, tables_dir).first()["bytes"]
    return G.gen_random_bytes(spark, total, seed, bytes_per_partition)


def sort_benchmark(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Generate N records, sort them totally and validate the sorted files.

    Returns records, input and output checksums, misorders and boundary errors.
    """
    n = record_count(spark, tables_dir)
    base = output or fresh_dir(spark, "sort-benchmark")
    write_fixed_records(G.gen_sort_records(spark, n), base + "/generated")
    generated = read_fixed_records(spark, base + "/generated")
    in_sum = V.checksum(generated, F.concat("key", "value"))
    sorted_ = O.sort_total(generated.select("key", "value"), ["key"], _sort_partitions(spark, n))
    write_fixed_records(sorted_, base + "/sorted")
    back = read_fixed_records(spark, base + "/sorted").select(
        "file_name", "offset", F.concat("key", "value").alias("record")
    )
    report = V.validation_report(back)
    report.write.mode("errorifexists").parquet(base + "/report")
    rep = spark.read.parquet(base + "/report")
    counts = rep.agg(
        F.count_if(F.col("kind") == "misorder").alias("misorders"),
        F.count_if(F.col("kind") == "boundary").alias("boundary_errors"),
        F.max(F.when(F.col("kind") == "checksum", F.col("checksum"))).alias("output_checksum"),
    )
    # Two one-row results stacked and folded into one row.
    stacked = in_sum.select(
        "records", F.col("checksum").alias("input_checksum"),
        F.lit(None).cast("string").alias("output_checksum"),
        F.lit(None).cast("bigint").alias("misorders"), F.lit(None).cast("bigint").alias("boundary_errors"),
    ).unionByName(
        counts.select(
            F.lit(None).cast("bigint").alias("records"), F.lit(None).cast("string").alias("input_checksum"),
            "output_checksum", "misorders", "boundary_errors",
        )
    )
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def terasort_ascii(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Generate, sort and validate the printable variant of the N records.

    Written below ``output``: the generated and the sorted records, the validation report
    of the sorted files, and every key that comes before its predecessor when both are read
    as text (none, as printable characters are ordered like their bytes).
    """
    base = output or fresh_dir(spark, "terasort-ascii")
    n = record_count(spark, tables_dir)
    write_fixed_records(G.gen_sort_records(spark, n, ascii=True), f"{base}/generated")
    generated = read_fixed_records(spark, f"{base}/generated").select("key", "value")
    write_fixed_records(O.sort_total(generated, ["key"], _sort_partitions(spark, n)), f"{base}/sorted")
    back = read_fixed_records(spark, f"{base}/sorted")
    record = F.concat("key", "value").alias("record")
    V.validation_report(back.select("file_name", "offset", record)).write.mode("errorifexists").parquet(f"{base}/report")
    ordered = numbered_in_file_order(back, f"{base}/sorted")
    as_text = ordered.select(
        F.lit("sorted").alias("file_name"), (F.col("position") * V.RECORD_BYTES).alias("offset"), F.decode("key", "US-ASCII").alias("key")
    )
    V.misordered(as_text).write.mode("errorifexists").parquet(f"{base}/text-order")
    return ordered.select("position", "key", "value")
