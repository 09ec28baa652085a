"""Container and format jobs over ``kv_records``: typed container round trips,
compressed containers, format conversion, key<TAB>value text and positional tuples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import generate as G
from lathe.runtime import fresh_dir, table
from lathe.sources.convert import convert
from lathe.sources.kvtext import kv_lines, write_kv_table
from lathe.sources.seqfile import read_sequence_file, write_sequence_file


def _datasets(kv: DataFrame) -> list[str]:
    """Names of the datasets: one row per dataset, a list bounded by the inputs named."""
    return sorted(r[0] for r in kv.select("dataset").distinct().collect())


def _container_roundtrip(spark: SparkSession, tables_dir: str, codec: str | None, name: str) -> DataFrame:
    kv = table(spark, tables_dir, "kv_records")
    base = fresh_dir(spark, name)
    parts = []
    for ds in _datasets(kv):
        path = f"{base}/dataset={ds}"
        write_sequence_file(kv.where(F.col("dataset") == ds), path, "key", "value", codec=codec)
        parts.append(read_sequence_file(spark, path).select(F.lit(ds).alias("dataset"), "key", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sequence_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each dataset as Text/Text container files and read them back."""
    return _container_roundtrip(spark, tables_dir, None, "sequence-files")


def write_compressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each dataset as block-compressed gzip container files and read them back."""
    return _container_roundtrip(spark, tables_dir, "gzip", "compressed-files")


def convert_format(
    spark: SparkSession, tables_dir: str, out_format: str = "sequence", output: str | None = None
) -> DataFrame:
    """Copy the key/value records from their Parquet table into ``out_format``."""
    src = f"{tables_dir.rstrip('/')}/kv_records.parquet"
    return convert(spark, src, "parquet", output or fresh_dir(spark, "converted"), out_format)


def write_kv_text_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write key<TAB>value lines and return the lines of the records that were stored."""
    kv = table(spark, tables_dir, "kv_records").select("key", "value")
    return kv_lines(write_kv_table(kv, output or fresh_dir(spark, "kv-text"), "key", "value"), "key", "value")


def numbered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key i, value 'value'+i for i below the number of key/value records."""
    n = table(spark, tables_dir, "kv_records").count()
    return G.gen_numbered_rows(spark, n)


def write_tuples(df: DataFrame, path: str) -> None:
    """Store ``key`` and a positional tuple ``value`` (a struct column) as Parquet."""
    df.write.mode("errorifexists").parquet(path)


def read_tuples(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """Read stored tuples and project tuple fields by position as ``f<i>`` columns."""
    stored = spark.read.parquet(path)
    names = stored.schema["value"].dataType.fieldNames()
    return stored.select("key", *[F.col("value").getField(names[i]).alias(f"f{i}") for i in positions])


def tuple_roundtrip(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Rows (i, (i, 'text'+i, 'random:'+r)) written, read back and projected by position."""
    n = table(spark, tables_dir, "kv_records").count()
    path = fresh_dir(spark, "tuples")
    write_tuples(G.gen_numbered_tuples(spark, n, seed), path)
    return read_tuples(spark, path, [0, 1, 2])


def kv_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``records, checksum``: row count and the order-independent sum of CRC-32 over each
    record's UTF-8 key, a tab and its value, as lower-case hex. Two copies of a data set
    in any order or file layout give the same row, so it verifies container and format
    round trips without comparing rows."""
    from lathe.operators.validate import checksum

    kv = table(spark, tables_dir, "kv_records")
    record = F.encode(F.concat_ws("\t", F.col("key"), F.col("value")), "UTF-8")
    return checksum(kv, record)


# The same results stated in SQL (DuckDB dialect), over the tables registered as views
# under their names.
SEQUENCE_FILE_ROUNDTRIP_SQL = "SELECT dataset, key, value FROM kv_records"
WRITE_COMPRESSED_SQL = SEQUENCE_FILE_ROUNDTRIP_SQL
CONVERT_FORMAT_SQL = "SELECT key, value FROM kv_records"
WRITE_KV_TEXT_SQL = "SELECT key || chr(9) || value AS line FROM kv_records"
NUMBERED_ROWS_SQL = """
SELECT i::BIGINT AS key, 'value' || i AS value FROM range(0, (SELECT count(*) FROM kv_records)) t(i)
"""
