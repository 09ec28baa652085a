"""Copy key/value data between formats chosen at run time.

Formats: ``text`` (key<TAB>value lines), ``sequence`` (typed container files) and
``parquet`` (columnar files). An existing output is refused before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.runtime import require_new_output
from lathe.sources.kvtext import kv_lines, read_kv_text
from lathe.sources.seqfile import read_sequence_file, write_sequence_file

FORMATS = ("text", "sequence", "parquet")


def read_kv(spark: SparkSession, path: str, fmt: str, key_type: str = "string", value_type: str = "string") -> DataFrame:
    """Read ``key, value`` records stored in one of :data:`FORMATS`."""
    if fmt == "text":
        kv = read_kv_text(spark, path, keep_mark=True)
    elif fmt == "sequence":
        kv = read_sequence_file(spark, path, f"key {key_type}, value {value_type}")
    elif fmt == "parquet":
        kv = spark.read.parquet(path).select("key", "value")
    else:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    return kv.select(F.col("key").cast(key_type).alias("key"), F.col("value").cast(value_type).alias("value"))


def write_kv(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``key, value`` in one of :data:`FORMATS` to a new folder.

    Text output fails the job when a key or value holds a tab or a line break, since such
    a record cannot be read back from key<TAB>value lines.
    """
    require_new_output(df.sparkSession, path)
    if fmt == "text":
        bad = F.col("key").cast("string").rlike("[\t\r\n]") | F.col("value").cast("string").rlike("[\t\r\n]")
        guarded = df.select(
            F.when(bad, F.raise_error(F.lit("a key or value holds a tab or line break")))
            .otherwise(F.col("key"))
            .alias("key"),
            "value",
        )
        lines = kv_lines(guarded, "key", "value")
        lines.write.mode("errorifexists").text(path)
    elif fmt == "sequence":
        write_sequence_file(df, path)
    elif fmt == "parquet":
        df.select("key", "value").write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def convert(
    spark: SparkSession,
    src: str,
    in_format: str,
    dst: str,
    out_format: str,
    key_type: str = "string",
    value_type: str = "string",
) -> DataFrame:
    """Copy ``src`` to ``dst`` between formats and types; returns ``dst`` read back."""
    require_new_output(spark, dst)
    write_kv(read_kv(spark, src, in_format, key_type, value_type), dst, out_format)
    return read_kv(spark, dst, out_format, key_type, value_type)
