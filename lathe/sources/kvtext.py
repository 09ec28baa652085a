"""key<TAB>value text lines: the default text output of every job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.sources.files import read_lines_with_origin


def kv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``line`` = key, one tab, value; values are written as they are (no quoting)."""
    return df.select(
        F.concat(F.col(key).cast("string"), F.lit("\t"), F.coalesce(F.col(value).cast("string"), F.lit("")))
        .alias("line")
    )


def write_kv_text(df: DataFrame, path: str, key: str, value: str, single_file: bool = False) -> None:
    """Write key<TAB>value lines to a new folder; an existing folder is refused untouched.

    With ``single_file`` the rows keep their order and land in one file (used for sorted
    reports); otherwise each task writes its own part file.
    """
    lines = kv_lines(df, key, value)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def write_kv_table(df: DataFrame, path: str, key: str, value: str) -> DataFrame:
    """Write key<TAB>value lines and return the rows exactly as they are.

    The rows are stored once, as Parquet in ``path`` with ``-table`` added, and both the
    text and the result come from there. Text can't give them back in all cases: keys may
    hold tabs or line breaks.
    """
    df.write.mode("errorifexists").parquet(f"{path}-table")
    stored = df.sparkSession.read.parquet(f"{path}-table")
    write_kv_text(stored, path, key, value)
    return stored


def read_kv_text(spark: SparkSession, path: str, last_tab: bool = False, keep_mark: bool = False) -> DataFrame:
    """Read key<TAB>value lines back as ``key, value`` strings, split at the first tab, or
    with ``last_tab`` at the last one, for keys that may hold tabs. Spark's text reader leaves
    out a byte-order mark at the start of a file; with ``keep_mark`` it is part of the key,
    which takes a slower reader."""
    # Only LF ends a line: a carriage return inside a value is data.
    if keep_mark:
        lines = read_lines_with_origin(spark, path, lf_only=True).select(F.col("line").alias("value"))
    else:
        lines = spark.read.option("lineSep", "\n").text(path)
    if last_tab:
        value = F.substring_index("value", "\t", -1)
        key = F.substring("value", F.lit(1), F.char_length("value") - F.char_length(value) - 1)
        return lines.select(key.alias("key"), value.alias("value"))
    return lines.select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.expr("CASE WHEN instr(value, '\t') > 0 THEN substring(value, instr(value, '\t') + 1) ELSE '' END")
        .alias("value"),
    )
