"""The streaming counting jobs: word counts, SMS status counts, yearly maximum
temperatures and page views, each kept current as source files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import records as R
from lathe.operators import text as T
from lathe.plans.access import pageviews
from lathe.streaming.totals import StreamFolders, arriving, keep_rows, keep_totals, read_totals

LINES_SCHEMA = "file_name string, offset bigint, line string"
ACCESS_SCHEMA = "url string, referrer string, time bigint"


def _run(
    spark: SparkSession, folders: StreamFolders, schema: str, files_per_batch: int,
    totals: Callable[[DataFrame], DataFrame], malformed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Process what has arrived and return the totals over everything received so far."""
    rows = arriving(spark, folders.source, schema, files_per_batch)
    keep_totals(totals(rows), folders)
    if malformed and folders.quarantine:
        keep_rows(malformed(rows).select("file_name", "offset", "line"), folders)
    return read_totals(spark, folders.result, lambda: totals(rows))


def word_count_stream(spark: SparkSession, folders: StreamFolders, files_per_batch: int = 64) -> DataFrame:
    """Word counts over every line received so far."""
    return _run(spark, folders, LINES_SCHEMA, files_per_batch, T.word_count)


def sms_status_count_stream(spark: SparkSession, folders: StreamFolders, files_per_batch: int = 64) -> DataFrame:
    """SMS records per status over every call record received so far."""

    def parsed(lines: DataFrame) -> DataFrame:
        return R.classify_call_records(R.parse_delimited(lines, keep=("file_name", "offset", "line")))

    return _run(
        spark, folders, LINES_SCHEMA, files_per_batch,
        lambda lines: R.sms_status_count(parsed(lines).where(~F.col("bad"))), lambda lines: parsed(lines).where("bad"),
    )


def max_temperature_by_year_stream(spark: SparkSession, folders: StreamFolders, files_per_batch: int = 64) -> DataFrame:
    """Yearly maximum valid temperature over every weather line received so far."""
    return _run(
        spark, folders, LINES_SCHEMA, files_per_batch,
        lambda lines: R.max_temperature_by_year(R.weather_readings(lines)), lambda lines: R.weather_readings(lines).where(~F.col("parsed")),
    )


def pageview_count_stream(spark: SparkSession, folders: StreamFolders, files_per_batch: int = 64) -> DataFrame:
    """Views per URL over every access row received so far."""
    return _run(spark, folders, ACCESS_SCHEMA, files_per_batch, pageviews)
