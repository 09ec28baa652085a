"""Record jobs: fixed-width weather lines, integer-pair lines and call detail records.

Malformed lines never fail a job; they are written with file_name, offset and line to a
quarantine folder next to the job's output (``<output>-quarantine``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import ordering as O
from lathe.operators import records as R
from lathe.operators import weather as W
from lathe.runtime import fresh_dir, partitions_for, table
from lathe.sources.kvtext import read_kv_text, write_kv_table, write_kv_text

ORIGIN = ("file_name", "offset")


def quarantine_path(output: str) -> str:
    """Folder beside ``output`` that receives the malformed lines of a job."""
    return output.rstrip("/") + "-quarantine"


def write_quarantine(bad: DataFrame, output: str) -> None:
    """Store malformed lines (file_name, offset, line) beside a job's output."""
    bad.select("file_name", "offset", "line").write.mode("errorifexists").parquet(
        quarantine_path(output)
    )


# ---- weather -------------------------------------------------------------------------


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weather_readings(table(spark, tables_dir, "weather_lines"))


def _timed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings with ``time``, the twelve characters from the year to the minute."""
    lines = table(spark, tables_dir, "weather_lines")
    readings = R.valid_readings(R.parse_fixed_width(lines, keep=("file_name", "offset", "line")))
    return readings.withColumn("time", F.substring("line", 16, 12))


def station_record_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time a station's temperature rose above all its earlier valid readings."""
    return W.station_record_highs(_timed_readings(spark, tables_dir).where(F.col("time").rlike("^[0-9]{12}$")))


def climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature of every station and month beside its long-term normal."""
    month = F.substring("time", 5, 2)
    readings = _timed_readings(spark, tables_dir).where(month.rlike("^(0[1-9]|1[0-2])$"))
    return W.climate_normals(readings.withColumn("month", month.cast("int")))


def parse_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station, year, temperature, quality and validity of every weather line."""
    return R.parse_fixed_width(table(spark, tables_dir, "weather_lines"))


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather lines with a present temperature and an accepted quality code."""
    parsed = R.parse_fixed_width(table(spark, tables_dir, "weather_lines"))
    return R.valid_readings(parsed)


def max_temperature_by_year(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Yearly maxima written as year<TAB>temperature lines; unparsable lines quarantined."""
    readings = _weather(spark, tables_dir)
    path = output or fresh_dir(spark, "max-temperature")
    write_kv_text(R.max_temperature_by_year(readings), path, "year", "temperature")
    write_quarantine(readings.where(~F.col("parsed")), path)
    back = read_kv_text(spark, path)
    return back.select(
        F.col("key").cast("int").alias("year"), F.col("value").cast("int").alias("temperature")
    )


def max_temperature_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid temperature and number of valid readings per station and year."""
    return R.max_temperature_by_station_year(_weather(spark, tables_dir)).select(
        "station", "year", "temperature", "readings"
    )


# ---- integer pairs -------------------------------------------------------------------


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_int_pairs(table(spark, tables_dir, "pair_lines"))


def parse_int_pairs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parsed pairs; lines whose used tokens are not 32-bit ints go to the quarantine."""
    pairs = _pairs(spark, tables_dir)
    path = output or fresh_dir(spark, "int-pairs")
    write_quarantine(pairs.where("bad"), path)
    return pairs.where(~F.col("bad")).select("file_name", "offset", "first", "second")


def good_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer pairs of the lines whose used tokens are 32-bit integers."""
    return _pairs(spark, tables_dir).where(~F.col("bad"))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-bit total and row count of the second numbers per first number."""
    return R.sum_by_key(good_pairs(spark, tables_dir)).select("first", "total", "rows")


def max_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest second number per first number, with no validity filter."""
    return R.max_per_key(good_pairs(spark, tables_dir)).select("first", "second")


def first_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first number, one line holding its largest second number."""
    pairs = good_pairs(spark, tables_dir)
    top = O.first_per_group(pairs, "first", F.desc("second"))
    return top.select("first", "second", "file_name", "offset")


def partition_by_group(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Pairs hashed into n partitions by first number, with the partition of each row."""
    pairs = good_pairs(spark, tables_dir)
    return O.partition_by_group(pairs, "first", n or partitions_for(spark, tables_dir, "pair_lines")).select("first", "second", F.col("bucket").cast("int"))


# The group separator line of the secondary-sort text output: 48 dashes.
GROUP_SEPARATOR = "-" * 48


def secondary_sort(
    spark: SparkSession, tables_dir: str, n: int | None = None, output: str | None = None
) -> DataFrame:
    """Group pairs by first with seconds ascending; write each group after a separator.

    The pairs are sorted once over range partitions, which may cut a large group, and ranks
    come from the positions there. Only the text needs each group in one file: one task
    writes it, from sorted rows that it doesn't hold.
    """
    pairs = good_pairs(spark, tables_dir)
    path = output or fresh_dir(spark, "secondary-sort")
    write_quarantine(_pairs(spark, tables_dir).where("bad"), path)
    parts = n or partitions_for(spark, tables_dir, "pair_lines")
    O.sort_total(pairs.select("first", "second"), ["first", "second"], parts).write.mode("errorifexists").parquet(f"{path}-sorted")
    rows = spark.read.parquet(f"{path}-sorted")
    # A row without a second number stands for the separator and comes before its group.
    separators = rows.select("first").distinct().withColumn("second", F.lit(None).cast("int"))
    line = F.concat_ws("\t", F.col("first").cast("string"), F.col("second").cast("string"))
    text = rows.union(separators).repartition(parts, "first").sortWithinPartitions("first", F.col("second").asc_nulls_first())
    text.select(F.when(F.col("second").isNull(), GROUP_SEPARATOR).otherwise(line).alias("value")).write.mode("errorifexists").text(path)
    return O.ranks_from_positions(O.positions_from_files(spark, f"{path}-sorted"), "first").select("first", "rank", "second")


def sort_mixed(spark: SparkSession, tables_dir: str, n: int | None = None, output: str | None = None) -> DataFrame:
    """Pairs ordered by first ascending and second descending, written as range-partitioned
    Parquet files in that order; ranks inside each group come from global positions."""
    pairs = good_pairs(spark, tables_dir).select("first", "second")
    parts = n or partitions_for(spark, tables_dir, "pair_lines")
    path = output or fresh_dir(spark, "sort-mixed")
    O.sort_total(pairs, [F.col("first").asc(), F.col("second").desc()], parts).write.mode(
        "errorifexists"
    ).parquet(path)
    positioned = O.positions_from_files(spark, path)
    return O.ranks_from_positions(positioned, "first").select("first", "rank", "second")


# ---- call detail records -------------------------------------------------------------


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table(spark, tables_dir, "cdr_lines")
    return R.classify_call_records(R.parse_delimited(lines, keep=("file_name", "offset", "line")))


def parse_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positional fields of every call detail record line."""
    return R.parse_delimited(table(spark, tables_dir, "cdr_lines"))


def sms_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status field of every SMS record (type 1 with five fields)."""
    return R.sms_records(parse_delimited(spark, tables_dir)).select("file_name", "offset", "status")


def sms_status_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """SMS records per status, written as status<TAB>count lines; malformed lines quarantined."""
    calls = _calls(spark, tables_dir)
    path = output or fresh_dir(spark, "sms-status")
    write_quarantine(calls.where("bad"), path)
    return write_kv_table(R.sms_status_count(calls.where(~F.col("bad"))), path, "status", "count")


def load_call_records(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write a clean table with one row per call record, however often it was delivered.

    Lines without the five fields are quarantined, and later deliveries that differ from
    the first are listed beside the output, both with file_name, offset and line.
    """
    path = output or fresh_dir(spark, "call-records")
    lines = R.parse_delimited(table(spark, tables_dir, "cdr_lines"), keep=("file_name", "offset", "line"))
    good = (F.col("fields") >= 5) & (F.col("record_id") != "") & F.col("record_type").isNotNull()
    write_quarantine(lines.where(~F.coalesce(good, F.lit(False))), path)
    lines = lines.where(good)
    R.first_deliveries(lines).write.mode("errorifexists").parquet(path)
    records = spark.read.parquet(path)
    R.conflicting_deliveries(lines, records).write.mode("errorifexists").parquet(f"{path}-conflicts")
    return records


# The same results stated in SQL (DuckDB dialect), over the tables registered as views
# under their names.
_WEATHER_FIELDS_SQL = r"""
SELECT file_name, "offset", line,
       CASE WHEN length(line) >= 15 THEN substr(line, 5, 11) END AS station,
       CASE WHEN length(line) >= 19 AND regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
            THEN substr(line, 16, 4)::INTEGER END AS year,
       CASE WHEN length(line) >= 92 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}')
            THEN substr(line, 88, 5)::INTEGER END AS temperature,
       CASE WHEN length(line) >= 93 THEN substr(line, 93, 1) END AS quality
FROM weather_lines
"""

STATION_RECORD_HIGHS_SQL = f"""
WITH t AS (SELECT station, substr(line, 16, 12) AS time, max(temperature) AS temperature
           FROM ({_WEATHER_FIELDS_SQL})
           WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9') AND year IS NOT NULL
             AND regexp_full_match(substr(line, 16, 12), '[0-9]{{12}}')
           GROUP BY ALL)
SELECT station, time, temperature,
       max(temperature) OVER (PARTITION BY station ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
FROM t QUALIFY previous IS NULL OR temperature > previous
"""

CLIMATE_NORMALS_SQL = f"""
WITH m AS (SELECT station, year, substr(line, 20, 2)::INTEGER AS month, count(*)::BIGINT AS readings,
                  sum(temperature)::DOUBLE / count(*) AS mean
           FROM ({_WEATHER_FIELDS_SQL})
           WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9') AND year IS NOT NULL
             AND regexp_full_match(substr(line, 20, 2), '0[1-9]|1[0-2]')
           GROUP BY ALL)
SELECT *, avg(mean) OVER (PARTITION BY station, month) AS normal FROM m
"""

LOAD_CALL_RECORDS_SQL = r"""
WITH f AS (SELECT file_name, "offset", string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM cdr_lines),
     g AS (SELECT *, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS record_type
           FROM f WHERE len(f) >= 5 AND f[1] <> '')
SELECT f[1] AS record_id, record_type, f[3] AS party_a, f[4] AS party_b, f[5] AS status,
       (count(*) OVER (PARTITION BY f[1]))::BIGINT AS copies
FROM g WHERE record_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name, "offset") = 1
"""

PARSE_FIXED_WIDTH_SQL = f"""
SELECT file_name, "offset", station, year, temperature, quality,
       coalesce(temperature IS NOT NULL AND temperature <> 9999
                AND quality IN ('0', '1', '4', '5', '9'), false) AS valid
FROM ({_WEATHER_FIELDS_SQL}) w
"""

_VALID_WEATHER_SQL = f"""
SELECT * FROM ({_WEATHER_FIELDS_SQL}) w
WHERE year IS NOT NULL AND temperature IS NOT NULL AND temperature <> 9999
  AND quality IN ('0', '1', '4', '5', '9')
"""

VALID_READINGS_SQL = f"""
SELECT file_name, "offset", station, year, temperature, quality FROM ({_VALID_WEATHER_SQL}) v
"""

MAX_TEMPERATURE_BY_YEAR_SQL = f"""
SELECT year, max(temperature) AS temperature FROM ({_VALID_WEATHER_SQL}) v GROUP BY year
"""

MAX_TEMPERATURE_BY_STATION_YEAR_SQL = f"""
SELECT station, year, max(temperature) AS temperature, count(*)::BIGINT AS readings
FROM ({_VALID_WEATHER_SQL}) v GROUP BY station, year
"""

_PAIRS_SQL = r"""
SELECT file_name, "offset", first, second FROM (
  SELECT file_name, "offset",
         CASE WHEN regexp_full_match(toks[1], '[+-]?[0-9]+') THEN TRY_CAST(toks[1] AS INTEGER) END AS first,
         CASE WHEN len(toks) < 2 THEN 0
              WHEN regexp_full_match(toks[2], '[+-]?[0-9]+') THEN TRY_CAST(toks[2] AS INTEGER) END AS second
  FROM (SELECT file_name, "offset", regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM pair_lines)
  WHERE len(toks) > 0
) WHERE first IS NOT NULL AND second IS NOT NULL
"""

PARSE_INT_PAIRS_SQL = _PAIRS_SQL

SUM_BY_KEY_SQL = f"""
SELECT first, sum(second)::BIGINT AS total, count(*)::BIGINT AS rows FROM ({_PAIRS_SQL}) p GROUP BY first
"""

MAX_PER_KEY_SQL = f"""
SELECT first, max(second) AS second FROM ({_PAIRS_SQL}) p GROUP BY first
"""

SECONDARY_SORT_SQL = f"""
SELECT first, (row_number() OVER (PARTITION BY first ORDER BY second))::INTEGER AS rank, second
FROM ({_PAIRS_SQL}) p
"""

SORT_MIXED_SQL = f"""
SELECT first, (row_number() OVER (PARTITION BY first ORDER BY second DESC))::INTEGER AS rank, second
FROM ({_PAIRS_SQL}) p
"""

_CALL_FIELDS_SQL = r"""
SELECT file_name, "offset", line, f, len(f)::INTEGER AS fields FROM (
  SELECT file_name, "offset", line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ';+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ';+$', ''), ';') END AS f
  FROM cdr_lines)
"""

PARSE_DELIMITED_SQL = f"""
SELECT file_name, "offset", fields, f[1] AS record_id,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS record_type,
       f[3] AS party_a, f[4] AS party_b, f[5] AS status
FROM ({_CALL_FIELDS_SQL}) c
"""

SMS_RECORDS_SQL = f"""
SELECT file_name, "offset", status FROM ({PARSE_DELIMITED_SQL}) d
WHERE record_type = 1 AND fields >= 5
"""

SMS_STATUS_COUNT_SQL = f"""
SELECT status, count(*)::BIGINT AS count FROM ({SMS_RECORDS_SQL}) s GROUP BY status
"""


def sort_by_temperature(
    spark: SparkSession, tables_dir: str, n: int | None = None, output: str | None = None
) -> DataFrame:
    """Valid readings in global temperature order, stored as gzip block-compressed
    container files (temperature -> line) whose name order is temperature order.

    The readings are sorted once. Both the containers and a Parquet copy, from whose
    per-file row counts the positions come, are written from the sorted partitions.
    """
    from lathe.sources.seqfile import write_sequence_file

    lines = R.parse_fixed_width(table(spark, tables_dir, "weather_lines"), keep=("file_name", "offset", "line"))
    readings = R.valid_readings(lines).select("temperature", "line", "file_name", "offset")
    parts = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = output or fresh_dir(spark, "sorted-temperatures")
    staged = path + "-staged"
    ordered = O.sort_total(readings, ["temperature"], parts).select("temperature", "line").persist(StorageLevel.DISK_ONLY)
    try:
        ordered.write.mode("errorifexists").parquet(staged)
        write_sequence_file(ordered, path, "temperature", "line", codec="gzip")
    finally:
        ordered.unpersist()
    return O.positions_from_files(spark, staged).select("position", "temperature", "line")
