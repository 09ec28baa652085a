"""Record parsers and per-key aggregations for fixed-width weather lines, call detail
records and integer-pair lines.

Parsers never fail on bad input: each returns every input row with nullable fields (or a
``bad`` flag) so that a job can route malformed lines to a quarantine folder while the
aggregation carries on. All parsing is built-in string functions inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.functions.numbers import strict_int
from lathe.functions.text import full_match, token_array

# Quality codes of an accepted weather observation.
VALID_QUALITY = ("0", "1", "4", "5", "9")
# Temperature value meaning "missing".
MISSING_TEMPERATURE = 9999


def _field(line: Column, start: int, length: int) -> Column:
    """1-based fixed-width field; null when the line is too short to hold it."""
    return F.when(F.length(line) >= start + length - 1, F.substring(line, start, length))


def parse_fixed_width(df: DataFrame, col: str = "line", keep=("file_name", "offset")) -> DataFrame:
    """Weather fields: station (5-15), year (16-19), temperature (88-92), quality (93).

    ``temperature`` is '+' or '-' then four digits in tenths of a degree; fields that are
    absent or not of their form are null. ``valid`` marks a present, accepted reading.
    """
    line = F.col(col)
    year_txt = _field(line, 16, 4)
    temp_txt = _field(line, 88, 5)
    parsed = df.select(
        *keep,
        _field(line, 5, 11).alias("station"),
        F.when(full_match(year_txt, "[0-9]{4}"), year_txt.cast("int")).alias("year"),
        F.when(full_match(temp_txt, "[+-][0-9]{4}"), temp_txt.cast("int")).alias("temperature"),
        _field(line, 93, 1).alias("quality"),
    )
    valid = (
        F.col("temperature").isNotNull()
        & (F.col("temperature") != MISSING_TEMPERATURE)
        & F.col("quality").isin(*VALID_QUALITY)
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def weather_readings(df: DataFrame, col: str = "line", keep=("file_name", "offset")) -> DataFrame:
    """Parsed weather lines with ``parsed`` (a reading at all) and ``valid`` flags."""
    p = parse_fixed_width(df, col, keep=tuple(keep) + (col,))
    parsed = (
        (F.length(F.col(col)) >= 93) & F.col("year").isNotNull() & F.col("temperature").isNotNull()
    )
    return p.withColumn("parsed", F.coalesce(parsed, F.lit(False))).withColumn(
        "valid", F.col("valid") & F.col("parsed")
    )


def valid_readings(parsed: DataFrame) -> DataFrame:
    """Keep present temperatures with an accepted quality code and a parsed year."""
    return parsed.where(F.col("valid") & F.col("year").isNotNull()).drop("valid")


def max_temperature_by_year(readings: DataFrame) -> DataFrame:
    """Largest valid temperature of each year (partial maxima per task, then final)."""
    return (
        readings.where("valid")
        .groupBy("year")
        .agg(F.max("temperature").alias("temperature"))
    )


def max_temperature_by_station_year(readings: DataFrame) -> DataFrame:
    """Largest valid temperature and number of valid readings per (station, year)."""
    return (
        readings.where("valid")
        .groupBy("station", "year")
        .agg(F.max("temperature").alias("temperature"), F.count(F.lit(1)).alias("readings"))
    )


def parse_int_pairs(df: DataFrame, col: str = "line", keep=("file_name", "offset")) -> DataFrame:
    """First two whitespace tokens as 32-bit ints; a missing second is 0.

    Lines without tokens are dropped. ``bad`` is true when a used token is not an optional
    sign and decimal digits within the 32-bit range; such rows carry null numbers.
    """
    toks = token_array(col)
    first_txt = F.try_element_at(toks, F.lit(1))
    second_txt = F.try_element_at(toks, F.lit(2))
    first = strict_int(first_txt)
    second = F.when(second_txt.isNull(), F.lit(0)).otherwise(strict_int(second_txt))
    rows = df.select(*keep, F.col(col), F.size(toks).alias("_n"), first.alias("first"), second.alias("second"))
    rows = rows.where(F.col("_n") > 0).drop("_n")
    bad = F.col("first").isNull() | F.col("second").isNull()
    return rows.withColumn("bad", bad)


def sum_by_key(pairs: DataFrame, key: str = "first", value: str = "second") -> DataFrame:
    """64-bit total and row count of ``value`` for each ``key``."""
    return pairs.groupBy(key).agg(
        F.sum(F.col(value).cast("bigint")).alias("total"), F.count(F.lit(1)).alias("rows")
    )


def max_per_key(pairs: DataFrame, key: str = "first", value: str = "second") -> DataFrame:
    """Largest ``value`` for each ``key``, with no validity filter."""
    return pairs.groupBy(key).agg(F.max(value).alias(value))


def split_fields(line: Column, sep: str = ";") -> Column:
    """Pieces of ``line`` split at every ``sep``, trailing empty pieces dropped.

    An empty line gives one empty piece, as Java's String.split does.
    """
    trimmed = F.regexp_replace(line, "(" + _quote(sep) + r")+\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _quote(sep), -1))
    )


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in s)


def parse_delimited(df: DataFrame, col: str = "line", sep: str = ";", keep=("file_name", "offset")) -> DataFrame:
    """Call detail record fields: count, record id, type (strict int), parties, status.

    Fields are taken verbatim without trimming; the type is an optional sign and digits.
    Absent fields are null, and fields after the fifth are ignored.
    """
    f = split_fields(F.col(col), sep)
    return df.select(
        *keep,
        F.size(f).alias("fields"),
        F.try_element_at(f, F.lit(1)).alias("record_id"),
        strict_int(F.try_element_at(f, F.lit(2))).alias("record_type"),
        F.try_element_at(f, F.lit(3)).alias("party_a"),
        F.try_element_at(f, F.lit(4)).alias("party_b"),
        F.try_element_at(f, F.lit(5)).alias("status"),
    )


def classify_call_records(fields: DataFrame) -> DataFrame:
    """Mark malformed records: fewer than two fields, a non-numeric type, or an SMS record
    (type 1) with fewer than five fields."""
    bad = (
        (F.col("fields") < 2)
        | F.col("record_type").isNull()
        | ((F.col("record_type") == 1) & (F.col("fields") < 5))
    )
    return fields.withColumn("bad", bad)


def sms_records(fields: DataFrame) -> DataFrame:
    """SMS records: type 1 with at least five fields; status kept verbatim."""
    return fields.where((F.col("record_type") == 1) & (F.col("fields") >= 5))


def sms_status_count(fields: DataFrame) -> DataFrame:
    """Number of SMS records per status code."""
    return sms_records(fields).groupBy("status").agg(F.count(F.lit(1)).alias("count"))


DELIVERED = ("record_type", "party_a", "party_b", "status")


def first_deliveries(fields: DataFrame) -> DataFrame:
    """One row per record_id: the fields of its first line by file_name and offset, and
    ``copies``, the number of its lines."""
    first = F.min_by(F.struct(*DELIVERED), F.struct("file_name", "offset"))
    return fields.groupBy("record_id").agg(first.alias("first"), F.count("*").alias("copies")).select("record_id", "first.*", "copies")


def conflicting_deliveries(fields: DataFrame, records: DataFrame) -> DataFrame:
    """Lines that differ from their record's first one: file_name, offset and line."""
    first = records.select(F.col("record_id").alias("_id"), F.struct(*DELIVERED).alias("_first"))
    differs = ~F.struct(*DELIVERED).eqNullSafe(F.col("_first"))
    return fields.join(first, (F.col("record_id") == F.col("_id")) & differs).select("file_name", "offset", "line")
