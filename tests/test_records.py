import os

import pytest
from pyspark.sql import functions as F

from lathe.operators import records as R
from lathe.plans import records as P
from tests.helpers import duck, same_rows, tables_dir


def weather_line(year: str, temp: str, quality: str) -> str:
    # Made-up fixed-width line: 15 filler characters, the year, 68 filler characters,
    # then the temperature and its quality code.
    return "0" * 15 + year + "x" * 68 + temp + quality


def lines(spark, *texts):
    return spark.createDataFrame(
        [("f", i, t) for i, t in enumerate(texts)], "file_name string, offset bigint, line string"
    )


def test_weather_line_parses_year_and_signed_temperature(spark):
    row = R.parse_fixed_width(lines(spark, weather_line("1950", "-0011", "1"))).first()
    assert (row.year, row.temperature, row.quality, row.valid) == (1950, -11, "1", True)


def test_yearly_maximum_skips_missing_and_bad_quality(spark):
    df = lines(
        spark,
        weather_line("1950", "-0011", "1"),
        weather_line("1950", "+0022", "5"),
        weather_line("1950", "+9999", "1"),
        weather_line("1950", "+0300", "2"),
        weather_line("1951", "-0040", "9"),
        "too short",
        weather_line("1952", "+0x12", "1"),
    )
    got = {tuple(r) for r in R.max_temperature_by_year(R.weather_readings(df)).collect()}
    assert got == {(1950, 22), (1951, -40)}
    parsed = R.weather_readings(df)
    assert parsed.where(~F.col("parsed")).count() == 2


def test_short_line_keeps_row_with_null_fields(spark):
    row = R.parse_fixed_width(lines(spark, "0000724519938621950")).first()
    assert row.station == "72451993862" and row.year == 1950
    assert row.temperature is None and row.quality is None and row.valid is False


def test_call_records_status_counts(spark):
    # Made-up call records, including deliberately malformed lines.
    df = lines(spark, "1;1;10;20;6", "2;01;10;20;6", "3;0;10;20;6", "4;1;10;20;06", "5;x;1;2;6", "", "6;1;2")
    calls = R.classify_call_records(R.parse_delimited(df, keep=("file_name", "offset", "line")))
    got = {tuple(r) for r in R.sms_status_count(calls.where(~F.col("bad"))).collect()}
    assert got == {("6", 2), ("06", 1)}
    assert {r.line for r in calls.where("bad").collect()} == {"5;x;1;2;6", "", "6;1;2"}


@pytest.mark.parametrize(
    "line,fields,rtype,status",
    [("a;b;;", 2, None, None), ("", 1, None, None), (";;;", 0, None, None), ("1;+1;a;b;6 ;x", 6, 1, "6 "),
     ("1; 1;a;b;6", 5, None, "6"), ("1;1;a;b;6\r", 5, 1, "6\r")],
)
def test_delimited_fields(spark, line, fields, rtype, status):
    row = R.parse_delimited(lines(spark, line)).first()
    assert (row.fields, row.record_type, row.status) == (fields, rtype, status)


def test_int_pairs_example(spark):
    # Made-up pair lines, including deliberately malformed numbers.
    df = lines(spark, "2 5", "1 9", "1 -3", "1 9 7", "2", "", " +7\t007 ", "12a 3", "3 99999999999")
    pairs = R.parse_int_pairs(df)
    good = pairs.where(~F.col("bad"))
    assert {tuple(r) for r in R.max_per_key(good).collect()} == {(1, 9), (2, 5), (7, 7)}
    assert {r.line for r in pairs.where("bad").collect()} == {"12a 3", "3 99999999999"}
    totals = {r.first: (r.total, r.rows) for r in R.sum_by_key(good).collect()}
    assert totals[1] == (15, 3)


def test_secondary_sort_writes_groups_behind_separators(spark, scratch):
    out = scratch + "/out"
    ranks = P.secondary_sort(spark, tables_dir("sf0.001"), n=4, output=out).collect()
    text = spark.read.text(out).collect()
    assert sum(1 for r in text if r.value == P.GROUP_SEPARATOR) == len({r.first for r in ranks})
    # Inside every file each group follows its separator with ascending seconds.
    for f in spark.read.text(out).select(F.input_file_name().alias("f")).distinct().collect():
        body = [r.value for r in spark.read.text(f.f).collect()]
        group = None
        for v in body:
            if v == P.GROUP_SEPARATOR:
                group, last = None, None
                continue
            first, second = map(int, v.split("\t"))
            if group is None:
                group = first
            assert first == group
            assert last is None or second >= last
            last = second


def test_first_per_group_returns_a_line_with_the_maximum(spark):
    folder = tables_dir()
    top = {r.first: r for r in P.first_per_group(spark, folder).collect()}
    maxima = dict(P.max_per_key(spark, folder).collect())
    assert {k: v.second for k, v in top.items()} == maxima
    pairs = {(r.file_name, r.offset): r for r in P.parse_int_pairs(spark, folder).collect()}
    for k, r in top.items():
        assert pairs[(r.file_name, r.offset)].second == maxima[k]


def test_partition_by_group_keeps_groups_together(spark):
    rows = P.partition_by_group(spark, tables_dir(), n=5).collect()
    buckets = {}
    for r in rows:
        buckets.setdefault(r.first, set()).add(r.bucket)
        assert 0 <= r.bucket < 5
    assert all(len(b) == 1 for b in buckets.values())


def test_sort_by_temperature_laws(spark):
    rows = P.sort_by_temperature(spark, tables_dir("sf0.001")).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    assert all(a.temperature <= b.temperature for a, b in zip(rows, rows[1:]))
    valid = P.valid_readings(spark, tables_dir("sf0.001")).count()
    assert len(rows) == valid


@pytest.mark.parametrize(
    "name",
    [
        "parse_fixed_width", "valid_readings", "max_temperature_by_year", "max_temperature_by_station_year",
        "parse_int_pairs", "sum_by_key", "max_per_key", "secondary_sort", "sort_mixed", "parse_delimited",
        "sms_records", "sms_status_count",
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_jobs_match_their_sql(spark, name, scale):
    folder = tables_dir(scale)
    ok, a, b = same_rows(getattr(P, name)(spark, folder), duck(folder), getattr(P, name.upper() + "_SQL"))
    assert ok, (len(a), len(b))


def test_temperature_containers_read_in_name_order_are_sorted(spark, scratch):
    from lathe.sources.seqfile import read_sequence_file

    out = os.path.join(scratch, "sorted")
    rows = P.sort_by_temperature(spark, tables_dir("sf0.001"), n=3, output=out).collect()
    parts = sorted(p for p in os.listdir(out) if p.startswith("part"))
    temps = []
    for p in parts:
        head = open(os.path.join(out, p), "rb").read(200)
        assert b"GzipCodec" in head
        temps += [r.key for r in read_sequence_file(spark, os.path.join(out, p), "key int, value string").collect()]
    assert temps == sorted(temps)
    assert len(temps) == len(rows)
