import os

from lathe.operators import text as T
from lathe.streaming import jobs as S
from lathe.streaming.totals import arriving, keep_totals, read_totals


def folders(base):
    return S.StreamFolders(
        source=os.path.join(base, "src"), checkpoint=os.path.join(base, "ck"), result=os.path.join(base, "res"),
        quarantine=os.path.join(base, "q"),
    )


def add_file(spark, fs, name, rows, schema="file_name string, offset bigint, line string"):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(fs.source, name))


def test_word_count_stream_resumes_without_double_counting(spark, scratch):
    fs = folders(scratch)
    add_file(spark, fs, "a", [("f", 0, "x y x"), ("f", 6, "z")])
    first = {r.word: r["count"] for r in S.word_count_stream(spark, fs).collect()}
    assert first == {"x": 2, "y": 1, "z": 1}
    # A restart with no new files changes nothing; new files are added on top.
    again = {r.word: r["count"] for r in S.word_count_stream(spark, fs).collect()}
    assert again == first
    add_file(spark, fs, "b", [("g", 0, "x"), ("g", 2, "w w")])
    add_file(spark, fs, "c", [("h", 0, "y")])
    final = {r.word: r["count"] for r in S.word_count_stream(spark, fs).collect()}
    assert final == {"x": 3, "y": 2, "z": 1, "w": 2}


def test_incomplete_tables_are_not_read(spark, scratch):
    """As after a crash while a table was written, and before the first table."""
    fs = folders(scratch)
    rows = lambda n: spark.createDataFrame([("a", n)], "word string, count bigint")
    assert read_totals(spark, fs.result, lambda: rows(0)).collect() == []
    for batch, n in ((9, 1), (10, 2), (11, 3)):
        rows(n).write.parquet(f"{fs.result}/{batch:012d}-x")
    os.rename(f"{fs.result}/{11:012d}-x/_SUCCESS", f"{scratch}/moved")
    assert read_totals(spark, fs.result, lambda: rows(0)).first()["count"] == 2


def test_late_years_and_quarantine(spark, scratch):
    fs = folders(scratch)
    # Made-up fixed-width weather lines.
    line = lambda year, temp, q: "0" * 15 + year + "x" * 68 + temp + q
    add_file(spark, fs, "a", [("f", 0, line("1990", "+0100", "1")), ("f", 1, "short")])
    S.max_temperature_by_year_stream(spark, fs)
    add_file(spark, fs, "b", [("g", 0, line("1950", "+0050", "1")), ("g", 1, line("1990", "+0200", "5"))])
    got = {r.year: r.temperature for r in S.max_temperature_by_year_stream(spark, fs).collect()}
    assert got == {1990: 200, 1950: 50}
    assert spark.read.option("recursiveFileLookup", "true").parquet(fs.quarantine).count() == 1


def test_continuous_run_picks_up_new_files(spark, scratch):
    fs = folders(scratch)
    add_file(spark, fs, "a", [("f", 0, "p q")])
    counts = T.word_count(arriving(spark, fs.source, S.LINES_SCHEMA, 10))
    query = keep_totals(counts, fs, every="1 second")
    try:
        query.processAllAvailable()
        add_file(spark, fs, "b", [("g", 0, "p")])
        query.processAllAvailable()
        assert dict(read_totals(spark, fs.result, lambda: counts).collect()) == {"p": 2, "q": 1}
    finally:
        query.stop()
