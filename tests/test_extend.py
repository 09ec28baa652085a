from pyspark.sql import functions as F

from lathe.operators import extend as X
from lathe.plans import extend as P
from tests.helpers import tables_dir


def test_flat_map_rows_declared_schema(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "line string")
    out = X.flat_map_rows(df, lambda r: [(w, len(w)) for w in r["line"].split()], "word string, n int")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 1), ("c", 1)]
    assert out.schema.simpleString() == "struct<word:string,n:int>"


def test_flat_map_columns_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("a b",)], "line string")
    rows = F.transform(F.split("line", " "), lambda w: F.struct(w.alias("w"), F.length(w).alias("n")))
    out = X.flat_map_columns(df, rows)
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 1)]


def test_reduce_groups_sees_each_group_in_order(spark):
    df = spark.createDataFrame([(k % 3, (k * 7) % 11) for k in range(200)], "k int, v int")

    def reducer(key, rows):
        vals = [r["v"] for r in rows]
        yield key, len(vals), int(vals == sorted(vals))

    got = {r.k: r for r in X.reduce_groups(df, "k", "v", reducer, "k int, n int, ordered int", partitions=2).collect()}
    assert {k: (r.n, r.ordered) for k, r in got.items()} == {0: (67, 1), 1: (67, 1), 2: (66, 1)}


def test_reduce_groups_job_matches_brute_force(spark):
    folder = tables_dir()
    from lathe.plans import records

    pairs = records.parse_int_pairs(spark, folder).collect()
    expected = {}
    for r in pairs:
        expected[(r.first, r.second)] = expected.get((r.first, r.second), 0) + 1
    got = {(r.first, r.second): r.occurrences for r in P.reduce_groups(spark, folder).collect()}
    assert got == expected


def test_map_partitions_flushes_once_per_task(spark):
    folder = tables_dir()
    rows = P.map_partitions(spark, folder).collect()
    raw = spark.read.parquet(f"{folder}/sort_input.parquet")
    assert sum(r.records for r in rows) == raw.count()
    assert len({r.task for r in rows}) == len(rows)


def test_aggregate_by_spec_brute_force(spark):
    df = spark.createDataFrame([("f1", 3, "x"), ("f1", 5, "y"), ("f2", 2, "x"), ("f2", 2, "x")], "f string, n int, h string")
    specs = [
        X.AggregateSpec("long_sum", "f", "n"),
        X.AggregateSpec("long_max", "f", "n"),
        X.AggregateSpec("string_min", F.lit("h"), "h"),
        X.AggregateSpec("unique_count", F.lit("files"), "f"),
        X.AggregateSpec("value_histogram", F.lit("hist"), "h"),
    ]
    got = {(r.kind, r.id): r.value for r in X.aggregate_by_spec(df, specs).collect()}
    assert got[("long_sum", "f1")] == "8" and got[("long_sum", "f2")] == "4"
    assert got[("long_max", "f1")] == "5" and got[("string_min", "h")] == "x"
    assert got[("unique_count", "files")] == "2"
    assert got[("value_histogram", "hist")] == "\t".join(["2", "1", "3", "3", "2.0", "1.0"])


def test_aggregate_word_count_equals_word_count(spark):
    from lathe.plans import text

    folder = tables_dir("sf0.001")
    a = sorted(tuple(r) for r in text.aggregate_word_count(spark, folder).collect())
    b = sorted(tuple(r) for r in text.word_count(spark, folder).collect())
    assert a == b
