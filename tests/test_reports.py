"""Reports over logs, weather, links, words and files: reference SQL where it can state them,
brute-force versions on small made-up rows elsewhere."""

import math
import os
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lathe.operators import clusterjobs as C
from lathe.operators import links
from lathe.operators import records as R
from lathe.operators import text as T
from lathe.operators import weather as W
from lathe.plans import access, files, records, text
from tests.helpers import duck, same_rows, tables_dir

REPORTS = [
    (text.search_index, text.SEARCH_INDEX_SQL), (records.station_record_highs, records.STATION_RECORD_HIGHS_SQL),
    (records.climate_normals, records.CLIMATE_NORMALS_SQL), (records.load_call_records, records.LOAD_CALL_RECORDS_SQL),
    (files.tf_idf, files.TF_IDF_SQL), (files.pack_files_to_size, files.PACK_FILES_TO_SIZE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report, sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_reports_equal_sql(spark, report, sql, scale):
    if not os.path.isdir(tables_dir(scale)):
        pytest.skip("these tables are not there")
    same, got, expected = same_rows(report(spark, tables_dir(scale)), duck(tables_dir(scale)), sql)
    assert same, (len(got), len(expected), [x for x in got if x not in expected][:3], [x for x in expected if x not in got][:3])


def test_ranks_of_pages(spark):
    rows = [("b", "a"), ("a", None)]
    table = lambda r: spark.createDataFrame(r, "target string, source string")
    pages = lambda r: spark.createDataFrame([(p,) for p in {x for row in r for x in row if x}], "page string")
    got = {r.page: r.rank for r in links.page_rank(table(rows).where("source is not null"), pages(rows)).collect()}
    assert got == {"a": pytest.approx(0.350877, rel=1e-4), "b": pytest.approx(0.649123, rel=1e-4)}
    # A hub, a cycle, links to oneself, repeated links and pages without links.
    rows = [("hub", f"p{i}") for i in range(30)] + [("p1", "hub")] * 3 + [("p2", "hub"), ("p3", "p3"), ("c1", "c2"), ("c2", "c1"), ("end", "p4"), ("p4", "c1")]
    names = sorted({x for row in rows for x in row})
    count, total = Counter(rows), Counter(s for _, s in rows)
    rank = {p: 1 / len(names) for p in names}
    for _ in range(300):
        loose = sum(rank[p] for p in names if not total[p])
        new = {p: (0.15 + 0.85 * loose) / len(names) for p in names}
        for (target, source), n in count.items():
            new[target] += 0.85 * rank[source] * n / total[source]
        rank = new
    got = {r.page: r.rank for r in links.page_rank(table(rows), pages(rows)).collect()}
    assert got == {p: pytest.approx(x, rel=1e-4) for p, x in rank.items()}


def test_ranks_of_the_access_log(spark):
    ranks = access.page_rank(spark, tables_dir()).collect()
    log = spark.read.parquet(f"{tables_dir()}/access_log.parquet").collect()
    assert {r.url for r in ranks} == {x for r in log for x in (r.url, r.referrer) if x is not None}
    assert len({r.url for r in ranks}) == len(ranks) and sum(r.rank for r in ranks) == pytest.approx(1)


def test_a_station_with_most_readings(spark):
    rows = [("s", f"{1900 + i % 90}0101{i % 24:02}00", (i * 7919) % 700 - 300) for i in range(3000)]
    rows += [("s", "190001010000", 10), ("s", "190001010000", 30), ("t", "200001010000", 10), ("t", "200001010000", 30), ("t", "200001010100", 30), ("t", "200101010000", 31)]
    expected = set()
    for station in ("s", "t"):
        best = None
        for time in sorted({t for s, t, _ in rows if s == station}):
            top = max(x for s, t, x in rows if (s, t) == (station, time))
            if best is None or top > best:
                expected.add((station, time, top, best))
                best = top
    got = W.station_record_highs(spark.createDataFrame(rows, "station string, time string, temperature int")).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_words_are_looked_up_in_one_folder(spark, scratch):
    text.search_index(spark, tables_dir(), f"{scratch}/index")
    word, count = spark.read.parquet(f"{scratch}/index").groupBy("word").sum("count").orderBy("sum(count)", ascending=False).first()
    found = T.look_up(spark, f"{scratch}/index", word)
    assert sum(r["count"] for r in found.collect()) == count
    assert len({os.path.dirname(f) for f in found.inputFiles()}) > 1  # the folders of the whole index
    assert "PartitionFilters: [isnotnull(shard" in found._jdf.queryExecution().executedPlan().toString()
    assert T.look_up(spark, f"{scratch}/index", "no such word").isEmpty()


def test_index_gathers_lines_in_one_aggregation(spark):
    rows = [("f", 6, "b"), ("f", 0, "a b a"), ("f", 6, "b"), ("g", 3, "a"), ("g", None, "a a"), (None, 1, "a"), ("f", 9, None), ("f", 12, " \t")]
    index = T.inverted_index(spark.createDataFrame(rows, "file_name string, offset long, line string").repartition(4))
    assert {tuple(map(str, r)) for r in index.collect()} == {
        ("a", "f", "2", "[0]"), ("b", "f", "3", "[0, 6]"), ("a", "g", "3", "[3]"), ("a", "None", "1", "[1]"),
    }
    assert index._jdf.queryExecution().sparkPlan().toString().count("Aggregate(") == 2  # within tasks, then for each word and file


def test_index_is_computed_once_and_common_words_are_cut(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def row(i):
        seen.add(1)
        return ("the" if i % 2 else f"w{i}", f"{i:05}" * 20, 1, [i])

    rows = spark.sparkContext.parallelize(range(20000), 8).map(row)
    keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(k) for k in keys]
    try:
        for k, v in zip(keys, ("true", "16k")):
            spark.conf.set(k, v)
        T.write_index(spark.createDataFrame(rows, "word string, file_name string, count long, offsets array<long>"), f"{scratch}/index")
    finally:
        for k, v in zip(keys, before):
            spark.conf.set(k, v)
    assert seen.value == 20000
    found = T.look_up(spark, f"{scratch}/index", "the")
    assert found.count() == 10000 and found.select(F.input_file_name()).distinct().count() > 1


def test_deliveries_with_conflicts(spark):
    lines = [("f", 0, "7;1;10;20;6"), ("f", 12, "7;01;10;20;6"), ("f", 25, "7;1;10;20;9"), ("f", 37, "8;1;10"), ("g", 0, "7;1;10;20;6")]
    fields = R.parse_delimited(spark.createDataFrame(lines, "file_name string, offset long, line string"), keep=("file_name", "offset", "line"))
    good = fields.where("fields >= 5")
    first = R.first_deliveries(good)
    assert list(map(tuple, first.collect())) == [("7", 1, "10", "20", "6", 4)]
    assert [r.line for r in R.conflicting_deliveries(good, first).collect()] == ["7;1;10;20;9"]


def test_words_with_a_byte_order_mark_stay(spark, scratch):
    mark = "﻿abc"
    spark.createDataFrame([("f", 0, f"{mark} abc")], "file_name string, offset long, line string").write.parquet(f"{scratch}/text_lines.parquet")
    spark.createDataFrame([("f", f"{mark} abc".encode())], "path string, content binary").write.parquet(f"{scratch}/small_files.parquet")
    spark.createDataFrame([("in0", mark, "")], "dataset string, key string, value string").write.parquet(f"{scratch}/kv_records.parquet")
    spark.createDataFrame([("f", 0, f"1;1;2;3;{mark}")], "file_name string, offset long, line string").write.parquet(f"{scratch}/cdr_lines.parquet")
    from lathe.plans import containers

    for count in (text.word_count, text.aggregate_word_count, files.multi_file_word_count):
        assert {r.word for r in count(spark, scratch).collect()} == {mark, "abc"}
    assert records.sms_status_count(spark, scratch).first().status == mark
    assert containers.write_kv_text_job(spark, scratch).first().line == f"{mark}\t"


HISTORY = [
    'Job JOBID="j1" JOBNAME="sort" USER="u" SUBMIT_TIME="100" .', 'Job JOBID="j1" LAUNCH_TIME="110" .', 'Job LAUNCH_TIME="x" .',
    'MapAttempt TASKID="m1" TASK_ATTEMPT_ID="m1_0" START_TIME="10" TRACKER_NAME="n1" .',
    'MapAttempt TASKID="m1" TASK_ATTEMPT_ID="m1_0" TASK_STATUS="FAILED" FINISH_TIME="20" .',
    'MapAttempt TASKID="m1" TASK_ATTEMPT_ID="m1_1" START_TIME="20" TRACKER_NAME="n2" .',
    'MapAttempt TASKID="m1" TASK_ATTEMPT_ID="m1_1" TASK_STATUS="SUCCESS" FINISH_TIME="50" .',
    'MapAttempt TASKID="m2" TASK_ATTEMPT_ID="m2_0" START_TIME="20" TRACKER_NAME="n1" .',
    'MapAttempt TASKID="m2" TASK_ATTEMPT_ID="m2_0" TASK_STATUS="SUCCESS" FINISH_TIME="30" .',
    'ReduceAttempt TASKID="r1" TASK_ATTEMPT_ID="r1_0" START_TIME="20" TRACKER_NAME="n2" .',
    'Task TASKID="m1" TASK_TYPE="MAP" COUNTERS="File Systems.HDFS bytes read:5,a.y:1,broken,a.z:1.5" .',
    'Task TASKID="m1" TASK_TYPE="MAP" COUNTERS="File Systems.HDFS bytes read:7,a.y:2,a.y:3" .',
    'Task TASKID="m2" TASK_TYPE="MAP" COUNTERS="File Systems.HDFS bytes read:1,File Systems.HDFS bytes written:9223372036854775807,a.y:9" .',
    'Job JOBID="j1" FINISH_TIME="900" JOB_STATUS="SUCCESS" .',
]


def test_counter_lists_in_sql(spark):
    C.register_counter_items(spark)
    rows = spark.sql("SELECT i.* FROM VALUES ('a.x:5,b'), (NULL), ('') t(c), LATERAL counter_items(c) i").collect()
    assert sorted(map(tuple, rows), key=str) == [(0, "", None, None), (0, "a.x:5", "a.x", "5"), (1, "b", None, None)]
