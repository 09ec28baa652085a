"""Properties of the physical plans: partial aggregation and no Python evaluation."""

import pytest
from pyspark.sql import functions as F

from lathe.operators import joins as J
from lathe.operators import ordering as O
from lathe.operators import records as R
from lathe.operators import text as T
from tests.helpers import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def table(spark, name):
    return spark.read.parquet(f"{tables_dir()}/{name}.parquet")


def test_word_count_aggregates_partially_before_the_shuffle(spark):
    p = plan(T.word_count(table(spark, "text_lines")))
    assert "partial_count" in p and "Exchange hashpartitioning(word" in p


@pytest.mark.parametrize(
    "build",
    [
        lambda s: T.word_count(table(s, "text_lines")),
        lambda s: T.word_median(table(s, "text_lines")),
        lambda s: T.aggregate_word_histogram(table(s, "text_lines")),
        lambda s: T.grep_count(table(s, "text_lines"), "[A-Z][a-z]+"),
        lambda s: R.max_temperature_by_year(R.weather_readings(table(s, "weather_lines"))),
        lambda s: R.sms_status_count(R.parse_delimited(table(s, "cdr_lines"))),
        lambda s: O.first_per_group(R.parse_int_pairs(table(s, "pair_lines")), "first", F.desc("second")),
        lambda s: J.join_outer([table(s, "kv_records").where(F.col("dataset") == d) for d in ("in0", "in1", "in2")]),
    ],
)
def test_operators_stay_in_the_jvm(spark, build):
    p = plan(build(spark))
    assert not any(node in p for node in PYTHON_NODES), p


def test_filters_and_columns_reach_the_scan(spark):
    kv = table(spark, "kv_records").where(F.col("dataset") == "in1").select("key")
    p = plan(kv)
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,in1)]" in p
    assert "ReadSchema: struct<dataset:string,key:string>" in p
