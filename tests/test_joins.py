import pytest

from lathe.operators import joins as J
from lathe.plans import keyvalue as P
from tests.helpers import duck, same_rows, tables_dir


@pytest.fixture()
def sides(spark):
    left = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "c")], "key string, value string")
    right = spark.createDataFrame([("2", "x"), ("2", "y"), ("3", "z")], "key string, value string")
    return left, right


def test_inner_join_cross_product(sides):
    got = sorted(tuple(r) for r in J.join_inner(list(sides)).collect())
    assert got == [("2", "b", "x"), ("2", "b", "y"), ("2", "c", "x"), ("2", "c", "y")]


def test_outer_join_keeps_missing_slots_empty(sides):
    got = sorted(tuple(r) for r in J.join_outer(list(sides)).collect())
    assert ("1", "a", None) in got and ("3", None, "z") in got and len(got) == 6


def test_override_takes_all_rows_of_rightmost_input(sides):
    got = sorted(tuple(r) for r in J.join_override(list(sides)).collect())
    assert got == [("1", "a"), ("2", "x"), ("2", "y"), ("3", "z")]


def test_union_repeats_an_input_listed_twice(sides):
    left, _ = sides
    assert J.union_inputs([left, left]).count() == 6


def test_copartitioned_join_moves_no_rows(spark):
    joined = P.join_copartitioned(spark, tables_dir("sf0.001"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize(
    "name", ["join_inner", "join_outer", "join_outer_hot_key", "join_override", "join_copartitioned", "union_inputs", "swap_key_value"]
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_value_jobs_match_their_sql(spark, name, scale):
    folder = tables_dir(scale)
    ok, a, b = same_rows(getattr(P, name)(spark, folder), duck(folder), getattr(P, name.upper() + "_SQL"))
    assert ok, (len(a), len(b))


def test_sort_total_orders_keys_across_files(spark):
    folder = tables_dir()
    rows = P.sort_total(spark, folder, n=4).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    keys = [r.key.encode() for r in rows]
    assert keys == sorted(keys)
    kv = spark.read.parquet(f"{folder}/kv_records.parquet")
    assert sorted((r.key, r.value) for r in rows) == sorted((r.key, r.value) for r in kv.collect())


def test_sort_partitioned_sorts_each_part(spark):
    rows = P.sort_partitioned(spark, tables_dir(), n=3).collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.part, []).append(r)
    owner = {}
    for p, rs in parts.items():
        rs.sort(key=lambda r: r.position)
        assert [r.position for r in rs] == list(range(len(rs)))
        assert all(a.key.encode() <= b.key.encode() for a, b in zip(rs, rs[1:]))
        for r in rs:
            assert owner.setdefault(r.key, p) == p


def test_outer_join_null_keys_never_match(spark):
    a = spark.createDataFrame([(None, "a"), ("1", "b")], "key string, value string")
    b = spark.createDataFrame([(None, "x"), ("1", "y")], "key string, value string")
    got = sorted(J.join_outer([a, b]).collect(), key=repr)
    assert sorted(map(tuple, got), key=repr) == sorted([(None, "a", None), (None, None, "x"), ("1", "b", "y")], key=repr)


def test_counters_beside_a_write(spark, scratch):
    from lathe.operators.metrics import with_counters

    df = spark.createDataFrame([(b"ab",), (None,), (b"c",)], "r binary")
    counted, obs = with_counters(df, "r")
    counted.write.parquet(scratch + "/w")
    assert obs.get == {"records": 3, "bytes": 3}


def test_joins_with_a_hot_key_under_skew_splitting(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        hot = [("h", f"l{i}") for i in range(3000)] + [(str(i), f"x{i}") for i in range(200)]
        left = spark.createDataFrame(hot, "key string, value string")
        right = spark.createDataFrame([("h", "r1"), ("h", "r2"), ("7", "r3"), ("zz", "r4")], "key string, value string")
        inner = J.join_inner([left, right]).collect()
        assert len(inner) == 3000 * 2 + 1
        outer = J.join_outer([left, right]).collect()
        assert len(outer) == 3000 * 2 + 1 + 199 + 1
        assert sum(1 for r in outer if r.key == "zz" and r.v0 is None) == 1
        override = J.join_override([left, right]).collect()
        assert sorted(r.value for r in override if r.key == "h") == ["r1", "r2"]
        assert len(override) == 2 + 1 + 199 + 1
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
