"""Joins in place, shared key ranges and updates of stored data, on small made-up rows."""

import os
from collections import Counter

import pytest

from lathe.operators import joins as J
from lathe.operators import ordering as O
from lathe.plans import keyvalue as K
from tests.helpers import tables_dir
from tests.test_plans import plan

INPUTS = [
    [("a", "1"), ("b", "2"), ("b", "2"), ("d", "4"), ("e", None), ("f", "1"), ("f", "2"), (None, "n")],
    [("b", "7"), ("c", "3"), ("d", "5"), ("f", "2"), ("f", "1")],
    [("b", "2"), ("b", "2"), ("e", "")],
]


@pytest.fixture(scope="module")
def inputs(spark):
    return [spark.createDataFrame(rows, "key string, value string") for rows in INPUTS]


@pytest.fixture(scope="module")
def stored(spark, inputs, tmp_path_factory):
    base = tmp_path_factory.mktemp("stored")
    return [J.store_bucketed(d, f"stored_test_{i}", str(base / str(i)), "key", 4) for i, d in enumerate(inputs)]


@pytest.mark.parametrize("how, moving", [("inner", J.join_inner), ("outer", J.join_outer), ("override", J.join_override)])
def test_joins_in_place_equal_moving_ones(inputs, stored, how, moving):
    joined = J.join_copartitioned(stored, how=how)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, moving(inputs).collect()))
    assert "Exchange" not in plan(joined)


def test_changes_of_stored_data(inputs, stored):
    expected = {
        ("a", "same", 1, 1), ("b", "same", 2, 2), ("c", "added", 0, 1), ("d", "changed", 1, 1), ("e", "changed", 1, 1),
        ("f", "same", 2, 2), (None, "same", 1, 1),
    }
    report = J.change_report(stored[0], stored[1:])
    assert set(map(tuple, report.collect())) == expected and "Exchange" not in plan(report)
    assert set(map(tuple, J.change_report(inputs[0], inputs[1:]).collect())) == expected


def test_an_update_applied_twice_changes_nothing(spark, scratch):
    report = K.update_stored_data(spark, tables_dir(), output=f"{scratch}/new")
    new = spark.read.parquet(f"{scratch}/new")
    kv = spark.read.parquet(f"{tables_dir()}/kv_records.parquet")
    later = [kv.where(f"dataset = 'in{i}'").select("key", "value") for i in (1, 2)]
    assert report.groupBy().sum("new_rows").first()[0] == new.count()
    assert {r.change for r in report.select("change").distinct().collect()} == {"added", "same", "changed"}
    assert J.change_report(new, later).where("change <> 'same'").isEmpty()


def test_inputs_share_key_ranges(spark, scratch):
    rows = K.sort_shared_ranges(spark, tables_dir(), output=f"{scratch}/out")
    got = rows.collect()
    kv = spark.read.parquet(f"{tables_dir()}/kv_records.parquet").select("dataset", "key", "value").collect()
    assert Counter((r.dataset, r.key, r.value) for r in got) == Counter(map(tuple, kv))
    below, total = 0, len(got)
    for f in range(8):
        keys = [r.key for r in got if r.file == f]
        higher = [r.key for r in got if r.file > f]
        below += len(keys)
        if higher:
            assert not keys or max(keys).encode() < min(higher).encode()
            lowest = sum(k == min(higher) for k in higher)
            assert abs(below - (f + 1) / 8 * total) <= 0.01 * total + lowest
    for name in {r.dataset for r in got}:
        own = sorted((r.position, r.file, r.key) for r in got if r.dataset == name)
        assert [p for p, _, _ in own] == list(range(len(own))) and [k for _, _, k in own] == sorted(k for _, _, k in own)
    more = spark.createDataFrame([(r.key, "x") for r in got[:50]] + [("", "y"), ("~", "z")], "key string, value string")
    again = K.sort_by_boundaries(more, f"{scratch}/out/boundaries", f"{scratch}/more").collect()
    place = {r.key: r.file for r in got} | {"": 0, "~": 7}
    assert len(again) == 52 and all(r.file == place[r.key] for r in again)
    assert len([f for f in os.listdir(f"{scratch}/out/sorted-0") if f.endswith(".parquet")]) <= 8


def test_fewer_keys_than_ranges(spark, scratch):
    rows = spark.createDataFrame([("b", "1"), ("a", "2"), ("a", "3")], "key string, value string")
    for name, df in (("few", rows), ("none", rows.limit(0))):
        O.store_boundaries(df, "key", 5, f"{scratch}/{name}")
        assert len(O.read_boundaries(spark, f"{scratch}/{name}")) == 4
        back = K.sort_by_boundaries(df, f"{scratch}/{name}", f"{scratch}/{name}-sorted").orderBy("position").collect()
        assert [r.key for r in back] == sorted(r.key for r in df.collect())
