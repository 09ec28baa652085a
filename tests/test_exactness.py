"""Values where rounding, nulls or size once decided the result."""

import random
from bisect import bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lathe.functions.binary import hex_checksum
from lathe.operators.generate import slice_of
from lathe.operators.ordering import assign_range_bucket
from lathe.sources.kvtext import read_kv_text, write_kv_text


def test_checksum_hex_of_large_sums(spark):
    rng = random.Random(4)
    sums = [0, 1, 2**60 - 1, 2**60, 5 * 2**60 - 1, 10**38 - 1] + [rng.randrange(10**38) for _ in range(50)]
    df = spark.createDataFrame([(Decimal(s),) for s in sums], "s decimal(38,0)")
    assert [r[0] for r in df.select(hex_checksum("s")).collect()] == [f"{s:x}" for s in sums]


def test_null_keys_go_to_the_first_bucket_for_any_number_of_boundaries(spark):
    df = spark.createDataFrame([(None,), (5,), (500,)], "k int")
    for n in (0, 10, 70):
        got = [r.bucket for r in assign_range_bucket(df, "k", list(range(n))).collect()]
        assert got == [0, min(n, 6), n]


@pytest.mark.parametrize("kind,keys", [
    ("binary", [b"", b"\x00", b"\x00\x00", b"a", b"a\x00", b"\x7f", b"\x80", b"\xff", None]),
    ("string", ["", "a", "ab", "\ufb01", "\U0001f600", None]),
    ("double", [-1.5, 0.0, 2.0, None]),
])
def test_range_buckets_equal_a_binary_search(spark, kind, keys):
    known = [k for k in keys if k is not None]
    bounds = sorted(known[::2] + known[:1])
    df = spark.createDataFrame([(k,) for k in keys * 3], f"k {kind}")
    rows = assign_range_bucket(df, "k", bounds).collect()
    assert len(rows) == 3 * len(keys)
    for k, bucket in rows:
        assert bucket == (0 if k is None else bisect_right(bounds, bytes(k) if kind == "binary" else k))


def test_slices_of_very_many_rows(spark):
    ends = spark.range(9_999_999_999_999, 10_000_000_000_000)
    assert ends.select(slice_of("10t", 1_000_000)).first()[0] == 999_999


def test_keys_with_tabs_survive_text_output(spark, scratch):
    df = spark.createDataFrame([("6", 1), ("6\t", 2), ("06", 3)], "status string, n int")
    write_kv_text(df, f"{scratch}/out", "status", "n")
    back = read_kv_text(spark, f"{scratch}/out", last_tab=True).select("key", F.col("value").cast("int"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
