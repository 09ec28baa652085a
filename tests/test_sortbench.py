import os
import zlib

import pytest
from pyspark.sql import functions as F

from lathe.operators import generate as G
from lathe.operators import ordering as O
from lathe.operators import validate as V
from lathe.plans import sortbench as P
from tests.helpers import tables_dir


def crc_sum_hex(df):
    return V.checksum(df, F.concat("key", "value")).first().checksum


@pytest.mark.parametrize("rows,expected", [(100, "365ed3f3e1"), (1000, "1f9ffe645ec")])
def test_generated_checksums(spark, rows, expected):
    assert crc_sum_hex(G.gen_sort_records(spark, rows)) == expected


def test_first_keys(spark):
    got = G.gen_sort_records(spark, 2).orderBy("row").collect()
    assert [bytes(r.key).hex() for r in got] == ["4a696d47726179524950", "95e0e48262b3edfe0447"]
    assert all(len(r.key) == 10 and len(r.value) == 90 for r in got)


def test_generation_ignores_task_split(spark):
    a = G.gen_sort_records(spark, 500, start=37, rows_per_task=500).collect()
    b = G.gen_sort_records(spark, 500, start=37, rows_per_task=13).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_ascii_records_are_printable(spark):
    rows = G.gen_sort_records(spark, 50, start=1000, ascii=True).collect()
    for r in rows:
        rec = bytes(r.key) + bytes(r.value)
        assert len(rec) == 100 and rec.endswith(b"\r\n")
        assert all(32 <= c < 127 for c in rec[:-2])
    assert bytes(G.gen_sort_records(spark, 1, ascii=True).first().key) == b"AsfAGHM5om"


def one_byte_files(spark, files):
    rows = []
    for name, keys in files:
        for i, k in enumerate(keys):
            rows.append((name, i * 100, bytes([k]) + bytes(99)))
    return V.split_records(spark.createDataFrame(rows, "file_name string, offset bigint, record binary"))


@pytest.mark.parametrize(
    "files,misorders,boundaries",
    [
        ([("a", [1, 0x7F, 0x7F]), ("b", []), ("c", [0x7F, 0x80, 0xFF])], 0, 0),
        ([("a", [1, 3, 2]), ("b", [4])], 1, 0),
        ([("a", [1, 5]), ("b", [4, 6])], 0, 1),
        ([("a", [2, 1])], 1, 1),
    ],
)
def test_validator_cases(spark, files, misorders, boundaries):
    df = one_byte_files(spark, files)
    assert V.misordered(df).count() == misorders
    assert V.boundary_violations(df).count() == boundaries


def test_misorders_across_chunks_are_found(spark):
    df = one_byte_files(spark, [("a", [5, 4, 6, 3, 7, 7, 2])])
    brute = 3
    assert V.misordered(df, chunk_bytes=200).count() == brute


def test_sort_benchmark_round_trip(spark):
    row = P.sort_benchmark(spark, tables_dir("sf0.001")).first()
    assert row.input_checksum == row.output_checksum
    assert row.misorders == 0 and row.boundary_errors == 0


@pytest.mark.parametrize("partitioner", ["sampled", "prefix"])
def test_terasort_keeps_checksum_and_orders_keys(spark, partitioner):
    folder = tables_dir()
    out = P.terasort(spark, folder, partitioner=partitioner).orderBy("position").collect()
    keys = [bytes(r.key) for r in out]
    assert keys == sorted(keys)
    raw = spark.read.parquet(f"{folder}/sort_input.parquet").where(F.octet_length("record") == 100)
    expected = sum(zlib.crc32(bytes(r.record)) for r in raw.collect())
    assert sum(zlib.crc32(bytes(r.key) + bytes(r.value)) for r in out) == expected


def test_terasum_matches_python(spark):
    folder = tables_dir()
    raw = spark.read.parquet(f"{folder}/sort_input.parquet").collect()
    good = [bytes(r.record) for r in raw if r.record is not None and len(r.record) == 100]
    row = P.terasum(spark, folder).first()
    assert row.records == len(good) and row.bad_records == len(raw) - len(good)
    assert row.checksum == format(sum(zlib.crc32(g) for g in good), "x")


def test_teravalidate_report(spark):
    folder = tables_dir()
    rep = P.teravalidate(spark, folder)
    kinds = {r.kind: 0 for r in rep.collect()}
    assert "checksum" in kinds
    mis = P.find_misordered_rows(spark, folder).count()
    assert rep.where("kind = 'misorder'").count() == mis


def test_misorders_match_brute_force(spark):
    folder = tables_dir()
    raw = spark.read.parquet(f"{folder}/sort_input.parquet").collect()
    by_file = {}
    for r in raw:
        if r.record is not None and len(r.record) == 100:
            by_file.setdefault(r.file_name, []).append((r.offset, bytes(r.record[:10])))
    expected = set()
    for f, recs in by_file.items():
        recs.sort()
        for (o0, k0), (o1, k1) in zip(recs, recs[1:]):
            if k1 < k0:
                expected.add((f, o1))
    got = {(r.file_name, r.offset) for r in P.find_misordered_rows(spark, folder).collect()}
    assert got == expected


def test_split_points_and_buckets(spark):
    folder = tables_dir()
    n = 8
    bounds = [bytes(r.boundary) for r in P.split_points(spark, folder, n).orderBy("index").collect()]
    keys = sorted(bytes(r.key) for r in P._good(spark, folder).select("key").collect())
    N = len(keys)
    for i, b in enumerate(bounds, start=1):
        below = sum(1 for k in keys if k < b) / N
        upto = sum(1 for k in keys if k <= b) / N
        assert below - 0.01 <= i / n <= upto + 0.01
    import bisect

    got = {(r.file_name, r.offset): r.bucket for r in P.assign_range_bucket(spark, folder, n).collect()}
    for r in P._good(spark, folder).select("file_name", "offset", "key").collect():
        assert got[(r.file_name, r.offset)] == bisect.bisect_right(bounds, bytes(r.key))


def test_range_bucket_binary_search_path(spark):
    df = spark.createDataFrame([(bytes([i]),) for i in range(256)], "key binary")
    bounds = [bytes([i]) for i in range(0, 256, 2)]
    got = dict((bytes(r.key), r.bucket) for r in O.assign_range_bucket(df, "key", bounds).collect())
    assert got[bytes([0])] == 1 and got[bytes([1])] == 1 and got[bytes([255])] == 128


def test_prefix_buckets(spark):
    df = spark.createDataFrame([(b"",), (b"\x00\x00\x07x",), (b"\xff\xff\xff\xff",), (b"\x80",)], "record binary")
    got = [r.bucket for r in O.assign_prefix_bucket(df, "record", 3).collect()]
    width = -(-(1 << 24) // 3)
    assert got == [0, 7 // width, ((1 << 24) - 1) // width, (0x80 << 16) // width]


def test_record_metrics(spark):
    folder = tables_dir()
    raw = spark.read.parquet(f"{folder}/sort_input.parquet").collect()
    row = P.record_metrics(spark, folder).first()
    assert row.records == len(raw)
    assert row.bytes == sum(len(r.record or b"") for r in raw)


def test_random_writer_budget_and_seed(spark):
    a = G.gen_random_bytes(spark, 20_000_000, seed=1, bytes_per_partition=4_000_000)
    rows = a.select(F.octet_length("key").alias("k"), F.octet_length("value").alias("v")).collect()
    assert len(rows) >= 1000
    total = sum(r.k + r.v for r in rows)
    assert abs(total - 20_000_000) <= 0.05 * 20_000_000
    assert all(10 <= r.k < 1000 and 0 <= r.v < 20000 for r in rows)
    b = G.gen_random_bytes(spark, 200_000, seed=1, bytes_per_partition=50_000).collect()
    c = G.gen_random_bytes(spark, 200_000, seed=1, bytes_per_partition=1 << 30).collect()
    d = G.gen_random_bytes(spark, 200_000, seed=2, bytes_per_partition=1 << 30).collect()
    assert sorted(map(tuple, b)) == sorted(map(tuple, c)) != sorted(map(tuple, d))


def test_vectorised_records_equal_record_by_record_construction():
    import numpy as np

    from lathe.operators.records128 import ascii_block, binary_block, states

    first = 987_654_321
    limbs = states(G.lcg_state(first), 300)
    rows = np.arange(first, first + 300, dtype=np.int64)
    binary, printable = binary_block(rows, limbs), ascii_block(rows, limbs)
    for j in range(300):
        x = G.lcg_state(first + j)
        assert bytes(binary[j]) == b"".join(G.binary_record(first + j, x))
        assert bytes(printable[j]) == b"".join(G.ascii_record(first + j, x))


def test_printable_records_sort_like_text(spark, scratch):
    from lathe.plans import sortbench

    spark.range(1000).selectExpr("'f' AS file_name", "id * 100 AS offset", "cast(repeat('x', 100) AS binary) AS record").write.parquet(
        f"{scratch}/sort_input.parquet"
    )
    rows = sortbench.terasort_ascii(spark, scratch, f"{scratch}/out").orderBy("position").collect()
    keys = [bytes(r.key) for r in rows]
    assert [r.position for r in rows] == list(range(1000)) and keys == sorted(keys)
    assert (keys[0], keys[-1]) == (b"  l;w?EBj0", b"~z0lLE4CG{")
    report = spark.read.parquet(f"{scratch}/out/report").collect()
    assert [(r.kind, r.checksum) for r in report] == [("checksum", "1f5dfb3631a")]
    assert spark.read.parquet(f"{scratch}/out/text-order").isEmpty()
