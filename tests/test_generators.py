from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lathe.operators import generate as G
from lathe.plans import generators as P
from tests.helpers import tables_dir


@pytest.mark.parametrize("text,n", [("1.5m", 1_500_000), ("10b", 10_000_000_000), ("2K", 2000), ("7", 7), ("0.0015k", 1), ("1t", 10**12)])
def test_sizes(text, n):
    assert G.parse_size(text) == n


@pytest.mark.parametrize("rows,slices", [(10, 3), (7, 7), (5, 8), (0, 4), (1000, 6)])
def test_row_range_slices(spark, rows, slices):
    got = G.row_range(spark, rows, slices).orderBy("id").collect()
    assert [r.id for r in got] == list(range(rows))
    sizes = {}
    for r in got:
        sizes[r.slice] = sizes.get(r.slice, 0) + 1
    assert all(a.slice <= b.slice for a, b in zip(got, got[1:]))
    if rows:
        counts = [sizes.get(s, 0) for s in range(slices)]
        assert max(counts) - min(counts) <= 1


def radical(k, base):
    x, f = Fraction(0), Fraction(1, base)
    while k:
        k, d = divmod(k, base)
        x += d * f
        f /= base
    return x


def test_halton_points_examples_and_offset(spark):
    got = G.gen_halton_points(spark, 3).orderBy("id").collect()
    assert [(r.x, r.y) for r in got] == [(0.5, 1 / 3), (0.25, 2 / 3), (0.75, 1 / 9)]
    off = G.gen_halton_points(spark, 50, offset=10**9).collect()
    for r in off:
        k = 10**9 + r.id + 1
        assert r.x == pytest.approx(float(radical(k, 2)), abs=1e-15)
        assert r.y == pytest.approx(float(radical(k, 3)), abs=1e-15)


def test_pi_estimate_exact_counts(spark):
    folder = tables_dir("sf0.001")
    n = spark.read.parquet(f"{folder}/weather_lines.parquet").count()
    inside = sum(
        1 for k in range(1, n + 1) if (radical(k, 2) - Fraction(1, 2)) ** 2 + (radical(k, 3) - Fraction(1, 2)) ** 2 <= Fraction(1, 4)
    )
    row = P.pi_estimate(spark, folder).first()
    assert (row.inside, row.outside) == (inside, n - inside)
    from decimal import ROUND_HALF_UP, Decimal

    assert row.estimate == (Decimal(4 * inside) / Decimal(n)).quantize(Decimal("1e-20"), rounding=ROUND_HALF_UP)


def test_exact_inside_agrees_with_fractions():
    for k in range(1, 2000):
        x, y = radical(k, 2), radical(k, 3)
        assert G.exact_inside(k) == ((x - Fraction(1, 2)) ** 2 + (y - Fraction(1, 2)) ** 2 <= Fraction(1, 4))


def test_random_text_shapes_and_determinism(spark):
    vocab = P.VOCABULARY
    assert len(set(vocab)) == 1000
    df = G.gen_random_text(spark, 3_000_000, vocab, seed=5, rows_per_task=300)
    rows = df.collect()
    assert len(rows) >= 1000
    total = sum(len(r.key.encode()) + len(r.value.encode()) for r in rows)
    assert abs(total - 3_000_000) <= 0.05 * 3_000_000
    vs = set(vocab)
    for r in rows[:200]:
        assert r.key.endswith(" ") and r.value.endswith(" ")
        kw, vw = r.key.split(), r.value.split()
        assert 5 <= len(kw) <= 9 and 10 <= len(vw) <= 99 and set(kw + vw) <= vs
    again = G.gen_random_text(spark, 3_000_000, vocab, seed=5, rows_per_task=10_000).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_numbered_rows(spark):
    got = sorted(tuple(r) for r in G.gen_numbered_rows(spark, 20).collect())
    assert got[17] == (17, "value17") and len(got) == 20


def test_pi_hex_digits(spark):
    from lathe.operators.digits import hex_digits_at, pi_hex_digits

    # The first 50 hexadecimal digits of pi after the point.
    known = "243F6A8885A308D313198A2E03707344A4093822299F31D008"
    got = "".join(r.digit for r in pi_hex_digits(spark, 1, 50, block=7, blocks_per_task=2).orderBy("position").collect())
    assert got == known
    assert hex_digits_at(17, 5) == known[16:21]


def test_region_fraction_matches_exact_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.range(0, 7).toDF("i")
    row = G.region_fraction(df, "i < 3", scale=4).first()
    assert (row.inside, row.outside) == (3, 4)
    assert row.estimate == (Decimal(12) / Decimal(7)).quantize(Decimal("1e-20"), rounding=ROUND_HALF_UP)


def test_place_by_bucket_keeps_bucket_order(spark):
    from lathe.operators import ordering as O

    df = spark.createDataFrame([(bytes([b, 0, 0]),) for b in range(0, 256, 5)], "key binary")
    placed = O.place_by_bucket(O.assign_prefix_bucket(df, "key", 4), "bucket", 4)
    got = placed.select("bucket", F.spark_partition_id().alias("p")).collect()
    assert all(r.bucket == r.p for r in got)
