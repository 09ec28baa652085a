"""Table generators: row ranges, benchmark records, random binary and text pairs,
numbered rows and Halton points.

Every generator derives each row from its row id (and a seed) alone, so the rows never
depend on how the id range is split into tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Linear congruential generator of the sort benchmark, modulo 2^128: X <- a*X + c.
LCG_MULTIPLIER = 0x2360ED051FC65DA44385DF649FCCF645
LCG_INCREMENT = 0x4A696D47726179524950202020202001
_MASK128 = (1 << 128) - 1
RECORD_BYTES = 100
KEY_BYTES = 10

_SIZE = re.compile(r"^\s*([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*([kmbtKMBT]?)\s*$")
_SUFFIX = {"": 1, "k": 10**3, "m": 10**6, "b": 10**9, "t": 10**12}


def parse_size(text) -> int:
    """A row count written as a whole number or a decimal with k, m, b or t (powers of
    ten, case-insensitive); the result is cut down to an integer: '1.5m' -> 1500000."""
    if isinstance(text, int):
        return text
    m = _SIZE.match(str(text))
    if not m:
        raise ValueError(f"not a size: {text!r}")
    from decimal import Decimal

    return int(Decimal(m.group(1)) * _SUFFIX[m.group(2).lower()])


def row_range(spark: SparkSession, rows, slices: int) -> DataFrame:
    """``id, slice``: ids 0..rows-1 in ``slices`` contiguous ascending slices whose sizes
    differ by at most one (slice j starts at floor(j * rows / slices))."""
    n = parse_size(rows)
    if slices < 1:
        raise ValueError("slice count must be at least 1")
    return spark.range(0, n, 1, max(1, min(slices, n or 1))).select("id", slice_of(n, slices).alias("slice"))


def slice_of(rows, slices: int) -> Column:
    """The slice of column ``id``: the largest j with floor(j * rows / slices) <= id."""
    n = parse_size(rows)
    number = "bigint" if n * slices < 1 << 63 else "decimal(20,0)"
    return F.expr(f"(cast(id + 1 as {number}) * {slices} - 1) div {max(n, 1)}").cast("int")


def lcg_jump(steps: int) -> tuple[int, int]:
    """(A, C) with X_{k+steps} = A * X_k + C (mod 2^128), by repeated squaring."""
    a, c = 1, 0  # identity map
    pa_, pc = LCG_MULTIPLIER, LCG_INCREMENT  # current power-of-two map
    while steps:
        if steps & 1:
            a, c = (pa_ * a) & _MASK128, (pa_ * c + pc) & _MASK128
        pa_, pc = (pa_ * pa_) & _MASK128, (pa_ * pc + pc) & _MASK128
        steps >>= 1
    return a, c


def lcg_state(row: int) -> int:
    """State X used by record ``row``: after row+1 steps from X = 0."""
    return lcg_jump(row + 1)[1]


_BIN_SEP1 = bytes([0x00, 0x11])
_BIN_SEP2 = bytes([0x88, 0x99, 0xAA, 0xBB])
_BIN_END = bytes([0xCC, 0xDD, 0xEE, 0xFF])


def binary_record(row: int, x: int) -> tuple[bytes, bytes]:
    """Key and value of the binary benchmark record ``row`` with state ``x``."""
    key = (x >> 48).to_bytes(16, "big")[6:]
    filler = "".join(ch * 4 for ch in f"{x & ((1 << 48) - 1):012X}").encode()
    value = _BIN_SEP1 + f"{row:032X}".encode() + _BIN_SEP2 + filler + _BIN_END
    return key, value


def ascii_record(row: int, x: int) -> tuple[bytes, bytes]:
    """Key and value of the printable benchmark record ``row`` with state ``x``."""
    high, low = x >> 64, x & ((1 << 64) - 1)
    digits = []
    for _ in range(8):
        high, d = divmod(high, 95)
        digits.append(d + 32)
    for _ in range(2):
        low, d = divmod(low, 95)
        digits.append(d + 32)
    filler = "".join(ch * 4 for ch in f"{x & ((1 << 52) - 1):013X}").encode()
    value = b"  " + f"{row:032X}".encode() + b"  " + filler + b"\r\n"
    return bytes(digits), value


def _record_batches(ascii: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        from lathe.operators.records128 import ascii_block, binary_block, states

        build = ascii_block if ascii else binary_block
        for b in batches:
            ids = b.column(0).to_numpy()
            n = len(ids)
            if not n:
                continue
            # Ids of one batch are consecutive when they come from a range; otherwise
            # every run of consecutive ids is jumped to separately.
            breaks = np.flatnonzero(np.diff(ids) != 1) + 1
            blocks = []
            for seg in np.split(ids, breaks):
                blocks.append(build(seg, states(lcg_state(int(seg[0])), len(seg))))
            block = np.vstack(blocks)
            keys = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(KEY_BYTES), n, [None, pa.py_buffer(np.ascontiguousarray(block[:, :KEY_BYTES]).tobytes())]
            ).cast(pa.binary())
            values = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(RECORD_BYTES - KEY_BYTES), n,
                [None, pa.py_buffer(np.ascontiguousarray(block[:, KEY_BYTES:]).tobytes())],
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), keys, values], names=["row", "key", "value"])

    return run


def gen_sort_records(
    spark: SparkSession, rows: int, start: int = 0, rows_per_task: int = 1_000_000, ascii: bool = False
) -> DataFrame:
    """``row, key, value`` benchmark records for ids start .. start+rows-1.

    Each Arrow batch jumps the generator straight to its first id and steps from there,
    so any split of the id range gives the same records.
    """
    tasks = max(1, -(-rows // rows_per_task))
    ids = spark.range(start, start + rows, 1, tasks)
    return ids.mapInArrow(_record_batches(ascii), "row bigint, key binary, value binary")


def gen_random_bytes(
    spark: SparkSession,
    total_bytes: int,
    seed: int = 0,
    bytes_per_partition: int = 1 << 30,
    key_range: tuple[int, int] = (10, 1000),
    value_range: tuple[int, int] = (0, 20000),
) -> DataFrame:
    """Seeded random binary ``key, value`` pairs filling about ``total_bytes``.

    Lengths are uniform in [lo, hi) from a hash of (seed, id); bytes come from SHA-256
    blocks of (seed, id, part, block), so each row depends only on its id.
    """
    mean = (sum(key_range) - 1) / 2 + (sum(value_range) - 1) / 2
    rows = int(total_bytes // mean)
    parts = max(1, -(-total_bytes // bytes_per_partition))
    ids = spark.range(0, rows, 1, parts)

    def length(salt: int, lo: int, hi: int):
        h = F.xxhash64(F.lit(seed), F.lit(salt), F.col("id"))
        return (F.pmod(h, F.lit(hi - lo)) + F.lit(lo)).cast("int")

    def random_bytes(salt: int, n):
        # ceil(n / 32) SHA-256 blocks, concatenated and cut to n bytes.
        blocks = F.transform(
            F.sequence(F.lit(0), F.greatest((n + 31) / 32 - 1, F.lit(0)).cast("int")),
            lambda b: F.sha2(F.concat_ws(":", F.lit(seed), F.lit(salt), F.col("id").cast("string"), b.cast("string")), 256),
        )
        joined = F.unhex(F.array_join(blocks, ""))
        return F.substring(joined, 1, n)

    with_len = ids.select("id", length(1, *key_range).alias("kl"), length(2, *value_range).alias("vl"))
    return with_len.select(random_bytes(3, F.col("kl")).alias("key"), random_bytes(4, F.col("vl")).alias("value"))


def gen_random_text(
    spark: SparkSession,
    total_bytes: int,
    vocabulary: list[str],
    seed: int = 0,
    key_words: tuple[int, int] = (5, 10),
    value_words: tuple[int, int] = (10, 100),
    rows_per_task: int = 200_000,
) -> DataFrame:
    """Seeded random sentence pairs (each word followed by a space) filling about
    ``total_bytes`` of UTF-8; word counts are uniform in [lo, hi)."""
    mean_word = sum(len(w.encode()) + 1 for w in vocabulary) / len(vocabulary)
    mean_words = (sum(key_words) - 1) / 2 + (sum(value_words) - 1) / 2
    rows = int(total_bytes // (mean_word * mean_words))
    ids = spark.range(0, rows, 1, max(1, -(-rows // rows_per_task)))
    vocab = F.array(*[F.lit(w) for w in vocabulary])
    size = len(vocabulary)

    def sentence(salt: int, lo: int, hi: int):
        count = (F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")), F.lit(hi - lo)) + lo).cast("int")
        picks = F.transform(
            F.sequence(F.lit(1), count),
            lambda j: F.element_at(
                vocab, (F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id"), j), F.lit(size)) + 1).cast("int")
            ),
        )
        return F.concat(F.array_join(picks, " "), F.lit(" "))

    return ids.select(sentence(1, *key_words).alias("key"), sentence(2, *value_words).alias("value"))


def gen_numbered_rows(spark: SparkSession, n: int) -> DataFrame:
    """``key, value``: key i with value 'value' followed by i in decimal."""
    return spark.range(0, n).select(
        F.col("id").alias("key"), F.concat(F.lit("value"), F.col("id").cast("string")).alias("value")
    )


def gen_numbered_tuples(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``key, value`` with value the tuple (i, 'text'+i, 'random:'+r), r seeded in [0, n)."""
    r = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(max(n, 1)))
    return spark.range(0, n).select(
        F.col("id").alias("key"),
        F.struct(
            F.col("id").alias("_0"),
            F.concat(F.lit("text"), F.col("id").cast("string")).alias("_1"),
            F.concat(F.lit("random:"), r.cast("string")).alias("_2"),
        ).alias("value"),
    )


def radical_inverse(k, base: int, digits: int):
    """Radical inverse of the integer column ``k`` in ``base``: its digits mirrored after
    the radix point, as a double. ``digits`` must cover the largest k; every digit is one
    exact integer division by a power of the base, in generated code."""
    terms = (
        F.pmod(F.call_function("div", k, F.lit(base**j).cast("bigint")), F.lit(base)).cast("double")
        / F.lit(float(base**j) * base)
        for j in range(digits)
    )
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def digit_count(n: int, base: int) -> int:
    """Number of digits of ``n`` in ``base``."""
    count = 1
    while n := n // base:
        count += 1
    return count


def gen_halton_points(spark: SparkSession, n: int, offset: int = 0) -> DataFrame:
    """``id, x, y``: Halton points in bases 2 and 3 for indices k = offset + id + 1."""
    k = F.col("id") + F.lit(offset + 1).cast("bigint")
    x, y = (radical_inverse(k, base, digit_count(offset + n, base)) for base in (2, 3))
    return spark.range(0, n).select("id", x.alias("x"), y.alias("y"))


def exact_inside(k: int) -> bool:
    """Whether Halton point k lies in the circle inscribed in the unit square, decided on
    the exact fractions x = a / 2^p and y = b / 3^q."""
    a, p, m = 0, 0, k
    while m:
        m, d = divmod(m, 2)
        a, p = a * 2 + d, p + 1
    b, q, m = 0, 0, k
    while m:
        m, d = divmod(m, 3)
        b, q = b * 3 + d, q + 1
    dx, dy = 2 * a - 2**p, 2 * b - 3**q
    return dx * dx * 9**q + dy * dy * 4**p <= 4**p * 9**q


# Points whose double-precision distance is this close to the circle are decided exactly.
_BORDER = 1e-9


def halton_inside(spark: SparkSession, n: int, offset: int = 0) -> DataFrame:
    """``id, inside`` for the first n Halton points.

    The distance is computed in doubles inside generated code; only points within 1e-9 of
    the circle (in practice none) are sent to an exact rational test in Python.
    """
    pts = gen_halton_points(spark, n, offset)
    d = (F.col("x") - 0.5) * (F.col("x") - 0.5) + (F.col("y") - 0.5) * (F.col("y") - 0.5)
    scored = pts.select("id", d.alias("d"))
    clear = scored.where(F.abs(F.col("d") - 0.25) > _BORDER).select("id", (F.col("d") <= 0.25).alias("inside"))

    from pyspark.sql.functions import pandas_udf

    @pandas_udf("boolean")
    def decide(ks: pd.Series) -> pd.Series:
        return pd.Series([exact_inside(int(k)) for k in ks])

    close = scored.where(F.abs(F.col("d") - 0.25) <= _BORDER).select(
        "id", decide(F.col("id") + F.lit(offset + 1)).alias("inside")
    )
    return clear.unionByName(close)


def _exact_ratio(scale: int):
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    from pyspark.sql.functions import pandas_udf

    @pandas_udf("decimal(38,20)")
    def ratio(inside: pd.Series, total: pd.Series) -> pd.Series:
        out = []
        with localcontext() as ctx:
            ctx.prec = 80
            for i, t in zip(inside, total):
                out.append(
                    None if not t else (Decimal(int(i) * scale) / Decimal(int(t))).quantize(
                        Decimal("1e-20"), rounding=ROUND_HALF_UP
                    )
                )
        return pd.Series(out, dtype=object)

    return ratio


def region_fraction(df: DataFrame, predicate, scale: int = 1) -> DataFrame:
    """``inside, outside, estimate``: rows meeting ``predicate`` and the others, and
    scale * inside / rows as a decimal(38,20) rounded half up (null without rows).

    The counts are one partial/final aggregation; the estimate is computed exactly from
    the single result row.
    """
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    counts = df.agg(F.count_if(p).alias("inside"), F.count_if(~p).alias("outside"))
    total = F.col("inside") + F.col("outside")
    return counts.select("inside", "outside", _exact_ratio(scale)(F.col("inside"), total).alias("estimate"))
