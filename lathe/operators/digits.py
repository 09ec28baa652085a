"""Hexadecimal digits of pi at any position, computed in independent blocks.

The Bailey-Borwein-Plouffe series gives frac(16^n * pi) without the earlier digits, so
every block of positions is one task's work. Each block is evaluated in exact
fixed-point integer arithmetic with an error bound; when the bound cannot settle the
last digit the block is recomputed with more bits, so every digit is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hexadecimal digits produced by one series evaluation.
BLOCK_DIGITS = 8


def _series(j: int, n: int, bits: int) -> int:
    """sum_k 16^(n-k) / (8k+j), fractional part, as a fixed-point number of ``bits`` bits."""
    one = 1 << bits
    total = 0
    for k in range(n + 1):
        d = 8 * k + j
        total += (pow(16, n - k, d) << bits) // d
    k = n + 1
    while True:
        shift = bits - 4 * (k - n)
        if shift < 0:
            break
        term = (1 << shift) // (8 * k + j)
        if term == 0:
            break
        total += term
        k += 1
    return total % one


def hex_digits_at(position: int, count: int = BLOCK_DIGITS) -> str:
    """``count`` hexadecimal digits of pi starting at ``position`` (1 = first after the point)."""
    if position < 1:
        raise ValueError("positions start at 1")
    n = position - 1
    bits = 4 * count + 64 + n.bit_length()
    while True:
        one = 1 << bits
        x = (4 * _series(1, n, bits) - 2 * _series(4, n, bits) - _series(5, n, bits) - _series(6, n, bits)) % one
        err = 8 * (n + bits // 4 + 2)
        low_bits = bits - 4 * count
        rem = x & ((1 << low_bits) - 1)
        if err < rem < (1 << low_bits) - err:
            return f"{x >> low_bits:0{count}X}"
        bits += 32


def pi_hex_digits(spark: SparkSession, start: int, count: int, block: int = BLOCK_DIGITS, blocks_per_task: int = 64) -> DataFrame:
    """``position, digit`` for positions start .. start+count-1, one block per series sum."""
    if count <= 0:
        return spark.createDataFrame([], "position bigint, digit string")
    end = start + count
    nblocks = -(-count // block)
    firsts = spark.range(0, nblocks, 1, max(1, -(-nblocks // blocks_per_task))).select(
        (F.col("id") * block + start).alias("first")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pos, dig = [], []
            for first in b.column(0).to_pylist():
                width = min(block, end - first)
                for i, ch in enumerate(hex_digits_at(first, width)):
                    pos.append(first + i)
                    dig.append(ch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pos, pa.int64()), pa.array(dig, pa.string())], names=["position", "digit"]
            )

    return firsts.mapInArrow(run, "position bigint, digit string")
