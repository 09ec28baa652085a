"""Generator jobs whose sizes come from the test tables: row ranges, random text, Halton
points and the pi estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import generate as G
from lathe.runtime import table


def row_range(spark: SparkSession, tables_dir: str, rows=None, slices: int = 8) -> DataFrame:
    """Ids 0..rows-1 in contiguous slices; rows defaults to the weather line count."""
    n = table(spark, tables_dir, "weather_lines").count() if rows is None else G.parse_size(rows)
    return G.row_range(spark, n, slices)


def halton_points(spark: SparkSession, tables_dir: str, offset: int = 0) -> DataFrame:
    """Halton points in bases 2 and 3, as many as there are weather lines."""
    n = table(spark, tables_dir, "weather_lines").count()
    return G.gen_halton_points(spark, n, offset)


def pi_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``inside, outside, estimate``: four times the share of Halton points k = 1..N inside
    the inscribed circle, N the weather line count; the estimate is rounded half up to
    20 decimal places from the exact counts."""
    n = table(spark, tables_dir, "weather_lines").count()
    return G.region_fraction(G.halton_inside(spark, n), F.col("inside"), scale=4)


def _vocabulary() -> list[str]:
    """1,000 invented words built from a rule: two or three syllables from fixed lists."""
    onsets = ["b", "d", "f", "g", "k", "l", "m", "n", "p", "r", "s", "t", "v", "z"]
    vowels = ["a", "e", "i", "o", "u"]
    syllables = [o + v for o in onsets for v in vowels]
    words = []
    for i in range(1000):
        a = syllables[i % len(syllables)]
        b = syllables[(i * 7 + 3) % len(syllables)]
        c = syllables[(i // len(syllables) * 11 + i) % len(syllables)] if i >= len(syllables) else ""
        words.append(a + b + c)
    seen, out = set(), []
    for w in words:
        while w in seen:
            w += "x"
        seen.add(w)
        out.append(w)
    return out


VOCABULARY = _vocabulary()


def random_text_writer(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Seeded sentence pairs with a budget equal to the UTF-8 size of the text lines."""
    lines = table(spark, tables_dir, "text_lines")
    total = lines.agg(F.coalesce(F.sum(F.octet_length("line")), F.lit(0))).first()[0]
    return G.gen_random_text(spark, total, VOCABULARY, seed)


def pi_hex_digits(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Hexadecimal digits of pi from ``start``, as many as there are small files."""
    from lathe.operators.digits import pi_hex_digits as digits

    n = table(spark, tables_dir, "small_files").count()
    return digits(spark, start, n)
