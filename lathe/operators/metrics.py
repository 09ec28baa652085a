"""Record and byte counters, alone or collected beside another job's write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _bytes(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(F.coalesce(F.octet_length(c), F.lit(0))), F.lit(0)).cast("bigint")


def record_metrics(df: DataFrame, col) -> DataFrame:
    """``records, bytes``: rows and summed byte length of ``col`` (null counts 0)."""
    return df.agg(F.count(F.lit(1)).alias("records"), _bytes(col).alias("bytes"))


def with_counters(df: DataFrame, col, name: str = "records") -> tuple[DataFrame, Observation]:
    """Attach record and byte counters to ``df``; they are filled when the returned
    DataFrame is written (or otherwise executed) and describe exactly those rows.

    Place the counters after any sort: a range sort samples its input in a separate job,
    which would count rows before the write as well.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("records"), _bytes(col).alias("bytes")), obs
