"""Rank of pages from the links between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lathe.runtime import fresh_dir


def page_rank(links: DataFrame, pages: DataFrame, follow: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """``page, rank``: where a surfer is who follows a link with probability ``follow`` and
    otherwise, or where no link leads on, jumps to any page. The ranks sum to 1.

    ``links`` has source and target, one row for every time the link counts; ``pages`` has a
    column page with every page once. Up to a common factor, ranks are the sum of what one
    unit of weight on every page passes on over 0, 1, 2, ... links. Each step stores the
    weight that arrives. Soon it shrinks by nearly the same ratio everywhere, so the steps
    still to come are estimated as multiples of the last one. By how much such an estimate
    would change in a further step bounds its error, as a share of every single rank; the
    steps end when that is within ``tolerance``. Repeated links are added up first, so a
    step moves one row per pair of linked pages.
    """
    spark, folder = links.sparkSession, fresh_dir(links.sparkSession, "page-rank")
    pairs = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    totals = links.groupBy("source").agg(F.count("*").alias("of"))
    pairs.join(totals, "source").select("source", "target", (F.lit(follow) * F.col("n") / F.col("of")).alias("share")).write.parquet(f"{folder}/links")
    stored = spark.read.parquet(f"{folder}/links")
    pages.select("page", F.lit(1.0).alias("weight")).write.parquet(f"{folder}/step-0")
    steps, total, rest, off = [spark.read.parquet(f"{folder}/step-0")], None, 0.0, tolerance + 1
    while off > tolerance:
        last = steps[-1].select("page", "weight")
        passed = stored.join(last.withColumnRenamed("page", "source"), "source").select("target", F.col("share") * F.col("weight"), F.lit(0.0))
        arrived = (
            passed.union(last.select("page", F.lit(0.0), "weight")).toDF("page", "weight", "before")
            .groupBy("page").agg(F.sum("weight").alias("weight"), F.sum("before").alias("before"))
        )
        seen, change = Observation(), (1 + rest) * F.col("weight") - rest * F.col("before")
        measured = arrived.observe(seen, F.max(F.abs(change)).alias("off"), F.sum("weight").alias("total"))
        measured.write.parquet(f"{folder}/step-{len(steps)}")
        steps.append(spark.read.parquet(f"{folder}/step-{len(steps)}"))
        off, before, total = seen.get["off"] or 0, total, seen.get["total"] or 0
        if off > tolerance and before:
            ratio = min(follow, total / before)
            rest = ratio / (1 - ratio)
    to_come = steps[-1].select("page", F.lit(rest) * F.col("weight"))
    weights = reduce(DataFrame.union, [step.select("page", "weight") for step in steps] + [to_come])
    weights.groupBy("page").agg(F.sum("weight").alias("weight")).write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("page", (F.col("weight") / F.lit(total)).alias("rank"))
