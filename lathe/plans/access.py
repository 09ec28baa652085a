"""Page view jobs over ``access_log`` (url, referrer, time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.links import page_rank as ranked_pages
from lathe.runtime import fresh_dir, table


def pageviews(access: DataFrame) -> DataFrame:
    """``url, pageview``: access rows per exact URL string (partial counts per task, so a
    URL holding a large share of the rows costs one row per task in the shuffle)."""
    return access.groupBy("url").agg(F.count(F.lit(1)).alias("pageview"))


def reconcile(access: DataFrame, views: DataFrame) -> DataFrame:
    """``rows, total, ok``: ok when the page views add up to the access rows, and there
    were any. Both sides are one-row aggregates, stacked and folded into one row."""
    rows = access.agg(F.count(F.lit(1)).alias("rows"), F.lit(0).cast("bigint").alias("total"))
    total = views.agg(
        F.lit(0).cast("bigint").alias("rows"), F.coalesce(F.sum("pageview"), F.lit(0)).cast("bigint").alias("total")
    )
    both = rows.unionByName(total).agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    return both.select(
        "rows", "total", ((F.col("rows") == F.col("total")) & (F.col("rows") > 0)).alias("ok")
    )


def pageview_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count views per URL, store the page view table anew and verify it.

    The job fails when the stored views do not add up to the access rows or are zero.
    The access table is read from the tables folder; :mod:`lathe.sources.jdbc` holds the
    readers and writers for the same job against a database.
    """
    access = table(spark, tables_dir, "access_log")
    path = output or fresh_dir(spark, "pageview")
    pageviews(access).write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    check = reconcile(access, stored).first()
    if not check["ok"]:
        raise RuntimeError(f"page views do not reconcile: {check['rows']} rows, {check['total']} views")
    return stored


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access rows, summed page views and whether they agree (and are non-zero)."""
    access = table(spark, tables_dir, "access_log")
    return reconcile(access, pageviews(access))


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the site's pages, urls and referrers alike, by the links that visitors followed."""
    access = table(spark, tables_dir, "access_log")
    links = access.where("referrer is not null").select(F.col("referrer").alias("source"), F.col("url").alias("target"))
    pages = access.select("url").union(links.select("source")).distinct().withColumnRenamed("url", "page")
    return ranked_pages(links, pages).withColumnRenamed("page", "url")


# The same results stated in SQL (DuckDB dialect), over the tables registered as views
# under their names.
PAGEVIEW_COUNT_SQL = "SELECT url, count(*)::BIGINT AS pageview FROM access_log GROUP BY url"

RECONCILE_COUNTS_SQL = """
SELECT r AS rows, r AS total, r > 0 AS ok FROM (SELECT count(*)::BIGINT AS r FROM access_log)
"""
