"""Relational tables over JDBC: partitioned reads and drop-and-recreate writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str],
    where: str | None = None,
    partition_column: str | None = None,
    partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Read named columns of a table; with ``partition_column`` (numeric or time) the read
    is split into ``partitions`` parallel range queries between its minimum and maximum."""
    query = f"(SELECT {', '.join(columns)} FROM {table}{' WHERE ' + where if where else ''}) q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and partitions > 1:
        bounds = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("dbtable", f"(SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {table}) b")
            .load()
            .first()
        )
        if bounds["lo"] is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(bounds["lo"]))
                .option("upperBound", str(bounds["hi"]))
                .option("numPartitions", str(partitions))
            )
    return reader.load()


def recreate_table(spark: SparkSession, url: str, table: str, ddl_columns: str) -> None:
    """Drop ``table`` if present and create it with the given column definitions
    (including constraints such as a primary key). Runs one statement pair on the driver."""
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DROP TABLE {table}")
        except Exception:  # the table did not exist yet
            pass
        stmt.executeUpdate(f"CREATE TABLE {table} ({ddl_columns})")
    finally:
        conn.close()


def write_jdbc(df: DataFrame, url: str, table: str, ddl_columns: str | None = None, batch_size: int = 10000) -> None:
    """Write rows into ``table``; with ``ddl_columns`` the table is dropped and recreated
    first. Each task inserts its partition in batches."""
    if ddl_columns:
        recreate_table(df.sparkSession, url, table, ddl_columns)
    df.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size
    ).mode("append").save()


# Column definitions of the page view table.
PAGEVIEW_DDL = "url VARCHAR(100) NOT NULL PRIMARY KEY, pageview BIGINT NOT NULL"


def pageview_count_jdbc(spark: SparkSession, url: str, partitions: int = 8) -> DataFrame:
    """The page view job database to database: read Access(url), count per URL, recreate
    Pageview and fill it, then verify the totals; raises when they do not reconcile."""
    from lathe.plans.access import pageviews, reconcile

    access = read_jdbc(spark, url, "Access", ["url", "time"], partition_column="time", partitions=partitions)
    views = pageviews(access)
    write_jdbc(views, url, "Pageview", PAGEVIEW_DDL)
    stored = read_jdbc(spark, url, "Pageview", ["url", "pageview"])
    check = reconcile(access, stored).first()
    if not check["ok"]:
        raise RuntimeError(f"page views do not reconcile: {check['rows']} rows, {check['total']} views")
    return stored.select("url", F.col("pageview").cast("bigint"))
