"""Long-term statistics of weather stations: temperature records and monthly normals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def station_record_highs(readings: DataFrame) -> DataFrame:
    """``station, time, temperature, previous``: each time a station's temperature rose above
    all its earlier ones, with the highest of those.

    ``readings`` has station, time (digits from the year on) and temperature. The highest
    temperature of each year is carried into the years after it, so the running maximum is
    taken within years: a station spans as many tasks as it has years, and readings that
    do not exceed the years before leave the job before they are sorted.
    """
    per_time = readings.groupBy("station", "time").agg(F.max("temperature").alias("temperature"))
    year = F.substring("time", 1, 4)
    yearly = readings.groupBy("station", year.alias("year")).agg(F.max("temperature").alias("highest"))
    before = Window.partitionBy("station").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    carried = yearly.select("station", "year", F.max("highest").over(before).alias("carried"))
    candidates = (
        per_time.withColumn("year", year).join(carried, ["station", "year"])
        .where(F.col("carried").isNull() | (F.col("temperature") > F.col("carried")))
    )
    earlier = Window.partitionBy("station", "year").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    highs = candidates.withColumn("previous", F.greatest("carried", F.max("temperature").over(earlier)))
    return highs.where("previous is null or temperature > previous").select("station", "time", "temperature", "previous")


def climate_normals(readings: DataFrame) -> DataFrame:
    """``station, year, month, readings, mean, normal``: the mean temperature of every month
    and the plain mean of such means over the station's years.

    ``readings`` has station, year, month and temperature. Readings are added up first, so
    the normals come from at most one row per year.
    """
    monthly = readings.groupBy("station", "year", "month").agg(
        F.count("*").alias("readings"), (F.sum("temperature") / F.count("*")).alias("mean")
    )
    return monthly.withColumn("normal", F.avg("mean").over(Window.partitionBy("station", "month")))
