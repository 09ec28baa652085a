"""Summaries of parsed job history logs: jobs, their counters and the nodes they ran on.

All work on the rows of :func:`lathe.operators.logs.parse_attribute_log`. "The last value"
is the one at the highest offset; a line repeated after itself changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.numbers import strict_long
from lathe.operators.logs import BYTES_WRITTEN_COUNTER

BYTES_READ_COUNTER = "File Systems.HDFS bytes read"
ATTEMPTS = ("MapAttempt", "ReduceAttempt")


def _attr(name: str) -> Column:
    return F.try_element_at(F.col("attrs"), F.lit(name))


def _last(value: Column) -> Column:
    """The value on the last line that has one."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("offset")))


def _counter(name: str) -> Column:
    """The last item of the list COUNTERS with this name and a 64-bit integer."""
    values = F.transform(
        F.filter(F.split(_attr("COUNTERS"), ","), lambda x: F.startswith(x, F.lit(f"{name}:"))),
        lambda x: strict_long(F.substring(x, len(name) + 2, 1 << 30)),
    )
    return F.when(F.col("event") == "Task", F.try_element_at(F.filter(values, lambda x: x.isNotNull()), F.lit(-1)))


def job_summary(parsed: DataFrame) -> DataFrame:
    """One row per file_name: the job's names and times, its tasks, and bytes read and written.

    Each line counts for its job, its task and its attempt. A first aggregation leaves one
    row for each of them, a second one row per job, so the log is read once and a job with
    very many lines is added up in every task that reads some of them.
    """
    attempt, status = F.col("event").isin(*ATTEMPTS), _attr("TASK_STATUS")
    job = lambda name: F.when(F.col("event") == "Job", _attr(name))
    lines = parsed.select(
        "file_name", "offset",
        *(job(name).alias(name) for name in ("JOBID", "JOBNAME", "USER", "JOB_STATUS")),
        *(strict_long(job(name)).alias(name) for name in ("SUBMIT_TIME", "LAUNCH_TIME", "FINISH_TIME")),
        (F.col("event") == "MapAttempt").alias("map"), (F.col("event") == "ReduceAttempt").alias("reduce"),
        F.coalesce(attempt & (status == "SUCCESS"), F.lit(False)).alias("success"), F.coalesce(attempt & (status == "FAILED"), F.lit(False)).alias("failed"),
        _counter(BYTES_READ_COUNTER).alias("read"), _counter(BYTES_WRITTEN_COUNTER).alias("written"),
        F.explode(F.array(*(
            F.struct(F.lit(kind).alias("kind"), value.alias("id"))
            for kind, value in (("job", F.lit("")), ("task", _attr("TASKID")), ("attempt", _attr("TASK_ATTEMPT_ID")))
        ))).alias("of"),
    ).where("of.id is not null")
    names = {"job_id": "JOBID", "job_name": "JOBNAME", "user": "USER", "submit_ms": "SUBMIT_TIME", "launch_ms": "LAUNCH_TIME", "finish_ms": "FINISH_TIME", "status": "JOB_STATUS"}
    each = lines.groupBy("file_name", "of").agg(
        *(_last(F.col(name)).alias(new) for new, name in names.items()),
        *(F.max(c).alias(c) for c in ("map", "reduce", "success", "failed")), *(_last(F.col(c)).alias(c) for c in ("read", "written")),
    )
    task = F.col("of.kind") == "task"
    total = lambda c: F.coalesce(F.sum(F.when(task, F.col(c))), F.lit(0))
    return each.groupBy("file_name").agg(
        *(F.max(F.when(F.col("of.kind") == "job", F.col(new))).alias(new) for new in names),
        F.count_if(task & F.col("map")).alias("maps"), F.count_if(task & F.col("reduce")).alias("reduces"),
        F.count_if((F.col("of.kind") == "attempt") & F.col("failed")).alias("failed_attempts"),
        F.count_if(task & (F.col("map") | F.col("reduce")) & ~F.col("success")).alias("unfinished_tasks"),
        total("read").alias("bytes_read"), total("written").alias("bytes_written"),
    )


def slow_nodes(parsed: DataFrame) -> DataFrame:
    """``node, attempts, failed, unfinished, slowdown`` for every node: how long its
    successful attempts took, as a multiple of the typical one of their job and kind.

    The typical duration is the lower median, read from the running total over the job's
    distinct durations.
    """
    attempts = (
        parsed.where(F.col("event").isin(*ATTEMPTS) & _attr("TASK_ATTEMPT_ID").isNotNull())
        .groupBy("file_name", "event", _attr("TASK_ATTEMPT_ID").alias("attempt"))
        .agg(*(_last(_attr(name)).alias(new) for new, name in {"node": "TRACKER_NAME", "status": "TASK_STATUS", "start": "START_TIME", "finish": "FINISH_TIME"}.items()))
    )
    took = F.when(F.col("status") == "SUCCESS", F.try_subtract(strict_long("finish"), strict_long("start")))
    attempts = attempts.select("file_name", "event", "node", "status", F.when(took >= 0, took).alias("duration"))
    counts = attempts.where("duration is not null").groupBy("file_name", "event", "duration").agg(F.count("*").alias("n"))
    of_job = Window.partitionBy("file_name", "event")
    ranked = counts.select("*", F.sum("n").over(of_job.orderBy("duration")).alias("upto"), F.sum("n").over(of_job).alias("all"))
    typical = ranked.where("2 * upto >= all").groupBy("file_name", "event").agg(F.min("duration").alias("typical"))
    ratio = F.when(F.col("typical") > 0, F.col("duration") / F.col("typical"))
    return attempts.where("node is not null").join(typical, ["file_name", "event"], "left").groupBy("node").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status").isNull()).alias("unfinished"), F.avg(ratio).alias("slowdown"),
    )


@F.udtf(returnType="position int, item string, counter string, value string")
class CounterItems:
    """The items of a counter list: name before the first colon, value behind it."""

    def eval(self, counters: str):
        for position, item in enumerate((counters or "").split(",") if counters is not None else ()):
            name, colon, value = item.partition(":")
            yield position, item, name if colon else None, value if colon else None


def register_counter_items(spark: SparkSession, name: str = "counter_items") -> None:
    """Make the table function callable from SQL: ``SELECT * FROM t, LATERAL counter_items(t.counters)``."""
    spark.udtf.register(name, CounterItems)


def task_counters(parsed: DataFrame) -> DataFrame:
    """Every item of the counter lists of tasks, with ``value`` null where it is no 64-bit
    integer: file_name, offset, task_type, task_id, position, item, counter and value."""
    spark = parsed.sparkSession
    register_counter_items(spark)
    tasks = parsed.where("event = 'Task'").select(
        "file_name", "offset", _attr("TASK_TYPE").alias("task_type"), _attr("TASKID").alias("task_id"), _attr("COUNTERS").alias("counters")
    ).where("task_type is not null and task_id is not null and counters is not null")
    items = spark.sql("SELECT t.*, i.* FROM {tasks} t, LATERAL counter_items(t.counters) i", tasks=tasks)
    return items.drop("counters").withColumn("value", strict_long("value"))


def job_counters(items: DataFrame) -> DataFrame:
    """``file_name, task_type, counter, tasks, total, largest`` from the last value of every
    counter of every task."""
    key = ["file_name", "task_type", "counter"]
    last = items.where("value is not null").groupBy(*key, "task_id").agg(F.max_by("value", F.struct("offset", "position")).alias("value"))
    total = F.sum(F.col("value").cast("decimal(28,0)")).cast("decimal(38,0)")
    return last.groupBy(*key).agg(F.count("*").alias("tasks"), total.alias("total"), F.max("value").alias("largest"))
