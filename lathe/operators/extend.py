"""The user-function surface: mappers, ordered reducers, task functions and plug-in
aggregation specs.

Built-in column expressions are preferred everywhere; the Python paths here run on the
executors over Arrow batches and stream their input, so no group or partition is ever
held in memory whole.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BATCH_ROWS = 8192


def _struct_schema(schema) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def _emit(rows: list, arrow_schema: pa.Schema) -> pa.RecordBatch:
    names = arrow_schema.names
    cols = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_pydict({n: list(c) for n, c in zip(names, cols)}, schema=arrow_schema)


def _buffered(out_rows: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Group output tuples into Arrow batches typed exactly as the declared schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    buf: list = []
    for r in out_rows:
        buf.append(tuple(r))
        if len(buf) >= _BATCH_ROWS:
            yield _emit(buf, arrow_schema)
            buf = []
    if buf:
        yield _emit(buf, arrow_schema)


def flat_map_columns(df: DataFrame, rows: Column, keep: Iterable[str] = ()) -> DataFrame:
    """Mapper written as a column expression returning an array of structs (JVM path)."""
    return df.select(*keep, F.explode(rows).alias("_out")).select(*keep, "_out.*")


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema) -> DataFrame:
    """Mapper: ``fn(row_dict)`` yields any number of output tuples matching ``schema``.

    Runs per row in Python on the executors, fed by Arrow batches; prefer
    :func:`flat_map_columns` when the mapping is expressible with built-in functions.
    """
    out_schema = _struct_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for b in batches:
                for r in b.to_pylist():
                    yield from fn(r)

        yield from _buffered(rows(), out_schema)

    return df.mapInArrow(run, out_schema)


def reduce_groups(
    df: DataFrame,
    key: str,
    order: list[str] | str,
    fn: Callable[[object, Iterator[dict]], Iterable[tuple]],
    schema,
    partitions: int | None = None,
) -> DataFrame:
    """Reducer: ``fn(key, rows)`` sees each key's rows in ``order`` and yields output tuples.

    Rows are hash-partitioned by key and sorted by (key, order) inside each task, then
    handed to ``fn`` as a lazy iterator that streams across Arrow batches: a group far
    larger than memory is processed with one batch resident at a time.
    """
    out_schema = _struct_schema(schema)
    order_cols = [order] if isinstance(order, str) else list(order)
    placed = df.repartition(partitions, key) if partitions else df.repartition(key)
    ordered = placed.sortWithinPartitions(key, *order_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for b in batches:
                yield from b.to_pylist()

        def outputs():
            for k, grp in itertools.groupby(rows(), key=lambda r: r[key]):
                yield from fn(k, grp)

        yield from _buffered(outputs(), out_schema)

    return ordered.mapInArrow(run, out_schema)


class TaskFunction:
    """Per-task function with setup, per-row state and a final flush.

    Subclasses override :meth:`setup`, :meth:`process` (yielding zero or more output
    tuples per row) and :meth:`flush` (yielding the rows left at the end of the task).
    """

    def setup(self, partition_id: int) -> None:
        pass

    def process(self, row: dict) -> Iterable[tuple]:
        return ()

    def flush(self) -> Iterable[tuple]:
        return ()


def map_partitions(df: DataFrame, factory: Callable[[], TaskFunction], schema) -> DataFrame:
    """Run a fresh :class:`TaskFunction` over every partition of ``df``."""
    out_schema = _struct_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task = factory()
        task.setup(ctx.partitionId() if ctx else 0)

        def outputs():
            for b in batches:
                for r in b.to_pylist():
                    yield from task.process(r)
            yield from task.flush()

        yield from _buffered(outputs(), out_schema)

    return df.mapInArrow(run, out_schema)


# Aggregator kinds of the plug-in aggregation: sums, extremes, distinct counts and value
# histograms.
AGGREGATOR_KINDS = (
    "long_sum",
    "double_sum",
    "long_max",
    "long_min",
    "string_max",
    "string_min",
    "unique_count",
    "value_histogram",
)


@dataclass(frozen=True)
class AggregateSpec:
    """One plug-in entry per row: aggregator ``kind``, ``id_col`` expression, ``value``."""

    kind: str
    id_col: Column | str
    value: Column | str

    def entry(self, value_type: str = "string") -> Column:
        if self.kind not in AGGREGATOR_KINDS:
            raise ValueError(f"unknown aggregator kind {self.kind!r}")
        i = F.col(self.id_col) if isinstance(self.id_col, str) else self.id_col
        v = F.col(self.value) if isinstance(self.value, str) else self.value
        return F.struct(
            F.lit(self.kind).alias("kind"), i.cast("string").alias("id"), v.cast(value_type).alias("value")
        )


def spec_entries(df: DataFrame, specs: list[AggregateSpec]) -> DataFrame:
    """``kind, id, value`` entries: every spec contributes one entry per input row."""
    if len(specs) == 1:
        return df.select(specs[0].entry().alias("e")).select("e.*")
    return df.select(F.explode(F.array(*[s.entry() for s in specs])).alias("e")).select("e.*")


def aggregate_entries(entries: DataFrame) -> DataFrame:
    """Aggregate ``kind, id, value`` entries by (kind, id) into ``kind, id, value`` text.

    Sums and extremes aggregate partially inside each task. A value histogram is reported
    as tab-separated distinct values, minimum, upper median, maximum, mean and population
    deviation of the per-value counts.
    """
    kind = F.col("kind")
    simple = entries.where(kind != "value_histogram").groupBy("kind", "id").agg(
        F.sum(F.when(kind == "long_sum", F.col("value").cast("bigint"))).alias("long_sum"),
        F.sum(F.when(kind == "double_sum", F.col("value").cast("double"))).alias("double_sum"),
        F.max(F.when(kind == "long_max", F.col("value").cast("bigint"))).alias("long_max"),
        F.min(F.when(kind == "long_min", F.col("value").cast("bigint"))).alias("long_min"),
        F.max(F.when(kind == "string_max", F.col("value"))).alias("string_max"),
        F.min(F.when(kind == "string_min", F.col("value"))).alias("string_min"),
        F.count_distinct(F.when(kind == "unique_count", F.col("value"))).alias("unique_count"),
    )
    simple_out = simple.select(
        "kind",
        "id",
        F.coalesce(
            *[
                F.when(kind == k, F.col(k).cast("string"))
                for k in AGGREGATOR_KINDS
                if k != "value_histogram"
            ]
        ).alias("value"),
    )
    per_value = (
        entries.where(kind == "value_histogram")
        .groupBy("id", "value")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    spectrum = per_value.groupBy("id", "c").agg(F.count(F.lit(1)).alias("k"))
    from pyspark.sql import Window

    w = Window.partitionBy("id").orderBy("c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stats = (
        spectrum.select("id", "c", "k", F.sum("k").over(w).alias("cum"),
                        F.sum("k").over(Window.partitionBy("id")).alias("n"))
        .groupBy("id")
        .agg(
            F.first("n").alias("n"),
            F.min("c").alias("lo"),
            F.max("c").alias("hi"),
            F.min(F.when(F.col("cum") > F.floor(F.col("n") / 2), F.col("c"))).alias("med"),
            F.sum(F.col("c") * F.col("k")).alias("s1"),
            F.sum(F.col("c").cast("decimal(19,0)") * F.col("c").cast("decimal(19,0)") * F.col("k").cast("decimal(19,0)")).alias("s2"),
        )
    )
    mean = F.col("s1").cast("double") / F.col("n")
    hist_out = stats.select(
        F.lit("value_histogram").alias("kind"),
        "id",
        F.concat_ws(
            "\t",
            F.col("n").cast("string"),
            F.col("lo").cast("string"),
            F.col("med").cast("string"),
            F.col("hi").cast("string"),
            mean.cast("string"),
            F.sqrt(F.col("s2").cast("double") / F.col("n") - mean * mean).cast("string"),
        ).alias("value"),
    )
    return simple_out.unionByName(hist_out)


def aggregate_by_spec(df: DataFrame, specs: list[AggregateSpec]) -> DataFrame:
    """Plug-in aggregation: turn rows into entries by ``specs`` and aggregate them.

    When every spec is a long sum the result keeps a bigint ``value`` and the plan is a
    single partial/final hash aggregation; mixed kinds report ``value`` as text.
    """
    if specs and all(s.kind == "long_sum" for s in specs):
        if len(specs) == 1:
            entries = df.select(specs[0].entry("bigint").alias("e")).select("e.*")
        else:
            entries = df.select(
                F.explode(F.array(*[s.entry("bigint") for s in specs])).alias("e")
            ).select("e.*")
        return entries.groupBy("kind", "id").agg(F.sum("value").alias("value"))
    return aggregate_entries(spec_entries(df, specs))
