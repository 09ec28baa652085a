"""N-way equi-joins of key/value inputs and the bag union of inputs.

Slot i of a joined row comes from input i. Repeated keys give a cross product, which is
the defined result; adaptive execution splits an oversized join partition (a hot key)
into several tasks for the inner join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _slots(inputs: list[DataFrame], key: str, value: str) -> list[DataFrame]:
    if not inputs:
        raise ValueError("a join needs at least one input")
    return [
        d.select(F.col(key).alias("key"), F.col(value).alias(f"v{i}")) for i, d in enumerate(inputs)
    ]


def join_inner(inputs: list[DataFrame], key: str = "key", value: str = "value") -> DataFrame:
    """Keys present in every input: ``key, v0 .. vn`` for each combination of rows."""
    return reduce(lambda a, b: a.join(b, "key", "inner"), _slots(inputs, key, value))


def _marked(df: DataFrame, in_place: bool) -> DataFrame:
    """Inputs stored alike are merged as they lie; a broadcast would move one of them."""
    return df.hint("merge") if in_place else df


def join_outer(inputs: list[DataFrame], key: str = "key", value: str = "value", in_place: bool = False) -> DataFrame:
    """Keys present in any input; an input without the key leaves a null slot.

    One aggregation finds the inputs that hold each key. Each input is padded with one
    null-valued row for every key it lacks, after which the full outer join is an inner
    join of the padded inputs: adaptive execution can split the partition of a hot key,
    which it cannot do for a full outer join. Rows with a null key never match; each
    appears once with only its own slot filled.
    """
    slots = _slots(inputs, key, value)
    names = [f"v{i}" for i in range(len(slots))]
    types = {n: s.schema[n].dataType for s, n in zip(slots, names)}
    present = [s.where(F.col("key").isNotNull()) for s in slots]
    flagged = [p.select("key", *(F.lit(i == j).alias(f"in{j}") for j in range(len(slots)))) for i, p in enumerate(present)]
    holders = reduce(lambda a, b: a.unionByName(b), flagged).groupBy("key").agg(*(F.max(f"in{j}").alias(f"in{j}") for j in range(len(slots))))
    padded = []
    for i, p in enumerate(present):
        missing = holders.where(~F.col(f"in{i}")).select("key", F.lit(None).cast(types[names[i]]).alias(names[i]))
        padded.append(_marked(p.unionByName(missing), in_place))
    joined = reduce(lambda a, b: a.join(b, "key", "inner"), padded)
    null_keys = [
        s.where(F.col("key").isNull()).select(
            "key", *[F.col(n) if n == names[i] else F.lit(None).cast(types[n]).alias(n) for n in names]
        )
        for i, s in enumerate(slots)
    ]
    return reduce(lambda a, b: a.unionByName(b), [joined.select("key", *names)] + null_keys)


def join_override(inputs: list[DataFrame], key: str = "key", value: str = "value", in_place: bool = False) -> DataFrame:
    """For each key, all rows of the rightmost input holding it: ``key, value``.

    The winning input per key comes from a partial/final aggregation (one row per key),
    then an equi-join on the key keeps that input's rows, duplicates included.
    """
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [
            d.select(F.col(key).alias("key"), F.col(value).alias("value"), F.lit(i).alias("_src"))
            for i, d in enumerate(inputs)
        ],
    )
    winner = tagged.groupBy("key").agg(F.max("_src").alias("_winner"))
    # Not "=", which would become part of the join key and so call for another partitioning.
    return tagged.join(_marked(winner, in_place), "key", "inner").where("_src >= _winner").select("key", "value")


def swap_key_value(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Exchange the key and value columns, other columns unchanged."""
    cols = [F.col(value).alias(key) if c == key else F.col(key).alias(value) if c == value else F.col(c) for c in df.columns]
    return df.select(*cols)


def union_inputs(inputs: list[DataFrame]) -> DataFrame:
    """All rows of all inputs (UNION ALL); listing an input twice repeats its rows."""
    return reduce(lambda a, b: a.unionByName(b), inputs)


def store_bucketed(df: DataFrame, table_name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as an external table bucketed and sorted by ``key`` and return it.

    Inputs stored with the same bucket count can later be joined bucket by bucket: the
    planner sees matching hash partitioning on both sides and inserts no exchange.
    """
    # Hash the rows to their buckets first, so each bucket is written by one task as one
    # file instead of every task writing a file into every bucket.
    (
        df.repartition(buckets, key)
        .write.mode("errorifexists")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table_name)
    )
    return df.sparkSession.table(table_name)


def join_copartitioned(tables: list[DataFrame], key: str = "key", value: str = "value", how: str = "inner") -> DataFrame:
    """Join of inputs stored by :func:`store_bucketed` with equal bucket counts: ``inner``,
    ``outer`` or ``override``, with the rows of the functions above.

    The sort-merge hint keeps the planner from broadcasting a small side, so the join
    runs bucket by bucket over the stored files with no exchange at all.
    """
    if how == "inner":
        return join_inner([t.hint("merge") for t in tables], key, value)
    if how not in ("outer", "override"):
        raise ValueError(f"unknown join: {how}")
    return (join_outer if how == "outer" else join_override)(tables, key, value, in_place=True)


def change_report(old: DataFrame, deliveries: list[DataFrame], key: str = "key", value: str = "value") -> DataFrame:
    """What ``deliveries`` change in ``old``: ``key, change, old_rows, new_rows``, one row
    per key of any input.

    The new version of a key is all its rows in the last input that has it. Its values are
    compared with the old ones by counts and two sums of hashes, in any order and without
    gathering them. Over inputs stored alike by :func:`store_bucketed` nothing is moved.
    """
    hashes = [F.xxhash64(F.lit(seed), F.col(value)).cast("decimal(20,0)") for seed in (0, 1)]
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [d.select(F.col(key).alias("key"), *(h.alias(f"h{i}") for i, h in enumerate(hashes)), F.lit(n).alias("src")) for n, d in enumerate([old, *deliveries])],
    )
    per_input = tagged.groupBy("key", "src").agg(F.count("*").alias("rows"), *(F.sum(f"h{i}").alias(f"h{i}") for i in (0, 1)))
    state = F.struct("rows", "h0", "h1")
    per_key = per_input.groupBy("key").agg(F.max(F.when(F.col("src") == 0, state)).alias("old"), F.max_by(state, "src").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("old") == F.col("new"), "same").otherwise("changed")
    return per_key.select(
        "key", change.alias("change"), F.coalesce("old.rows", F.lit(0)).cast("bigint").alias("old_rows"), F.col("new.rows").alias("new_rows")
    )
