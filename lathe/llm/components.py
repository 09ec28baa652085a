"""Connected components of a graph given as a table of links, in DataFrame operations.

Alternating large-star and small-star steps: every node hands its larger neighbours, then
its smaller ones, to the smallest node it knows. The links become stars around the
smallest node of each component after a few steps, whatever the graph's diameter, and no
step holds a node's neighbours together.

``spanning_stars`` shortens the work for graphs with numbers as nodes: each task first
replaces the links it reads by the stars that they form among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.store import stored

# Links that a task joins at a time; they and their index take about 100 MB.
TASK_LINKS = 1_000_000


def stars_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links (a, b) but the smallest of its component, with that one."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = index[: len(a)], index[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (root[x], root[y], x, y):
            np.minimum.at(new, side, least)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    below = root < np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def spanning_stars(links: DataFrame) -> DataFrame:
    """Fewer links with the same components, for ``links`` of two long columns."""
    schema = "a long, b long"
    edges = stored(links.toDF("a", "b").where("a <> b").distinct(), "all-links")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def stars() -> pa.RecordBatch:
            sides = [np.concatenate([x.column(i).to_numpy() for x in held]) for i in (0, 1)]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in stars_of(*sides)], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= TASK_LINKS:
                yield stars()
        if held:
            yield stars()

    return edges.coalesce(1 + edges.count() // TASK_LINKS).mapInArrow(joined, schema)


def _unfinished(edges: DataFrame) -> int:
    """Nodes that have two smaller neighbours, or smaller and larger ones; stars have none."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("lo", F.lit(0), F.lit(1))
    )
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up > 1 or up = 1 and down = 1").count()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``, a table
    of two columns of one type. Nulls and links of a node with itself are left out."""
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    while _unfinished(edges):
        both = edges.union(edges.select("lo", "hi"))
        smallest = both.groupBy("hi").agg(F.min("lo").alias("least")).select("hi", F.least("hi", "least").alias("least"))
        large = both.where("lo > hi").join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct()
        large = stored(large, "large-stars")
        smallest = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(smallest, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        edges = stored(small.union(smallest).distinct(), "small-stars")
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct()
    )
