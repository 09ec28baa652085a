"""K-means clusters of embeddings in exact integer arithmetic, with geometric bounds.

Vectors are turned into integers, so sums, distances and ties are exact and the result
depends neither on the order of rows nor on how they are partitioned. Each vector carries
an upper bound on the distance to its own centroid and a lower bound on the distance to
all others. When centroids move, the upper bound grows by the drift of the own centroid.
The lower bound would have to shrink by the largest drift of the others; planar geometry
lets it shrink by less: the vectors of a cluster lie in a sphere, and a centroid that moves
sideways or away comes no nearer to any point of that sphere by its whole drift. Vectors
whose bounds still settle the nearest centroid are left alone, the others are compared with
every centroid.

A round is one pass over the stored vectors, which writes them with their new bounds; each
task adds one row with its sums, and only sums over all tasks reach the driver. Tables of
earlier rounds are removed as soon as nothing reads them.

Defined cases: vectors of another length and vectors that are null or hold a null or
non-finite component are left out; components are limited to the range in which a squared
distance fits 64 bits (131,072 before scaling, for 64 components); with fewer vectors than
clusters every vector starts one; rows with equal ids are vectors of their own, and those
with a null id start no cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.store import remove_own
from lathe.runtime import fresh_dir, table

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
SEED = 3
STATE = "vec_id long, vector binary, cluster int, upper double, lower double, distance long, totals array<long>, radii array<double>"
# Bounds are floating-point numbers; this share of them covers their rounding errors.
MARGIN = 1e-9


@dataclass(frozen=True)
class Move:
    """Centroids of a round, how far each drifted to get there, and by how much the lower
    bounds of each cluster's vectors must shrink for it."""

    centroids: np.ndarray
    drift: np.ndarray
    shrink: np.ndarray


def approach_limits(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, the most that any other centroid can have come nearer to a point
    within ``radii`` of the cluster's old centroid.

    Seen from the middle of a centroid's way, a point at angle t to the direction of the
    way has come nearer by at most drift * cos(t). The sphere spans the angle
    asin(radius / distance) around its centre, which bounds t from below.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    way = new - old
    drift = np.sqrt((way**2).sum(axis=1))
    limits = np.zeros(len(old))
    for j in np.flatnonzero(drift > 0):
        to_centre = old - (old[j] + new[j]) / 2
        distance = np.maximum(np.sqrt((to_centre**2).sum(axis=1)), 1e-300)
        angle = np.arccos(np.clip(to_centre @ way[j] / (distance * drift[j]), -1, 1))
        nearest = angle - np.arcsin(np.minimum(1, radii / distance))
        nearest[radii >= distance] = 0
        nearer = drift[j] * np.cos(np.clip(nearest, 0, np.pi / 2))
        nearer[j] = 0
        limits = np.maximum(limits, nearer)
    return limits * (1 + MARGIN)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows to each centroid."""
    result = np.empty((len(x), len(centroids)), dtype=np.int64)
    for k, centroid in enumerate(centroids):
        away = x - centroid
        result[:, k] = np.einsum("ij,ij->i", away, away)
    return result


def settle(x: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, move: Move) -> tuple[np.ndarray, ...]:
    """The nearest centroid and new bounds of each row of ``x``; equal distances go to the
    smaller number."""
    upper, lower, cluster = upper + move.drift[cluster], lower - move.shrink[cluster], cluster.copy()
    open_rows = np.flatnonzero(upper * (1 + MARGIN) >= lower)
    own = x[open_rows] - move.centroids[cluster[open_rows]]
    upper[open_rows] = np.sqrt(np.einsum("ij,ij->i", own, own).astype(np.float64))
    open_rows = open_rows[upper[open_rows] * (1 + MARGIN) >= lower[open_rows]]
    squares = squared_distances(x[open_rows], move.centroids)
    rows, nearest = np.arange(len(squares)), squares.argmin(axis=1)
    cluster[open_rows], upper[open_rows] = nearest, np.sqrt(squares[rows, nearest].astype(np.float64))
    others = squares.astype(np.float64)
    others[rows, nearest] = np.inf
    lower[open_rows] = np.sqrt(others.min(axis=1)) if len(open_rows) else 0
    return cluster, upper, lower


def _advance(state: DataFrame, move: Move, last: bool) -> DataFrame:
    """The vectors after a round, and one row of sums for each task."""
    clusters, width = move.centroids.shape

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, width + 2), dtype=np.int64)  # rows, squared distances, components
        radii = np.zeros(clusters)
        schema = None
        for batch in batches:
            if not len(batch):
                continue
            schema = batch.schema
            x = np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i4").reshape(-1, width).astype(np.int64)
            cluster, upper, lower = settle(x, *(batch.column(c).to_numpy() for c in ("cluster", "upper", "lower")), move)
            distance = np.zeros(len(x), dtype=np.int64)
            if last:
                away = x - move.centroids[cluster]
                distance = np.einsum("ij,ij->i", away, away)
            for k in np.unique(cluster):
                own = cluster == k
                totals[k] += np.concatenate([[own.sum(), distance[own].sum()], x[own].sum(axis=0)])
                radii[k] = max(radii[k], upper[own].max() * (1 + MARGIN))
            columns = [batch.column("vec_id"), batch.column("vector"), *map(pa.array, (cluster.astype(np.int32), upper, lower, distance))]
            columns += [pa.nulls(len(x), schema.field(c).type) for c in ("totals", "radii")]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
        if schema is not None:
            sums = {"totals": [totals.ravel().tolist()], "radii": [radii.tolist()]}
            yield pa.RecordBatch.from_arrays([pa.array(sums.get(f.name, [None]), f.type) for f in schema], schema=schema)

    return state.where("totals is null").mapInArrow(moved, STATE)


def _sums(state: DataFrame, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sums and largest radii over the tasks of a round, as Python integers and floats."""
    tasks = state.where("totals is not null")
    totals, radii = np.zeros(shape[0] * shape[1], dtype=object), np.zeros(shape[0])
    added = tasks.select(F.posexplode("totals").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(28,0)")).alias("x"))
    for row in added.collect():
        totals[row.at] = int(row.x)
    for row in tasks.select(F.posexplode("radii").alias("at", "x")).groupBy("at").agg(F.max("x").alias("x")).collect():
        radii[row.at] = row.x
    return totals.reshape(shape), radii


def integer_vectors(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """vec_id and the usable vectors of ``embeddings`` (vec_id, embedding) as floors of
    ``scale`` times each component, an array of 32-bit integers."""
    limit = 1 << min(30, (63 - (components - 1).bit_length()) // 2 - 1)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(1 - limit), F.least(F.lit(limit - 1), F.floor(x.cast("double") * scale))).cast("int"))
    return embeddings.where((F.size("embedding") == components) & finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows before the first round: bounds that settle nothing."""
    for batch in batches:
        n = len(batch)
        vectors = pa.array([np.asarray(v, "<i4").tobytes() for v in batch.column("vector").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), vectors, pa.array(np.zeros(n, np.int32)), pa.array(np.full(n, np.inf)), pa.array(np.zeros(n)),
             pa.array(np.zeros(n, np.int64)), pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.float64()))],
            names=["vec_id", "vector", "cluster", "upper", "lower", "distance", "totals", "radii"],
        )


def cluster_vectors(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, scale: int = SCALE, seed: int = SEED
) -> DataFrame:
    """One row per usable vector: vec_id, cluster, distance (squared, to the cluster's
    centroid), cluster_inertia and inertia (the sums of these distances over the cluster
    and over all vectors) and centroid_sha256."""
    spark, folder = embeddings.sparkSession, fresh_dir(embeddings.sparkSession, "clusters")

    def kept(state: DataFrame, name: str) -> DataFrame:
        state.write.parquet(f"{folder}/{name}")
        return spark.read.schema(STATE).parquet(f"{folder}/{name}")

    vectors = integer_vectors(embeddings, components, scale)
    state = kept(vectors.mapInArrow(_packed, STATE), "start")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = state.where("vec_id is not null").orderBy(order, "vec_id", "vector").limit(clusters).select("vector").collect()
    if not starts:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([np.frombuffer(r.vector, "<i4") for r in starts], dtype=np.int64)
    move, shape = Move(centroids, np.zeros(len(starts)), np.zeros(len(starts))), (len(starts), components + 2)
    before = "start"
    for k in range(rounds + 1):
        state = kept(_advance(state, move, last=k == rounds), f"round-{k}")
        totals, radii = _sums(state, shape)
        remove_own(spark, f"{folder}/{before}")
        before = f"round-{k}"
        if k < rounds:
            means = [[x // row[0] for x in row[2:]] if row[0] else old for row, old in zip(totals.tolist(), move.centroids.tolist())]
            new = np.array(means, dtype=np.int64)
            drift = np.sqrt(((new - move.centroids).astype(np.float64) ** 2).sum(axis=1)) * (1 + MARGIN)
            move = Move(new, drift, approach_limits(move.centroids, new, radii))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in move.centroids.tolist()]
    summary = spark.createDataFrame(
        [(k, int(totals[k, 1]), int(totals[:, 1].sum()), digest) for k, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    rows = state.where("totals is null").select("vec_id", "cluster", "distance")
    return rows.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable embedding."""
    return cluster_vectors(table(spark, tables_dir, "embeddings"))
