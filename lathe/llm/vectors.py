"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vector space has its own codebook, and the pairs of codewords form a grid
of cells. A vector lives in the cell of its nearest codewords. To find its neighbours it
visits cells in the order of their distance from it, up to the distance at which
``RECALL`` of the neighbours are met; every pair met in a cell is verified by cosine in
double precision. That distance is measured in each run, for each pair of codebooks: on all
neighbours within a part of the sample, and on neighbours placed in random directions at
the similarity threshold, where they are the hardest to meet.

Exact copies are one class and take part once. Cells with many vectors are cut into
blocks, and of two blocks one visits the other, so a pair is met once. A block receives
its visitors in parts of a block's size, each in a group of its own, so no group holds
more than about two blocks, and links leave it as counts and a spanning forest, never as
pairs. Labels have codebooks by their size: codewords grow with the square root of a
label's vectors, in powers of two, and labels with equally many share a pair of codebooks,
fitted on a sample of ``SAMPLE_PER_CODEWORD`` of their vectors for each codeword.

Defined cases: vectors that are null, zero or hold a null or non-finite component, or have
a null label, link with nothing; so do vectors of different lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.components import connected_components, spanning_stars
from lathe.llm.store import stored
from lathe.runtime import table

SIMILARITY = 0.93
CELL_VECTORS = 1024
SAMPLE_PER_CODEWORD = 256
# Share of the neighbours at the similarity threshold that the visited cells must hold.
RECALL = 0.999


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means, started from points spread over the sample."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(axis=0)
    return np.unique(centres, axis=0)


def border_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How far each point is from the border to each codeword's region; 0 for its own."""
    squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    own = squares.argmin(axis=1)
    lengths = (centres**2).sum(axis=1)
    between = np.sqrt(np.maximum(lengths[:, None] + lengths - 2 * centres @ centres.T, 1e-12))
    away = (squares - squares[np.arange(len(points)), own][:, None]) / (2 * between[own])
    away[np.arange(len(points)), own] = 0
    return away


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> np.ndarray:
    """Cells of the grid by ascending distance, given the distances in both halves."""
    a, b = np.flatnonzero(first <= reach), np.flatnonzero(second <= reach)
    total = np.hypot(first[a][:, None], second[b])
    cells = a[:, None] * len(second) + b
    order = np.argsort(total, axis=None, kind="stable")
    return cells.ravel()[order][total.ravel()[order] <= reach]


def meeting_distances(x: np.ndarray, y: np.ndarray, half: int, books: list[np.ndarray]) -> np.ndarray:
    """How far the visitor in each pair of rows must reach to meet the other."""
    found, wide = [np.zeros(0)], len(books[1])
    for at in range(0, len(x), 2000):
        away = [[border_distances(p, b) for p, b in zip((v[:, :half], v[:, half:]), books)] for v in (x[at : at + 2000], y[at : at + 2000])]
        homes = [a.argmin(axis=1) * wide + b.argmin(axis=1) for a, b in away]
        rows = np.arange(len(homes[0]))
        to_x, to_y = (np.hypot(a[rows, h // wide], b[rows, h % wide]) for (a, b), h in zip(away[::-1], homes))
        found.append(np.where(homes[0] < homes[1], to_y, to_x))
    return np.concatenate(found)


def measured_reach(points: np.ndarray, half: int, books: list[np.ndarray], similarity: float) -> float:
    """The distance within which ``RECALL`` of the neighbours of unit rows are met."""
    pairs = np.argwhere(points[:1024] @ points[:8192].T >= similarity)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    pairs = pairs[:: len(pairs) // 20_000 + 1]
    within = meeting_distances(points[pairs[:, 0]], points[pairs[:, 1]], half, books)
    rng, placed = np.random.RandomState(0), []
    for _ in range(10):
        x = points[rng.randint(len(points), size=2000)]
        aside = rng.standard_normal(x.shape)
        aside -= (aside * x).sum(axis=1)[:, None] * x
        aside /= np.maximum(np.sqrt((aside**2).sum(axis=1)), 1e-30)[:, None]
        placed.append(meeting_distances(x, similarity * x + math.sqrt(1 - similarity**2) * aside, half, books))
    return max(float(np.quantile(d, RECALL)) for d in (within, np.concatenate(placed)) if len(d))


def unit_rows(vectors: list[bytes], width: int) -> np.ndarray:
    """Vectors of 32-bit floats as unit rows in double precision, padded to ``width``."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        x = np.frombuffer(v, "<f4").astype(np.float64)
        rows[i, : len(x)] = x / np.abs(x).max()
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None]


def links_of_block(block: pd.DataFrame, width: int, similarity: float) -> pd.DataFrame:
    """Counts of links and a spanning forest for the vectors that meet in one group. The
    block's own vectors are compared with each other only in its first group."""
    block = block.sort_values(["visits", "id"], ignore_index=True)
    x, copies, ids = unit_rows(block["vector"].tolist(), width), block["copies"].to_numpy(), block["id"].to_numpy()
    homes = int((~block["visits"]).sum())
    links, root = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    for at in range(homes if block["part"].iat[0] else 0, len(x), 512):
        near = x[at : at + 512] @ x[:homes].T >= similarity
        rows = np.arange(len(near))
        own = rows[at + rows < homes]
        near[own, at + own] = False
        links[at : at + 512] += near @ copies[:homes]
        visiting = at + rows >= homes
        links[:homes] += copies[at : at + 512][visiting] @ near[visiting]
        for i in np.flatnonzero(near.any(axis=1)):
            joined = np.unique(np.append(root[:homes][near[i]], root[at + i]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[np.argmin(ids[joined])]
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def meetings(index: DataFrame, block_vectors: int) -> DataFrame:
    """Which vectors of ``index`` (id, label, width, cells) meet: label, width, cell, block
    and part name a group; ``visits`` tells the visitors from the block's own vectors."""
    place = ["label", "width", "cell"]
    homes = index.select("id", "label", "width", F.element_at("cells", 1).alias("home"), "cells")
    counts = stored(
        homes.groupBy("label", "width", F.col("home").alias("cell")).agg(F.ceil(F.count("*") / block_vectors).alias("blocks")), "vector-cells"
    )
    visits = (
        homes.join(counts.withColumnRenamed("cell", "home"), ["label", "width", "home"])
        .select("id", "label", "width", "home", F.pmod(F.xxhash64("id"), "blocks").alias("home_block"), F.explode("cells").alias("cell"))
    )
    # Of two blocks, the lower visits the higher.
    higher = F.expr("(cell, block) > (home, home_block)")
    meets = F.expr("(cell, block) >= (home, home_block)")
    visitors = F.coalesce(F.sum(F.when(higher, F.col("n"))), F.lit(0))
    blocks = stored(
        visits.groupBy(*place, "home", "home_block").agg(F.count("*").alias("n")).join(counts, place)
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where(meets)
        .groupBy(*place, "block").agg(F.greatest(F.ceil(visitors / block_vectors), F.lit(1).cast("long")).alias("parts")),
        "vector-blocks",
    )
    own_part = F.array(F.pmod(F.xxhash64(F.lit(1), "id"), "parts"))
    every_part = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    return (
        visits.join(blocks, place).where(meets).withColumn("visits", higher)
        .select("id", *place, "block", F.explode(F.when(F.col("visits"), own_part).otherwise(every_part)).alias("part"), "visits")
    )


def near_duplicates(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``embeddings`` (vec_id,
    embedding, label); only vectors with equal labels are compared."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = embeddings.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding"))
    width_column = F.when(usable, F.size("embedding"))
    marked = vectors.select(
        "vec_id", "label", width_column.alias("width"), F.xxhash64("embedding").alias("mark"), F.hash("embedding").alias("check")
    )
    key = ["label", "width", "mark", "check"]
    classes = stored(
        marked.where("width is not null").groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes"
    )
    width = classes.agg(F.max("width")).first()[0]
    if width is None:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    words = F.pow(F.lit(2), F.round(F.log2(F.count("*") / CELL_VECTORS) / 2)).cast("int")
    large = stored(
        classes.groupBy("label", "width").agg(words.alias("words")).where("words > 2"), "large-labels"
    )
    sized = classes.join(large, ["label", "width"], "left").select(
        "id", "label", "width", "copies", F.coalesce("words", F.lit(2)).alias("words")
    )
    distinct = sized.join(vectors.select(F.col("vec_id").alias("id"), "embedding"), "id").dropDuplicates(["id"])
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))
    drawn = [(F.col("words") == w) & (draw < w * SAMPLE_PER_CODEWORD / n) for w, n in sized.groupBy("words").count().collect()]
    sample = distinct.where(reduce(or_, drawn)).select("words", draw.alias("draw"), "id", "embedding").toPandas().sort_values(["draw", "id"])
    half, books, reach = (width + 1) // 2, {}, {}
    for words, rows in sample.groupby("words"):
        points = unit_rows([np.asarray(v, "<f4").tobytes() for v in rows["embedding"]], width)
        books[words] = [fit_codebook(p, min(words, len(p))) for p in (points[:, :half], points[:, half:])]
        reach[words] = measured_reach(points, half, books[words], similarity)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.asarray(v, "<f4").tobytes() for v in batch.column("embedding").to_pylist()]
            for at in range(0, len(raw), 1000):
                part, x = batch.slice(at, 1000), unit_rows(raw[at : at + 1000], width)
                words, cells = part.column("words").to_numpy(), [[]] * len(x)
                for w in np.unique(words):
                    rows = np.flatnonzero(words == w)
                    away = [border_distances(p, b) for p, b in zip((x[rows, :half], x[rows, half:]), books[w])]
                    for i, a, b in zip(rows, *away):
                        cells[i] = nearest_cells(a, b, reach[w]).tolist()
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "label", "width", "copies")), pa.array(raw[at : at + 1000], pa.binary()), pa.array(cells, pa.list_(pa.int64()))],
                    names=["id", "label", "width", "copies", "vector", "cells"],
                )

    label = distinct.schema["label"].dataType.simpleString()
    index = stored(
        distinct.mapInArrow(placed, f"id long, label {label}, width int, copies long, vector binary, cells array<long>"), "vector-index"
    )
    met = meetings(index.drop("vector", "copies"), 2 * CELL_VECTORS).join(index.select("id", "copies", "vector"), "id")
    links = stored(
        met.groupBy("label", "width", "cell", "block", "part").applyInPandas(
            lambda pdf: links_of_block(pdf, width, similarity), "id long, links long, root long"
        ),
        "vector-links",
    )
    groups_of = connected_components(spanning_stars(links.select("id", "root")))
    found = links.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = stored(
        classes.join(found, "id", "left").join(groups_of.withColumnRenamed("node", "id"), "id", "left").select(
            *(F.col(c).alias(f"_{c}") for c in key), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector-results",
    )
    same = [F.col(c) == F.col(f"_{c}") for c in key]
    return marked.join(of_class, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_duplicates(table(spark, tables_dir, "embeddings"))
