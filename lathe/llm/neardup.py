"""Near-duplicate documents by word shingles: banding, verification, union-find.

Documents with equal shingle sets are one class and take part once. Classes that share a
band of their SuperMinHash signatures are candidates, and candidates of candidates form a
family. Each family's texts meet in one task, which compares sets in full, most similar
first, and skips pairs that its union-find has already joined; what leaves the task is a
forest of links, never all pairs.

A family may hold a third of the corpus, so families are cut into blocks. Every block also
gets a few pivots of the family, which join most documents of all blocks into one group.
Documents left outside the family's largest group then meet every block. So no link of a
family is lost, though no task ever holds more than two blocks.

Defined cases: a null or empty text has no shingles and links with nothing; a text of
fewer words than a shingle is one shingle; repeated rows link with one another; rows with
a null id are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.llm.components import connected_components, spanning_stars
from lathe.llm.shingles import WORDS, band_keys, band_rows, shingle_sets, signatures
from lathe.llm.store import stored
from lathe.llm.words import mix
from lathe.runtime import table

PERCENT = 85
BLOCK = 1000
PIVOTS = 24
# Signatures estimate a similarity within 0.03, so verification starts well below.
SLACK = 0.15


def sketches(texts: Column, words: int, rows: int) -> Column:
    """Number of shingles, a 128-bit fingerprint of the set, and its band keys."""

    @F.arrow_udf("struct<n:bigint,sum:bigint,xor:bigint,bands:array<bigint>>")
    def sketched(column: pa.Array) -> pa.Array:
        n, total, xor, bands, held = [], [], [], [], []

        def flush() -> None:
            keys = band_keys(signatures(held), rows).view(np.int64)
            bands.extend(k if len(s) else [] for k, s in zip(keys, held))
            held.clear()

        for s in shingle_sets(column, words):
            mixed = mix(s)
            n.append(len(s))
            total.append(int(mixed.sum(dtype=np.uint64).view(np.int64)))
            xor.append(int(np.bitwise_xor.reduce(mixed).view(np.int64)) if len(s) else 0)
            held.append(s)
            if len(held) == 500:
                flush()
        if held:
            flush()
        return pa.StructArray.from_arrays(
            [*(pa.array(x, pa.int64()) for x in (n, total, xor)), pa.array(bands, pa.list_(pa.int64()))], names=["n", "sum", "xor", "bands"]
        )

    return sketched(texts)


class Forest:
    """Union-find over positions; the root of a tree is its smallest position."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def links_of_group(ids: list[int], groups: list[int], visits: list[bool], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between documents that meet in a task, without those that follow from
    others. Documents with equal ``groups`` are joined already. If some documents are
    visitors, only they are compared with the rest."""
    forest, first = Forest(len(ids)), {}
    for i, g in enumerate(groups):
        forest.join(i, first.setdefault(g, i))
    links, visiting = [], np.array(visits)
    drafts = signatures(sets).astype(np.uint16)
    for i in np.flatnonzero(visiting) if visiting.any() else range(1, len(ids)):
        others = np.flatnonzero(~visiting) if visiting.any() else np.arange(i)
        guess = (drafts[others] == drafts[i]).mean(axis=1)
        order = np.argsort(-guess, kind="stable")
        others = others[order[guess[order] >= percent / 100 - SLACK]]
        for j in others.tolist():
            if forest.root(i) != forest.root(j) and similar(sets[i], sets[j], percent):
                forest.join(i, j)
                links.append((ids[i], ids[j]))
    return links


def grouped_links(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows sorted by ``meeting``: the links found in each meeting."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, links = None, [], []
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            for row in zip(*(batch.column(c).to_pylist() for c in ("meeting", "id", "joined", "visits")), sets):
                if row[0] != now:
                    links += links_of_group(*map(list, zip(*rows)), percent) if len(rows) > 1 else []
                    now, rows = row[0], []
                rows.append(row[1:])
            if len(links) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
                links = []
        links += links_of_group(*map(list, zip(*rows)), percent) if len(rows) > 1 else []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    return found


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for ``documents`` (doc_id, text)."""
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    marks = stored(
        texts.select("doc_id", sketches(F.col("text"), words, band_rows(percent / 100)).alias("s")).select("doc_id", "s.*"), "shingle-marks"
    )
    classes = marks.where("n > 0").groupBy("n", "sum", "xor").agg(F.min("doc_id").alias("id"))
    classes = stored(classes, "shingle-classes")
    bands = stored(
        marks.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")), "shingle-bands",
    )
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    families = connected_components(spanning_stars(bands.join(shared, "band").select("id", "first")))
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    placed = stored(families.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("family"), "size"), "families")

    of_block = F.struct("family", "block", F.lit(0).cast("long").alias("chunk"))
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    candidates = stored(
        texts.dropDuplicates(["doc_id"]).join(placed, F.col("doc_id") == F.col("id")).select("id", "family", "size", blocks.alias("blocks"), own.alias("own"), "text"),
        "candidates",
    )
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64(F.lit(1), "id"), "size") < PIVOTS)
    first_meetings = candidates.withColumn(
        "block", F.explode(F.when(pivot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own")))
    ).select(of_block.alias("meeting"), "id", F.col("id").alias("joined"), F.lit(False).alias("visits"), "text")
    links = stored(_meet(first_meetings, words, percent), "near-links")

    large = candidates.where("blocks > 1")
    if not large.isEmpty():
        joined = connected_components(spanning_stars(links))
        grouped = stored(
            large.select("id", "family").join(joined, F.col("id") == F.col("node"), "left")
            .select("id", "family", F.coalesce("component", "id").alias("joined")), "block-groups",
        )
        counts = grouped.groupBy("family", "joined").agg(F.count("*").alias("n"))
        main = counts.groupBy("family").agg(
            F.max_by("joined", F.struct("n", "joined")).alias("main"), F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("chunks")
        )
        state = stored(grouped.join(main.where("chunks > 0"), "family").select("id", "joined", "main", "chunks"), "block-state")
        known = large.join(state, "id")
        chunk = F.pmod(F.xxhash64(F.lit(2), "id"), "chunks")
        zero = F.lit(0).cast("long")
        hosts = known.select(
            "*", F.col("own").alias("block"), F.explode(F.sequence(zero, F.col("chunks") - 1)).alias("chunk"), F.lit(False).alias("visits")
        )
        visitors = known.where("joined <> main").select(
            "*", F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block"), chunk.alias("chunk"), F.lit(True).alias("visits")
        )
        second_meetings = hosts.union(visitors.select(*hosts.columns)).select(
            F.struct("family", "block", "chunk").alias("meeting"), "id", "joined", "visits", "text"
        )
        links = links.union(stored(_meet(second_meetings, words, percent), "more-near-links"))

    components = connected_components(spanning_stars(links))
    of_class = stored(
        classes.join(components, F.col("id") == F.col("node"), "left")
        .select(*(F.col(c).alias(f"_{c}") for c in ("n", "sum", "xor")), F.coalesce("component", "id").alias("component_id")), "near-components",
    )
    same = [F.col(c) == F.col(f"_{c}") for c in ("n", "sum", "xor")]
    component = F.coalesce("component_id", "doc_id")
    return marks.drop("bands").join(of_class, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def _meet(meetings: DataFrame, words: int, percent: int) -> DataFrame:
    key = F.xxhash64("meeting")
    dealt = meetings.withColumn("meeting", key).repartition("meeting").sortWithinPartitions("meeting", "id")
    return dealt.mapInArrow(grouped_links(words, percent), T.StructType([T.StructField(c, T.LongType()) for c in "ab"]))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, columns unchanged. Rows with a null id, and rows that
    share an id but not the text, are documents of their own."""
    text_marks = [F.xxhash64("text").alias("_mark"), F.hash("text").alias("_check")]
    marks = documents.select("doc_id", *text_marks)
    unclear = marks.groupBy("doc_id").agg(F.min("_mark").alias("least"), F.max("_mark").alias("most")).where("doc_id is null or least <> most")
    if unclear.isEmpty():
        rows = documents.withColumn("_row", F.col("doc_id"))
    else:
        # Numbers in the order of the ids, so that the smallest id of a group still stays.
        ordered = marks.distinct().orderBy(F.col("doc_id").asc_nulls_last(), "_mark", "_check")
        numbers = stored(ordered.select(F.col("doc_id").alias("_id"), "_mark", "_check", F.monotonically_increasing_id().alias("_row")), "row-numbers")
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_marks[0] == F.col("_mark")) & (text_marks[1] == F.col("_check"))
        rows = stored(documents.join(numbers, same).select(*(documents[c] for c in documents.columns), "_row"), "numbered-documents")
    kept = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent).where("kept").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*documents.columns)
