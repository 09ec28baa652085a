"""Importance resampling of documents towards a target text distribution.

The features of a text are its runs of 1 to ``LENGTHS`` words, hashed into buckets by the
CRC-32 of their bytes. A bucket that is more frequent in the target texts than in the
documents has a positive gain; a document's weight is the sum of the gains of its features.
Weights plus Gumbel noise, seeded by the document id, rank the documents, and the best
share of them is a sample in proportion to their importance.

Each text is scanned once, reduced to words with one blank before each, and the running CRC
at every word border is kept. The CRC of any run of words follows from the two at its ends:
shifted by the length of the run, the first cancels what came before it (a linear map over
GF(2), looked up byte by byte). So longer runs cost no more than single words.

Buckets are counted by task and added up in Spark; gains, one for each bucket, are all that
reaches the driver. Ranks come from a range sort and the sizes of its partitions.

Defined cases: a null or empty text, or one without words, has no features and weight 0;
empty target texts make all documents compete by the documents' own frequencies; rows with
equal ids share their noise and are ranked one after the other; a null id counts as empty.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.llm.store import stored
from lathe.runtime import table

LENGTHS = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# Runs of fewer bytes have their shifts in one table.
SHORT = 64
_POLYNOMIAL = 0xEDB88320
# Letters in lower case, digits and all bytes of characters beyond ASCII; others separate.
_NORMAL = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


@lru_cache(maxsize=256)
def shift_table(length: int) -> np.ndarray:
    """What ``length`` more bytes make of each byte of a CRC: four rows of 256 values, to be
    combined by exclusive or."""
    if length == 1:
        values = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            values = np.where(values & 1, values >> 1 ^ np.uint32(_POLYNOMIAL), values >> 1)
        return np.stack([values, *(np.arange(256, dtype=np.uint32) << np.uint32(s) for s in (0, 8, 16))])
    half = shifted(shift_table(length // 2), length // 2)
    return shifted(half, 1) if length % 2 else half


def shifted(crcs: np.ndarray, length: int) -> np.ndarray:
    """CRCs after ``length`` zero bytes, without the inversions at start and end."""
    at = shift_table(length)
    return at[0][crcs & 255] ^ at[1][crcs >> 8 & 255] ^ at[2][crcs >> 16 & 255] ^ at[3][crcs >> 24]


@lru_cache(maxsize=1)
def short_shifts() -> np.ndarray:
    """The tables of all lengths below SHORT; those for 0 and SHORT are zero."""
    none = np.zeros((4, 256), dtype=np.uint32)
    return np.stack([none, *map(shift_table, range(1, SHORT)), none])


def run_checksums(words: list[bytes], longest: int) -> np.ndarray:
    """The CRC-32 of every run of 1 to ``longest`` of the words, joined by one blank."""
    if not words:
        return np.empty(0, np.uint32)
    ends = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    places = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    blank = ~ends[:-1]  # the blank before each word belongs to what is cancelled
    before = ~(shift_table(1)[0][(blank ^ 32) & 255] ^ blank >> 8)
    found = []
    for n in range(1, min(longest, len(words)) + 1):
        lengths = places[n:] - places[:-n] - 1
        runs, starts, at = ends[n:].copy(), before[: len(before) - n + 1], np.minimum(lengths, SHORT)
        for byte in range(4):
            runs ^= short_shifts()[at, byte, starts >> np.uint32(8 * byte) & 255]
        for i in np.flatnonzero(lengths >= SHORT):
            runs[i] ^= shifted(starts[i], int(lengths[i]))
        found.append(runs)
    return np.concatenate(found)


def features(text: Column, longest: int = LENGTHS, buckets: int = BUCKETS) -> Column:
    """The number of words of a text, and the buckets of its features as 32-bit integers."""

    @F.arrow_udf("struct<n_words:bigint,buckets:binary>")
    def found(texts: pa.Array) -> pa.Array:
        counts, held = [], []
        for text in texts:
            words = (text.as_py() or "").encode().translate(_NORMAL).split()
            counts.append(len(words))
            held.append((run_checksums(words, longest) % np.uint32(buckets)).astype("<u4").tobytes())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(held, pa.binary())], names=["n_words", "buckets"])

    return found(text)


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in the column ``buckets``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for held in batch.column(0):
                total += np.bincount(np.frombuffer(held.as_py(), "<u4"), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    result = np.zeros(buckets, dtype=np.int64)
    for row in rows.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row.bucket] = row.n
    return result


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the source, each
    bucket counted once more than it occurs."""
    n, m = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * n / ((s + 1) * m))) for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, the same for a document in every run."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(
    documents: DataFrame, targets: DataFrame, longest: int = LENGTHS, buckets: int = BUCKETS,
    min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """doc_id, n_features, weight, score and rank for each row of ``documents`` (doc_id,
    text). ``rank`` is null for documents that are not drawn; ``targets`` has a column text."""
    hashed = stored(
        documents.select(F.col("doc_id").cast("long"), features(F.col("text"), longest, buckets).alias("f")).select("doc_id", "f.*"), "features"
    )
    wanted = targets.select(features(F.col("text"), longest, buckets).alias("f")).select("f.buckets")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            found = [np.frombuffer(x.as_py(), "<u4") for x in batch.column("buckets")]
            weights = np.array([gains[x].sum() for x in found], dtype=np.int64)
            scores = weights + np.array([noise(i, seed) for i in ids], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), *map(pa.array, (np.array([len(x) for x in found], dtype=np.int64), weights, scores))],
                names=["doc_id", "n_words", "n_features", "weight", "score"],
            )

    fields = ("doc_id", "n_words", "n_features", "weight", "score")
    scored = stored(hashed.mapInArrow(weighed, T.StructType([T.StructField(c, T.LongType()) for c in fields])), "document-scores")
    results = ("doc_id", "n_features", "weight", "score")
    in_order = [F.col("score").desc(), F.col("doc_id").asc()]
    # The number of a row holds its partition in the upper bits and its place there below.
    ordered = stored(
        scored.where(F.col("n_words") >= min_words).repartitionByRange(*in_order).sortWithinPartitions(*in_order)
        .select(*results, F.monotonically_increasing_id().alias("at")), "ranked-documents",
    )
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    drawn = ordered.count() * percent // 100
    rank = F.col("start") + place + 1
    ranked = ordered.join(F.broadcast(starts), part == F.col("part")).select(*results, F.when(rank <= drawn, rank).alias("rank"))
    return ranked.union(scored.where(F.col("n_words") < min_words).select(*results, F.lit(None).cast("long")))


def resampling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn to resemble the benchmark texts, and the scores of all."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
