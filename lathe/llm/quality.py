"""Quality rules: fixed text statistics plus a calibrated n-gram classifier.

A document fails the base rules when it has too few words or when too many of its words
lie in five-word runs that the text repeats. The others are judged by a logistic
regression over hashed word 1- and 2-grams and character 3-grams, trained on labelled
rows; its score is calibrated to a probability on rows held out from training, and fixed
thresholds decide. Training uses at most ``max_rows`` labelled documents (whole texts,
chosen by a hash of their id); scoring reads every text in Arrow batches.

Defined cases: a null or empty text has no words and fails the base rules; rows with a
null quality label don't train; with no usable labels, or labels of one class only, the
classifier keeps everything that passes the base rules. Repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.llm.words import Scan, covered, scan, windows
from lathe.runtime import table

BINS = 1 << 12  # hashed features of each family
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\x0b\x0c\r"
STATS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class Rules:
    """Thresholds of the decision; the defaults suit prose."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class Model:
    """Weights of word and character features, and the calibration of their sum."""

    words: np.ndarray
    chars: np.ndarray
    slope: float
    offset: float

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))


KEEP_ALL = Model(np.zeros(BINS), np.zeros(BINS), 0.0, 50.0)


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over [start, end), zero where end <= start."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[np.maximum(start, end)] - total[start]


def _word_bins(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - 12)
    return (hashes >> shift).astype(np.int32), (windows(hashes, 2) >> shift).astype(np.int32)


def _char_bins(data: np.ndarray) -> np.ndarray:
    wide = data.astype(np.uint32)
    return ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int32)


def _repeated_in_text(s: Scan, hashes: np.ndarray) -> np.ndarray:
    """Words in runs of REPEAT_WINDOW words that occur twice or more in their text."""
    runs = windows(hashes, REPEAT_WINDOW)
    text = s.text_of_word
    inside = text[: len(runs)] == text[REPEAT_WINDOW - 1 :] if len(runs) else np.empty(0, bool)
    at = np.flatnonzero(inside)
    keys = runs[at] ^ (text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    hits = np.zeros(len(runs), dtype=bool)
    hits[at[order[1:][same]]] = True
    hits[at[order[:-1][same]]] = True
    return covered(hits, REPEAT_WINDOW) if len(runs) else np.zeros(len(hashes), dtype=bool)


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return len(lines) - len(set(lines))


def judge(text: Column, model: Model = KEEP_ALL, rules: Rules = Rules()) -> Column:
    """A struct with the statistics of a text, ``base_failed``, ``probability`` (of good
    quality, from the classifier) and ``kept``."""
    symbols = np.zeros(256, dtype=bool)
    symbols[[ord(c) for c in SYMBOLS]] = True

    @F.arrow_udf(f"struct<{STATS.replace(' bigint', ':bigint')},base_failed:boolean,probability:double,kept:boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        parts = []
        for s in scan(texts):
            hashes = s.hashes()
            first, last = s.word_offsets[:-1], s.word_offsets[1:]
            begin, end = s.offsets[:-1], s.offsets[1:]
            n = last - first
            characters = np.concatenate([[0], np.cumsum((s.data & 0xC0) != 0x80)])
            repeated = _sums(_repeated_in_text(s, hashes), first, last)
            single, double = _word_bins(hashes)
            chars = _char_bins(s.data) if len(s.data) > 2 else np.empty(0, np.int32)
            margin = (
                (_sums(model.words[single], first, last) + _sums(model.words[double], np.minimum(first, len(double)), last - 1)) / np.maximum(1, 2 * n - 1)
                + _sums(model.chars[chars], np.minimum(begin, len(chars)), np.maximum(0, end - 2)) / np.maximum(1, end - begin - 2)
            )
            failed = (n < rules.min_words) | (100 * repeated > rules.max_repeat_percent * n)
            probability = model.probability(margin)
            parts.append([
                n, _sums(characters[s.ends] - characters[s.starts], first, last), _sums(symbols[s.data], begin, end),
                repeated, failed, probability, ~failed & (probability >= rules.min_probability),
            ])
        if not parts:
            parts = [[np.empty(0, np.int64)] * 4 + [np.empty(0, bool), np.empty(0), np.empty(0, bool)]]
        n, word_chars, n_symbols, repeated, failed, probability, kept = (np.concatenate(x) for x in zip(*parts))
        lines = np.fromiter((_repeated_lines(t.as_py()) for t in texts), dtype=np.int64, count=len(texts))
        return pa.StructArray.from_arrays(
            [pa.array(x) for x in (n, word_chars, n_symbols, lines, repeated, failed, probability, kept)],
            names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "probability", "kept"],
        )

    return judged(text)


@F.arrow_udf(T.BinaryType())
def features(texts: pa.Array) -> pa.Array:
    """Relative frequencies of the hashed features, as (bin, frequency) pairs in bytes."""
    out = []
    for s in scan(texts):
        single, double = _word_bins(s.hashes())
        for i in range(s.rows):
            a, b = s.word_offsets[i], s.word_offsets[i + 1]
            c, d = s.offsets[i], s.offsets[i + 1]
            of_words = np.bincount(np.concatenate([single[a:b], double[a : max(a, b - 1)]]), minlength=BINS)
            of_chars = np.bincount(_char_bins(s.data[c:d]) if d - c > 2 else np.empty(0, np.int32), minlength=BINS)
            x = np.concatenate([of_words / max(1, 2 * (b - a) - 1), of_chars / max(1, d - c - 2)])
            at = np.flatnonzero(x)
            out.append(at.astype("<u2").tobytes() + x[at].astype("<f4").tobytes())
    return pa.array(out, type=pa.binary())


def _dense(rows: list[bytes]) -> np.ndarray:
    x = np.zeros((len(rows), 2 * BINS), dtype=np.float32)
    for i, row in enumerate(rows):
        n = len(row) // 6
        x[i, np.frombuffer(row, "<u2", n)] = np.frombuffer(row, "<f4", n, offset=2 * n)
    return x


def _descend(x: np.ndarray, y: np.ndarray, ridge: float, steps: int) -> np.ndarray:
    """Logistic regression with a ridge penalty by accelerated gradient descent; both
    classes weigh the same. The last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum())).astype(np.float32)
    rate = 4 / float(((x * x).sum(axis=1) * weight).sum() + 4 * ridge)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - y) * weight
        new = ahead - rate * (error.astype(np.float32) @ x + ridge * ahead)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def fit(rows: list[bytes], good: np.ndarray) -> Model:
    """Train on two thirds of the rows and calibrate on the rest. ``rows`` are values of
    ``features``, ``good`` is 1 for good quality and 0 for poor."""
    good = np.asarray(good, dtype=np.float32)
    held = np.arange(len(good)) % 3 == 2
    if min((good[~held] > 0).sum(), (good[~held] <= 0).sum()) == 0:
        return KEEP_ALL
    x = _dense(rows)
    scale = 1 / (np.sqrt((x[~held] ** 2).mean(axis=0)) + 1e-3)
    w = _descend(x[~held] * scale, good[~held], ridge=1e-3, steps=300)
    weights = w[:-1] * scale
    if not 0 < good[held].sum() < held.sum():
        held = ~held
    margin = (x[held] @ weights).astype(np.float64)
    # Targets a little inside 0 and 1 keep the calibration finite on separable rows.
    above, below = good[held].sum(), held.sum() - good[held].sum()
    target = np.where(good[held] > 0, (above + 1) / (above + 2), 1 / (below + 2))
    a, b = 1.0, float(w[-1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -50, 50)))
        v = p * (1 - p) + 1e-9
        step = np.linalg.solve(
            [[(v * margin**2).sum() + 1e-6, (v * margin).sum()], [(v * margin).sum(), v.sum() + 1e-6]],
            [((p - target) * margin).sum(), (p - target).sum()],
        )
        size = min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
        a, b = a - size * step[0], b - size * step[1]
    return Model(weights[:BINS].astype(np.float64), weights[BINS:].astype(np.float64), float(a), float(b))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 3000) -> Model:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    ``documents`` has doc_id and text, ``labels`` has doc_id and quality (1 good, 0 poor).
    The sample is bounded, so it may be broadcast and its features may be collected.
    """
    chosen = (
        labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    )
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", features("text").alias("x")).toPandas().sort_values(["doc_id", "quality"])
    )
    order = np.random.RandomState(7).permutation(len(rows))
    return fit(rows["x"].iloc[order].tolist(), rows["quality"].to_numpy()[order])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and decision for every document of a tables folder."""
    documents = table(spark, tables_dir, "documents")
    model = train(documents, table(spark, tables_dir, "labels"))
    return documents.select("doc_id", judge(F.col("text"), model).alias("q")).select(
        "doc_id", *(f"q.{x.split()[0]}" for x in STATS.split(", ")), "q.base_failed", "q.kept", "q.probability"
    )


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the rules, columns unchanged."""
    model = train(documents, table(spark, tables_dir, "labels"))
    judged = documents.withColumn("_quality", judge(F.col("text"), model))
    return judged.where("_quality.kept").select(*documents.columns)
