"""Remove word sequences that occur more than once in a corpus.

Every run of ``WINDOW`` words that also starts elsewhere is a repeat, and all words under
repeats go. The search works on groups of suffixes (word positions with what follows them)
that share a prefix, lengthened only where a group still has several members, which is how
a suffix tree is cut into subtrees that fit in memory:

1. Each window names the least of the short prefixes in it, so equal windows name equal
   ones. Only the suffixes named become rows, about one in fifteen.
2. Groups of one suffix are leaves of the tree and end here.
3. The others are lengthened to all the words of the windows that named them. Groups that
   still have several members are deep nodes: all their windows are repeats.
4. What is left lies at the edge of a repeat. For these suffixes, and one member of each
   deep node, the texts give the single windows, which are grouped in turn.

All groups are counted by partial aggregation and joined back by key, so a passage that
fills the corpus never meets in one task. Texts travel compressed.

Defined cases: a null text has no words; texts shorter than a window lose nothing; all
copies of a repeated row or text are removed, as each repeats the others; rows with a null
id are left out; rows with equal ids are different documents and must not occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.llm.store import stored
from lathe.llm.words import Scan, covered, mix, scan, windows
from lathe.runtime import table

WINDOW = 35
PREFIX = 8

_LONG, _INT = T.LongType(), T.IntegerType()


def _rows(**fields: T.DataType) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(n, t) for n, t in fields.items()]))


class Runs:
    """Runs of windows that name the same suffix, for a block of texts."""

    def __init__(self, s: Scan):
        hashes = s.hashes()
        self.windows = windows(hashes, WINDOW)
        n, text = len(self.windows), s.text_of_word
        prefixes = windows(hashes, PREFIX)
        # The prefix's fingerprint with its position in the low half, so the first of equals wins.
        least = prefixes >> np.uint64(32) << np.uint64(32) | np.arange(len(prefixes), dtype=np.uint64)
        span, done = WINDOW - PREFIX + 1, 1
        while n and done < span:
            step = min(done, span - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        named = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = text[:n] == text[WINDOW - 1 :] if n else np.empty(0, bool)
        at = np.flatnonzero(inside)
        new = np.ones(len(at), dtype=bool)
        new[1:] = (named[at[1:]] != named[at[:-1]]) | (np.diff(at) > 1)
        self.first = at[new]
        self.last = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] if len(at) else self.first
        self.text = text[self.first]
        self.start = self.first - s.word_offsets[self.text]  # position in the text
        self.prefix = prefixes[named[self.first]] if n else np.empty(0, np.uint64)
        # The first and the last window overlap, so together they hold all words of the run.
        ends = self.windows[self.first] * np.uint64(3) + self.windows[self.last]
        self.all_words = mix(ends + (self.last - self.first).astype(np.uint64))

    def chosen(self, lists: list[list[int] | None]) -> np.ndarray:
        """Which runs are listed, by their start, for their text."""
        wanted = [(i << 32) + x for i, starts in enumerate(lists) for x in starts or ()]
        return np.isin((self.text << 32) + self.start, np.array(wanted, dtype=np.int64))

    def positions(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all windows of the chosen runs, in the block."""
        length = (self.last - self.first + 1)[chosen]
        before = np.cumsum(length) - length
        return np.repeat(self.first[chosen] - before, length) + np.arange(length.sum())


def _lists(text: np.ndarray, rows: int, **columns: np.ndarray) -> pa.Array:
    """Struct rows gathered into one list for each text."""
    offsets = np.searchsorted(text, np.arange(rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets), structs)


def _joined(parts: list[pa.Array], kind: T.DataType) -> pa.Array:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.concat_arrays(parts) if parts else pa.array([], to_arrow_type(kind))


_SUFFIXES = _rows(prefix=_LONG, all_words=_LONG, start=_INT)
_WINDOWS = _rows(window=_LONG, at=_INT, start=_INT)


@F.arrow_udf(_SUFFIXES)
def named_suffixes(texts: pa.Array) -> pa.Array:
    parts = []
    for s in scan(texts):
        r = Runs(s)
        parts.append(_lists(r.text, s.rows, prefix=r.prefix.view(np.int64), all_words=r.all_words.view(np.int64), start=r.start.astype(np.int32)))
    return _joined(parts, _SUFFIXES)


@F.arrow_udf(T.BinaryType())
def compressed(texts: pa.Array) -> pa.Array:
    raw = (t.as_py().encode() if t.is_valid else b"" for t in texts)
    return pa.array([len(x).to_bytes(8, "little") + pa.compress(x, codec="zstd", asbytes=True) for x in raw], pa.binary())


# Texts are unpacked this many rows at a time, which bounds the memory of a task.
_ROWS = 500


def _texts(packed: pa.Array) -> pa.Array:
    raw = (x.as_py() for x in packed)
    return pa.array([pa.decompress(x[8:], int.from_bytes(x[:8], "little"), codec="zstd", asbytes=True) for x in raw], pa.binary()).cast(pa.string())


@F.arrow_udf(_WINDOWS)
def single_windows(packed: pa.Array, starts: pa.Array) -> pa.Array:
    """The windows of the listed runs: fingerprint, position, and start of the run."""
    parts = []
    for at in range(0, len(packed), _ROWS):
        parts += _single_windows(_texts(packed.slice(at, _ROWS)), starts.slice(at, _ROWS).to_pylist())
    return _joined(parts, _WINDOWS)


def _single_windows(texts: pa.Array, lists: list) -> Iterator[pa.Array]:
    for s in scan(texts):
        r = Runs(s)
        chosen = r.chosen(lists[s.first_row : s.first_row + s.rows])
        at, length = r.positions(chosen), (r.last - r.first + 1)[chosen]
        text = np.repeat(r.text[chosen], length)
        yield _lists(
            text, s.rows, window=r.windows[at].view(np.int64), at=(at - s.word_offsets[text]).astype(np.int32),
            start=np.repeat(r.start[chosen], length).astype(np.int32),
        )


def _kept(texts: pa.Array, runs: list, singles: list) -> Iterator[tuple[int, int, bytes]]:
    """Number of words, number removed, and the kept words joined by one space."""
    for s in scan(texts):
        own_runs, own_singles = (x[s.first_row : s.first_row + s.rows] for x in (runs, singles))
        gone = np.zeros(len(s.starts), dtype=bool)
        if any(own_runs) or any(own_singles):
            r = Runs(s)
            hits = np.zeros(len(r.windows), dtype=bool)
            hits[r.positions(r.chosen(own_runs))] = True
            hits[[s.word_offsets[i] + x for i, at in enumerate(own_singles) for x in at or ()]] = True
            gone = covered(hits, WINDOW) if len(hits) else gone
        data = s.data.tobytes()
        for i in range(s.rows):
            a, b, c, d = s.word_offsets[i], s.word_offsets[i + 1], s.offsets[i], s.offsets[i + 1]
            words = data[c:d].split()  # splits bytes at the same six blanks
            away = gone[a:b]
            if away.any():
                words = [words[k] for k in np.flatnonzero(~away).tolist()]
            yield b - a, b - a - len(words), b" ".join(words)


_RESULT = T.StructType([T.StructField("n_words", _LONG), T.StructField("n_removed", _LONG), T.StructField("kept", T.StringType())])


@F.arrow_udf(_RESULT)
def kept_words(packed: pa.Array, runs: pa.Array, singles: pa.Array) -> pa.Array:
    parts = []
    for at in range(0, len(packed), _ROWS):
        texts, *lists = _texts(packed.slice(at, _ROWS)), *(x.slice(at, _ROWS).to_pylist() for x in (runs, singles))
        n, removed, kept = zip(*_kept(texts, *lists))
        columns = [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        parts.append(pa.StructArray.from_arrays(columns, names=_RESULT.names))
    return _joined(parts, _RESULT)


def repeats(texts: DataFrame) -> DataFrame:
    """doc_id with ``runs`` and ``singles`` for documents that hold repeats: starts of runs
    of windows that all repeat, and single windows that do. ``texts`` has doc_id, packed
    and text."""
    suffixes = stored(texts.select("doc_id", F.explode(named_suffixes("text")).alias("s")).select("doc_id", "s.*"), "suffixes")
    branching = suffixes.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix")
    inner = stored(suffixes.join(branching, "prefix").select("doc_id", "start", "all_words"), "inner-suffixes")
    nodes = stored(
        inner.groupBy("all_words").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("member")), "suffix-nodes"
    )
    deep = nodes.where("n > 1")
    wanted = nodes.select(F.col("member.doc_id").alias("doc_id"), F.struct("member.start", (F.col("n") > 1).alias("deep")).alias("run"))
    asked = wanted.groupBy("doc_id").agg(F.collect_list("run").alias("asked"))
    found = texts.select("doc_id", "packed").join(asked, "doc_id").select(
        "doc_id", F.transform("asked", lambda x: x["start"]).alias("starts"),
        F.transform(F.filter("asked", lambda x: x["deep"]), lambda x: x["start"]).alias("deep"), "packed",
    )
    single = stored(
        found.select("doc_id", "deep", F.explode(single_windows("packed", "starts")).alias("w"))
        .select("doc_id", "w.window", "w.at", F.array_contains("deep", F.col("w.start")).alias("deep")), "edge-windows",
    )
    repeated = single.groupBy("window").agg(F.count("*").alias("n"), F.max("deep").alias("deep")).where("n > 1 or deep").select("window")
    singles = single.where("not deep").join(repeated, "window").groupBy("doc_id").agg(F.collect_list("at").alias("singles"))
    runs = inner.join(deep.select("all_words"), "all_words").groupBy("doc_id").agg(F.collect_list("start").alias("runs"))
    return stored(runs.join(singles, "doc_id", "full"), "repeats")


def without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words left, joined by one space) for
    ``documents`` (doc_id, text)."""
    texts = documents.where("doc_id is not null").select("doc_id", "text", compressed("text").alias("packed"))
    return texts.select("doc_id", "packed").join(repeats(texts), "doc_id", "left").select(
        "doc_id", kept_words("packed", "runs", "singles").alias("r")
    ).select("doc_id", "r.*")


def substring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are repeats, and a SHA-256 of what is left."""
    result = without_repeats(table(spark, tables_dir, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
