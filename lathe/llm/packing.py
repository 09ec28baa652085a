"""Pack tokenized documents into training sequences of a fixed length with no padding.

Minimum bin slack: a document gives as many full windows as it fills, and what remains of
it joins a pool. The longest remainder opens a window, and a subset-sum dynamic programme
over the pool's lengths, held as the bits of one integer, finds the lengths that fill the
window closest to its capacity; walking the programme back gives how many of each. A
remainder whose window no lengths fill exactly is set aside; those are laid end to end
and cut at window borders. The last tokens of a task form windows of falling powers of
two, which need no padding either.

Every task packs its own documents, so nothing is shuffled, and its pool is bounded.

Defined cases: a null or empty text is a document of the end id alone; repeated rows are
packed each by itself; rows with a null id are packed with a null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.tokens import encoded_rows, tokenizer_file
from lathe.runtime import table

WINDOW = 1024
POOL_TOKENS = 4 << 20
BATCH_TOKENS = 1 << 20
ID_BYTES = 4

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])

# A piece of a document: its id, start, total tokens and the bytes of its ids.
Piece = tuple[int, int, int, bytes]


def closest_filling(counts: dict[int, int], capacity: int) -> tuple[int, dict[int, int]]:
    """The largest sum up to ``capacity`` of lengths taken at most ``counts`` times each,
    and how often it takes each length."""
    reachable, steps = 1, []
    within = (1 << capacity + 1) - 1
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            more = reachable | reachable << length & within
            if more == reachable:
                break
            steps.append((length, reachable))
            reachable = more
        if reachable >> capacity:
            break
    total = left = reachable.bit_length() - 1
    taken: dict[int, int] = {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            taken[length] = taken.get(length, 0) + 1
            left -= length
    return total, taken


def full_windows(pool: dict[int, list[Piece]], window: int) -> Iterator[list[Piece]]:
    """Windows that whole pieces fill exactly; ``pool`` keeps the rest, by length."""
    counts = {length: len(pieces) for length, pieces in pool.items() if pieces}
    aside: dict[int, int] = {}
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        total, taken = closest_filling({k: n for k, n in counts.items() if n}, window - longest)
        if total < window - longest:
            # No smaller set of pieces will do better for others of this length.
            aside[longest] = counts.pop(longest) + 1
            continue
        taken[longest] = taken.get(longest, 0) + 1
        counts[longest] += 1
        times = min(counts[k] // n for k, n in taken.items())
        for _ in range(times):
            yield [pool[k].pop() for k, n in taken.items() for _ in range(n)]
        for k, n in taken.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]


def end_to_end(pieces: list[Piece], window: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Lay pieces end to end and cut them into full windows. The rest is returned, or
    with ``last`` becomes windows of falling powers of two."""
    total = sum(len(x[3]) for x in pieces) // ID_BYTES
    sizes = [window] * (total // window)
    if last:
        sizes += [1 << k for k in reversed(range(window.bit_length())) if total % window >> k & 1]
    out, queue = [], pieces[::-1]
    for size in sizes:
        content = []
        while size:
            doc, start, tokens, ids = queue.pop()
            n = min(size, len(ids) // ID_BYTES)
            content.append((doc, start, tokens, ids[: n * ID_BYTES]))
            if len(ids) > n * ID_BYTES:
                queue.append((doc, start + n, tokens, ids[n * ID_BYTES :]))
            size -= n
        out.append(content)
    return out, queue


def windows_of(documents: Iterator[tuple[int, bytes]], window: int = WINDOW) -> Iterator[list[Piece]]:
    """Sequences for a stream of documents, each given as its id and the bytes of its ids."""
    pool: dict[int, list[Piece]] = {}
    held = 0
    for doc, ids in documents:
        tokens = len(ids) // ID_BYTES
        whole = tokens - tokens % window
        for start in range(0, whole, window):
            yield [(doc, start, tokens, ids[start * ID_BYTES : (start + window) * ID_BYTES])]
        if tokens > whole:
            pool.setdefault(tokens - whole, []).append((doc, whole, tokens, ids[whole * ID_BYTES :]))
            held += tokens - whole
        if held > POOL_TOKENS:
            yield from full_windows(pool, window)
            held = sum(length * len(pieces) for length, pieces in pool.items())
            if held > POOL_TOKENS // 2:
                done, rest = end_to_end([x for pieces in pool.values() for x in pieces], window, last=False)
                yield from done
                pool, held = {}, 0
                for x in rest:
                    pool.setdefault(len(x[3]) // ID_BYTES, []).append(x)
                    held += len(x[3]) // ID_BYTES
    yield from full_windows(pool, window)
    yield from end_to_end([x for pieces in pool.values() for x in pieces], window, last=True)[0]


def pack(documents: DataFrame, tokenizer: str, end_id: int = 0, window: int = WINDOW) -> DataFrame:
    """Sequences of ``window`` tokens (a power of two), one row per piece of a document.

    ``documents`` has doc_id and text; ``end_id`` follows each text. ``start`` is the
    position of the piece in its document and ``offset`` that in its sequence; ``ids``
    holds little-endian unsigned 32-bit integers.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, tokens = [], 0
        sequence = TaskContext.get().partitionId() << 36
        for content in windows_of(encoded_rows(tokenizer, end_id, batches), window):
            offset = 0
            for doc, start, total, ids in content:
                n = len(ids) // ID_BYTES
                rows.append((doc, start, n, total, sequence, offset, ids))
                offset += n
            sequence += 1
            tokens += offset
            if tokens >= BATCH_TOKENS:
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), PIECES)], schema=PIECES)
                rows, tokens = [], 0
        if rows:
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), PIECES)], schema=PIECES)

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, schema)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    pieces = pack(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
