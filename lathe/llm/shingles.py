"""Sets of word shingles and their SuperMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lathe.llm.words import mix, scan, windows

WORDS = 3
SLOTS = 256  # a power of two
_EMPTY = np.uint64((1 << 64) - 1)
_STEP = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted fingerprints of its distinct runs of ``words`` words, A-Z
    in lower case. A shorter text is one run; a text without words has none."""
    for s in scan(texts, lower=True):
        hashes = s.hashes()
        runs = windows(hashes, words)
        for a, b in zip(s.word_offsets[:-1].tolist(), s.word_offsets[1:].tolist()):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                yield mix(windows(hashes[a:b], b - a) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash: one row of SLOTS values for each set.

    An element gives every slot a different rank by a permutation of its own, and a slot
    keeps the element with the lowest rank, ties by chance. Ranks are dealt level by
    level, and a set is done at the first level that leaves no slot empty, so large sets
    stop after one or two levels.
    """
    result = np.full(len(sets) * SLOTS, _EMPTY, dtype=np.uint64)
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)) * SLOTS, [len(x) for x in sets])
    start = mix(elements ^ np.uint64(0x5851F42D4C957F2D))
    stride = start >> np.uint64(32) | np.uint64(1)  # odd: visits every slot once
    for level in range(SLOTS):
        if not len(elements):
            break
        slot = (start + stride * np.uint64(level)) & np.uint64(SLOTS - 1)
        chance = mix(elements + np.uint64(_STEP * (level + 1) % (1 << 64))) >> np.uint64(8)
        np.minimum.at(result, owner + slot.astype(np.int64), np.uint64(level) << np.uint64(56) | chance)
        unfilled = (result.reshape(-1, SLOTS) == _EMPTY).any(axis=1)
        active = unfilled[owner // SLOTS]
        if not active.all():
            elements, owner, start, stride = (x[active] for x in (elements, owner, start, stride))
    return result.reshape(-1, SLOTS)


def band_rows(similarity: float, miss: float = 1e-4) -> int:
    """The most slots a band can have if sets of this similarity are to share at least one
    band, all slots split into bands, except with a probability of ``miss``."""
    return max(r for r in range(1, 33) if r == 1 or (1 - similarity**r) ** (SLOTS // r) <= miss)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A fingerprint of each band of ``rows`` slots, which also tells the bands apart."""
    bands = SLOTS // rows
    used = signature[:, : bands * rows].reshape(-1, bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), used.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(5) + used[:, :, k])
    return keys
