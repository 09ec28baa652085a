"""Token ids of whole texts, fast enough for a corpus.

The tokenizer library spends most of its time on bookkeeping per token. Words repeat, so
each task keeps the ids of the pieces it has seen: a piece is a run of blanks with the
word after it. Pre-tokenizers that split on white space never join a word with the blank
behind it, so the ids of a text are the ids of its pieces, one after the other. Where a
tokenizer keeps letters apart from marks as well, the marks behind a word are a piece of
their own. Texts are cut and put together again in whole groups, so the work in Python is
for the distinct pieces of a group alone.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters with Unicode's White_Space property: ASCII bytes, and the others in UTF-8.
SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
WIDE_STARTS = b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80"
# ASCII letters, and the second bytes of the letters from U+00C0 to U+00FF.
LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
LATIN = np.isin(np.arange(256), [x for x in range(0x80, 0xC0) if x not in (0x97, 0xB7)])
# A run of letters that are one character in every normal form, or of ASCII marks.
PLAIN = re.compile(rb" ?(?:(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+|[!-&(-/:-@\[-`{-~]+)")
# A piece with its ids takes about 200 bytes, so the memory of a worker stays near 300 MB.
MAXPIECES = 1_500_000
# Most pieces of a tokenizer that gives plain words their ids fast: they are soon made again,
# and tasks that follow each other closely can keep several workers alive.
MAXPLAIN = 600_000
# Longer pieces seldom come again.
KEPT_BYTES = 100
# Bytes of text encoded together.
GROUP = 8 << 20

# Pre-tokenizers that keep letters apart from all other characters, apostrophes aside.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
LETTERS_APART = [
    {
        "type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
        "behavior": "Removed", "invert": True,
    },
    BYTE_LEVEL | {"use_regex": False},
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def groups(texts: pa.Array, size: int = GROUP) -> Iterator[tuple[int, int]]:
    """First and last row, exclusive, of neighbouring texts with about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    borders = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return zip(borders, borders[1:])


def piece_borders(data: bytes, letters_apart: bool) -> np.ndarray:
    """Whether a piece starts at each byte: at white space behind another character, and
    with ``letters_apart`` at other ASCII characters behind a letter."""
    codes = np.frombuffer(data, np.uint8)
    space = SPACE[codes]
    if any(x in data for x in WIDE_STARTS):
        for found in WIDE_SPACE.finditer(data):
            space[found.start() : found.end()] = True
    borders = np.zeros(len(data) + 1, bool)
    borders[1:-1] = space[1:] & ~space[:-1]
    if letters_apart:
        letter = LETTER[codes]
        letter[1:] |= (codes[:-1] == 0xC3) & LATIN[codes[1:]]
        borders[1:-1] |= letter[:-1] & ~letter[1:] & (codes[1:] < 0x80)
    return borders


class PieceIds:
    """Puts the ids of texts together from those of their pieces. ``encode`` gives the ids
    of new pieces; up to ``most`` pieces are kept."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], most: int, letters_apart: bool):
        self.known: dict[bytes, bytes] = {}
        self._encode, self._most, self._letters_apart = encode, most, letters_apart

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        ids = list(map(self.known.get, pieces))
        new = [i for i, x in enumerate(ids) if x is None]
        if len(self.known) + len(new) > self._most:
            self.known.clear()
            self.known.update((piece, x) for piece, x in zip(pieces, ids) if x is not None)
        for i, x in zip(new, self._encode([pieces[i] for i in new])):
            ids[i] = x
            if len(pieces[i]) < KEPT_BYTES:
                self.known[pieces[i]] = x
        return ids

    def of(self, texts: list[str | None]) -> tuple[memoryview, np.ndarray]:
        """The ids of all texts, none for null, and the bytes at which each text's begin and end."""
        encoded = [(x or "").encode() for x in texts]
        data, edges = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        borders = piece_borders(data, self._letters_apart)
        borders[edges] = True
        starts = np.flatnonzero(borders)
        pieces = binary_array(starts, data).dictionary_encode()
        _, ends, distinct = pieces.dictionary.buffers()
        ends = np.frombuffer(ends, np.int64)[: len(pieces.dictionary) + 1].tolist()
        distinct = distinct.to_pybytes() if distinct else b""
        ids = self._ids([distinct[a:b] for a, b in zip(ends, ends[1:])])
        _, ends, found = binary_array(np.cumsum([0, *map(len, ids)]), b"".join(ids)).take(pieces.indices).buffers()
        return memoryview(found or b""), np.frombuffer(ends, np.int64)[np.searchsorted(starts, edges)]


def binary_array(ends: np.ndarray, data: bytes) -> pa.LargeBinaryArray:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> Encoder:
    """The encoder of this process for a file: tasks that follow reuse what it has seen."""
    return Encoder(path)


class Encoder:
    """Encodes texts with a tokenizer file, without special tokens; strings of special
    tokens in a text are ordinary text. The file must split on white space first."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        spaced, plain = (self._tokenizer.encode(x, add_special_tokens=False).ids for x in ("\n a \n a ", "a"))
        self._drops_space = spaced == plain * 2
        self._model = None
        if self._drops_space:
            self._skip_space_rules()
        self._take_plain_words()
        self._pieces = PieceIds(self._encode_pieces, MAXPLAIN if self._model else MAXPIECES, self._model is not None)
        self._known = self._pieces.known

    def _skip_space_rules(self) -> None:
        """Take rules that rewrite white space out of the normalizer. They take half of the
        time for a word and change nothing where white space gives no ids."""
        from tokenizers import Tokenizer

        settings = json.loads(self._tokenizer.to_str())
        rules = (settings["normalizer"] or {}).get("normalizers", [])
        kept = [x for x in rules if (x["type"], x.get("pattern"), x.get("content")) != ("Replace", {"Regex": r"\s+"}, " ")]
        if len(kept) < len(rules):
            settings["normalizer"]["normalizers"] = kept
            self._tokenizer = Tokenizer.from_str(json.dumps(settings))
            self._tokenizer.encode_special_tokens = True

    def _take_plain_words(self) -> None:
        """Find out whether plain words can go to the tokenizer's model without its rules,
        which take much of the time: the bytes' characters, and lower case where white
        space is dropped, are all that the rules change in them."""
        from tokenizers.pre_tokenizers import ByteLevel

        settings = json.loads(self._tokenizer.to_str())
        rules = [x["type"] for x in (settings["normalizer"] or {}).get("normalizers", [])]
        splits = settings["pre_tokenizer"] or {}
        if self._drops_space:
            known = rules == ["NFC", "Lowercase"] and splits.get("pretokenizers") == LETTERS_APART
        else:
            known = settings["normalizer"] is None and splits == BYTE_LEVEL
        if known:
            level = ByteLevel(add_prefix_space=False, use_regex=False)
            self._bytes = {x: level.pre_tokenize_str(chr(x))[0][0] for x in (0x20, *range(0xC0, 0x100))}
            self._model = self._tokenizer.model

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        if self._drops_space:
            pieces = [x.lstrip() for x in pieces]
        ids: list[bytes] = [b""] * len(pieces)
        others = []
        for i, piece in enumerate(pieces):
            if self._model and PLAIN.fullmatch(piece):
                word = piece.decode().lower() if self._drops_space else piece.decode()
                word = word.replace(" ", self._bytes[0x20]) if word.isascii() else word.translate(self._bytes)
                ids[i] = array("I", [x.id for x in self._model.tokenize(word)]).tobytes()
            else:
                others.append(i)
        encoded = self._tokenizer.encode_batch_fast([pieces[i].decode() for i in others], add_special_tokens=False)
        for i, x in zip(others, encoded):
            ids[i] = array("I", x.ids).tobytes()
        return ids

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        ids, ends = self._pieces.of(texts)
        ends = ends.tolist()
        return [bytes(ids[a:b]) for a, b in zip(ends, ends[1:])]


def encoded_rows(tokenizer: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Id and token ids, with the end id, for batches of (document id, text)."""
    encoder, end = shared_encoder(tokenizer), end_id.to_bytes(4, "little")
    for batch in batches:
        for at, stop in groups(batch.column(1)):
            rows = batch.slice(at, stop - at)
            for doc, ids in zip(rows.column(0).to_pylist(), encoder.encode_all(rows.column(1).to_pylist())):
                yield doc, ids + end
