"""Byte-level BPE by a finite-state transducer that is built while it runs.

Byte-pair encoding merges the neighbours of lowest rank first, which seems to need the
whole word. But a sequence of tokens is the encoding of its bytes exactly if every two
neighbours in it are the encoding of theirs, so an encoder can read from left to right: of
all tokens that end at a byte, one alone fits the token before it.

A state holds the places where a token that is still being read may have started: how far
into the vocabulary's prefix tree it has come, the token before it, and the tokens not yet
certain. Tokens on which all places agree are emitted, so output follows input after a
short lookahead. States and their transitions are made when a text first needs them and
kept for the texts after it.

Decoding joins the bytes of the tokens and turns them into text part by part; a character
cut by the end of a part is held back until its remaining bytes arrive.

Defined cases: a null or empty text has no tokens; null ids decode to an empty text; bytes
that are not UTF-8 decode to the replacement character; an unknown id is an error.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.llm.tokens import PLAIN, PieceIds, groups, tokenizer_file
from lathe.runtime import table

# Contractions, words, numbers, punctuation and blanks, each encoded on its own; one blank
# goes with the word behind it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces whose ids a worker keeps, about 200 bytes each, and states of the transducer.
MAX_PIECES = 400_000
MAX_STATES = 300_000
# First bytes of a match that are read in one step once they are known.
HEAD = 5
# Ids decoded at a time.
PART = 1 << 16
# Bytes of text encoded together, beside the transducer's states in memory.
GROUP = 2 << 20
IDS = T.ArrayType(T.IntegerType())


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(data: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[int]:
    """The encoding by its definition: join the neighbours of lowest rank, leftmost first,
    as long as that rank is ``below`` a limit."""
    below = len(ranks) if below is None else below
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[x] for x in parts]


class Transducer:
    """Turns bytes into token ids, one state transition for each byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._edges: dict[int, dict[int, tuple[int, ...]]] = {0: {}, -1: {}}
        # The prefix tree: children by byte for each node, and the token that ends there.
        self._children: list[dict[int, int]] = [{}]
        self._ends: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self._children[node].setdefault(byte, len(self._ends))
                if node == len(self._ends):
                    self._children.append({})
                    self._ends.append(-1)
            self._ends[node] = rank
        self._reset()

    def _reset(self) -> None:
        self._fits: dict[int, bool] = {}
        start = ((0, -1, ()),)
        self._numbers = {start: 0}
        self._places = [start]
        # The next state by state and byte. Below zero it stands for an entry of _emitting,
        # a state with the tokens that have become certain.
        self._next: dict[int, int] = {}
        self._emitting: list[tuple[int, tuple[int, ...]]] = []
        # The state and the certain tokens after the first bytes, which many words share.
        self._heads: dict[bytes, tuple[int, list[int]]] = {}

    def _edge(self, token: int, side: int) -> tuple[int, ...]:
        """What stands at the left (0) or right (-1) end of a token while it is merged, from
        a single byte to the token itself."""
        known = self._edges[side].get(token)
        if known is None:
            data = self._tokens[token]
            inner = self._edge(merged(data, self._ranks, below=token)[side], side) if len(data) > 1 else ()
            known = self._edges[side][token] = (*inner, token)
        return known

    def _fit(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart when their bytes are encoded together: at no time
        is a merge across their border due before the next one beside it."""
        if before < 0:
            return True
        pair = before << 32 | token
        known = self._fits.get(pair)
        if known is None:
            left, right, never = self._edge(before, -1), self._edge(token, 0), len(self._ranks)
            i = j = 0
            while True:
                across = self._ranks.get(self._tokens[left[i]] + self._tokens[right[j]], never)
                next_left = left[i + 1] if i + 1 < len(left) else never
                next_right = right[j + 1] if j + 1 < len(right) else never
                if across < next_left and across <= next_right or next_left == next_right == never:
                    break
                i, j = (i + 1, j) if next_left <= next_right else (i, j + 1)
            known = self._fits[pair] = across == never or across >= next_left or across > next_right
        return known

    def _step(self, state: int, byte: int) -> int:
        places, ending, children, fits = [], None, self._children, self._fits
        for node, before, pending in self._places[state]:
            node = children[node].get(byte)
            if node is None:
                continue
            if children[node]:
                places.append((node, before, pending))
            if ending is None:
                token = self._ends[node]
                if token >= 0 and (fits.get(before << 32 | token) or self._fit(before, token)):
                    ending = (0, token, (*pending, token))
        places.append(ending)
        agreed = 0
        if places[0][2]:  # the place furthest back has the fewest tokens pending
            for tokens in zip(*(pending for _, _, pending in places)):
                if tokens.count(tokens[0]) < len(tokens):
                    break
                agreed += 1
            places = [(node, before, pending[agreed:]) for node, before, pending in places]
        key = tuple(places)
        number = self._numbers.setdefault(key, len(self._places))
        if number == len(self._places):
            self._places.append(key)
        if agreed:
            self._emitting.append((number, ending[2][:agreed]))
            number = -len(self._emitting)
        self._next[state << 8 | byte] = number
        return number

    def encode(self, data: bytes) -> list[int]:
        """The token ids of the bytes of one match of the split pattern."""
        if len(self._places) + len(self._heads) > MAX_STATES:
            self._reset()
        head = self._heads.get(data[:HEAD])
        if head is None:
            certain: list[int] = []
            head = self._heads[data[:HEAD]] = self._read(0, data[:HEAD], certain), certain
        out = head[1].copy()
        state = self._read(head[0], data[HEAD:], out)
        return out + list(self._places[state][-1][2])

    def _read(self, state: int, data: bytes, out: list[int]) -> int:
        """The state after some more bytes; tokens that become certain are added to ``out``."""
        known = self._next.get
        for byte in data:
            number = known(state << 8 | byte)
            state = self._step(state, byte) if number is None else number
            if state < 0:
                state, certain = self._emitting[-state - 1]
                out += certain
        return state


class BytePairs:
    """Encodes and decodes texts with a rank file."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self._transducer = Transducer(ranks)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT)
        self._pieces = PieceIds(self._encode_pieces, MAX_PIECES, letters_apart=True)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        return [array("i", self._encode_piece(x)).tobytes() for x in pieces]

    def _encode_piece(self, piece: bytes) -> list[int]:
        encode = self._transducer.encode
        if PLAIN.fullmatch(piece):
            return encode(piece)
        return [x for match in self._split.findall(piece.decode()) for x in encode(match.encode())]

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for null."""
        ids, ends = self._pieces.of(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as signed 32-bit integers."""
        return bytes(self._pieces.of([text])[0])

    def decode_all(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids; null ids give an empty text."""
        rows = (np.empty(0, int) if x.values is None else x.values.to_numpy() for x in ids)
        parts = ((row[at : at + PART].tolist() for at in range(0, len(row), PART)) for row in rows)
        return pa.array(("".join(self.decode_parts(x)) for x in parts), pa.string())

    def decode_parts(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """The text of a stream of ids, as far as its characters are whole."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for part in parts:
            yield machine.decode(b"".join(map(self._tokens.__getitem__, part)))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def shared_pairs(path: str) -> BytePairs:
    """The encoder of this process for a file: tasks that follow reuse what it has built."""
    return BytePairs(path)


def encode(text: Column, ranks: str) -> Column:
    """Token ids of a text column, by the rank file at ``ranks``."""

    @F.arrow_udf(IDS)
    def encoded(texts: pa.Array) -> pa.Array:
        pairs = shared_pairs(ranks)
        return pa.concat_arrays([pairs.encode_all(texts[at:end]) for at, end in groups(texts, GROUP)])

    return encoded(text)


def decode(ids: Column, ranks: str) -> Column:
    """The text of a column of token ids."""

    @F.arrow_udf(T.StringType())
    def decoded(column: pa.Array) -> pa.Array:
        return shared_pairs(ranks).decode_all(column)

    return decoded(ids)


def round_trip(text: Column, ranks: str) -> Column:
    """The token ids of a text column with the text they decode to. Spark would encode a
    text twice for ``encode`` with ``decode`` of its result beside it."""

    @F.arrow_udf(T.StructType().add("ids", IDS).add("decoded", T.StringType()))
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = shared_pairs(ranks)
        for texts in batches:
            for at, end in groups(texts, GROUP):
                ids = pairs.encode_all(texts[at:end])
                yield pa.StructArray.from_arrays([ids, pairs.decode_all(ids)], ["ids", "decoded"])

    return both(text)


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of their decoding."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = table(spark, tables_dir, "documents").select("doc_id", round_trip(F.col("text"), ranks).alias("both"))
    return texts.select("doc_id", "both.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
