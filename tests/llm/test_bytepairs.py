"""The transducer against the tokenizer library, on texts and bytes made up for the tests."""

import random

import pytest
import tiktoken

from lathe.llm import bytepairs
from lathe.llm.tokens import tokenizer_file

TEXTS = [
    "It's we'll DON'T  two  blanks\n\n\ttabs \r\n end ", "", None, " ", "naïve façade 漢字かな 😀👍🏽 ﬁ", "12345 6.7e8 $$$ <|endoftext|> --- ====",
    "a" * 5000, " " * 3001 + "x", "-" * 999, "\x1c\x85 　wide​none﻿", "é" * 300, "\x00\x01",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def library(request):
    path = tokenizer_file(request.param)
    return path, tiktoken.Encoding("test", pat_str=bytepairs.SPLIT, mergeable_ranks=bytepairs.read_ranks(path), special_tokens={})


def test_transducer_equals_the_library_on_any_bytes(library):
    path, encoding = library
    ranks = bytepairs.read_ranks(path)
    transducer, rng, tokens = bytepairs.Transducer(ranks), random.Random(4), list(ranks)
    for k in range(6000):
        data = (
            b"".join(rng.choice(tokens) for _ in range(rng.randrange(1, 5))),
            bytes(rng.choice(b"aeinst ") for _ in range(rng.randrange(1, 30))),
            bytes([rng.choice(b" -=\na")]) * rng.randrange(1, 200),
            bytes(rng.randrange(256) for _ in range(rng.randrange(1, 12))),
        )[k % 4]
        assert transducer.encode(data) == encoding._encode_single_piece(data)


def test_columns_round_trip(spark, library):
    path, encoding = library
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    ids = rows.select("doc_id", "text", bytepairs.encode(rows.text, path).alias("ids"))
    for r in ids.select("*", bytepairs.decode(ids.ids, path).alias("decoded")).collect():
        assert r.ids == encoding.encode_ordinary(r.text or "") and r.decoded == (r.text or "")


def test_round_trip_encodes_each_text_once(spark, library):
    path, encoding = library
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    both = rows.select("text", bytepairs.round_trip(rows.text, path).alias("both")).select("text", "both.*")
    for r in both.collect():
        assert r.ids == encoding.encode_ordinary(r.text or "") and r.decoded == (r.text or "")
    plan = both._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("both(text") == 1


def test_decoding_holds_back_cut_characters():
    pairs = bytepairs.BytePairs(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = memoryview(pairs.encode("a😀漢")).cast("i").tolist()
    parts = list(pairs.decode_parts([x] for x in ids))
    assert "".join(parts) == "a😀漢" and "�" not in "".join(parts) and len(parts) > 4
    assert "".join(pairs.decode_parts([ids[:2]])) == "a�"


def test_output_follows_after_a_short_lookahead():
    """A run of one letter has ever new endings, and still no state keeps many tokens."""
    transducer = bytepairs.Transducer(bytepairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    transducer.encode(b"a" * 2000 + b"-" * 2000 + b"the ending of things" * 20)
    assert max(len(pending) for places in transducer._places for _, _, pending in places) <= 16


def test_states_are_dropped_beyond_the_limit(monkeypatch):
    monkeypatch.setattr(bytepairs, "MAX_STATES", 50)
    transducer = bytepairs.Transducer(bytepairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    fresh = lambda word: bytepairs.merged(word, transducer._ranks)
    for word in (b"alpha", b"omega", b"something", b"else", b"entirely", b"different"):
        assert transducer.encode(word * 3) == fresh(word * 3)
    assert len(transducer._places) < 120


def test_known_words_are_not_read_again(monkeypatch):
    """A word with marks behind it takes the ids that the word and the marks have alone."""
    pairs = bytepairs.BytePairs(tokenizer_file("byte_bpe_50k.tiktoken"))
    expected = pairs.encode("an étrange wordling ,;") + pairs.encode("?!")
    read, encode = [], pairs._transducer.encode
    monkeypatch.setattr(pairs._transducer, "encode", lambda data: read.append(data) or encode(data))
    pairs.encode(" wordling ?!")
    read.clear()
    assert pairs.encode("an étrange wordling?!")[-4:] == expected[-4:]
    assert b" wordling" not in read


def test_a_new_word_is_read_once_whatever_follows_it(monkeypatch):
    """Words made up for the test."""
    pairs = bytepairs.BytePairs(tokenizer_file("byte_bpe_50k.tiktoken"))
    read, encode = [], pairs._transducer.encode
    monkeypatch.setattr(pairs._transducer, "encode", lambda data: read.append(data) or encode(data))
    pairs.encode("one wordling, two wordling. wordling! wordling")
    assert read.count(b" wordling") == 1


def test_texts_cut_at_any_white_space(library):
    """Texts made up for the test, even and uneven white space among letters and marks."""
    path, encoding = library
    pairs, rng = bytepairs.BytePairs(path), random.Random(6)
    for k in range(4000):
        signs = ("ab é,'s\n", "ab1 \n", "Zß÷ \t\n\0!", "x \x1c\u3000\x85.-")[k % 4]
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(1, 14)))
        assert memoryview(pairs.encode(text)).cast("i").tolist() == encoding.encode_ordinary(text)
