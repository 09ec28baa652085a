"""Importance resampling against a plain version, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from lathe.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    rng = random.Random(3)
    words = ["alpha", "Beta,", "ga-mma.", "Délta", "e_f", "42", "<b>", "ÉTÉ", "漢字", "x" * 90]
    texts = [" ".join(rng.choice(words[: 3 + i % 8]) + str(rng.randrange(20)) for _ in range(rng.randrange(5, 60))) for i in range(120)]
    return texts + [texts[0], None, "", " \n!? ", "one", "a" * 70000]


def plain(documents, targets, longest, buckets, min_words, percent, seed):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        return len(words), [
            zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)
        ]

    found = {i: features(t) for i, t in documents.items()}
    s, t = Counter(), Counter()
    for _, f in found.values():
        s.update(f)
    for text in targets:
        t.update(features(text)[1])
    n, m = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m)))
    rows = {}
    for i, (words, f) in found.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows[i] = [i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in found if found[i][0] >= min_words), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(order[: len(order) * percent // 100], 1):
        rows[i][4] = rank
    return sorted(map(tuple, rows.values()))


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (3, 97, 60)])
def test_resampling_equals_brute_force(spark, longest, buckets, percent):
    texts, targets = dict(enumerate(made_up_texts())), ["alpha1 alpha2 Délta3", None, "42 7 e f", ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, score int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in targets], "text string")
    got = resampling.resample(docs, wanted, longest, buckets, 20, percent)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = plain(texts, targets, longest, buckets, 20, percent, 2024)
    assert sorted(tuple(r) for r in got.collect()) == expected and any(r[4] for r in expected)


def test_checksums_of_runs():
    words = [b"a", b"bc", b"d" * 63, b"e" * 64, b"f" * 1000, b"g"]
    runs = [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    assert resampling.run_checksums(words, 3).tolist() == list(map(zlib.crc32, runs))


def test_empty_tables_and_repeated_rows(spark):
    docs, texts = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "text string")
    assert resampling.resample(docs, texts).collect() == []
    same = spark.createDataFrame([(5, "word " * 30)] * 20 + [(None, "word " * 30)], "doc_id long, text string")
    rows = resampling.resample(same, texts, percent=50).collect()
    assert len(rows) == 21 and sorted(r.rank for r in rows if r.rank) == list(range(1, 11))
