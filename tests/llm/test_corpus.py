"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lathe.llm import components, lines, mixing, neardup, packing, quality, sequences, substrings, tokens, urls, vectors
from lathe.llm.tokens import Encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PASSAGE = " ".join(f"shared{i}" for i in range(60))
LINE = "a line that several documents share"


def made_up_texts():
    rng = random.Random(5)
    words = ["alpha", "Beta,", "gamma.", "délta", "e", "42", "<b>", "zeta eta"]
    texts = [" ".join(rng.choice(words) + str(rng.randrange(300)) for _ in range(rng.randrange(5, 400))) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", texts[2].upper(), None, "", "  \n\t ", "one", "One", "two words", "x " * 90]
    texts += [f"{t}\n{LINE}\n{PASSAGE}\n\r\n {LINE.upper()} " for t in texts[5:10]]
    texts += [" ".join(f"w{i % 977}" for i in range(9000))]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With a column named like a result, which the operators must not mix up."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept int").repartition(3)


def token_ids(texts, file, end):
    t = Tokenizer.from_file(tokenizer_file(file))
    t.encode_special_tokens = True
    return {i: np.array(t.encode(x or "", add_special_tokens=False).ids + [end], dtype="<u4") for i, x in texts.items()}


def test_packing_places_every_token_once_without_padding(documents, texts):
    ids = token_ids(texts, "byte_bpe_50k.json", 0)
    places, sequences_, seen = {}, {}, {}
    for r in packing.pack(documents, tokenizer_file("byte_bpe_50k.json")).collect():
        assert bytes(r.ids) == ids[r.doc_id][r.start : r.start + r.length].tobytes()
        places.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences_.setdefault(r.sequence_id, []).append((r.offset, r.length))
        seen[r.doc_id] = r.doc_tokens
    assert seen == {i: len(x) for i, x in ids.items()}
    for parts in (*places.values(), *sequences_.values()):
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    sizes = [sum(n for _, n in parts) for parts in sequences_.values()]
    assert max(sizes) <= 1024 and all(n & (n - 1) == 0 for n in sizes)


def test_closest_filling_equals_brute_force():
    rng = random.Random(1)
    for _ in range(50):
        counts = {rng.randrange(3, 30): rng.randrange(1, 3) for _ in range(4)}
        capacity = rng.randrange(5, 80)
        sums = {0}
        for length, n in counts.items():
            sums |= {s + length * k for s in sums for k in range(n + 1)}
        total, taken = packing.closest_filling(counts, capacity)
        assert total == max(s for s in sums if s <= capacity) == sum(k * n for k, n in taken.items())
        assert all(taken[k] <= counts[k] for k in taken)


def test_sequence_files_round_trip(spark, documents, texts, scratch):
    ids = token_ids(texts, "word_bpe_49k.json", 1)
    files = sequences.write_sequences(documents, os.path.join(scratch, "out"), tokenizer_file("word_bpe_49k.json"), 1)
    start, expected = 0, []
    for i in sorted(ids):
        expected.append((i, start, len(ids[i]), zlib.crc32(ids[i].tobytes())))
        start += len(ids[i])
    assert sorted(tuple(r) for r in sequences.read_checksums(files).collect()) == expected
    path = files.orderBy("part").first().file
    first = np.concatenate([p for _, parts in sequences.read_documents(path) for p in parts])[: sequences.LENGTH]
    row, mask = sequences.SequenceFile(path)[0]
    assert row[: len(first)].tolist() == first.tolist() and sum(mask.to_pylist()) == len(first)


def test_repeated_substrings(documents, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    counts = {}
    for w in words.values():
        for k in range(len(w) - 34):
            counts[tuple(w[k : k + 35])] = counts.get(tuple(w[k : k + 35]), 0) + 1
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r["kept"]) for r in substrings.without_repeats(documents).collect()}
    assert got == expected and sum(x[1] for x in expected.values()) > 300


def plain_line_deduplication(texts):
    """The lines that each text keeps, by the rules as they are stated."""
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= lines.MIN_CHARACTERS:
                holders.setdefault(key(line), set()).add(i)
    last = {k: max(ids) for k, ids in holders.items() if len(ids) >= lines.MIN_DOCUMENTS}
    return {i: [x for x in (t or "").split("\n") if last.get(key(x), i) == i] for i, t in texts.items()}


def test_line_deduplication(spark, documents, texts):
    result = lines.keep_lines(documents.select("doc_id", "text"), lines.dropped_lines(documents)).collect()
    assert {r.doc_id: r.kept_lines for r in result} == plain_line_deduplication(texts)
    assert all(r.all_lines == (texts[r.doc_id] or "").split("\n") for r in result)


def test_lines_around_the_limits(spark):
    """Lines of 18 to 21 characters, some beyond two bytes each, in few documents and often in one."""
    rng = random.Random(11)
    pool = [c * n for c in "aA\u00e9\U0001f600" for n in (18, 19, 20, 21)] + ["", " ", "b" * 300]
    texts = {i: "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool) + rng.choice(["", "\r", "\x0b", "\xa0"]) for _ in range(rng.choice([1, 3, 150]))) for i in range(25)}
    texts |= {30: "c" * 20, 31: ("c" * 20 + "\n") * 70, 32: None, 33: "d" * 20, 34: "D" * 20, 35: " " + "d" * 20}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.kept_lines for r in lines.keep_lines(docs, lines.dropped_lines(docs)).collect()}
    assert got == plain_line_deduplication(texts)
    assert len(got[31]) == 71 and got[33] == []


def test_other_columns_stay_whatever_their_names(spark):
    """Lines around the limits of 20 characters and three documents."""
    long, short = "x" * 20, "y" * 19
    rows = [(i, f"{long}\n{short}\nown {i}", i, f"a{i}", f"k{i}") for i in range(3)] + [(7, "z" * 30, 7, "a", "k"), (8, "Z" * 30, 8, "a", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped long, all_lines string, kept_lines string")
    got = lines.without_common_lines(docs)
    expected = {(i, f"{short}\nown {i}", *r) if i < 2 else (i, t, *r) for i, t, *r in rows}
    assert got.columns == docs.columns and set(map(tuple, got.collect())) == expected


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_mixing_meets_targets(documents, texts):
    rows = mixing.mix(documents, (5, 2, 1)).collect()
    total = sum(r.size for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        taken = [r for r in rows if r.source == source]
        assert target <= 2 * size + 1e-6 and abs(sum(r.taken for r in taken) - target) <= max(r.size for r in taken)
    assert all(r.size == len(WORD.findall(texts[r.doc_id] or "")) and r.taken <= 2 * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.mix(documents.repartition(5), (5, 2, 1)).collect())


def test_mixing_prefers_good_documents(spark, scratch):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'three short words' AS text", "'s' AS source")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 2) AS quality").write.parquet(f"{scratch}/labels.parquet")
    labels = spark.read.parquet(f"{scratch}/labels.parquet")
    extra = {good: 0 for good in (0, 1)}
    for r in mixing.mixing_report(spark, scratch).collect():
        extra[r.doc_id % 2] += r.times - 1
    # Half of the documents come twice: where 1 - exp(-2k) and 1 - exp(-k / 2) add up to 1.
    assert sum(extra.values()) == 1000 and extra[1] == pytest.approx(724, abs=45)
    stage = dict(corpus_pipeline.STAGES)["source_mixing"](spark, docs, scratch)
    assert stage.join(labels, "doc_id").where("quality = 1").count() == 1000 + extra[1]


def test_documents_with_null_or_shared_ids_stay(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    rows = [(None, text(1), "s"), (None, text(2), "s"), (5, text(3), "s"), (5, text(4), "t"), (5, text(4), "t"), (6, text(3), None), (7, text(5), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    unique = neardup.without_near_duplicates(docs)
    expected = {(None, text(1)), (None, text(2)), (5, text(3)), (5, text(4)), (7, text(5))}
    assert unique.count() == 5 and {(r.doc_id, r.text) for r in unique.collect()} == expected
    twice = mixing.mixed(docs, (1,), 2.0).collect()
    assert {(r.doc_id, r.text, r.source) for r in twice} == set(rows)


def test_key_ranges_are_narrow_for_any_weights(spark):
    weights = [0.01, 0.5, 1.0, 3.0, 700.0]
    rng = np.random.RandomState(1)
    rows = [(float(rng.exponential() / w), int(np.floor(np.log2(w)))) for w in weights for _ in range(4000)]
    placed = mixing.with_ranges(spark.createDataFrame(rows, "key double, weight_class int"), 200).orderBy("key").collect()
    ranges = [r.range for r in placed]
    assert ranges == sorted(ranges) and max(np.bincount(ranges)) <= 2 * 200 * 1.25


def test_quality_model_on_held_out_rows(spark, sf_small):
    docs, labels = (spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for t in ("documents", "labels"))
    held = labels.where("doc_id % 4 = 0").select("doc_id", "quality")
    model = quality.train(docs, labels.where("doc_id % 4 <> 0"))
    rows = docs.join(held, "doc_id").select("quality", quality.judge(docs.text, model).alias("q")).collect()
    judged = [r for r in rows if not r.q.base_failed]
    assert sum(r.q["kept"] == (r.quality == 1) for r in judged) >= 0.95 * len(judged)


def plain_statistics(text):
    """Words, their characters, symbols, repeated lines and words in repeated runs."""
    words = WORD.findall(text or "")
    runs = {}
    for k in range(len(words) - 4):
        runs.setdefault(tuple(words[k : k + 5]), []).append(k)
    repeated = {k + j for at in runs.values() if len(at) > 1 for k in at for j in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed, not failed


def test_quality_statistics(spark, documents, texts):
    """Also with texts without words behind all others in their task."""
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for ends in ([], [None], [""], [" \n "], ["a b c", None, ""]):
        rows = dict(enumerate([*texts.values(), "# a\n# a\nb *", *ends]))
        docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").coalesce(1)
        got = {r.doc_id: tuple(r.q[c] for c in columns) for r in docs.select("doc_id", quality.judge(docs.text).alias("q")).collect()}
        assert got == {i: plain_statistics(t) for i, t in rows.items()}
    empty = documents.limit(0)
    assert empty.select(quality.judge(empty.text)).collect() == []


def test_links_of_pages_are_found_without_copying_their_text(spark):
    # Made-up pages: tags in capitals, over several lines, without quotes, and words that are no tags.
    rows = [
        ("http://a.com/x/1", '<p>é</p><LINK\n REL="Canonical"\n HREF="http://a.com/1">'), ("http://a.com/x/2", "<link href=2b rel=canonical>"),
        ("http://a.com/x/3", '<Meta Http-Equiv="Refresh" content="0; URL=//b.com/3">'), ("http://a.com/x/4", "<link title='<b' rel='canonical' href='/4'>"),
        ("http://a.com/5", "<p>canonical http-equiv</p><link rel=icon href=i>"), ("http://a.com/6", '<meta http-equiv="content-type" content="text/html">'),
        ("http://a.com/7", "<link rel=canonical href=7"), ("http://a.com/8", ""), ("http://a.com/9", None), (None, "<link rel=canonical href=/n>"),
    ]
    found = urls.page_links(spark.createDataFrame(rows, "url string, html string"))
    assert sorted(map(tuple, found.collect())) == [
        ("http://a.com/x/1", "http://a.com/1"), ("http://a.com/x/2", "http://a.com/x/2b"),
        ("http://a.com/x/3", "http://b.com/3"), ("http://a.com/x/4", "http://a.com/4"),
    ]
    assert "lower(html" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_alias_keys_share_their_parts(spark):
    expected = {
        None: None, "": None, "a.com/x": None, "http://": None, "http:///x/": None, "http://?q": None, "http://A.com": "a.com", "https://a.COM/#f": "a.com",
        "http://a.com/X/?q=/#f": "a.com/X?q=/", "http://a.com//": "a.com/", "http://a.com?u=http://b.com/": "a.com?u=http://b.com/", "x\n://é.com/\n/": "é.com/\n",
    }
    keys = spark.createDataFrame([(u,) for u in expected], "url string").select("url", urls.alias_key(F.col("url")).alias("key"))
    assert {r.url: r.key for r in keys.collect()} == expected
    assert "CASE WHEN NOT" not in keys._jdf.queryExecution().optimizedPlan().toString()


def test_url_decisions_follow_links(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.net/x", None), (2, "http://b.com/y", '<link rel="canonical" href="http://a.net/x">'),
         (3, "https://b.com/y/#f", ""), (4, None, "x"), (5, "http://ok.com/1", ""),
         (6, "http://x.org/fr/1", "<link rel=canonical href='/fr/2'>"), (7, "http://x.org/fr/2", ""), (8, "http://EXAMPLE.net/en/1", "")],
        "page_id long, url string, html string",
    )
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, urls.rule_table(spark)).collect()}
    assert got == {
        1: ("net/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"),
        6: ("org/fr/", "allow"), 7: ("org/fr/", "allow"), 8: ("example.net/en/", "allow"),
    }


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(900, i) for i in range(100, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in [900, *range(100, 130)]}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.RandomState(3)
    base = rng.randn(60, 16)
    rows = [(i, x.tolist(), i % 2) for i, x in enumerate(base)] + [(100 + i, (x + 0.05 * rng.randn(16)).tolist(), i % 2) for i, x in enumerate(base[:20])]
    rows += [(200, base[0].tolist(), 0), (201, base[0].tolist(), None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [(i, np.float32(x).astype(float), k) for i, x, k in rows if i < 201]
    for i, x, k in usable:
        near = [j for j, y, m in usable if m == k and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93]
        assert (got[i].n_links, got[i].component_id) == (len(near) - 1, min(near))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(201, 205)) and len(got) == len(rows)


def test_neighbours_meet_among_many_codewords():
    """New neighbours at the similarity threshold, with 48 codewords for each half."""
    rng = np.random.RandomState(6)
    unit = lambda v: v / np.sqrt((v**2).sum(axis=1))[:, None]
    points = unit(rng.randn(48 * 256, 64))
    books = [vectors.fit_codebook(p, 48) for p in (points[:, :32], points[:, 32:])]
    reach = vectors.measured_reach(points, 32, books, 0.93)
    x, aside = unit(rng.randn(4000, 64)), rng.randn(4000, 64)
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * unit(aside - (aside * x).sum(axis=1)[:, None] * x)
    cells = [
        [vectors.nearest_cells(a, b, reach) for a, b in zip(*(vectors.border_distances(p, c) for p, c in zip((v[:, :32], v[:, 32:]), books)))]
        for v in (x, y)
    ]
    # The one in the lower cell visits the other.
    met = [max(a[0], b[0]) in (a if a[0] < b[0] else b) for a, b in zip(*cells)]
    assert np.mean(met) >= 0.996


def test_groups_of_embeddings_hold_two_blocks_at_most(spark):
    """A crowded cell and its neighbour: every pair within reach meets once."""
    cells = {i: [0, 1] if i < 600 else [1, 0] if i < 700 else [1] for i in range(900)}
    index = spark.createDataFrame([(i, 0, 4, c) for i, c in cells.items()], "id long, label int, width int, cells array<long>")
    groups = {}
    for r in vectors.meetings(index, 50).collect():
        groups.setdefault((r.cell, r.block, r.part), ([], []))[r.visits].append(r.id)
    assert max(len(own) + len(visitors) for own, visitors in groups.values()) <= 2 * 50 * 1.6
    met = [frozenset((a, b)) for own, visitors in groups.values() for a in visitors for b in own]
    met += [frozenset((a, b)) for (_, _, part), (own, _) in groups.items() if part == 0 for a in own for b in own if a < b]
    assert len(met) == len(set(met))
    assert set(met) == {frozenset((a, b)) for a in cells for b in range(a)}


def test_crowded_embeddings_equal_brute_force(spark, monkeypatch):
    """One label with most vectors, many of them close to each other, in small blocks."""
    monkeypatch.setattr(vectors, "CELL_VECTORS", 20)
    rng = np.random.RandomState(4)
    x = np.float32(np.concatenate([np.ones(16) + 0.3 * rng.randn(200, 16), rng.randn(500, 16)]))
    labels = [0 if i % 10 else i for i in range(len(x))]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels))]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = x.astype(float) / np.sqrt((x.astype(float) ** 2).sum(axis=1))[:, None]
    near = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    expected = near.sum() - len(x)
    assert expected > 5000 and expected * 0.99 <= sum(r.n_links for r in got) <= expected
    assert all(r.n_links <= near[r.vec_id].sum() - 1 for r in got) and len(got) == len(x)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    for result in (
        packing.pack(docs, tokenizer_file("byte_bpe_50k.json")), substrings.without_repeats(docs), neardup.near_duplicates(docs),
        mixing.mix(docs, (1,)), lines.keep_lines(docs, lines.dropped_lines(docs)),
        vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        urls.judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), urls.rule_table(spark)),
    ):
        assert result.collect() == []


def test_kept_texts_hash_is_stable(documents):
    first, second = (sorted(hashlib.sha256(r["kept"].encode()).hexdigest() for r in substrings.without_repeats(d).collect()) for d in (documents, documents.repartition(2)))
    assert first == second


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer_on_odd_white_space(file):
    """Texts made up for the test: control characters, wide blanks, marks and special tokens."""
    odd = ["", "\n\n", "A\x1cB \x1d c", " x\x85Y　z<|endoftext|> ÉÁ", "'s don't it'S  ", "a b​c﻿d 12", " ́x", None]
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    tokenizer.encode_special_tokens = True
    expected = [tokenizer.encode(x or "", add_special_tokens=False).ids for x in odd]
    assert [np.frombuffer(x, "<u4").tolist() for x in Encoder(tokenizer_file(file)).encode_all(odd)] == expected


def test_marks_behind_a_word_make_no_new_piece():
    """Words made up for the test; each is encoded once, whatever follows it."""
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"))
    encoder.encode_all(["so wordling, so étrange wordling. wordling!", None, " wordling?! étrange;"])
    assert {x.decode() for x in encoder._known} == {"so", " so", " wordling", " étrange", ",", ".", "!", "?!", ";"}


def test_plain_words_beyond_the_limit_of_kept_pieces(monkeypatch):
    """Words made up for the test, plain ones with marks and accents among others."""
    monkeypatch.setattr(tokens, "MAXPLAIN", 200)
    rng = np.random.default_rng(5)
    signs = list("abcdefghixyzABCXYZàéîößøÿÀÉÖÞ") * 4 + list("!&,.:;-_#~'") + list("3µªŁσΣ÷́")
    texts = [" ".join("".join(rng.choice(signs, rng.integers(1, 9))) for _ in range(20)) for _ in range(300)]
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = Encoder(tokenizer_file("word_bpe_49k.json"))
    for at in range(0, len(texts), 5):
        found = encoder.encode_all(texts[at : at + 5])
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts[at : at + 5]]
        assert len(encoder._known) <= 300
