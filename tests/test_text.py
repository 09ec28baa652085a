import pytest
from pyspark.sql import functions as F

from lathe.functions.text import blank_split, token_array, utf16_length
from lathe.operators import text as T
from lathe.plans import text as P
from tests.helpers import duck, same_rows, tables_dir


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_tokens_keep_vertical_tab_and_punctuation(spark):
    got = lines(spark, "a\u000bb", "The the the,").select(token_array("line").alias("t")).collect()
    assert got[0].t == ["a\u000bb"]
    assert got[1].t == ["The", "the", "the,"]


def test_null_and_blank_lines_give_no_tokens(spark):
    df = lines(spark, None, "", " \t\r\f")
    assert T.words(df).count() == 0


def test_utf16_length_counts_astral_characters_twice(spark):
    assert lines(spark, "a😀").select(utf16_length("line")).first()[0] == 3


@pytest.mark.parametrize(
    "text,expected",
    [(" a  b ", ["", "a", "", "b"]), ("", [""]), (" \t", []), ("a\rb\u000bc", ["a\rb\u000bc"]), (None, [])],
)
def test_blank_split(spark, text, expected):
    assert lines(spark, text).select(blank_split("line").alias("p")).first().p == expected


def test_word_statistics_example(spark):
    df = lines(spark, "a bb", "", "ccc\tdddd")
    assert tuple(T.word_mean(df).first()) == (4, 10, 2.5)
    assert tuple(T.word_median(df).first()) == (4, 2)
    w = T.word_stddev(df).first()
    assert (w.words, w.total_length, w.sum_squares) == (4, 10, 30)
    assert w.stddev == pytest.approx(1.118033988749895, abs=1e-15)


def test_median_never_averages(spark):
    assert T.word_median(lines(spark, "a bb ccc")).first().median == 2


def test_empty_input_gives_null_statistics(spark):
    df = lines(spark, "   ")
    assert tuple(T.word_mean(df).first()) == (0, 0, None)
    assert tuple(T.word_median(df).first()) == (0, None)
    assert T.word_stddev(df).first().stddev is None


def test_word_histogram_summary(spark):
    row = T.aggregate_word_histogram(lines(spark, "a b b b")).first()
    assert tuple(row) == (2, 1, 3, 3, 2.0, 1.0)
    empty = T.aggregate_word_histogram(lines(spark, " \t")).first()
    assert tuple(empty) == (0, None, None, None, None, None)


def test_grep_counts_every_match(spark):
    got = {tuple(r) for r in T.grep_count(lines(spark, "ab ab ac"), "a(.)", 1).collect()}
    assert got == {(2, "b"), (1, "c")}


def test_grep_group_without_part_yields_empty_string(spark):
    got = {tuple(r) for r in T.grep_count(lines(spark, "xc c"), "(x)?c", 1).collect()}
    assert got == {(1, "x"), (1, "")}


def test_top_words_ties_broken_by_word(spark):
    got = [tuple(r) for r in T.top_words(lines(spark, "b a c a b"), k=2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_word_count_laws(spark):
    df = lines(spark, "x y x", "x")
    counts = dict(T.word_count(df).collect())
    assert counts == {"x": 3, "y": 1}
    halves = T.word_count(lines(spark, "x y x")).unionByName(T.word_count(lines(spark, "x")))
    assert dict(halves.groupBy("word").agg(F.sum("count")).collect()) == counts


@pytest.mark.parametrize(
    "name",
    [
        "word_count", "aggregate_word_count", "tokenize", "extract_matches", "grep_count", "top_words",
        "word_mean", "word_median", "word_stddev", "word_length_histogram", "cumulative_frequency",
        "split_on_blanks", "aggregate_word_histogram",
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_jobs_match_their_sql(spark, name, scale):
    folder = tables_dir(scale)
    sql = getattr(P, (name if name != "aggregate_word_count" else "word_count").upper() + "_SQL")
    ok, a, b = same_rows(getattr(P, name)(spark, folder), duck(folder), sql)
    assert ok, (len(a), len(b))


def test_word_count_refuses_existing_output(spark, scratch):
    with pytest.raises(Exception):
        P.word_count(spark, tables_dir("sf0.001"), output=scratch)


def test_approximations_within_stated_error(spark):
    folder = tables_dir()
    exact = T.words(spark.read.parquet(f"{folder}/text_lines.parquet")).distinct().count()
    approx = P.approx_distinct_words(spark, folder).first().distinct_words
    assert abs(approx - exact) <= 0.05 * exact
    med = P.approx_word_length_median(spark, folder).first()
    hist = dict(P.word_length_histogram(spark, folder).collect())
    n = sum(hist.values())
    assert med.words == n
    below = sum(c for length, c in hist.items() if length < med.median)
    upto = below + hist[med.median]
    assert below <= 0.51 * n and upto >= 0.49 * n


def test_word_histogram_matches_brute_force(spark):
    folder = tables_dir()
    rows = [r.line for r in spark.read.parquet(f"{folder}/text_lines.parquet").collect()]
    counts = {}
    for line in rows:
        if line is None:
            continue
        pieces = line.replace("\t", " ").split(" ")
        while pieces and pieces[-1] == "":
            pieces.pop()
        if line == "":
            pieces = [""]
        for p in pieces:
            counts[p] = counts.get(p, 0) + 1
    vals = sorted(counts.values())
    got = P.aggregate_word_histogram(spark, folder).first()
    assert got.distinct_words == len(vals)
    assert (got.min_count, got.median_count, got.max_count) == (vals[0], vals[len(vals) // 2], vals[-1])
    assert got.mean_count == pytest.approx(sum(vals) / len(vals))


def test_word_count_over_text_files(spark, scratch):
    import os

    root = os.path.join(scratch, "corpus")
    os.makedirs(root)
    open(os.path.join(root, "a.txt"), "wb").write(b"the cat\r\nthe\tdog\n")
    open(os.path.join(root, "b.txt"), "wb").write(b"cat\x0bfish")
    got = dict(P.word_count_paths(spark, root, output=os.path.join(scratch, "out")).collect())
    assert got == {"the": 2, "cat": 1, "dog": 1, "cat\x0bfish": 1}


def test_full_match_anchors_the_whole_string(spark):
    from lathe.functions.text import full_match

    df = spark.createDataFrame([("1950",), ("1950\n",), ("x1950",)], "s string")
    got = [r[0] for r in df.select(full_match("s", "[0-9]{4}")).collect()]
    assert got == [True, False, False]
