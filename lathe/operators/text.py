"""Text statistics over a column of lines: tokens, word counts, length statistics, grep.

Every operator is a lazy DataFrame plan. Counting operators aggregate partially inside
each task before the shuffle, so a hot word costs one row per task, not one per use.
Length statistics are read from a histogram of token lengths, which is tiny whatever the
input size, so exact medians never need a global sort of the tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.text import blank_split, match_texts, token_array, utf16_length


def tokenize(df: DataFrame, col: str = "line", keep=("file_name", "offset")) -> DataFrame:
    """One row per whitespace token with its 0-based position in the line.

    Tokens are maximal runs of characters other than space, tab, LF, CR and form feed.
    """
    return df.select(*keep, F.posexplode(token_array(col)).alias("position", "word"))


def split_on_blanks(df: DataFrame, col: str = "line", keep=("file_name", "offset")) -> DataFrame:
    """One row per piece of the line cut at every single space or tab.

    Leading and inner empty pieces are kept; trailing ones are dropped.
    """
    return df.select(*keep, F.posexplode(blank_split(col)).alias("position", "word"))


def extract_matches(
    df: DataFrame, regex: str, group: int = 0, col: str = "line", keep=("file_name", "offset")
) -> DataFrame:
    """One row per regular-expression match in each line (not one per matching line)."""
    return df.select(*keep, F.posexplode(match_texts(col, regex, group)).alias("position", "match"))


def words(df: DataFrame, col: str = "line") -> DataFrame:
    """The bag of tokens of a line column, one ``word`` row per token."""
    return df.select(F.explode(token_array(col)).alias("word"))


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each distinct token: ``word, count``."""
    return words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by(df: DataFrame, keys: list[str], col: str = "line") -> DataFrame:
    """Occurrences of each distinct token for each value of ``keys``: keys, ``word, count``."""
    found = df.select(*keys, F.explode(token_array(col)).alias("word"))
    return found.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(df: DataFrame, k: int = 100, col: str = "line") -> DataFrame:
    """The k most frequent words, ranked by count descending then word ascending.

    The limit is planned as a distributed top-k (each task keeps its best k rows), and the
    rank is numbered over those k rows only.
    """
    counts = word_count(df, col)
    best = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return best.select(rank.cast("int").alias("rank"), "word", "count")


def token_lengths(df: DataFrame, col: str = "line") -> DataFrame:
    """UTF-16 length of every token, one ``length`` row per token."""
    return words(df, col).select(utf16_length("word").alias("length"))


def word_length_histogram(df: DataFrame, col: str = "line") -> DataFrame:
    """Number of tokens of each occurring length: ``length, count``."""
    return token_lengths(df, col).groupBy("length").agg(F.count(F.lit(1)).alias("count"))


def cumulative_frequency(histogram: DataFrame) -> DataFrame:
    """Running token total over ascending lengths: ``length, count, cumulative``.

    The window has no partition key; that is safe only because a length histogram has
    one row per distinct length (a few thousand rows at most).
    """
    w = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return histogram.select("length", "count", F.sum("count").over(w).alias("cumulative"))


def _length_sums(histogram: DataFrame) -> DataFrame:
    length = F.col("length").cast("bigint")
    return histogram.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(length * F.col("count")), F.lit(0)).cast("bigint").alias("total_length"),
        F.coalesce(F.sum(length * length * F.col("count")), F.lit(0))
        .cast("bigint")
        .alias("sum_squares"),
    )


def word_mean(df: DataFrame, col: str = "line") -> DataFrame:
    """Token count, total UTF-16 length and mean length (null without tokens)."""
    sums = _length_sums(word_length_histogram(df, col))
    return sums.select(
        "words",
        "total_length",
        F.when(F.col("words") > 0, F.col("total_length").cast("double") / F.col("words"))
        .alias("mean"),
    )


def word_stddev(df: DataFrame, col: str = "line") -> DataFrame:
    """Population deviation of token lengths, with the exact sums it comes from."""
    sums = _length_sums(word_length_histogram(df, col))
    n = F.col("words").cast("double")
    mean = F.col("total_length").cast("double") / n
    dev = F.sqrt(F.col("sum_squares").cast("double") / n - mean * mean)
    return sums.select(
        "words", "total_length", "sum_squares", F.when(F.col("words") > 0, dev).alias("stddev")
    )


def word_median(df: DataFrame, col: str = "line") -> DataFrame:
    """Token count and lower median token length (never an average of two lengths).

    The median is the smallest length whose running count reaches half the tokens, read
    from the length histogram with a running total in one aggregation.
    """
    hist = word_length_histogram(df, col)
    running = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    steps = hist.select("length", F.sum("count").over(running).alias("cum"), F.sum("count").over(whole).alias("n"))
    return steps.agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("words"),
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("length"))).cast("int").alias("median"),
    )


def aggregate_word_histogram(df: DataFrame, col: str = "line") -> DataFrame:
    """One row of statistics over per-word counts of blank-split words.

    ``distinct_words, min_count, median_count (upper median), max_count, mean_count,
    stddev_count``. Per-word counts are folded once more into a count-of-counts table,
    so the median needs no sort of the (possibly huge) distinct-word table.
    """
    pieces = df.select(F.explode(blank_split(col)).alias("word"))
    per_word = pieces.groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    spectrum = per_word.groupBy("c").agg(F.count(F.lit(1)).alias("k"))
    running = Window.orderBy("c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    steps = spectrum.select("c", "k", F.sum("k").over(running).alias("cum"), F.sum("k").over(whole).alias("d"))
    # Upper median: element at 0-based index floor(d / 2) of the ascending counts, i.e. the
    # smallest count whose running total exceeds floor(d / 2).
    totals = steps.agg(
        F.coalesce(F.max("d"), F.lit(0)).cast("bigint").alias("distinct_words"),
        F.min("c").cast("bigint").alias("min_count"),
        F.min(F.when(F.col("cum") > F.floor(F.col("d") / 2), F.col("c"))).cast("bigint").alias("median_count"),
        F.max("c").cast("bigint").alias("max_count"),
        F.sum(F.col("c") * F.col("k")).alias("s1"),
        F.sum(F.col("c").cast("decimal(19,0)") * F.col("c").cast("decimal(19,0)") * F.col("k").cast("decimal(19,0)")).alias("s2"),
    )
    n = F.col("distinct_words").cast("double")
    mean = F.col("s1").cast("double") / n
    return totals.select(
        "distinct_words",
        "min_count",
        "median_count",
        "max_count",
        F.when(F.col("distinct_words") > 0, mean).alias("mean_count"),
        F.when(
            F.col("distinct_words") > 0, F.sqrt(F.col("s2").cast("double") / n - mean * mean)
        ).alias("stddev_count"),
    )


def grep_count(df: DataFrame, regex: str, group: int = 0, col: str = "line") -> DataFrame:
    """Number of matches yielding each distinct string: ``count, match``."""
    m = df.select(F.explode(match_texts(col, regex, group)).alias("match"))
    return m.groupBy("match").agg(F.count(F.lit(1)).alias("count")).select("count", "match")


def sort_by_frequency(counts: DataFrame, count: str = "count", tie: str = "match") -> DataFrame:
    """Rows ordered by count descending, ties by the tie column ascending."""
    return counts.orderBy(F.desc(count), F.asc(tie))


def approx_distinct_words(df: DataFrame, col: str = "line", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative error ``rsd``).

    Each task keeps one fixed-size sketch; only sketches cross the network.
    """
    return words(df, col).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")
    )


def approx_word_length_median(df: DataFrame, col: str = "line", accuracy: int = 10000) -> DataFrame:
    """Exact token count and an approximate median length (rank error 1/accuracy)."""
    lengths = token_lengths(df, col)
    return lengths.agg(
        F.count(F.lit(1)).alias("words"),
        F.percentile_approx("length", 0.5, accuracy).cast("int").alias("median"),
    )


def inverse_frequencies(counts: DataFrame, document: str, documents: int) -> DataFrame:
    """``counts`` (``document``, word, count) with ``files``, the number of documents that
    hold the word, and ``score`` = count * ln(documents / files).

    The numbers of files are joined back by word, so the rows of a common word are never
    gathered as a group would be: its partition can be split at run time.
    """
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    score = F.col("count") * F.log(F.lit(float(documents)) / F.col("files"))
    return counts.join(files, "word").select(document, "word", "count", "files", score.alias("score"))


# Folders of a written index; a lookup reads the files of one.
INDEX_SHARDS = 256


def inverted_index(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, file_name, count, offsets``: occurrences of each word in each file, and the
    ascending offsets of the lines that hold it.

    Each task first gathers its own part of every word and file, so a word that fills the
    corpus sends one row per task and file, and its files are grouped apart from each other.
    """
    tokens = df.select("file_name", "offset", F.explode(token_array(col)).alias("word"))
    return tokens.groupBy("word", "file_name").agg(
        F.count("*").alias("count"), F.sort_array(F.collect_set("offset")).alias("offsets")
    )


def _shard(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_SHARDS)).cast("int")


def write_index(index: DataFrame, path: str) -> None:
    """Store an index in folders by a hash of the word, sorted by word, for :func:`look_up`."""
    placed = index.withColumn("shard", _shard(F.col("word")))
    # Adaptive execution cuts large shards, so that a word in very many files fills several
    # tasks, and, unlike ranges, it needs no sample for which the index is computed twice.
    placed.hint("rebalance", F.col("shard")).sortWithinPartitions("shard", "word", "file_name").write.partitionBy(
        "shard"
    ).mode("errorifexists").parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The rows of a word in a stored index: the scan opens one folder, and there only the
    parts of files whose statistics admit the word."""
    shard = spark.range(1).select(_shard(F.lit(word))).first()[0]
    return spark.read.parquet(path).where((F.col("shard") == shard) & (F.col("word") == word)).drop("shard")
