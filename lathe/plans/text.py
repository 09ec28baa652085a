"""Text jobs over the ``text_lines`` table (file_name, offset, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import text as T
from lathe.runtime import fresh_dir, table
from lathe.sources.kvtext import read_kv_text, write_kv_table, write_kv_text


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_lines")


def _counted_output(spark: SparkSession, counts: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write word<TAB>count lines to a new folder and return the stored counts."""
    return write_kv_table(counts, output or fresh_dir(spark, name), "word", "count")


def word_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count every token of the corpus and write word<TAB>count lines to a new folder."""
    return _counted_output(spark, T.word_count(_lines(spark, tables_dir)), output, "word-count")


def word_count_paths(spark: SparkSession, paths, output: str | None = None) -> DataFrame:
    """Word count over text files or folders, read by Spark's text source (small files
    are packed into shared tasks and large ones split); LF, CR and CR LF end a line."""
    from lathe.sources.files import read_lines

    return _counted_output(spark, T.word_count(read_lines(spark, paths)), output, "word-count")


def aggregate_word_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The word count declared as a long-sum aggregation spec keyed by token."""
    from lathe.operators.extend import aggregate_by_spec, AggregateSpec

    tokens = T.words(_lines(spark, tables_dir))
    spec = AggregateSpec(kind="long_sum", id_col="word", value=F.lit(1).cast("bigint"))
    counts = aggregate_by_spec(tokens, [spec]).select(
        F.col("id").alias("word"), F.col("value").cast("bigint").alias("count")
    )
    return _counted_output(spark, counts, output, "aggregate-word-count")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace token of every line, with its position in the line."""
    return T.tokenize(_lines(spark, tables_dir)).select(
        "file_name", "offset", F.col("position").cast("int"), "word"
    )


def split_on_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece of every line cut at each space or tab."""
    return T.split_on_blanks(_lines(spark, tables_dir)).select(
        "file_name", "offset", F.col("position").cast("int"), "word"
    )


# A pattern for words that start with a capital letter, the default pattern of the
# grep jobs in this package; any Java regular expression may be passed instead.
DEFAULT_PATTERN = r"[A-Z][a-z]+"


def extract_matches(
    spark: SparkSession, tables_dir: str, regex: str = DEFAULT_PATTERN, group: int = 0
) -> DataFrame:
    """One row per regular-expression match in every line, with its position."""
    return T.extract_matches(_lines(spark, tables_dir), regex, group).select(
        "file_name", "offset", F.col("position").cast("int"), "match"
    )


def grep_count(
    spark: SparkSession,
    tables_dir: str,
    regex: str = DEFAULT_PATTERN,
    group: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Count each matched string and write one file of count<TAB>match, most frequent first."""
    counts = T.grep_count(_lines(spark, tables_dir), regex, group)
    path = output or fresh_dir(spark, "grep")
    write_kv_text(T.sort_by_frequency(counts), path, "count", "match", single_file=True)
    back = read_kv_text(spark, path)
    return back.select(F.col("key").cast("bigint").alias("count"), F.col("value").alias("match"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words, ranked by count then word."""
    return T.top_words(_lines(spark, tables_dir), k)


def search_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the inverted index of the corpus: for every word and file, its number of
    occurrences and the offsets of the lines that hold it."""
    path = output or fresh_dir(spark, "search-index")
    T.write_index(T.inverted_index(_lines(spark, tables_dir)), path)
    return spark.read.parquet(path).drop("shard")


def word_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, total UTF-16 length and mean token length."""
    return T.word_mean(_lines(spark, tables_dir))


def word_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and lower median token length."""
    return T.word_median(_lines(spark, tables_dir))


def word_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population deviation of token lengths with its exact sums."""
    return T.word_stddev(_lines(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each length."""
    return T.word_length_histogram(_lines(spark, tables_dir)).select(
        F.col("length").cast("int"), "count"
    )


def cumulative_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running token count over ascending token lengths."""
    hist = T.word_length_histogram(_lines(spark, tables_dir))
    return T.cumulative_frequency(hist).select(
        F.col("length").cast("int"), "count", F.col("cumulative").cast("bigint")
    )


def aggregate_word_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct blank-split words and statistics of their counts."""
    return T.aggregate_word_histogram(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog, 2% relative error)."""
    return T.approx_distinct_words(_lines(spark, tables_dir))


def approx_word_length_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token count and approximate median token length."""
    return T.approx_word_length_median(_lines(spark, tables_dir))


# The same results stated in SQL (DuckDB dialect), over the tables registered as views
# under their names.
# The token class is the five separators; lengths add one unit per character above U+FFFF.
_TOKENS_SQL = r"unnest(regexp_extract_all(line, '[^ \t\n\r\f]+'))"
_U16 = r"(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')))"

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT {_TOKENS_SQL} AS word FROM text_lines)
GROUP BY word
"""

TOKENIZE_SQL = r"""
SELECT file_name, "offset", (pos - 1)::INTEGER AS position, word
FROM (
  SELECT file_name, "offset", t.word, t.pos
  FROM text_lines,
       LATERAL (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word,
                       generate_subscripts(regexp_extract_all(line, '[^ \t\n\r\f]+'), 1) AS pos) t
)
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INTEGER AS rank, word, count
FROM ({WORD_COUNT_SQL}) c
QUALIFY rank <= 100
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT {_U16}::INTEGER AS length, count(*)::BIGINT AS count
FROM (SELECT {_TOKENS_SQL} AS word FROM text_lines)
GROUP BY 1
"""

CUMULATIVE_FREQUENCY_SQL = f"""
SELECT length, count, (sum(count) OVER (ORDER BY length))::BIGINT AS cumulative
FROM ({WORD_LENGTH_HISTOGRAM_SQL}) h
"""

WORD_MEAN_SQL = f"""
SELECT count(*)::BIGINT AS words, coalesce(sum(l), 0)::BIGINT AS total_length,
       CASE WHEN count(*) > 0 THEN sum(l)::DOUBLE / count(*) END AS mean
FROM (SELECT {_U16} AS l FROM (SELECT {_TOKENS_SQL} AS word FROM text_lines))
"""

WORD_STDDEV_SQL = f"""
SELECT words, total_length, sum_squares,
       CASE WHEN words > 0 THEN sqrt(sum_squares::DOUBLE / words
            - (total_length::DOUBLE / words) * (total_length::DOUBLE / words)) END AS stddev
FROM (
  SELECT count(*)::BIGINT AS words, coalesce(sum(l), 0)::BIGINT AS total_length,
         coalesce(sum(l * l), 0)::BIGINT AS sum_squares
  FROM (SELECT {_U16}::BIGINT AS l FROM (SELECT {_TOKENS_SQL} AS word FROM text_lines))
)
"""

WORD_MEDIAN_SQL = f"""
WITH h AS ({WORD_LENGTH_HISTOGRAM_SQL}),
     c AS (SELECT length, sum(count) OVER (ORDER BY length) AS cum, sum(count) OVER () AS n FROM h)
SELECT coalesce((SELECT sum(count) FROM h), 0)::BIGINT AS words,
       (SELECT min(length) FROM c WHERE cum * 2 >= n)::INTEGER AS median
"""

GREP_COUNT_SQL = r"""
SELECT count(*)::BIGINT AS count, match
FROM (SELECT unnest(regexp_extract_all(line, '[A-Z][a-z]+')) AS match FROM text_lines)
GROUP BY match
"""

SEARCH_INDEX_SQL = f"""
SELECT word, file_name, count(*)::BIGINT AS count, list(DISTINCT "offset" ORDER BY "offset") AS offsets
FROM (SELECT file_name, "offset", {_TOKENS_SQL} AS word FROM text_lines)
GROUP BY word, file_name
"""

EXTRACT_MATCHES_SQL = r"""
SELECT file_name, "offset", (pos - 1)::INTEGER AS position, match
FROM (
  SELECT file_name, "offset", t.match, t.pos
  FROM text_lines,
       LATERAL (SELECT unnest(regexp_extract_all(line, '[A-Z][a-z]+')) AS match,
                       generate_subscripts(regexp_extract_all(line, '[A-Z][a-z]+'), 1) AS pos) t
)
"""

_BLANK_PIECES_SQL = r"""
SELECT file_name, "offset",
       CASE WHEN line IS NULL THEN []::VARCHAR[]
            WHEN line = '' THEN ['']
            WHEN regexp_replace(line, '[ \t]+$', '') = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(line, '[ \t]+$', ''), '[ \t]') END AS pieces
FROM text_lines
"""

SPLIT_ON_BLANKS_SQL = f"""
SELECT file_name, "offset", (i - 1)::INTEGER AS position, pieces[i] AS word
FROM ({_BLANK_PIECES_SQL}) p, LATERAL (SELECT unnest(range(1, len(pieces) + 1)) AS i) r
"""

AGGREGATE_WORD_HISTOGRAM_SQL = f"""
WITH c AS (SELECT word, count(*) AS c
           FROM (SELECT unnest(pieces) AS word FROM ({_BLANK_PIECES_SQL}) p) w GROUP BY word),
     s AS (SELECT count(*)::BIGINT AS d, min(c) AS mn, max(c) AS mx, sum(c) AS s1, sum(c * c) AS s2 FROM c)
SELECT d AS distinct_words, mn::BIGINT AS min_count,
       (SELECT c FROM c ORDER BY c LIMIT 1 OFFSET (SELECT d // 2 FROM s))::BIGINT AS median_count,
       mx::BIGINT AS max_count,
       CASE WHEN d > 0 THEN s1::DOUBLE / d END AS mean_count,
       CASE WHEN d > 0 THEN sqrt(s2::DOUBLE / d - (s1::DOUBLE / d) * (s1::DOUBLE / d)) END AS stddev_count
FROM s
"""
