"""Small-file jobs over ``small_files`` (path, modification_time, length, content)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import ordering as O
from lathe.operators import text as T
from lathe.runtime import fresh_dir, table
from lathe.sources.kvtext import write_kv_table
from lathe.sources.seqfile import read_sequence_file, write_sequence_file

# Target size of one packed container file.
PACKED_FILE_BYTES = 128 << 20


def pack_small_files(
    spark: SparkSession, tables_dir: str, output: str | None = None, container: str = "parquet"
) -> DataFrame:
    """Compact the files into containers of full path -> bytes, empty files kept.

    Files are spread over about total/128 MiB containers, sorted by path inside each.
    ``container='parquet'`` (the default) stays in the JVM end to end;
    ``container='sequence'`` writes typed key/value container files (Text -> bytes)
    through Python row conversion, for tools that read that format.
    """
    files = table(spark, tables_dir, "small_files").select("path", "content")
    total = files.agg(F.coalesce(F.sum(F.octet_length("content")), F.lit(0))).first()[0]
    n = max(1, math.ceil(total / PACKED_FILE_BYTES))
    packed = files.repartition(n, "path").sortWithinPartitions("path")
    path = output or fresh_dir(spark, "packed")
    if container == "sequence":
        write_sequence_file(packed, path, "path", "content")
        back = read_sequence_file(spark, path, "path string, content binary")
    elif container == "parquet":
        packed.write.mode("errorifexists").parquet(path)
        back = spark.read.parquet(path)
    else:
        raise ValueError("container must be 'parquet' or 'sequence'")
    return back.select("path", F.octet_length("content").cast("bigint").alias("length"), "content")


def decoded_files(files: DataFrame) -> DataFrame:
    """Files with ``text`` (the UTF-8 decoded content, null when not valid UTF-8)."""
    as_text = F.col("content").cast("string")
    return files.select("path", F.when(F.is_valid_utf8(as_text), as_text).alias("text"))


def multi_file_word_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Word count over every file; files that are not valid UTF-8 are listed and skipped."""
    return _count_files(spark, table(spark, tables_dir, "small_files"), output)


def word_count_by_file(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Word counts of every file on its own, to compare the files of a folder; files that
    are not valid UTF-8 are listed beside the output and skipped."""
    files = decoded_files(table(spark, tables_dir, "small_files"))
    path = output or fresh_dir(spark, "word-count-by-file")
    files.where(F.col("text").isNull()).select("path").write.mode("errorifexists").parquet(path + "-skipped")
    T.word_count_by(files.where(F.col("text").isNotNull()), ["path"], "text").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def tf_idf(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Weigh each word of each file by its count there and by how few files have it. Files
    that are not valid UTF-8 are left out and listed beside the output."""
    path = output or fresh_dir(spark, "tf-idf")
    counts = word_count_by_file(spark, tables_dir, f"{path}-counts")
    n = decoded_files(table(spark, tables_dir, "small_files")).where(F.col("text").isNotNull()).count()
    T.inverse_frequencies(counts, "path", n).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pack_files_to_size(
    spark: SparkSession, tables_dir: str, target: int = 1 << 16, output: str | None = None
) -> DataFrame:
    """Pack the files, in the order of their paths, into containers of about ``target``
    bytes, none split, and return ``path, container, length, content`` read back.

    A file's container follows from the bytes before it in the line: a running total
    within key ranges plus the totals of the ranges before. Each container is one file, in
    a folder named after its number.
    """
    files = table(spark, tables_dir, "small_files").select("path", "content")
    path = output or fresh_dir(spark, "packed-to-size")
    sizes = files.select("path", F.octet_length("content").cast("bigint").alias("length"))
    before = O.running_totals(sizes, "path", "length", f"{path}-sizes")
    placed = before.select("path", "length", F.floor(F.col("before") / F.lit(target)).alias("container"))
    packed = files.join(placed, "path").repartition("container").sortWithinPartitions("container", "path")
    packed.write.partitionBy("container").mode("errorifexists").parquet(path)
    schema = "path string, content binary, length bigint, container bigint"
    return spark.read.schema(schema).parquet(path).select("path", "container", "length", "content")


def word_count_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The same word count over a folder of files (recursively, empty files included)."""
    from lathe.sources.files import read_whole_files

    return _count_files(spark, read_whole_files(spark, folder), output)


def _count_files(spark: SparkSession, raw: DataFrame, output: str | None) -> DataFrame:
    files = decoded_files(raw)
    path = output or fresh_dir(spark, "multi-file-word-count")
    files.where(F.col("text").isNull()).select("path").write.mode("errorifexists").parquet(path + "-skipped")
    return write_kv_table(T.word_count(files.where(F.col("text").isNotNull()), "text"), path, "word", "count")


# The same results stated in SQL (DuckDB dialect), over the tables registered as views
# under their names.
PACK_SMALL_FILES_SQL = """
SELECT path, octet_length(content)::BIGINT AS length, content FROM small_files
"""

WORD_COUNT_BY_FILE_SQL = r"""
SELECT path, word, count(*)::BIGINT AS count
FROM (SELECT path, unnest(regexp_extract_all(try(decode(content)), '[^ \t\n\r\f]+')) AS word FROM small_files)
GROUP BY path, word
"""

TF_IDF_SQL = f"""
SELECT *, (count(*) OVER (PARTITION BY word))::BIGINT AS files,
       count * ln((SELECT count(try(decode(content))) FROM small_files) / count(*) OVER (PARTITION BY word)) AS score
FROM ({WORD_COUNT_BY_FILE_SQL})
"""

PACK_FILES_TO_SIZE_SQL = """
SELECT path, (coalesce(sum(octet_length(content)) OVER (
           ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 65536)::BIGINT AS container,
       octet_length(content)::BIGINT AS length, content
FROM small_files
"""

MULTI_FILE_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(try(decode(content)), '[^ \t\n\r\f]+')) AS word FROM small_files)
GROUP BY word
"""
