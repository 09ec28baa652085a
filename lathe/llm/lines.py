"""Line deduplication with per-document bitmaps, in DataFrame operations alone.

Lines are compared by key: blanks at both ends stripped, A-Z in lower case. Fingerprints
of the keys are range-partitioned with their documents as second sort key, so a line that
fills the corpus spreads over many tasks. A key found in enough documents keeps its lines
only in the largest document id that has it. The result is a bitmap of dropped lines per
document, 64 lines to a number, which is joined with the texts only where lines are wanted.

Defined cases: a null or empty text is one empty line; a repeated document id counts once
for a key; rows with a null id keep all lines; lines may end in a carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.store import stored
from lathe.runtime import table

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text, split at line feeds; one empty line for null."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def dropped_lines(documents: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id and ``dropped``, a map from block number to the bits of the block's 64 lines
    (1: dropped), for the documents of ``documents`` (doc_id, text) that lose lines."""
    lines = documents.where("doc_id is not null").select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("line", "content"))
    keyed = lines.select("doc_id", "line", line_key(F.col("content")).alias("key")).where(F.char_length("key") >= min_characters)
    # 96 bits: two independent fingerprints, so that different lines are never taken as equal.
    # Stored before they are dealt by range, which reads its input twice.
    found = stored(keyed.select(F.xxhash64("key").alias("mark"), F.hash("key").alias("check"), "doc_id", "line"), "line-marks")
    in_order = found.repartitionByRange("mark", "check", "doc_id").sortWithinPartitions("mark", "check", "doc_id", "line")
    # A key's lines in one document lie side by side in one partition, so they become one row
    # there without another shuffle, and documents can be counted by rows.
    marks = stored(in_order.groupBy("mark", "check", "doc_id").agg(F.collect_list("line").alias("lines")), "sorted-marks")
    common = (
        marks.groupBy("mark", "check").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents).select("mark", "check", "keeper")
    )
    lost = marks.join(common, ["mark", "check"]).where("doc_id <> keeper").select("doc_id", F.explode("lines").alias("line"))
    block, bit = F.floor(F.col("line") / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line") % 64)
    return (
        lost.groupBy("doc_id", block.alias("block")).agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))
    )


def keep_lines(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` with the array columns ``all_lines`` and ``kept_lines``."""
    marked = documents.join(dropped.select(F.col("doc_id").alias("_marked"), F.col("dropped").alias("_dropped")), F.col("doc_id") == F.col("_marked"), "left")

    def stays(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.element_at("_dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
        return F.call_function("shiftrightunsigned", bits, i % 64).bitwiseAND(F.lit(1)) == 0

    lines = marked.withColumn("all_lines", split_lines(F.col("text")))
    kept = F.when(F.col("_dropped").isNull(), F.col("all_lines")).otherwise(F.filter("all_lines", stays))
    return lines.withColumn("kept_lines", kept).drop("_marked", "_dropped")


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many it loses, and a SHA-256 of the text that is left."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return keep_lines(documents, dropped_lines(documents)).select(
        "doc_id", F.size("all_lines").cast("long").alias("n_lines"),
        (F.size("all_lines") - F.size("kept_lines")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n"), 256).alias("kept_sha256"),
    )


def without_common_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the dropped lines, columns unchanged; documents of which
    nothing but blanks is left go."""
    # Other columns travel in a struct, so that none is mixed up with the working columns.
    others = F.struct("doc_id", *(c for c in documents.columns if c not in ("doc_id", "text")))
    slim = keep_lines(documents.select("doc_id", "text", others.alias("_others")), dropped_lines(documents.select("doc_id", "text")))
    whole = F.size("kept_lines") == F.size("all_lines")
    text = F.when(whole, F.col("text")).otherwise(F.array_join("kept_lines", "\n"))
    columns = [(text if c == "text" else F.col("_others")[c]).alias(c) for c in documents.columns]
    return slim.where(whole | (F.btrim(F.array_join("kept_lines", ""), F.lit(_BLANKS)) != "")).select(*columns)
