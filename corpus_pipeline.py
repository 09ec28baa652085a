"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder
of the source tables, and returns a DataFrame; ``run`` writes what a stage returns as
Parquet and hands the next one the files. All stages but the last keep the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lathe.llm import lines, mixing, neardup, packing, quality
from lathe.llm.store import stored
from lathe.llm.tokens import tokenizer_file
from lathe.runtime import table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules or read like poor ones."""
    return quality.keep_good(spark, docs, sf_dir)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that several documents share out of all but one."""
    return lines.without_common_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.without_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights, good
    documents more often than poor ones."""
    return mixing.mixed(docs, labels=table(spark, sf_dir, "labels"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of a fixed length, one row per piece of a document."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
