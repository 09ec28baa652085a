"""Sort validation: record checksums, misordered records and file boundary checks.

All checks are aggregations or bounded windows:

* the checksum is an order-independent sum of CRC-32 values (partial sums per task);
* a record is compared with its predecessor inside fixed byte chunks of its file, and
  the first record of each chunk with the last record of the previous chunk, so a huge
  file is checked by many tasks instead of one; the one full-size sort stores only the
  rows the checks need;
* file boundaries use one first/last key per file, a table bounded by the file count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.binary import hex_checksum

RECORD_BYTES = 100
KEY_BYTES = 10
CHUNK_BYTES = 64 << 20


def split_records(df: DataFrame, record: str = "record") -> DataFrame:
    """Add ``length``, ``key`` (bytes 1-10) and ``value`` (bytes 11-100) to raw records."""
    r = F.col(record)
    return df.select(
        "*",
        F.octet_length(r).cast("bigint").alias("length"),
        F.substring(r, 1, KEY_BYTES).alias("key"),
        F.substring(r, KEY_BYTES + 1, RECORD_BYTES - KEY_BYTES).alias("value"),
    )


def checksum_sum(records) -> F.Column:
    """Sum of CRC-32 over the given binary column as decimal(38,0) (no 64-bit overflow)."""
    return F.coalesce(F.sum(F.crc32(records).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))


def checksum(df: DataFrame, record_col) -> DataFrame:
    """``records, checksum``: count and lower-case hex CRC-32 sum of the records."""
    return df.agg(
        F.count(F.lit(1)).alias("records"), hex_checksum(checksum_sum(record_col)).alias("checksum")
    )


def _chunk_findings(df: DataFrame, file: str, pos: str, key: str, chunk_bytes: int) -> DataFrame:
    """One window pass over (file, chunk of ``chunk_bytes``) ordered by position, keeping
    only the rows needed later: records below their predecessor in the chunk
    (``_inner``) and the first and last record of every chunk (``_first``, ``_last``).

    The result is written to the session's shared work folder and read back, so the
    full-size sort runs once however many checks use it, and a lost executor recomputes
    from the stored rows.
    """
    from lathe.runtime import fresh_dir

    c = df.select(
        F.col(file).alias("file_name"), F.col(pos).alias("offset"), F.col(key).alias("key"),
        F.floor(F.col(pos) / F.lit(chunk_bytes)).alias("_chunk"),
    )
    w = Window.partitionBy("file_name", "_chunk").orderBy("offset")
    ranked = c.select(
        "*",
        F.lag("key").over(w).alias("previous_key"),
        F.lead("offset").over(w).isNull().alias("_last"),
    ).select(
        "*",
        F.col("previous_key").isNull().alias("_first"),
        F.coalesce(F.col("key") < F.col("previous_key"), F.lit(False)).alias("_inner"),
    )
    kept = ranked.where(F.col("_inner") | F.col("_first") | F.col("_last"))
    spark = df.sparkSession
    path = fresh_dir(spark, "sort-check")
    kept.write.parquet(path)
    return spark.read.parquet(path)


def _misordered_from(findings: DataFrame) -> DataFrame:
    inner = findings.where("_inner")
    # In (chunk, offset) order the edge before a chunk's first record is the last record
    # of the closest earlier non-empty chunk of the same file. Edges are at most two
    # rows per chunk.
    edges = findings.where(F.col("_first") | F.col("_last"))
    w = Window.partitionBy("file_name").orderBy("_chunk", "offset")
    across = (
        edges.select("file_name", "offset", "key", "_first", F.lag("key").over(w).alias("previous_key"))
        .where(F.col("_first") & F.col("previous_key").isNotNull() & (F.col("key") < F.col("previous_key")))
    )
    cols = ["file_name", "offset", "previous_key", "key"]
    return inner.select(*cols).unionByName(across.select(*cols))


def misordered(df: DataFrame, file: str = "file_name", pos: str = "offset", key: str = "key",
               chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``file_name, offset, previous_key, key`` for each key below its predecessor's.

    Records are grouped by (file, chunk of ``chunk_bytes``); inside a chunk the previous
    key comes from a window, and a chunk's first record is compared with the last key of
    the closest earlier non-empty chunk of the same file, so a huge file is checked by
    many tasks.
    """
    return _misordered_from(_chunk_findings(df, file, pos, key, chunk_bytes))


def file_edges(df: DataFrame, file: str = "file_name", pos: str = "offset", key: str = "key") -> DataFrame:
    """Two rows per non-empty file: edge 'begin' with its first key, 'end' with its last.

    First and last positions per file are a hash aggregation on numbers; the keys at
    those positions are picked by joining with that per-file table, which adaptive
    execution broadcasts when its measured size is small and shuffles otherwise.
    """
    ends = df.groupBy(F.col(file).alias("file_name")).agg(F.min(pos).alias("_b"), F.max(pos).alias("_e"))
    marks = ends.select(
        "file_name",
        F.explode(
            F.array(
                F.struct(F.col("_b").alias("offset"), F.lit(0).alias("o"), F.lit("begin").alias("edge")),
                F.struct(F.col("_e").alias("offset"), F.lit(1).alias("o"), F.lit("end").alias("edge")),
            )
        ).alias("m"),
    ).select("file_name", "m.*")
    rows = df.select(F.col(file).alias("file_name"), F.col(pos).alias("offset"), F.col(key).alias("key"))
    return rows.join(marks, ["file_name", "offset"]).select("file_name", "o", "edge", "key")


def _boundaries_from(edges: DataFrame) -> DataFrame:
    w = Window.orderBy("file_name", "o")
    walk = edges.select(
        "*",
        F.lag("file_name").over(w).alias("previous_file"),
        F.lag("edge").over(w).alias("previous_edge"),
        F.lag("key").over(w).alias("previous_key"),
    )
    return walk.where(F.col("previous_key").isNotNull() & (F.col("key") < F.col("previous_key"))).select(
        "previous_file", "previous_edge", "file_name", "edge", "previous_key", "key"
    )


def boundary_violations(df: DataFrame, file: str = "file_name", pos: str = "offset", key: str = "key") -> DataFrame:
    """Each strict decrease along begin, end of every file in file-name order.

    The ordered walk is a window without partition key over two rows per file, a table
    whose size is bounded by the number of files.
    """
    return _boundaries_from(file_edges(df, file, pos, key))


def _file_edges_from_findings(findings: DataFrame) -> DataFrame:
    """Begin and end keys of every file from the stored chunk edges."""
    edges = findings.where(F.col("_first") | F.col("_last"))
    first = Window.partitionBy("file_name").orderBy("_chunk", "offset")
    last = Window.partitionBy("file_name").orderBy(F.desc("_chunk"), F.desc("offset"))
    ranked = edges.select("file_name", "key", F.row_number().over(first).alias("_a"), F.row_number().over(last).alias("_z"))
    begin = ranked.where("_a = 1").select("file_name", F.lit(0).alias("o"), F.lit("begin").alias("edge"), "key")
    end = ranked.where("_z = 1").select("file_name", F.lit(1).alias("o"), F.lit("end").alias("edge"), "key")
    return begin.unionByName(end)


def validation_report(raw: DataFrame, record: str = "record") -> DataFrame:
    """One report: 'bad_length', 'misorder' and 'boundary' rows and one 'checksum' row.

    Columns: kind, file_name, offset, previous_key, key, checksum (unused ones null).
    """
    recs = split_records(raw, record)
    good = recs.where(F.col("length") == RECORD_BYTES)
    bad = recs.where(F.col("length") != RECORD_BYTES).select(
        F.lit("bad_length").alias("kind"), "file_name", "offset",
        F.lit(None).cast("binary").alias("previous_key"), F.lit(None).cast("binary").alias("key"),
        F.lit(None).cast("string").alias("checksum"),
    )
    findings = _chunk_findings(good, "file_name", "offset", "key", CHUNK_BYTES)
    mis = _misordered_from(findings).select(
        F.lit("misorder").alias("kind"), "file_name", "offset", "previous_key", "key",
        F.lit(None).cast("string").alias("checksum"),
    )
    bnd = _boundaries_from(_file_edges_from_findings(findings)).select(
        F.lit("boundary").alias("kind"), "file_name", F.lit(None).cast("bigint").alias("offset"),
        "previous_key", "key", F.lit(None).cast("string").alias("checksum"),
    )
    chk = good.agg(hex_checksum(checksum_sum(F.col(record))).alias("checksum")).select(
        F.lit("checksum").alias("kind"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("binary").alias("previous_key"),
        F.lit(None).cast("binary").alias("key"), "checksum",
    )
    return bad.unionByName(mis).unionByName(bnd).unionByName(chk)
