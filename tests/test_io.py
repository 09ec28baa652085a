import os

import pytest

from lathe.plans import containers as C
from lathe.plans import files as PF
from lathe.sources.convert import convert, write_kv
from lathe.sources.kvtext import read_kv_text, write_kv_text
from lathe.sources.seqfile import read_sequence_file, write_sequence_file
from tests.helpers import duck, same_rows, tables_dir


def kv(spark, rows):
    return spark.createDataFrame(rows, "key string, value string")


def test_sequence_file_header_names_types_and_round_trips(spark, scratch):
    rows = [("a", "x"), ("b", ""), ("a", "x"), ("ü", "ß\u000b")]
    out = os.path.join(scratch, "seq")
    write_sequence_file(kv(spark, rows), out)
    part = sorted(p for p in os.listdir(out) if p.startswith("part"))[0]
    head = open(os.path.join(out, part), "rb").read(200)
    assert head.startswith(b"SEQ") and b"org.apache.hadoop.io.Text" in head
    assert sorted(tuple(r) for r in read_sequence_file(spark, out).collect()) == sorted(rows)


def test_block_gzip_containers(spark, scratch):
    out = os.path.join(scratch, "gz")
    rows = [(str(i), "v" * (i % 7)) for i in range(500)]
    write_sequence_file(kv(spark, rows).coalesce(1), out, codec="gzip")
    part = [p for p in os.listdir(out) if p.startswith("part")][0]
    head = open(os.path.join(out, part), "rb").read(300)
    assert b"GzipCodec" in head
    assert sorted(tuple(r) for r in read_sequence_file(spark, out).collect()) == sorted(rows)


def test_binary_values_round_trip(spark, scratch):
    out = os.path.join(scratch, "bin")
    df = spark.createDataFrame([("p", b""), ("q", b"\x00\xff")], "path string, content binary")
    write_sequence_file(df, out, "path", "content")
    back = read_sequence_file(spark, out, "path string, content binary").collect()
    assert sorted((r.path, bytes(r.content)) for r in back) == [("p", b""), ("q", b"\x00\xff")]


def test_kv_text_keeps_carriage_returns_and_empty_values(spark, scratch):
    out = os.path.join(scratch, "txt")
    rows = [("k", ""), ("k2", "a\rb")]
    write_kv_text(kv(spark, rows), out, "key", "value")
    assert sorted(tuple(r) for r in read_kv_text(spark, out).collect()) == sorted(rows)


def test_convert_refuses_existing_output_untouched(spark, scratch):
    src = os.path.join(scratch, "src")
    kv(spark, [("a", "1")]).write.parquet(src)
    dst = os.path.join(scratch, "dst")
    os.makedirs(dst)
    marker = os.path.join(dst, "keep")
    open(marker, "w").write("x")
    with pytest.raises(FileExistsError):
        convert(spark, src, "parquet", dst, "text")
    assert os.listdir(dst) == ["keep"]


@pytest.mark.parametrize("fmt", ["text", "sequence", "parquet"])
def test_convert_between_formats(spark, scratch, fmt):
    src = os.path.join(scratch, "src")
    rows = [("a", "1"), ("b", ""), ("a", "1")]
    kv(spark, rows).write.parquet(src)
    back = convert(spark, src, "parquet", os.path.join(scratch, "out"), fmt)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_text_keeps_a_byte_order_mark(spark, scratch):
    # Made-up keys: U+FEFF at the start of every file.
    src, text = os.path.join(scratch, "src"), os.path.join(scratch, "text")
    rows = [("\ufeffa", "1")] * 3 + [("\ufeff", "")]
    kv(spark, rows).write.parquet(src)
    assert sorted(map(tuple, convert(spark, src, "parquet", text, "text").collect())) == sorted(rows)
    back = convert(spark, text, "text", os.path.join(scratch, "back"), "parquet")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_text_output_rejects_tabs(spark, scratch):
    with pytest.raises(Exception, match="tab or line break"):
        write_kv(kv(spark, [("a\tb", "1")]), os.path.join(scratch, "t"), "text")


@pytest.mark.parametrize("name", ["pack_small_files", "multi_file_word_count", "word_count_by_file"])
def test_file_jobs_match_their_sql(spark, name):
    folder = tables_dir()
    ok, a, b = same_rows(getattr(PF, name)(spark, folder), duck(folder), getattr(PF, name.upper() + "_SQL"))
    assert ok, (len(a), len(b))


@pytest.mark.parametrize(
    "name,sql", [("sequence_file_roundtrip", "SEQUENCE_FILE_ROUNDTRIP_SQL"), ("write_compressed", "WRITE_COMPRESSED_SQL"),
                 ("convert_format", "CONVERT_FORMAT_SQL"), ("write_kv_text_job", "WRITE_KV_TEXT_SQL"),
                 ("numbered_rows", "NUMBERED_ROWS_SQL")],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_container_jobs_match_their_sql(spark, name, sql, scale):
    folder = tables_dir(scale)
    ok, a, b = same_rows(getattr(C, name)(spark, folder), duck(folder), getattr(C, sql))
    assert ok, (len(a), len(b))


def test_tuples_project_by_position(spark):
    rows = {r.key: r for r in C.tuple_roundtrip(spark, tables_dir("sf0.001"), seed=3).collect()}
    n = len(rows)
    assert (rows[12].f0, rows[12].f1) == (12, "text12")
    assert all(0 <= int(r.f2.split(":")[1]) < n for r in rows.values())
    again = {r.key: r.f2 for r in C.tuple_roundtrip(spark, tables_dir("sf0.001"), seed=3).collect()}
    assert again == {k: r.f2 for k, r in rows.items()}


def test_pack_small_files_as_typed_containers(spark):
    folder = tables_dir("sf0.001")
    a = sorted((r.path, bytes(r.content)) for r in PF.pack_small_files(spark, folder, container="sequence").collect())
    b = sorted((r.path, bytes(r.content)) for r in spark.read.parquet(f"{folder}/small_files.parquet").collect())
    assert a == b


def test_kv_checksum_matches_python_and_survives_round_trips(spark):
    import zlib

    folder = tables_dir()
    rows = spark.read.parquet(f"{folder}/kv_records.parquet").collect()
    expected = sum(zlib.crc32(f"{r.key}\t{r.value}".encode()) for r in rows)
    got = C.kv_checksum(spark, folder).first()
    assert (got.records, got.checksum) == (len(rows), format(expected, "x"))


def test_word_count_over_a_folder_skips_binary_files(spark, scratch):
    root = os.path.join(scratch, "in")
    os.makedirs(os.path.join(root, "sub"))
    open(os.path.join(root, "a.txt"), "wb").write("x y\r\nx\u000bz é".encode())
    open(os.path.join(root, "sub", "b.txt"), "wb").write(b"y\n")
    open(os.path.join(root, "empty.txt"), "wb").close()
    # A made-up file of bytes that are not UTF-8.
    open(os.path.join(root, "bin.dat"), "wb").write(b"\xff\xfe x")
    out = os.path.join(scratch, "out")
    got = dict(PF.word_count_folder(spark, root, output=out).collect())
    assert got == {"x": 1, "y": 2, "x\u000bz": 1, "é": 1}
    assert [r.path for r in spark.read.parquet(out + "-skipped").collect()] == ["bin.dat"]
