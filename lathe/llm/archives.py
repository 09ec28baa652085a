"""Convert legacy ARC archives to WARC, and read WARC archives back.

An ARC file opens with a version block whose second line names the fields of the record
lines that follow; each record line declares the length of the content after it. Records
become WARC records with the type that their content calls for, an identifier derived from
the file and the record's number (so a repeated task writes the same), the timestamp in
ISO form, and the SHA-1 of the payload. Of records with equal payloads of at least
``MIN_REVISIT`` bytes, one is written in full and the others as revisits of it.

Archives are read twice, first for an index without payloads, then to write; payloads are
never shuffled. One task handles one archive at a time, a record at a time.

Defined cases: an archive cut short in its last record ends before it; archives without
records give no file; a record line with too few fields is an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.store import file_system, stored

MIN_REVISIT = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The header of an HTTP response that holds the number of the page it was captured for.
PAGE_HEADER = "X-Page-Id"


@dataclass(frozen=True)
class ArcRecord:
    fields: dict[str, str]
    content: bytes

    @property
    def is_http(self) -> bool:
        return self.content.startswith(b"HTTP/")

    def split(self) -> tuple[bytes, bytes]:
        """HTTP head, with its empty line, and payload; other content is all payload."""
        if not self.is_http:
            return b"", self.content
        head, gap, payload = self.content.partition(b"\r\n\r\n")
        return head + gap, payload


def open_archive(path: str) -> io.BufferedReader | gzip.GzipFile:
    """An archive's bytes, decompressed if its name ends in .gz."""
    system, at = file_system(path)
    raw = system.open_input_stream(at, compression=None)
    return gzip.GzipFile(fileobj=io.BufferedReader(raw, 1 << 20)) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)


def read_arc(source: io.BufferedIOBase) -> Iterator[ArcRecord]:
    """The records of an ARC file of either version, without its version block."""
    names: list[str] | None = None
    while line := source.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "surrogateescape").rstrip("\r\n").rsplit(" ", len(names) - 1 if names else 4)
        if len(values) < (len(names) if names else 5):
            raise ValueError(f"ARC record line with {len(values)} fields: {line[:200]!r}")
        length = int(values[-1])
        content = source.read(length)
        if len(content) < length:
            return
        if names is None:
            # Version, reserved and origin; then the names of the fields.
            names = content.decode("utf-8", "replace").splitlines()[1].split(" ")
        else:
            yield ArcRecord(dict(zip(names, values)), content)


def header_value(head: bytes, name: str) -> str | None:
    prefix = name.lower().encode() + b":"
    return next((x[len(prefix) :].strip().decode() for x in head.split(b"\r\n") if x.lower().startswith(prefix)), None)


def record_id(archive: str, number: int) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}"


def iso_date(date: str) -> str:
    """ISO 8601 for an ARC date of 14 digits, or of 8 without a time."""
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode("utf-8", "surrogateescape") + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def convert_record(record: ArcRecord, identifier: str, original: tuple[str, str] | None) -> bytes:
    """The WARC record for an ARC record; ``original`` is the identifier and the address of
    the record that holds the same payload, if this one is to revisit it."""
    head, payload = record.split()
    kind = "revisit" if original else "response" if record.is_http else "resource"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{identifier}>",
        "WARC-Date": iso_date(record.fields["Archive-date"]),
        "WARC-Target-URI": record.fields["URL"],
        "WARC-IP-Address": record.fields["IP-address"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http;msgtype=response" if record.is_http else record.fields["Content-type"],
    }
    if original:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{original[0]}>", "WARC-Refers-To-Target-URI": original[1]}
    return warc_record(headers, head if original else record.content)


def read_warc(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each WARC record."""
    while line := source.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            headers[name] = value.strip()
        yield headers, source.read(int(headers["Content-Length"]))


def per_archive(files: DataFrame, rows_of: Callable[[str], Iterator[tuple]], schema: pa.Schema, ddl: str) -> DataFrame:
    """Rows made from each archive of ``files`` (one column, its path), one task for each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for row in rows_of(path):
                    rows.append(row)
                    if len(rows) == 5000:
                        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return files.repartition(max(1, files.count())).mapInArrow(read, ddl)


_INDEX = pa.schema([
    ("archive", pa.string()), ("number", pa.int64()), ("page_id", pa.int64()), ("uri", pa.string()),
    ("digest", pa.binary()), ("size", pa.int64()), ("record_id", pa.string()),
])


def _index_rows(path: str) -> Iterator[tuple]:
    with open_archive(path) as source:
        for number, record in enumerate(read_arc(source)):
            head, payload = record.split()
            page = header_value(head, PAGE_HEADER)
            uri = record.fields["URL"].encode("utf-8", "surrogateescape").decode("utf-8", "replace")
            yield path, number, int(page) if page else None, uri, hashlib.sha1(payload).digest(), len(payload), record_id(path, number)


def convert_archives(archives: DataFrame, folder: str, min_revisit: int = MIN_REVISIT) -> DataFrame:
    """Write a WARC file below ``folder`` for each ARC file of ``archives`` (one column, its
    path) and return the paths of the files written. Of equal payloads, the record with the
    largest page number is written in full."""
    index = stored(
        per_archive(archives, _index_rows, _INDEX, "archive string, number long, page_id long, uri string, digest binary, size long, record_id string"),
        "arc-index",
    )
    order = F.struct("page_id", "record_id")
    originals = (
        index.where(F.col("size") >= min_revisit).groupBy("digest", "size")
        .agg(F.count("*").alias("copies"), F.max_by(F.struct("record_id", "uri"), order).alias("original")).where("copies > 1")
    )
    plan = index.join(originals, ["digest", "size"], "left").select(
        "archive", "number", "record_id",
        F.when(F.col("original.record_id") != F.col("record_id"), F.col("original")).alias("original"),
    ).select("archive", "number", "record_id", "original.record_id", "original.uri").toDF("archive", "number", "record_id", "refers_to", "refers_uri")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, source, records, sink, path = None, None, None, None, ""

        def finish() -> pa.RecordBatch:
            source.close()
            sink.close()
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in batches:
            for archive, _, identifier, refers_to, uri in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != now:
                    if now is not None:
                        yield finish()
                    now, source = archive, open_archive(archive)
                    records = read_arc(source)
                    # A name of its own: a repeated task never writes into a finished file.
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    system, at = file_system(path)
                    system.create_dir(at.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(at, compression=None)
                    about = b"software: lathe\r\nformat: WARC File Format 1.1\r\n"
                    sink.write(warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{record_id(archive, -1)}>", "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/warc-fields"}, about))
                sink.write(convert_record(next(records), identifier, (refers_to, uri) if refers_to else None))
        if now is not None:
            yield finish()

    dealt = plan.repartition(max(1, archives.count()), "archive").sortWithinPartitions("archive", "number")
    return stored(dealt.mapInArrow(write, "path string"), "warc-files")


_RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("original", pa.string()),
])


def _record_rows(path: str) -> Iterator[tuple]:
    with open_archive(path) as source:
        for headers, block in read_warc(source):
            if headers["WARC-Type"] == "warcinfo":
                continue
            head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            declared = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
            revisit = headers["WARC-Type"] == "revisit"
            if not revisit and hashlib.sha1(payload).digest() != declared:
                raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
            page = header_value(head, PAGE_HEADER)
            yield (
                headers["WARC-Record-ID"].strip("<>"), headers["WARC-Type"], int(page) if page else None, declared.hex(),
                None if revisit else len(payload), headers["WARC-Refers-To"].strip("<>") if revisit else None,
            )


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of WARC files (one column, their paths): page_id, payload_bytes
    and payload_digest of the full payload, record_type, refers_to (a page_id), record_id."""
    records = stored(
        per_archive(files, _record_rows, _RECORDS, "record_id string, record_type string, page_id long, payload_digest string, payload_bytes long, original string"),
        "warc-records",
    )
    full = records.where("original is null").select(
        F.col("record_id").alias("of"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    )
    return records.join(full, F.col("original") == F.col("of"), "left").select(
        "page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "record_id"
    )
