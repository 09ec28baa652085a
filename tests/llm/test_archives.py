"""ARC archives made up for the tests, converted to WARC and read back."""

import gzip
import hashlib
import os

import pytest

from lathe.llm.archives import MIN_REVISIT, PAGE_HEADER, convert_archives, open_archive, read_archives, read_warc

FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def archive(version, pages, cut=0):
    about = f"{version} 0 made-up\n{FIELDS[version]}\n"
    data = f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain {len(about)}\n{about}\n".encode()
    for page, payload in pages:
        content = f"HTTP/1.1 200 OK\r\n{PAGE_HEADER}: {page}\r\n\r\n".encode() + payload
        middle = "" if version == 1 else "200 - - 0 a.arc "
        data += f"http://made.up/{page} 192.0.2.1 20200102030405 text/html {middle}{len(content)}\n".encode() + content + b"\n"
    return data[: len(data) - cut]


@pytest.fixture(scope="module")
def payloads():
    """Payloads one byte around the least size of revisits, and odd ones, with repeats."""
    kinds = [b"a" * (MIN_REVISIT - 1), b"b" * MIN_REVISIT, b"c" * (MIN_REVISIT + 1), b"", "\r\n\r\n\u00e9".encode() * 400, b"WARC/1.1\r\n\r\n", bytes(range(256)) * 8]
    return {page: kinds[page % len(kinds)] for page in range(30)} | {99: b"only once" * 500}


def paths(spark, folder, archives):
    rows = []
    for name, data in archives.items():
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(gzip.compress(data) if name.endswith(".gz") else data)
        rows.append((path,))
    return spark.createDataFrame(rows, "path string")


def test_archives_of_both_versions(spark, scratch, payloads):
    pages = list(payloads.items())
    files = paths(spark, scratch, {"one.arc": archive(1, pages[::2]), "two.arc.gz": archive(2, pages[1::2]), "none.arc": archive(1, [])})
    written = convert_archives(files, os.path.join(scratch, "out"))
    got = {r.page_id: tuple(r)[1:5] for r in read_archives(written).collect()}
    expected = {}
    for page, payload in pages:
        last = max(p for p, x in pages if x == payload) if len(payload) >= MIN_REVISIT else page
        kind = ("response", None) if last == page else ("revisit", last)
        expected[page] = (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    assert got == expected and written.count() == 2
    headers = [h for r in written.collect() for h, _ in read_warc(open_archive(r.path)) if h["WARC-Type"] != "warcinfo"]
    assert len({h["WARC-Record-ID"] for h in headers}) == len(pages)
    assert {h["WARC-Date"] for h in headers} == {"2020-01-02T03:04:05Z"}
    assert {h["WARC-Target-URI"] for h in headers} == {f"http://made.up/{p}" for p in payloads}


def test_an_archive_cut_short_ends_before_its_last_record(spark, scratch):
    files = paths(spark, scratch, {"cut.arc": archive(2, [(1, b"whole"), (2, b"cut short")], cut=5)})
    assert [r.page_id for r in read_archives(convert_archives(files, os.path.join(scratch, "out"))).collect()] == [1]


def test_no_archives(spark, scratch):
    files = spark.createDataFrame([], "path string")
    assert read_archives(convert_archives(files, os.path.join(scratch, "out"))).count() == 0
