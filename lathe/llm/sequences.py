"""Token ids as Arrow stream files of equal-length sequences.

Documents are laid end to end in ascending id order and cut into rows of ``LENGTH`` ids.
A file is an Arrow stream whose batches hold two fixed-size lists, ``ids`` and ``mask``
(false where the last row is padded), and every batch but the last has ``BATCH_ROWS``
rows. All batches therefore take the same number of bytes: any sequence can be reached by
arithmetic and read from a memory map without copying. Beside each file, ``.index`` is an
Arrow stream of the documents in it and their numbers of ids.

Tasks write files under names of their own, and a table in the same folder lists the
files of the tasks that succeeded, so files of lost or repeated tasks are never read.

Defined cases: a null or empty text is a document of the end id alone; documents with
equal ids follow one another; an empty table gives no rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.llm.store import file_system
from lathe.llm.tokens import encoded_rows, tokenizer_file
from lathe.runtime import fresh_dir, table

LENGTH = 2048
BATCH_ROWS = 128
INDEX = pa.schema([("doc_id", pa.int64()), ("n_ids", pa.int64())])
FILES = "part int, file string, n_documents long, n_ids long"


def sequence_schema(length: int, wide: bool) -> pa.Schema:
    """Two-byte ids serve vocabularies of up to 65,536 tokens."""
    ids = pa.uint32() if wide else pa.uint16()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Writes documents to one sequence file and its index."""

    def __init__(self, path: str, length: int = LENGTH, wide: bool = False):
        system, at = file_system(path)
        system.create_dir(at.rpartition("/")[0], recursive=True)
        self._schema = sequence_schema(length, wide)
        self._length, self._size = length, length * BATCH_ROWS
        self._type = np.dtype("<u4" if wide else "<u2")
        self._sinks = [system.open_output_stream(at), system.open_output_stream(f"{at}.index")]
        self._rows, self._index = (pa.ipc.new_stream(s, x) for s, x in zip(self._sinks, (self._schema, INDEX)))
        self._held: list[np.ndarray] = []
        self._held_ids = 0
        self._documents: list[tuple[int, int]] = []
        self.n_ids = self.n_documents = 0

    def write(self, doc_id: int, ids: np.ndarray) -> None:
        self._held.append(ids.astype(self._type))
        self._held_ids += len(ids)
        self._documents.append((doc_id, len(ids)))
        self.n_ids += len(ids)
        self.n_documents += 1
        if self._held_ids >= self._size:
            joined = np.concatenate(self._held)
            whole = len(joined) - len(joined) % self._size
            for at in range(0, whole, self._size):
                self._write_batch(joined[at : at + self._size], self._size)
            self._held, self._held_ids = [joined[whole:]], len(joined) - whole
            self._write_index()

    def _write_batch(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(x), type=f.type) for x, f in zip((ids, mask), self._schema)
        ]
        self._rows.write_batch(pa.record_batch(columns, schema=self._schema))

    def _write_index(self) -> None:
        if self._documents:
            self._index.write_batch(pa.record_batch([pa.array(x, pa.int64()) for x in zip(*self._documents)], schema=INDEX))
            self._documents = []

    def close(self) -> None:
        if self._held_ids:
            ids = np.concatenate(self._held)
            self._write_batch(np.pad(ids, (0, -len(ids) % self._length)), len(ids))
        self._write_index()
        for x in (self._rows, self._index, *self._sinks):
            x.close()


class SequenceFile:
    """Random access to the sequences of one local file through a memory map."""

    def __init__(self, path: str):
        self._map = pa.memory_map(path)
        self.schema = pa.ipc.read_schema(self._map)
        self._first = self._map.tell()
        batch = self._batch(0)
        self._rows = batch.num_rows
        self._bytes = self._map.tell() - self._first

    def _batch(self, k: int) -> pa.RecordBatch:
        self._map.seek(self._first + k * self._bytes if k else self._first)
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._map), self.schema)

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``; the ids are a view of the mapped file."""
        batch = self._batch(i // self._rows)
        ids, mask = (batch.column(k)[i % self._rows].values for k in (0, 1))
        return ids.to_numpy(zero_copy_only=True), mask


def read_documents(path: str) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Each document of a sequence file with its ids, in parts; read a document's parts
    before asking for the next."""
    system, at = file_system(path)
    with system.open_input_stream(at) as source, system.open_input_stream(f"{at}.index") as index:
        batches = iter(pa.ipc.open_stream(source))
        ids = np.empty(0, np.uint16)

        def parts(n: int) -> Iterator[np.ndarray]:
            nonlocal ids
            while n:
                if not len(ids):
                    ids = next(batches).column(0).flatten().to_numpy()
                part, ids = ids[:n], ids[n:]
                n -= len(part)
                yield part

        for batch in pa.ipc.open_stream(index):
            for doc_id, n in zip(*(c.to_pylist() for c in batch.columns)):
                yield doc_id, parts(n)


def write_sequences(documents: DataFrame, folder: str, tokenizer: str, end_id: int, wide: bool = False) -> DataFrame:
    """Write all documents below ``folder`` in ascending id order and return its files:
    their order, path, number of documents and number of ids."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, path = TaskContext.get().partitionId(), None, ""
        for doc_id, ids in encoded_rows(tokenizer, end_id, batches):
            if writer is None:
                path = f"{folder}/ids/{part:09d}-{uuid.uuid4().hex[:8]}.arrow"
                writer = SequenceWriter(path, wide=wide)
            writer.write(doc_id, np.frombuffer(ids, dtype="<u4"))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": [path], "n_documents": [writer.n_documents], "n_ids": [writer.n_ids]}
            )

    spark = documents.sparkSession
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(written, FILES).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def read_checksums(files: DataFrame) -> DataFrame:
    """Per document of the written files: its first position in the corpus, its number of
    ids and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for doc_id, parts in read_documents(file):
                    n = crc = 0
                    for part in parts:
                        n, crc = n + len(part), zlib.crc32(part.astype("<u4").tobytes(), crc)
                    rows.append((doc_id, start, n, crc))
                    start += n
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    # One row per file: the running total orders a short list, whatever the files hold.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, ", ".join(f"{x} long" for x in names))


def sequence_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document as token ids, then read the files back into checksums."""
    files = write_sequences(
        table(spark, tables_dir, "documents"), fresh_dir(spark, "sequences"), tokenizer_file("word_bpe_49k.json"), end_id=1
    )
    return read_checksums(files)
