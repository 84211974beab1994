"""Token ids as Arrow files of equal-length sequences.

A file holds record batches with two fixed-size-list columns: the ids and a
mask that is 0 on padding.  Sequence ``i`` lies at a computable place, so
readers map the file and reach any sequence without copying.  A second file
beside it says which documents it holds and where each starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwright.llm.common import stored
from boxwright.llm.tokens import WordEncoder, worker_copy
from boxwright.worker import provide_package

LENGTH = 2048
# Sequences in a record batch.
ROWS = 256


class SequenceWriter:
    """Appends ids to a file, ``ROWS`` sequences at a time."""

    def __init__(self, sink, length: int, id_type: pa.DataType) -> None:
        self._length, self._type, self._held, self._size = length, id_type, [], 0
        self._schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.uint8(), length))])
        self._file = ipc.new_file(sink, self._schema)

    def add(self, ids: bytes) -> None:
        self._held.append(ids)
        self._size += len(ids) // 4
        if self._size >= self._length * ROWS:
            self._write(self._size // self._length)

    def _write(self, rows: int) -> None:
        values = np.frombuffer(b"".join(self._held), "<u4")
        full = rows * self._length
        padded = np.zeros(full, self._type.to_pandas_dtype())
        padded[:len(values)] = values[:full]
        mask = (np.arange(full) < len(values)).astype(np.uint8)
        for i in range(0, rows, ROWS):
            part = slice(i * self._length, min(rows, i + ROWS) * self._length)
            self._file.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(v[part]), self._length) for v in (padded, mask)],
                schema=self._schema))
        self._held, self._size = [values[full:].tobytes()], max(0, len(values) - full)

    def close(self) -> None:
        if self._size:
            self._write(-(-self._size // self._length))
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, length: int = LENGTH,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents in ascending id order; returns one row per file.

    Columns: ``part, path, n_tokens, first_token``, the last being the tokens
    in all files before.  ``folder`` is a URI or path that all executors share.
    A repeated attempt writes files of its own, and the result names only those
    of attempts that finished.  Null and empty texts hold just ``end_id``; rows
    without an id come first.  An empty table gives no files.
    """
    provide_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = worker_copy(WordEncoder, spec.value), TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/part-{task.partitionId():05d}-{task.taskAttemptId()}"
        tokens, docs_file, start = None, None, 0
        for batch in batches:
            if not len(batch):
                continue
            if tokens is None:
                store.create_dir(base, recursive=True)
                sinks = [store.open_output_stream(f"{path}.{kind}") for kind in ("arrow", "documents.arrow")]
                id_type = pa.uint16() if encoder.largest_id < 1 << 16 else pa.uint32()
                tokens = SequenceWriter(sinks[0], length, id_type)
                schema = pa.schema([("doc_id", batch.schema.field(0).type), ("start", pa.int64()), ("size", pa.int64())])
                docs_file = ipc.new_file(sinks[1], schema)
            starts, sizes = [], []
            for body in batch.column(1):
                ids = encoder.encode(body.as_py()) + end
                tokens.add(ids)
                starts.append(start)
                sizes.append(len(ids) // 4)
                start += sizes[-1]
            docs_file.write_batch(pa.record_batch([batch.column(0), pa.array(starts, pa.int64()),
                                                   pa.array(sizes, pa.int64())], schema=schema))
        if tokens is not None:
            for part in (tokens, docs_file, *sinks):
                part.close()
            yield pa.record_batch([pa.array([task.partitionId()], pa.int32()), pa.array([path]),
                                   pa.array([start], pa.int64())], ["part", "path", "n_tokens"])

    ordered = docs.select(F.col(doc_id).alias("_bw_id"), F.col(text)).repartitionByRange("_bw_id")
    files = stored(ordered.sortWithinPartitions("_bw_id").mapInArrow(write, "part int, path string, n_tokens long"),
                   "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every document in the files: ``doc_id, start, n_tokens, ids_crc32`` (of 32-bit ids).

    ``start`` counts the tokens of all documents before it in all files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{row['path']}.arrow") as ids, \
                        store.open_input_file(f"{row['path']}.documents.arrow") as index:
                    yield from _documents(ipc.open_file(ids), ipc.open_file(index), row["first_token"])

    spread = files.repartition(F.col("path"))
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def _documents(tokens: ipc.RecordBatchFileReader, index: ipc.RecordBatchFileReader,
               first: int) -> Iterator[pa.RecordBatch]:
    held, at, number = np.zeros(0, "<u4"), 0, 0
    for i in range(index.num_record_batches):
        batch, sums = index.get_batch(i), []
        for size in batch.column("size").to_pylist():
            crc = 0
            while size:
                if at == len(held):
                    column = tokens.get_batch(number).column("ids")
                    held, at, number = column.flatten().to_numpy().astype("<u4"), 0, number + 1
                part = held[at:at + size]
                crc, at, size = zlib.crc32(part, crc), at + len(part), size - len(part)
            sums.append(crc)
        starts = pa.array(batch.column("start").to_numpy() + first)
        yield pa.record_batch([batch.column("doc_id"), starts, batch.column("size"), pa.array(sums, pa.int64())],
                              ["doc_id", "start", "n_tokens", "ids_crc32"])


def new_folder(root: str) -> str:
    """A new folder name below ``root``, as a URI."""
    path = f"{root.rstrip('/')}/token-files-{uuid.uuid4().hex}"
    return path if ":" in path.split("/")[0] else f"file://{path}"
