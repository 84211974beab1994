"""Pack documents into token sequences by harmonic classes.

A class holds pieces of one length, the capacity divided by a whole number,
and each of its sequences takes exactly that number of pieces.  No class needs
to know another one or another worker's, so packing is one pass without a
shuffle.  Documents are cut so that nearly all tokens fall into classes that
fill their sequences exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.llm.tokens import WordEncoder, worker_copy
from boxwright.worker import provide_package

CAPACITY = 2048
# Shorter rests are not cut further; they share a class.
SMALLEST = 16
FIELDS = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def cut(size: int, capacity: int = CAPACITY, smallest: int = SMALLEST) -> Iterator[int]:
    """Lengths of a document's pieces: full sequences, halves, quarters and so on, then the rest."""
    while size:
        piece = capacity
        while piece > size and piece > smallest:
            piece //= 2
        yield min(piece, size)
        size -= min(piece, size)


class Sequences:
    """The open sequence of every class in one task."""

    def __init__(self, task: int, capacity: int = CAPACITY, smallest: int = SMALLEST) -> None:
        self._next, self._capacity, self._smallest = task << 40, capacity, smallest
        self._open: dict[int, list[tuple]] = {}

    def _placed(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self._next, offset)
            offset += piece[2]
        self._next += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Take ``(row, start, length, ids, doc_tokens)``; give the pieces of the sequence that it fills."""
        size = piece[2]
        kind = size if size >= self._smallest and size & (size - 1) == 0 else 0
        held = self._open.setdefault(kind, [])
        held.append(piece)
        if len(held) == self._capacity // max(kind, self._smallest):
            yield from self._placed(held)
            held.clear()

    def rest(self) -> Iterator[tuple]:
        """Close what is open; classes of exact pieces leave sequences of a power of two."""
        for kind, held in self._open.items():
            while held:
                take = 1 << (len(held).bit_length() - 1) if kind else len(held)
                yield from self._placed(held[:take])
                del held[:take]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per piece: the document's id and ``start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``tokenizer`` is the
    path of a ``tokenizers`` file on the driver.  Every document ends with
    ``end_id``, so null and empty texts give one piece of one token.  Repeated
    rows are packed each.  Sequences stay within a task's rows.  An empty table
    gives an empty result.
    """
    provide_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")
    kind = docs.select(doc_id).schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences = worker_copy(WordEncoder, spec.value), Sequences(TaskContext.get().partitionId())
        key_type = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            types = (key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["_bw_id", *FIELDS])

        for batch in batches:
            key_type, rows = batch.schema.field(0).type, []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(body.as_py()) + end
                size, start = len(ids) // 4, 0
                for length in cut(size):
                    rows.extend(sequences.add((key, start, length, ids[4 * start:4 * (start + length)], size)))
                    start += length
                if len(rows) > 5000:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)
        if key_type is not None:
            yield batch_of(list(sequences.rest()))

    packed = docs.select(F.col(doc_id).alias("_bw_id"), F.col(text)).mapInArrow(
        pack, f"_bw_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("_bw_id", doc_id)
