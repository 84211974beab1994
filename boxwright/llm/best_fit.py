"""Pack documents into as few token sequences as possible: best fit, first locally, then up a tree.

Each task packs its own documents: every piece goes into the fullest open
sequence that still takes it.  Nearly all sequences are then nearly full and
stay as they are.  What little is left comes from the tasks' emptiest
sequences.  These are packed again as whole items, with those of 16 tasks, then
of 256 and so on, until one group remains.  Only few small rows climb this tree;
the token ids never leave the task that made them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwright.llm.common import stored
from boxwright.llm.tokens import ByteEncoder, worker_copy
from boxwright.operators.common import broadcast_bounded
from boxwright.worker import provide_package

CAPACITY = 1024
# Groups merged into one in every round.
FAN = 16
# Bytes of ids that a task sorts by length before it packs them.
HELD = 32 << 20
ITEMS = "_bw_group long, fill long, members array<struct<bin:long,shift:long>>"
MERGED = pa.schema([("_bw_group", pa.int64()), ("fill", pa.int64()),
                    ("members", pa.list_(pa.struct([("bin", pa.int64()), ("shift", pa.int64())])))])


def cut(size: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; all but the first are of full length."""
    start = 0
    while start < size:
        length = (size - start) % capacity or capacity
        yield start, length
        start += length


class OpenBins:
    """Bins by their exact room; the bits of a number tell which rooms occur."""

    def __init__(self, capacity: int) -> None:
        self._bins: list[list] = [[] for _ in range(capacity + 1)]
        self._rooms = 0

    def add(self, room: int, item) -> None:
        self._bins[room].append(item)
        self._rooms |= 1 << room

    def take(self, size: int) -> tuple[int, object] | None:
        """Remove the fullest bin with room for ``size``; its room and item."""
        fitting = self._rooms >> size
        if not fitting:
            return None
        room = size + (fitting & -fitting).bit_length() - 1
        item = self._bins[room].pop()
        if not self._bins[room]:
            self._rooms ^= 1 << room
        return room, item

    def rest(self) -> Iterator[tuple[int, object]]:
        for room, items in enumerate(self._bins):
            for item in items:
                yield room, item


def _pack_locally(batches: Iterator[pa.RecordBatch], encoder: ByteEncoder, end: bytes,
                  capacity: int) -> Iterator[pa.RecordBatch]:
    bins, created, kind = OpenBins(capacity), TaskContext.get().partitionId() << 40, None

    def placed(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        nonlocal created
        rows.sort(key=lambda row: -row[3])
        for first in range(0, len(rows), 5000):
            part = rows[first:first + 5000]
            places = []
            for row in part:
                size = row[3]
                room, name = bins.take(size) or (capacity, created)
                created += room == capacity
                places.append((name, capacity - room))
                if room > size:
                    bins.add(room - size, name)
            columns = [*zip(*part), *zip(*places)]
            types = (kind, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  ["_bw_id", "piece", "start", "length", "ids", "bin", "offset"])

    rows, held = [], 0
    for batch in batches:
        kind = batch.schema.field(0).type
        for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(body.as_py()) + end
            rows += [(key, i, start, size, ids[4 * start:4 * (start + size)])
                     for i, (start, size) in enumerate(cut(len(ids) // 4, capacity))]
            held += len(ids)
            if held >= HELD:
                yield from placed(rows)
                rows, held = [], 0
    yield from placed(rows)


def _merge(table: pa.Table, capacity: int) -> pa.Table:
    """Best fit of whole bins: each joins the fullest one before it that has the room."""
    bins = OpenBins(capacity)
    items = sorted(table.to_pylist(), key=lambda r: (-r["fill"], r["members"][0]["bin"]))
    for item in items:
        room, members = bins.take(item["fill"]) or (capacity, [])
        shift = capacity - room
        bins.add(room - item["fill"], members + [{"bin": m["bin"], "shift": m["shift"] + shift} for m in item["members"]])
    rows = [{"_bw_group": items[0]["_bw_group"], "fill": capacity - room, "members": m} for room, m in bins.rest()]
    return pa.Table.from_pylist(rows, MERGED)


def _moved_bins(packed: DataFrame, capacity: int, groups: int) -> DataFrame:
    """``bin, sequence_id, shift`` of the bins that join another one.

    Of all bins in one group, at most one is half empty or more, or it would
    have joined another.  A later round therefore has at most ``FAN`` bins to
    give away, and needs no more than as many takers from every group: the
    emptiest ones.
    """
    emptiest = Window.partitionBy("_bw_group").orderBy("fill", F.col("members")[0]["bin"])

    def climbing(items: DataFrame) -> DataFrame:
        return items.where(F.col("fill") < capacity).withColumn("_bw_place", F.row_number().over(emptiest)).where(
            F.col("_bw_place") <= 2 * FAN).drop("_bw_place")

    items = climbing(packed.groupBy("bin").agg(F.sum("length").alias("fill")).select(
        F.shiftright("bin", 40).alias("_bw_group"), "fill",
        F.array(F.struct("bin", F.lit(0).cast("long").alias("shift"))).alias("members")))
    rounds = []
    while groups > 1:
        groups = -(-groups // FAN)
        dealt = items.withColumn("_bw_group", F.floor(F.col("_bw_group") / FAN))
        merged = stored(dealt.groupBy("_bw_group").applyInArrow(lambda table: _merge(table, capacity), ITEMS), "merged-bins")
        items = climbing(merged)
        rounds.append(merged.where(F.size("members") > 1))
    if not rounds:
        rounds = [items.where("false")]
    moves = None
    for number, merged in enumerate(rounds):
        rows = merged.select(F.explode("members").alias("m"), F.col("members")[0]["bin"].alias("sequence_id"),
                             F.lit(number).alias("round"))
        moves = rows if moves is None else moves.unionByName(rows)
    # A bin that moved in several rounds lies where the last one put it.
    last = moves.groupBy(F.col("m.bin").alias("bin")).agg(
        F.max(F.struct("round", "sequence_id", "m.shift")).alias("last"))
    return stored(last.select("bin", "last.sequence_id", "last.shift"), "moved-bins")


def pack_best_fit(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per piece: the document's id and ``piece, start, length, ids, sequence_id, offset``.

    Documents of up to ``capacity`` tokens stay whole.  Longer ones are cut into
    pieces of full length; only their first piece may be shorter.  ``ids`` holds
    little-endian unsigned 32-bit integers.  ``tokenizer`` is the path of a
    byte-level ``tokenizers`` file on the driver.  Every document ends with
    ``end_id``, so null and empty texts give one piece of one token.  Repeated
    rows are packed each, and rows without an id too.  An empty table gives an
    empty result.
    """
    provide_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")
    kind = docs.select(F.col(f"`{doc_id}`")).schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_locally(batches, worker_copy(ByteEncoder, spec.value), end, capacity)

    body = docs.select(F.col(f"`{doc_id}`").alias("_bw_id"), F.col(f"`{text}`").alias("_bw_text"))
    packed = stored(body.mapInArrow(
        pack, f"_bw_id {kind}, piece int, start long, length long, ids binary, bin long, offset long"), "packed-pieces")
    groups = packed.agg(F.max(F.shiftright("bin", 40))).first()[0]
    moves = _moved_bins(packed, capacity, (groups or 0) + 1)
    return packed.join(broadcast_bounded(moves), "bin", "left").select(
        F.col("_bw_id").alias(doc_id), "piece", "start", "length", "ids",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
