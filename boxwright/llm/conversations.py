"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or starts with at most one system turn and
then alternates between user and assistant, ending with an assistant.  Turns are
kept, given another role, deleted, or inserted without text; each edit has a
cost.  The cheapest edits follow from a backward recursion over the turns: a
state's cost vector says what the rest costs from every point of the pattern.

The vectors are kept only at checkpoints, which lie the square root of a
conversation's length apart.  Between checkpoints they are computed again while
walking forward and writing the edits.  Blocks between checkpoints are rows of
their own, so one endless conversation keeps many tasks busy, and no task holds
more than the square root of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwright.llm.common import stored
from boxwright.worker import provide_package

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# Extra cost of a turn that stays although its text is cut off.
CUT_OFF = 1
# Points of the pattern: at the start, after the system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# Role that a new turn has at each point, and the point after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
FINAL = (START, ASSISTANT)
# A turn is two letters: its role's initial, if the pattern has it, and its fault's.
OTHER = "-"
NEVER = 1 << 40


def _choices(turn: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in ASCII order: ``(edit, cost, next state)``."""
    role, fault = turn
    found = [(DELETE, COSTS[DELETE], state)]
    if fault in "bd":
        return found
    extra = CUT_OFF if fault == "t" else 0
    after = SYSTEM if (role, state) == ("s", START) else NEXT[state][1] if role == NEXT[state][0][0] else None
    if after is not None:
        found.append((KEEP, COSTS[KEEP] + extra, after))
    return found + [(REROLE, COSTS[REROLE] + extra, NEXT[state][1])]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Cheapest costs when turns may be inserted first."""
    for _ in STATES:
        costs = [min(costs[s], COSTS[INSERT] + costs[NEXT[s][1]]) for s in STATES]
    return tuple(costs)


def _vectors(turns: tuple[str, ...], after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Cost vectors before each turn, and ``after`` last."""
    found = [after]
    for turn in reversed(turns):
        found.append(_with_inserts([min(cost + found[-1][to] for _, cost, to in _choices(turn, s)) for s in STATES]))
    return found[::-1]


END = _with_inserts([0 if s in FINAL else NEVER for s in STATES])


@lru_cache(1 << 16)
def _crossing(turns: tuple[str, ...]) -> list[list[int]]:
    """Cheapest cost of a block from every state before it to every state after it."""
    ends = [_vectors(turns, tuple(0 if s == end else NEVER for s in STATES))[0] for end in STATES]
    return [[min(NEVER, ends[end][start]) for end in STATES] for start in STATES]


def _checkpoints(crossings: list[list[list[int]]]) -> list[tuple[int, ...]]:
    """Cost vectors after each block of a conversation."""
    found = [END]
    for block in reversed(crossings[1:]):
        found.append(tuple(min(block[s][to] + found[-1][to] for to in STATES) for s in STATES))
    return found[::-1]


@lru_cache(1 << 16)
def _walk(turns: tuple[str, ...], after: tuple[int, ...], state: int, last: bool) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits of a block, and the state that they end in."""
    vectors, edits = _vectors(turns, after), []
    for i, turn in enumerate(turns):
        while True:
            # Inserting leads on to the same turn.
            steps = [*_choices(turn, state), (INSERT, COSTS[INSERT], NEXT[state][1])]
            edit, state = min((edit, to) for edit, cost, to in steps
                              if cost + vectors[i + (edit != INSERT)][to] == vectors[i][state])
            edits.append(edit)
            if edit != INSERT:
                break
    while last and state not in FINAL:
        edits.append(INSERT)
        state = NEXT[state][1]
    return "".join(edits), state


@lru_cache(1 << 16)
def _edits(turns: tuple[str, ...], after: tuple[int, ...], state: int, last: bool) -> list[dict]:
    """The walk as rows: place in the block, edit, and the role given by it."""
    found, place = [], 0
    for edit in _walk(turns, after, state, last)[0]:
        role, following = NEXT[state]
        if edit == KEEP and turns[place][0] == "s":
            following = SYSTEM
        found.append({"at": place, "edit": edit, "gives": role if edit in (INSERT, REROLE) else None})
        state = state if edit == DELETE else following
        place += edit != INSERT
    return found


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """All turns in order, with a ``row`` number that rises through all tasks.

    Turns are sorted over all tasks, whichever conversation they belong to.
    What the texts tell is taken here, so that later steps need not carry them.
    """
    order = ["key", "turn", "role", F.substring("text", 1, 64), F.md5("text"), F.col("_bw_row")]
    blank = F.col("text").isNull() | ~F.col("text").rlike(r"\S")
    return stored(turns.withColumn("_bw_row", F.monotonically_increasing_id()).repartitionByRange(*order)
                  .sortWithinPartitions(*order).select(
                      "key", "turn", "role", "text", F.md5("text").alias("digest"), blank.alias("blank"),
                      (~F.col("text").rlike(r"[.!?]\s*\z")).alias("cut"), F.spark_partition_id().alias("part"),
                      F.monotonically_increasing_id().alias("row")), "turns")


def _numbered(rows: DataFrame) -> DataFrame:
    """Add each turn's ``place`` in its conversation and the conversation's length ``n``.

    A conversation may end in another task than it started in; its parts are
    then counted on.
    """
    parts = rows.groupBy("key", "part").agg(F.count(F.lit(1)).alias("size"), F.min("row").alias("first"))
    whole = Window.partitionBy("key")  # one row per task at most
    before = F.sum("size").over(whole.orderBy("part")) - F.col("size")
    parts = parts.select("key", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"))
    return rows.join(parts, ["key", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "shift")


def _judged(rows: DataFrame) -> DataFrame:
    """Add the first ``fault`` of each turn, or null."""
    first = rows.groupBy("key", "role", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("cut"), "truncated")
    return rows.join(first, "row", "left").withColumn("fault", fault).drop("new", "digest", "blank", "cut")


def _planned(rows: DataFrame) -> DataFrame:
    """The cheapest edits: ``key, place, step, edit, gives``."""
    role = F.substring("role", 1, 1)
    letters = F.concat(F.when(role.isin("s", "u", "a"), role).otherwise(OTHER),
                       F.coalesce(F.substring("fault", 1, 1), F.lit(OTHER)))
    length = F.ceil(F.sqrt("n")).cast("long")
    blocks = (rows.groupBy("key", F.floor(F.col("place") / length).alias("block"), length.alias("length"),
                           F.ceil(F.col("n") / length).alias("blocks"))
              .agg(F.sort_array(F.collect_list(F.struct("place", letters.alias("turn"))))["turn"].alias("turns")))
    vector = "array<long>"

    @F.arrow_udf(f"array<{vector}>")
    def crossing(turns: pa.Array) -> pa.Array:
        return pa.array([_crossing(tuple(t)) for t in turns.to_pylist()], pa.list_(pa.list_(pa.int64())))

    @F.arrow_udf(f"array<{vector}>")
    def checkpoints(crossings: pa.Array) -> pa.Array:
        return pa.array([_checkpoints(c) for c in crossings.to_pylist()], pa.list_(pa.list_(pa.int64())))

    @F.arrow_udf(vector)
    def exits(turns: pa.Array, after: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(turns.to_pylist(), after.to_pylist(), last.to_pylist())
        return pa.array([[_walk(tuple(t), tuple(a), s, e)[1] for s in STATES] for t, a, e in rows], pa.list_(pa.int64()))

    @F.arrow_udf("array<struct<at:int,edit:string,gives:string>>")
    def edits(turns: pa.Array, after: pa.Array, state: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(turns.to_pylist(), after.to_pylist(), state.to_pylist(), last.to_pylist())
        kind = pa.list_(pa.struct([("at", pa.int32()), ("edit", pa.string()), ("gives", pa.string())]))
        return pa.array([_edits(tuple(t), tuple(a), s, e) for t, a, s, e in rows], kind)

    def in_order(value: str):
        """A conversation's values, one per block."""
        return F.sort_array(F.collect_list(F.struct("block", value)))[value]

    blocks = stored(blocks.withColumn("crossing", crossing("turns")), "conversation-blocks")
    after = (blocks.groupBy("key").agg(in_order("crossing").alias("c"))
             .select("key", F.posexplode(checkpoints("c")).alias("block", "after")))
    last = F.col("block") == F.col("blocks") - 1
    blocks = stored(blocks.drop("crossing").join(after, ["key", "block"]).withColumn("last", last)
                    .withColumn("exits", exits("turns", "after", "last")), "conversation-checkpoints")
    # The state before each block, from the start on.
    states = F.aggregate("e", F.array(F.lit(START).cast("long")), lambda seen, exits: F.concat(
        seen, F.array(exits[F.element_at(seen, -1).cast("int")])))
    entries = (blocks.groupBy("key").agg(in_order("exits").alias("e"))
               .select("key", F.posexplode(states).alias("block", "state")))
    return (blocks.join(entries, ["key", "block"])
            .select("key", (F.col("block") * F.col("length")).alias("start"),
                    F.posexplode(edits("turns", "after", "state", "last")).alias("step", "e"))
            .select("key", (F.col("start") + F.col("e.at")).alias("place"), "step", "e.edit", "e.gives"))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per edit: ``conv_id, place, step, turn, role, text, fault, edit, new_role``.

    Turns go by number (null first), then by role and text.  ``place, step``
    order a conversation's edits.  Inserted turns have a ``new_role`` only;
    deleted ones have none.  A turn's fault is ``blank`` (null, too),
    ``duplicate`` of an earlier turn's role and text, or ``truncated``, without a
    final ``.``, ``!`` or ``?``.  The first two must go.  Of equally cheap
    repairs, the one whose edits' initials come first in ASCII is chosen.  Rows
    without an id form one conversation.  An empty table gives an empty result.
    """
    provide_package(turns.sparkSession)
    columns = zip((turn, role, text), ("turn", "role", "text"))
    # A struct around the id compares null ids as equal.
    rows = turns.select(F.struct(F.col(f"`{conv_id}`").alias("id")).alias("key"),
                        *[F.col(f"`{name}`").alias(alias) for name, alias in columns])
    texts = _sorted_turns(rows)
    rows = stored(_judged(_numbered(texts.drop("text"))), "judged-turns")
    plan = _planned(rows)
    own = F.when(F.col("edit") != INSERT, F.col("place"))
    joined = plan.withColumn("own", own).join(
        rows.select(F.col("key").alias("of"), F.col("place").alias("own_place"), "turn", "role", "fault", "row"),
        (F.col("key") == F.col("of")) & (F.col("own") == F.col("own_place")), "left")
    joined = joined.join(texts.select("row", "text"), "row", "left")
    new_role = F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("gives"))
    return joined.select(F.col("key.id").alias(conv_id), "place", "step", "turn", "role", "text", "fault", "edit",
                         new_role.alias("new_role"))


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Report:
    """Counts and digest of one conversation, edit by edit."""

    def __init__(self) -> None:
        self._counts, self._audit, self._hash = dict.fromkeys(REPORT, 0), [], hashlib.sha256()
        self._turn = self._role = None
        self._written = False

    def add(self, edit: dict) -> None:
        counts, kind, fault = self._counts, edit["edit"], edit["fault"]
        self._audit.append(kind)
        counts["cost"] += COSTS[kind] + (CUT_OFF if fault == "truncated" and kind != DELETE else 0)
        if kind != INSERT:
            if fault:
                counts[fault] += 1
            if edit["turn"] is not None:
                if self._turn is not None:
                    counts["gaps"] += max(0, edit["turn"] - self._turn - 1)
                self._turn = edit["turn"]
            role = (edit["role"] or "")[:1]
            counts["illegal"] += self._role is not None and self._role + role not in ("su", "ua", "au")
            self._role = role
        if kind != DELETE:
            line = f"{edit['new_role']}:{edit['text'] or ''}"
            self._hash.update((("\n" if self._written else "") + line).encode())
            self._written = True

    def row(self, key) -> tuple:
        return (key, *self._counts.values(), "".join(self._audit), self._hash.hexdigest())


def report_repairs(edits: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do
    not follow each other.  ``audit`` holds the initials of all edits.  The digest
    is that of the repaired ``role:text`` lines.  It has to be taken in order, so
    each conversation is read as a stream, never held as a whole.
    """
    provide_package(edits.sparkSession)
    kind = edits.select(conv_id).schema[0].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = [conv_id, *REPORT, "audit", "repaired_sha256"], None
        held, key = None, None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            types = [batch.schema.field(conv_id).type, *[pa.int64()] * len(REPORT), pa.string(), pa.string()]
            done = []
            for name, rows in groupby(batch.to_pylist(), lambda r: r[conv_id]):
                if held is None or name != key:
                    if held is not None:
                        done.append(held.row(key))
                    held, key = _Report(), name
                for row in rows:
                    held.add(row)
            if done:
                yield batch_of(done)
        if held is not None:
            yield batch_of([held.row(key)])

    counted = ", ".join(f"{name} long" for name in REPORT)
    return (edits.repartition(conv_id).sortWithinPartitions(conv_id, "place", "step")
            .mapInArrow(report, f"{conv_id} {kind}, {counted}, audit string, repaired_sha256 string"))
