"""Groups of near copies: an exact join of word-shingle sets by Jaccard distance.

Two documents link when their sets of five-word shingles have a Jaccard
distance of at most a quarter.  The distance is a metric, and it is 1 between
documents without a common shingle, so pivots chosen from the whole corpus
would tell almost nothing apart.  Regions are therefore formed in two steps:

1. Every partner of a document lacks at most a quarter of its shingles.  A
   document with more shingles than that which occur nowhere else has no
   partner and leaves.  The others are replicated to the regions of their
   rarest shingles, just enough of them that partners meet somewhere.
2. In each region one document is the pivot and all others get their exact
   distance from it.  Those within a quarter are linked.  Sets of one group
   need no further comparison.  All others are compared with the rest of the
   region, unless their sizes or their distances from the pivot differ too much
   (triangle inequality).  Large regions are cut into parts, so that a task
   compares two parts by a matrix product and no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.llm.common import stored
from boxwright.llm.textscan import Words, mix, words_of
from boxwright.operators.common import broadcast_bounded
from boxwright.worker import provide_package

SHINGLE = 5
# Part of the hash range whose shingles are counted over the whole corpus.
# More than a quarter of a document's shingles must be able to fall into it.
COUNTED = 0.4
# Most difference between the distances of linked sets from a pivot (triangle inequality).
NEAR = 0.250001
# Sets and shingles in a part of a region, and shingles compared at once.
UNIT_SETS = 2048
UNIT_SHINGLES = 1 << 21
COLUMNS = 4096


def _shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document."""
    w = words.hashes
    size = max(0, len(w) - SHINGLE + 1)
    rolled = np.full(size, SHINGLE, np.uint64)
    for i in range(SHINGLE):
        rolled = mix(rolled + w[i:i + size])
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            yield np.unique(rolled[a:b - SHINGLE + 1])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                whole = mix(whole + w[i:i + 1])
            yield whole
        else:
            yield w[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles and identity of each document's set."""
    for batch in batches:
        sets = [(len(s), _set_id(s)) for s in _shingle_sets(words_of(batch.column("_bw_body")))]
        yield pa.record_batch([*(batch.column(c) for c in ("_bw_id", "_bw_text")),
                               pa.array([n for n, _ in sets], pa.int64()),
                               pa.array(np.array([i for _, i in sets], np.uint64).view(np.int64))],
                              ["_bw_id", "_bw_text", "n", "set_id"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles in the counted part of the hash range, with their set."""
    limit = np.uint64(int(COUNTED * 2**64))
    for batch in batches:
        seen, parts, ids = set(), [], []
        for s in _shingle_sets(words_of(batch.column("_bw_body"))):
            name = _set_id(s)
            if name not in seen:  # copies in the batch add nothing
                seen.add(name)
                parts.append(s[:np.searchsorted(s, limit)])
                ids.append(name)
        if parts:
            sets = np.repeat(np.array(ids, np.uint64), [len(p) for p in parts])
            yield pa.record_batch([pa.array(np.concatenate(parts).view(np.int64)), pa.array(sets.view(np.int64))],
                                  ["shingle", "set_id"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_shingle_sets(words_of(batch.column("_bw_body"))))
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        yield pa.record_batch([pa.array(np.array([_set_id(s) for s in sets], np.uint64).view(np.int64)),
                               pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                              ["set_id", "shingles"])


def connected(links: DataFrame) -> DataFrame:
    """Smallest member of each group: ``node, root`` for links ``a, b``.

    Nodes take the smallest root around them, then the root of that root, so
    long chains halve at every step.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")).checkpoint()
    while True:
        around = (both.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("of"))
                  .agg(F.min("root").alias("near")))
        better = roots.join(around, F.col("node") == F.col("of")).select(
            "node", "root", F.least("root", "near").alias("next"))
        of = better.select(F.col("node").alias("up"), F.col("next").alias("top"))
        moved = (better.join(of, F.col("next") == F.col("up"))
                 .select("node", "root", F.least("next", "top").alias("next")).checkpoint())
        changed = moved.where("next < root").limit(1).count()
        roots = moved.select("node", F.col("next").alias("root"))
        if not changed:
            return roots


def _candidates(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Sets that may have a partner, whole: ``set_id, n, shingles``."""
    shingles = docs.select("_bw_body").mapInArrow(_counted, "shingle long, set_id long")
    unique = (shingles.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
              .where("set_id = last").groupBy("set_id").agg(F.count(F.lit(1)).alias("alone")))
    # One document stands for all copies of a set.
    first = members.where("n > 0").groupBy("set_id", "n").agg(F.min("_bw_text").alias("_bw_text"))
    left = stored(first.join(unique, "set_id", "left").where(F.coalesce("alone", F.lit(0)) * 4 <= F.col("n"))
                  .select("set_id", "n", "_bw_text"), "candidate-sets")
    texts = docs.join(broadcast_bounded(left.select("_bw_text")), "_bw_text", "left_semi")
    whole = texts.select("_bw_body").mapInArrow(_whole_sets, "set_id long, shingles array<long>")
    return stored(whole.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
                  .select("set_id", F.size("shingles").alias("n"), "shingles"), "whole-sets")


def _regions(sets: DataFrame) -> DataFrame:
    """Rows ``region, set_id``: each set in the regions of its rarest shared shingles."""
    rows = sets.select("set_id", "n", F.explode("shingles").alias("region"))
    shared = rows.groupBy("region").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    rare = (rows.join(shared, "region").groupBy("set_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("sets", "region"))).alias("shared")))
    # Shingles of this set alone come first in the order and need no region.
    alone = F.col("n") - F.size("shared")
    needed = F.floor(F.col("n") / 4).cast("int") + 1 - alone
    return (rare.where(needed > 0).select("set_id", F.explode(F.slice("shared", 1, F.greatest(needed, F.lit(0)))).alias("s"))
            .select("s.region", "set_id"))


def _measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the Jaccard ``distance`` of the sets ``a`` and ``b``, and whether it links them."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"), F.col("n").alias("nx"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"), F.col("n").alias("ny"))
    either = F.col("nx") + F.col("ny") - F.col("common")
    return (pairs.join(right, "b").join(left, "a")
            .select(*pairs.columns, "nx", "ny", F.size(F.array_intersect("x", "y")).alias("common"))
            .select(*pairs.columns, (1 - F.col("common") / either).alias("distance"),
                    (4 * F.col("common") >= 3 * either).alias("linked")))


def _compare_unit(table: pa.Table) -> pa.Table:
    """Links between askers and others of one unit, just enough to connect their groups."""
    names = ("set_id", "n", "distance", "group")
    values = {c: table.column(c).to_numpy() for c in (*names, "asks", "answers")}
    asks, answers = np.flatnonzero(values["asks"]), np.flatnonzero(values["answers"])

    def both(column: str) -> tuple[np.ndarray, np.ndarray]:
        return values[column][asks][:, None], values[column][answers][None, :]

    (nx, ny), (dx, dy), (gx, gy) = both("n"), both("distance"), both("group")
    possible = (4 * np.minimum(nx, ny) >= 3 * np.maximum(nx, ny)) & (np.abs(dx - dy) <= NEAR) & (gx != gy)
    asks, answers = asks[possible.any(1)], answers[possible.any(0)]
    found = []
    if len(asks) and len(answers):
        lists = table.column("shingles").combine_chunks()
        common = _common_counts(lists, asks, answers)
        (nx, ny), (gx, gy) = both("n"), both("group")
        near = np.argwhere((4 * common >= 3 * (nx + ny - common)) & (gx != gy))
        roots: dict[int, int] = {}

        def root(group: int) -> int:
            while group in roots:
                group = roots[group]
            return group

        for i, j in near.tolist():
            left, right = root(int(values["group"][asks[i]])), root(int(values["group"][answers[j]]))
            if left != right:
                roots[left] = right
                found.append((int(values["set_id"][asks[i]]), int(values["set_id"][answers[j]])))
    return pa.table({name: pa.array([pair[k] for pair in found], pa.int64()) for k, name in enumerate("ab")})


def _common_counts(lists: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of shared shingles for every pair of sets, as a product of 0/1 matrices."""
    def entries(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = lists.take(pa.array(rows))
        return np.repeat(np.arange(len(rows)), np.diff(taken.offsets.to_numpy())), taken.flatten().to_numpy()

    (x_row, x), (y_row, y) = entries(left), entries(right)
    shared = np.intersect1d(x, y)
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(shared), COLUMNS):
        part = shared[first:first + COLUMNS]
        sides = []
        for rows, row, values in ((len(left), x_row, x), (len(right), y_row, y)):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[place] == values
            side = np.zeros((rows, len(part)), np.float32)
            side[row[hit], place[hit]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    return common


def near_copy_links(sets: DataFrame) -> DataFrame:
    """Enough links ``a, b`` between sets to connect every group of near copies."""
    shared = stored(_regions(sets), "shared-shingles")
    pivots = (shared.groupBy("region").agg(F.min("set_id").alias("a"), F.count(F.lit(1)).alias("size"))
              .where("size > 1").drop("size"))
    around = shared.join(pivots, "region").where("a != set_id").select("a", F.col("set_id").alias("b")).distinct()
    measured = stored(_measure(around, sets), "distances")
    roots = stored(connected(measured.where("linked").select("a", "b")), "pivot-groups")
    members = measured.select(F.col("a").alias("pivot"), F.col("b").alias("set_id"), "distance").join(
        sets.select("set_id", "n"), "set_id")
    grouped = members.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "pivot", "set_id", "n", "distance", F.coalesce("root", "set_id").alias("group"))
    # Only sets outside the region's largest group can still bring a new link.
    main = (grouped.groupBy("pivot", "group").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"))
            .groupBy("pivot").agg(F.max(F.struct("size", "group")).alias("main"), F.sum("size").alias("size"),
                                  F.sum("shingles").alias("shingles"))
            .where("size > main.size").select("pivot", F.col("main.group").alias("main"), F.greatest(
                F.ceil(F.col("size") / UNIT_SETS), F.ceil(F.col("shingles") / UNIT_SHINGLES)).cast("int").alias("parts")))
    # A region is cut into parts, and every pair of parts is a unit of its own.
    own, asks = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"), F.col("group") != F.col("main")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    units = F.array_distinct(F.concat(
        F.transform(others, lambda i: F.struct(i.alias("x"), own.alias("y"))),
        F.when(asks, F.transform(others, lambda i: F.struct(own.alias("x"), i.alias("y")))).otherwise(F.array())))
    placed = (grouped.join(main, "pivot").withColumn("own", own).withColumn("outside", asks)
              .withColumn("unit", F.explode(units))
              .select("pivot", "unit.x", "unit.y", "set_id", "n", "distance", "group",
                      (F.col("outside") & (F.col("unit.x") == F.col("own"))).alias("asks"),
                      (F.col("unit.y") == F.col("own")).alias("answers")))
    new = (placed.join(sets.select("set_id", "shingles"), "set_id").groupBy("pivot", "x", "y")
           .applyInArrow(_compare_unit, "a long, b long"))
    return roots.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(
        stored(new, "region-links"))


def _grouped(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per document: ``_bw_id, _bw_text`` (hash), ``n, group``."""
    provide_package(docs.sparkSession)
    body = docs.select(F.col(doc_id).alias("_bw_id"), F.xxhash64(text).alias("_bw_text"), F.col(text).alias("_bw_body"))
    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    members = stored(body.mapInArrow(_describe, f"_bw_id {kind}, _bw_text long, n long, set_id long"), "members")
    # Many copies can share a set, so the few linked sets are sent to them where their size allows.
    roots = broadcast_bounded(stored(connected(near_copy_links(_candidates(body, members))), "groups"))
    return (members.join(roots, F.col("set_id") == F.col("node"), "left")
            .select("_bw_id", "_bw_text", "n", F.coalesce("root", "set_id").alias("group")))


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id in the group, the document's own
    without near copies.  Null, empty and blank texts have no shingles and no
    group.  Repeated rows are copies of each other.  Rows without an id take
    part, and get the group's smallest id or null.  An empty table gives an
    empty result.
    """
    grouped = _grouped(docs, doc_id, text)
    smallest = stored(grouped.where("n > 0").groupBy("group").agg(
        F.min("_bw_id").alias("least"), F.count(F.lit(1)).alias("size")).where("size > 1").select("group", "least"), "smallest-ids")
    return (grouped.join(broadcast_bounded(smallest), "group", "left")
            .select(F.col("_bw_id").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("least", "_bw_id")).otherwise(F.col("_bw_id")).alias("component_id")))


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of every group of near copies: that with the smallest id.

    One without an id stays only where the whole group has none.  Null, empty
    and blank texts have no group and stay.  Of rows with equal id and text one
    stays.
    """
    rows = (_grouped(docs, doc_id, text).groupBy("_bw_id", "_bw_text")
            .agg(F.count(F.lit(1)).alias("rows"), F.first("n").alias("n"), F.first("group").alias("group")))
    rows = stored(rows, "group-members")
    first = F.min(F.struct(F.col("_bw_id").isNull(), "_bw_id", "_bw_text", "rows")).alias("head")
    heads = stored(rows.where("n > 0").groupBy("group").agg(first).select("head._bw_id", "head._bw_text", "head.rows")
                   .unionByName(rows.where("n = 0").select("_bw_id", "_bw_text", "rows")), "group-heads")

    def of(which: DataFrame) -> DataFrame:
        # Ids repeat, so a row is found by its text as well.
        return docs.join(which, (F.xxhash64(docs[text]) == which["_bw_text"])
                         & docs[doc_id].eqNullSafe(which["_bw_id"]), "left_semi")

    return of(heads.where("rows = 1")).unionByName(of(heads.where("rows > 1")).dropDuplicates([doc_id, text]))
