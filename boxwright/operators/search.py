"""Search for the most class-balanced seeded split.

For seed ``s`` the images are ordered by ``md5('<s>:<stem>'), stem`` and the
first ``n`` form the first set; only that set is scored.

Images are dealt to tasks once.  Every task goes through all seeds by itself.
Digests are spread evenly, so the ``n``-th one is nearly always found in a narrow
window around its expected place.  For each seed a task therefore reports

- how many of its images lie before the window,
- how many boxes of each class lie beyond it, and
- the few images inside it.

These partial results add up.  Sorting the window of a seed then gives the exact
border of its first set.  Should a border lie outside its window, the seed is
scored again with a wider one.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions import digests
from boxwright.settings import checkpoint_root
from boxwright.worker import ship_by_value

ship_by_value(digests, sys.modules[__name__])

# Seeds whose partial results form one row.
BLOCK = 16
# Most images that a task holds.
IMAGES_PER_TASK = 20_000
# Digests made at once: their arrays fit into a processor's cache.
AT_ONCE = 16_384
# Half the window, in standard deviations of the border's place.  The images inside are
# shuffled for every seed; at 3, one seed in 370 misses its border and is scored again.
WINDOW = 3.0

RESULT_SCHEMA = "seed bigint, class_id int, score double"
PARTIAL_SCHEMA = ("block int, before binary, beyond binary, seeds binary, digests binary, sizes binary, "
                  "classes binary, counts binary")


def _window(n_images: int, n_first: int, width: float) -> tuple[int, int]:
    """Bounds of the first 64 digest bits between which the border is looked for."""
    share = n_first / n_images
    reach = width * (math.sqrt(share * (1 - share) / n_images) + 1 / n_images)
    return max(0, int((share - reach) * 2**64)), min(2**64 - 1, int((share + reach) * 2**64))


def _digests(hashed: digests.PrefixedDigests, seeds: Sequence[int]) -> np.ndarray:
    """Digests of all stems under each seed, as four words: ``(4, seed, stem)``."""
    prefixes = [f"{seed}:".encode() for seed in seeds]
    whole = np.empty((4, len(seeds), len(hashed.texts)), np.uint32)
    step = max(1, AT_ONCE // len(hashed.texts))
    for size in {len(prefix) for prefix in prefixes}:
        same = [i for i, prefix in enumerate(prefixes) if len(prefix) == size]
        for chosen in (same[at:at + step] for at in range(0, len(same), step)):
            whole[:, chosen] = hashed.of([prefixes[i] for i in chosen])
    return whole


def _scan(batches: Iterator[pa.RecordBatch], seeds: Sequence[int], n_classes: int,
          bounds: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Partial results of one task's images for every block of seeds."""
    stems, owners, classes, counts = [], [], [], []
    for batch in batches:
        for stem, boxes in zip(batch.column("stem").to_pylist(), batch.column("classes").to_pylist()):
            for box in boxes or ():
                owners.append(len(stems))
                classes.append(box["class"])
                counts.append(box["n"])
            stems.append(stem.encode("utf-8"))
    if not stems:
        return
    owners, classes, counts = np.array(owners, np.int64), np.array(classes, np.int32), np.array(counts, np.int32)
    # Entries of an image in the lists of classes and counts.
    sizes = np.bincount(owners, minlength=len(stems))
    starts = np.cumsum(sizes) - sizes
    low, high = (np.uint64(b) for b in bounds)
    hashed = digests.PrefixedDigests(stems)
    for first in range(0, len(seeds), BLOCK):
        whole = _digests(hashed, seeds[first:first + BLOCK])
        place = whole[0].byteswap().astype(np.uint64) << np.uint64(32) | whole[1].byteswap()
        beyond, before = place > high, place < low
        seed, image = np.nonzero(~(beyond | before))
        # Counted without a matrix product, whose threads would fight over the cores with other tasks.
        late_seed, late = np.nonzero(beyond[:, owners])
        later = np.bincount(late_seed * n_classes + classes[late], counts[late], len(beyond) * n_classes)
        size = sizes[image]
        entries = np.repeat(starts[image] - np.cumsum(size) + size, size) + np.arange(size.sum())
        yield pa.record_batch([pa.array([first // BLOCK], pa.int32()), *(pa.array([values.tobytes()], pa.binary()) for values in (
            before.sum(1, dtype=np.int64), later.astype(np.int64), seed.astype(np.int32),
            whole[:, seed, image].T.astype("<u4"), size.astype(np.int32), classes[entries], counts[entries]))],
            ["block", "before", "beyond", "seeds", "digests", "sizes", "classes", "counts"])


def _merge(table: pa.Table, seeds: Sequence[int], class_ids: Sequence[int], totals: np.ndarray, n_first: int,
           target: float) -> pa.Table:
    """Worst class and its delta for each seed of a block; no class if the border lies outside the window."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    block = table.column("block")[0].as_py()
    own = seeds[block * BLOCK:(block + 1) * BLOCK]
    before = column("before", np.int64).reshape(-1, len(own)).sum(0)
    later = column("beyond", np.int64).reshape(-1, len(own), len(class_ids)).sum(0)
    of, parts = column("seeds", np.int32), column("digests", ">u8").reshape(-1, 2).astype(np.uint64)
    order = np.lexsort((parts[:, 1], parts[:, 0], of))
    inside, need = np.bincount(of, minlength=len(own)), n_first - before
    place = np.empty(len(of), np.int64)
    place[order] = np.arange(len(of)) - np.repeat(np.cumsum(inside) - inside, inside)
    # Boxes of the window's images that come after the border.
    second = np.repeat(place >= need[of], column("sizes", np.int32))
    box = np.repeat(of.astype(np.int64), column("sizes", np.int32)) * len(class_ids) + column("classes", np.int32)
    later = later + np.bincount(box[second], column("counts", np.int32)[second], later.size).astype(np.int64).reshape(later.shape)
    rows = []
    for i, seed in enumerate(own):
        if not 0 <= need[i] <= inside[i]:
            rows.append((seed, None, None))
            continue
        delta = target - (totals - later[i]) / totals * 100.0
        worst = int(np.argmax(np.abs(delta)))  # the lowest class id of equals
        rows.append((seed, class_ids[worst], float(delta[worst])))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.float64()))],
                    ["seed", "class_id", "score"])


def search_balanced_split(stems: DataFrame, surviving: DataFrame, seeds: Sequence[int] | range = range(1, 10000),
                          weights: Sequence[float] = (0.7, 0.3), min_boxes: int = 75, max_delta: float = 15.0,
                          non_negative: bool = False, normalize: bool = True) -> DataFrame:
    """``(seed, class_id, score)`` of the accepted seed with the smallest |score|.

    ``stems``: the images to split (one row per stem).  ``surviving``: their
    surviving boxes with ``stem, class_id``.  The score of a seed is the
    signed target delta of largest magnitude in the first set among classes
    with at least ``min_boxes`` boxes, rounded half away from zero to 2
    decimals; ties go to the lowest class id.  Accepted seeds have
    ``|score| < max_delta`` (and ``score >= 0`` with ``non_negative``); the
    smallest magnitude wins, ties to the lowest seed.
    """
    if not isinstance(seeds, range):
        # A seed listed twice is one trial.
        seeds = list(dict.fromkeys(int(x) for x in seeds))
    if not len(seeds):
        raise ValueError("at least one seed is required")
    spark = stems.sparkSession
    checkpoint_root(spark)
    total_w = float(sum(weights))
    target = float(weights[0]) / total_w * 100.0 if normalize else float(weights[0])

    images = stems.select("stem").where(F.col("stem").isNotNull()).distinct()
    per_image = (images.join(surviving.select("stem", "class_id"), "stem", "left").groupBy("stem", "class_id")
                 .agg(F.count("class_id").alias("n")).groupBy("stem")
                 .agg(F.collect_list(F.when(F.col("n") > 0, F.struct("class_id", "n"))).alias("boxes"))).checkpoint()
    n_images = per_image.count()
    # One row per catalog class at most.
    eligible = (per_image.select(F.explode("boxes").alias("b")).groupBy("b.class_id").agg(F.sum("b.n").alias("total"))
                .where(F.col("total") >= min_boxes).orderBy("class_id").collect())
    if not n_images or not eligible:
        return spark.createDataFrame([], RESULT_SCHEMA)
    n_first = n_images - sum(math.floor(n_images * float(w) / total_w) for w in weights[1:])
    class_ids, totals = [r["class_id"] for r in eligible], np.array([r["total"] for r in eligible])
    known = F.array(*[F.lit(c) for c in class_ids])
    numbered = F.filter(F.transform("boxes", lambda b: F.struct(
        (F.array_position(known, b["class_id"]).cast("int") - 1).alias("class"), b["n"].alias("n"))),
        lambda b: b["class"] >= 0)
    tasks = max(spark.sparkContext.defaultParallelism, -(-n_images // IMAGES_PER_TASK))
    dealt = per_image.select("stem", numbered.alias("classes")).repartition(tasks, "stem").checkpoint()

    def scored(trial: Sequence[int], width: float) -> DataFrame:
        bounds = _window(n_images, n_first, width)
        partial = dealt.mapInArrow(lambda batches: _scan(batches, trial, len(class_ids), bounds), PARTIAL_SCHEMA)
        return partial.groupBy("block").applyInArrow(
            lambda table: _merge(table, trial, class_ids, totals, n_first, target), RESULT_SCHEMA).checkpoint()

    width, rows = WINDOW, scored(seeds, WINDOW)
    results = rows
    while missed := [r[0] for r in rows.where("class_id is null").select("seed").collect()]:
        width *= 8
        rows = scored(missed, width)
        results = results.unionByName(rows)
    accepted = results.where("class_id is not null").withColumn("score", F.round("score", 2)).where(
        F.abs("score") < max_delta)
    if non_negative:
        accepted = accepted.where(F.col("score") >= 0)
    best = accepted.agg(F.min_by(F.struct("seed", "class_id", "score"), F.struct(F.abs("score"), "seed")).alias("w"))
    return best.where("w is not null").select("w.seed", "w.class_id", "w.score")
