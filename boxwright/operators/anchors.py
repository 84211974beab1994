"""Anchor sizes for detectors: clusters of box sizes by overlap.

Boxes of equal size are counted first, and all further work is on these sizes.
Every step assigns each size to the anchor it overlaps most and moves the anchors
to the mean of their boxes, until they stay where they are.  First steps run on
a grid of sizes with a fixed number of cells, so that few steps need all sizes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells of the starting grid per axis; they grow with the size that they hold.
CELLS = 64
# Largest relative distance of a stable anchor from the mean of its boxes.
STABLE = 0.008
STEPS = 100


def _overlap(w: Column, h: Column, anchor_w: float, anchor_h: float) -> Column:
    shared = F.least(w, F.lit(anchor_w)) * F.least(h, F.lit(anchor_h))
    return shared / (w * h + F.lit(anchor_w * anchor_h) - shared)


def _assigned(sizes: DataFrame, anchors: np.ndarray) -> DataFrame:
    """Boxes, mean size and mean overlap of every anchor that has boxes."""
    best = F.greatest(*[F.struct(_overlap(F.col("w"), F.col("h"), float(w), float(h)).alias("iou"), F.lit(-i).alias("i"))
                        for i, (w, h) in enumerate(anchors)], F.struct(F.lit(-1.0).alias("iou"), F.lit(0).alias("i")))
    n = F.sum("n")
    return (sizes.withColumn("best", best).groupBy((-F.col("best.i")).alias("anchor"))
            .agg(n.alias("boxes"), (F.sum(F.col("w") * F.col("n")) / n).alias("w"),
                 (F.sum(F.col("h") * F.col("n")) / n).alias("h"),
                 (F.sum(F.col("best.iou") * F.col("n")) / n).alias("mean_iou")))


def _start(grid: np.ndarray, k: int) -> np.ndarray:
    """Stable anchors of at most ``CELLS ** 2`` mean sizes (rows ``w, h, n``)."""
    w, h, n = grid[np.argsort(grid[:, 0] * grid[:, 1], kind="stable")].T
    middle = (np.cumsum(n) - n / 2) / n.sum()
    anchors = np.array([(w[i], h[i]) for i in np.unique(np.searchsorted(middle, (np.arange(k) + 0.5) / k).clip(0, len(w) - 1))])
    for _ in range(1000):
        shared = np.minimum(w[:, None], anchors[:, 0]) * np.minimum(h[:, None], anchors[:, 1])
        iou = shared / ((w * h)[:, None] + anchors.prod(1) - shared)
        own = iou.argmax(1)
        moved = [(np.average(w[own == i], weights=n[own == i]), np.average(h[own == i], weights=n[own == i]))
                 for i in range(len(anchors)) if (own == i).any()]
        while len(moved) < min(k, len(w)):
            # A missing anchor starts at the size that fits worst.
            worst = int(np.argmin(iou.max(1)))
            iou[worst] = 1
            moved.append((w[worst], h[worst]))
        moved = np.array(moved)
        if moved.shape == anchors.shape and np.allclose(moved, anchors, rtol=1e-9):
            break
        anchors = moved
    return anchors


def anchor_boxes(boxes: DataFrame, k: int = 9, side: float = 416) -> DataFrame:
    """``k`` anchors by ascending area: ``anchor, width, height, boxes, mean_iou``.

    ``boxes`` has relative sizes ``w, h`` above 0.  With at most ``k`` distinct
    sizes, these are the anchors.  No boxes give no anchors.
    """
    sizes = (boxes.select((F.col("w") * side).alias("w"), (F.col("h") * side).alias("h")).groupBy("w", "h")
             .agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    few = sizes.limit(k + 1).collect()
    if len(few) <= k:
        anchors = np.array([(r["w"], r["h"]) for r in few]).reshape(-1, 2)
    else:
        cell = [F.floor(F.log2(F.col(c) / side) * (CELLS / 16)).cast("int").alias(f"{c}_cell") for c in ("w", "h")]
        n = F.sum("n")
        grid = sizes.groupBy(*[F.greatest(c, F.lit(-CELLS)) for c in cell]).agg(
            (F.sum(F.col("w") * F.col("n")) / n).alias("w"), (F.sum(F.col("h") * F.col("n")) / n).alias("h"), n.alias("n"))
        anchors = _start(np.array(grid.select("w", "h", "n").collect(), float), k)
        for _ in range(STEPS):
            rows = _assigned(sizes, anchors).collect()
            means = anchors.copy()
            for r in rows:
                means[r["anchor"]] = r["w"], r["h"]
            empty = sorted(set(range(len(anchors))) - {r["anchor"] for r in rows})
            if not empty and len(anchors) == k and np.allclose(means, anchors, rtol=STABLE, atol=0):
                break
            if empty or len(anchors) < k:
                # A missing anchor starts at the size that fits worst.
                means = np.delete(means, empty, 0)
                fit = F.greatest(*[_overlap(F.col("w"), F.col("h"), float(w), float(h)) for w, h in means], F.lit(0.0))
                worst = sizes.orderBy(fit, "w", "h").limit(k - len(means)).collect()
                means = np.vstack([means, *[[(r["w"], r["h"])] for r in worst]])
            anchors = means
    anchors = anchors[np.lexsort((anchors[:, 0], anchors.prod(1)))]
    if not len(anchors):
        return sizes.sparkSession.createDataFrame([], "anchor int, width double, height double, boxes long, mean_iou double")
    pairs = F.array(*[F.struct(F.lit(float(w)).alias("w"), F.lit(float(h)).alias("h")) for w, h in anchors])
    return (_assigned(sizes, anchors).withColumn("size", pairs[F.col("anchor")])
            .select((F.col("anchor") + 1).cast("int").alias("anchor"), F.col("size.w").alias("width"),
                    F.col("size.h").alias("height"), "boxes", "mean_iou"))
