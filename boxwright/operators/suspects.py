"""Boxes whose pixels look more like another class than their own."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions import png
from boxwright.operators import pixels
from boxwright.worker import ship_by_value

# Cells per side of the grid whose mean colours describe a box.
GRID = 4
SIZE = 3 * GRID * GRID

ship_by_value(png, pixels, sys.modules[__name__])


def colours(rgb: np.ndarray) -> np.ndarray:
    """Mean colours (0 to 1) of a grid of cells; cells of tiny boxes share pixels."""
    def cells(size: int) -> list[slice]:
        return [slice(i * size // GRID, max(i * size // GRID + 1, (i + 1) * size // GRID)) for i in range(GRID)]

    return np.concatenate([rgb[y, x].mean((0, 1)) for y in cells(rgb.shape[0]) for x in cells(rgb.shape[1])]) / 255


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        looks = [colours(np.frombuffer(data, np.uint8).reshape(h, w, 3)).tolist() for data, w, h in zip(
            *(batch.column(c).to_pylist() for c in ("pixels", "crop_width", "crop_height")))]
        yield pa.record_batch([batch.column("stem"), batch.column("rel_path"), pa.array(looks, pa.list_(pa.float64()))],
                              ["stem", "box", "look"])


def box_looks(boxes: DataFrame, image_files: DataFrame) -> DataFrame:
    """``stem, obj_pos, class_id, look`` of every box with pixels inside its image."""
    name = F.concat_ws("/", "obj_pos", "class_id").alias("rel_path")
    crops = pixels.crop_objects(boxes.select(name, "stem", "xmin", "ymin", "xmax", "ymax").distinct(), image_files)
    looks = crops.where("not empty").select("stem", "rel_path", "crop_width", "crop_height", "pixels").mapInArrow(
        _describe, "stem string, box string, look array<double>")
    part = F.split("box", "/")
    return looks.select("stem", part[0].cast("int").alias("obj_pos"), part[1].cast("int").alias("class_id"), "look")


def suspect_labels(looks: DataFrame, least: int = 10, ratio: float = 0.5) -> DataFrame:
    """``stem, obj_pos, class_id, likely_id, own_distance, likely_distance``: labels to review.

    Each class is described by the mean look of its boxes, without the box in
    question.  Colours count in units of their spread within classes.  A box is
    suspect where another class is at most ``ratio`` times as far as its own.
    Classes with fewer than ``least`` boxes are too small to compare with.
    """
    sums = [F.sum(F.col("look")[i]) for i in range(SIZE)]
    squares = [F.sum(F.col("look")[i] * F.col("look")[i]) for i in range(SIZE)]
    # One row per class.
    rows = looks.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"),
                                         F.array(*squares).alias("squares")).where(F.col("n") >= least).collect()
    ids, n = np.array([r.class_id for r in rows], np.int64), np.array([r.n for r in rows], float)
    total, squared = (np.array([r[c] for r in rows], float).reshape(-1, SIZE) for c in ("sums", "squares"))
    spread = np.sqrt(np.maximum((squared - total**2 / n[:, None]).sum(0) / max(1.0, n.sum() - len(n)), 1e-6))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        means = total / n[:, None] / spread
        for batch in batches:
            own_id = batch.column("class_id").to_numpy()
            look = np.array(batch.column("look").to_pylist(), float).reshape(-1, SIZE) / spread
            found = []
            for at, (c, x) in enumerate(zip(own_id, look)):
                distance = np.sqrt(((means - x)**2).mean(1))
                own = np.flatnonzero(ids == c)
                if len(own) and len(ids) > 1:
                    # The mean of the other boxes is further away by this factor.
                    mine = float(distance[own[0]] * n[own[0]] / max(1.0, n[own[0]] - 1))
                    distance[own[0]] = np.inf
                    best = int(np.lexsort((ids, distance))[0])
                    if distance[best] <= ratio * mine:
                        found.append((at, int(ids[best]), mine, float(distance[best])))
            at, likely, mine, other = (list(c) for c in zip(*found)) if found else ([], [], [], [])
            kept = batch.select(["stem", "obj_pos", "class_id"]).take(pa.array(at, pa.int64()))
            yield pa.record_batch([*kept.columns, pa.array(likely, pa.int32()), pa.array(mine, pa.float64()),
                                   pa.array(other, pa.float64())],
                                  ["stem", "obj_pos", "class_id", "likely_id", "own_distance", "likely_distance"])

    return looks.mapInArrow(compare, "stem string, obj_pos int, class_id int, likely_id int, own_distance double, "
                                     "likely_distance double")
