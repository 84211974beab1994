"""Choosing images for training sets: folds of whole sessions, grown lists and repeats."""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwright.operators.common import with_scalars
from boxwright.operators.splits import shuffle_images
from boxwright.worker import ship_by_value

ship_by_value(sys.modules[__name__])


def session_folds(paired: DataFrame, annotations: DataFrame, k: int = 5) -> DataFrame:
    """``stem, session, fold``: sessions go whole to the emptiest of ``k`` folds, largest first."""
    images = (paired.select("stem", F.col("label_path").alias("path"))
              .join(annotations.select("path", "session"), "path").select("stem", "session"))
    sessions = images.groupBy("session").agg(F.count(F.lit(1)).alias("images"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = [(0, fold) for fold in range(1, k + 1)]
        for batch in batches:
            chosen = []
            for images in batch.column("images").to_pylist():
                held, fold = folds[0]
                heapq.heapreplace(folds, (held + images, fold))
                chosen.append(fold)
            yield pa.record_batch([batch.column("session"), pa.array(chosen, pa.int32())], ["session", "fold"])

    # Each choice depends on all before it, so one task takes the sessions (one small row each) as a stream.
    ordered = sessions.orderBy(F.col("images").desc(), "session").coalesce(1)
    return images.join(ordered.mapInArrow(deal, "session string, fold int"), "session").select("stem", "session", "fold")


def extended_lists(listed: DataFrame, paired: DataFrame, seed: int = 42) -> DataFrame:
    """``split, stem, added``: listed images stay, the others are shared out in the sets' proportions.

    ``listed`` has ``split, stem`` rows.  New images are taken in shuffled order,
    in consecutive ranges, the largest set first.
    """
    kept = listed.join(paired, "stem", "left_semi").select("split", "stem")
    new = shuffle_images(paired.join(listed, "stem", "left_anti"), seed)
    # One row per set.
    largest = Window.orderBy(F.col("n").desc(), "split")
    sets = kept.groupBy("split").agg(F.count(F.lit(1)).alias("n")).withColumn("place", F.row_number().over(largest))
    sets = with_scalars(with_scalars(sets, new.agg(F.count(F.lit(1)).alias("new"))),
                        kept.agg(F.count(F.lit(1)).alias("listed")))
    share = F.when(F.col("place") > 1, F.floor(F.col("new") * F.col("n") / F.col("listed"))).otherwise(0)
    everyone = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sets = sets.withColumn("share", share)
    sets = sets.withColumn("share", F.when(F.col("place") == 1, F.col("new") - F.sum("share").over(everyone)).otherwise(
        F.col("share")))
    last = F.sum("share").over(Window.orderBy("place"))
    ranges = sets.select("split", (last - F.col("share")).alias("after"), last.alias("last"))
    added = new.join(F.broadcast(ranges), (F.col("pos") > F.col("after")) & (F.col("pos") <= F.col("last")))
    return (kept.withColumn("added", F.lit(False))
            .unionByName(added.select("split", "stem", F.lit(True).alias("added"))))


def image_repeats(images: DataFrame, boxes: DataFrame, share: float = 0.01) -> DataFrame:
    """``stem, rarest_id, class_images, repeats``: how often to list each training image.

    An image whose rarest class is on fewer than ``share`` of all images is
    repeated by the square root of what is missing.
    """
    held = boxes.select("stem", "class_id").distinct()
    classes = held.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_images"))  # catalog-sized
    rarest = (held.join(F.broadcast(classes), "class_id").groupBy("stem")
              .agg(F.min(F.struct("class_images", "class_id")).alias("r")))
    total = images.agg(F.count(F.lit(1)).alias("total"))
    wanted = F.lit(share) * F.col("total")
    guess = F.greatest(F.lit(1), F.floor(F.sqrt(wanted / F.col("r.class_images"))).cast("int"))
    # The root is rounded, so its neighbours are checked exactly.
    enough = F.filter(F.transform(F.array(*map(F.lit, (-1, 0, 1, 2))), lambda d: guess + d),
                      lambda r: (r >= 1) & (r * r * F.col("r.class_images") >= wanted))
    return with_scalars(images.select("stem").join(rarest, "stem", "left"), total).select(
        "stem", F.col("r.class_id").alias("rarest_id"), F.col("r.class_images").alias("class_images"),
        F.coalesce(F.array_min(enough), F.lit(1)).cast("int").alias("repeats"))
