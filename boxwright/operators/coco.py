"""COCO image and annotation tables, and per-image detection records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.geometry import coco_bbox
from boxwright.functions.text import last_segment
from boxwright.operators.ranking import rank_within

# Positions per ranking bucket when numbering images within a set.
POS_CHUNK = 4096
# Images per ranking bucket when numbering annotations across sets.
IMAGE_CHUNK = 1024


def coco_images(assignment: DataFrame, paired: DataFrame) -> DataFrame:
    """Per (set, image): ``id`` restarts at 1 in every set, by position then stem."""
    rows = assignment.join(paired.select("stem", "image_path", "width", "height"), "stem")
    ranked = rank_within(rows, ["split"], ["pos", "stem"], [F.floor(F.col("pos") / POS_CHUNK)], out="id")
    return ranked.select("split", "split_pos", "id", "stem", last_segment(F.col("image_path")).alias("file_name"),
                         "width", "height", F.lit(1).alias("license"), "image_path")


def coco_annotations(surviving: DataFrame, images: DataFrame, y_anchor: str = "top") -> DataFrame:
    """Surviving boxes of listed images; ids count from 1 across sets in
    (set order, image id, object position) order."""
    boxes = surviving.join(images.select("stem", "split", "split_pos", F.col("id").alias("image_id")), "stem")
    ranked = rank_within(boxes, [], ["split_pos", "image_id", "obj_pos"],
                         [F.col("split_pos"), F.floor(F.col("image_id") / IMAGE_CHUNK)], out="id")
    w = (F.col("xmax") - F.col("xmin")).cast("double")
    h = (F.col("ymax") - F.col("ymin")).cast("double")
    return ranked.select("split", "split_pos", "id", "image_id", F.col("class_id").alias("category_id"),
                         coco_bbox(y_anchor).alias("bbox"), (w * h).alias("area"),
                         F.lit(0).alias("iscrowd"), F.array().cast("array<double>").alias("segmentation"),
                         "stem", "obj_pos")


def detection_examples(images: DataFrame, surviving: DataFrame, image_files: DataFrame) -> DataFrame:
    """One record per (set, image): bytes, declared size and aligned per-box arrays
    (relative corners, class ids and names) in object order."""
    per_stem = surviving.groupBy("stem").agg(
        F.sort_array(F.collect_list(F.struct("obj_pos", "xmin", "ymin", "xmax", "ymax", "class_id", "class_name",
                                             "width", "height"))).alias("b"))

    def rel(field: str, size: str):
        return F.transform("b", lambda x: F.when(x[size] != 0, x[field].cast("double") / x[size].cast("double")))

    arrays = per_stem.select(
        "stem", rel("xmin", "width").alias("xmins"), rel("ymin", "height").alias("ymins"),
        rel("xmax", "width").alias("xmaxs"), rel("ymax", "height").alias("ymaxs"),
        F.transform("b", lambda x: x["class_id"]).alias("class_ids"),
        F.transform("b", lambda x: x["class_name"]).alias("class_names"))
    rows = images.join(arrays, "stem", "left")
    empty_d = F.array().cast("array<double>")
    with_bytes = rows.join(image_files.select(F.col("path").alias("image_path"), F.col("content").alias("image")),
                           "image_path")
    return with_bytes.select(
        "split", "stem", "image", "width", "height",
        *[F.coalesce(F.col(c), empty_d).alias(c) for c in ("xmins", "ymins", "xmaxs", "ymaxs")],
        F.coalesce("class_ids", F.array().cast("array<int>")).alias("class_ids"),
        F.coalesce("class_names", F.array().cast("array<string>")).alias("class_names"),
        "split_pos", "id")
