"""Box-level operators: class resolution, area filtering, validation and
export geometry.  All are narrow (no shuffle) except where noted; the class
map is catalog-sized and broadcast after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.geometry import area, coco_bbox, with_geometry, with_yolo_coordinates
from boxwright.functions.text import six_decimals
from boxwright.operators.common import broadcast_bounded
from boxwright.operators.taxonomy import INCLUDED
from boxwright.sources.voc import is_valid_box

BOX_COLUMNS = ["path", "stem", "filename", "width", "height", "obj_pos", "raw_id",
               "class_id", "class_name", "xmin", "ymin", "xmax", "ymax"]


def class_lookup(resolution: DataFrame) -> DataFrame:
    """``raw_id -> class_id, class_name`` for included classes, broadcast."""
    lookup = resolution.where(F.col("status").isin(*INCLUDED)).select("raw_id", "class_id", "class_name")
    return broadcast_bounded(lookup)


def resolve_box_classes(boxes: DataFrame, resolution: DataFrame) -> DataFrame:
    """Valid boxes of included classes, with their final class (map-side join)."""
    valid = boxes.where(is_valid_box())
    return valid.join(class_lookup(resolution), "raw_id").select(
        *BOX_COLUMNS, *[c for c in ("session",) if c in boxes.columns])


def unknown_class_boxes(boxes: DataFrame, resolution: DataFrame) -> DataFrame:
    """Valid boxes whose class has no row in the class map at all."""
    known = broadcast_bounded(resolution.select("raw_id"))
    return boxes.where(is_valid_box()).join(known, "raw_id", "left_anti")


def filter_min_area(resolved: DataFrame, threshold: int | None = None) -> DataFrame:
    """Keep boxes whose area is strictly above ``threshold`` (all when None)."""
    if threshold is not None and (not isinstance(threshold, int) or threshold <= 0):
        raise ValueError("the area threshold must be a positive integer")
    with_area = resolved.withColumn("area", area())
    return with_area if threshold is None else with_area.where(F.col("area") > threshold)


def class_token_violations(boxes: DataFrame) -> DataFrame:
    """Objects whose class text is not a plain non-negative decimal id."""
    return boxes.where(F.col("raw_id").isNull()).select("path", "obj_pos", "name_text")


def bad_corner_boxes(boxes: DataFrame) -> DataFrame:
    """Objects with a missing or non-integer corner, naming the bad corners."""
    names = ["xmin", "ymin", "xmax", "ymax"]
    bad = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in names])
    any_null = F.lit(False)
    for c in names:
        any_null = any_null | F.col(c).isNull()
    return boxes.where(any_null).select("path", "obj_pos", bad.alias("bad_fields"))


def box_geometry(boxes: DataFrame) -> DataFrame:
    """Width, height, centre and area of every valid box."""
    return with_geometry(boxes.where(is_valid_box())).select(
        "path", "obj_pos", "bbox_w", "bbox_h", "x_center", "y_center", "area")


def yolo_coordinates(surviving: DataFrame) -> DataFrame:
    return with_yolo_coordinates(surviving).select("path", "obj_pos", "x", "y", "w", "h")


def with_bounds_check(surviving: DataFrame) -> DataFrame:
    """Add ``reject_field, reject_value``: the first of x, y, w, h that is null
    or outside (0, 1]."""
    staged = with_yolo_coordinates(surviving)
    field = None
    value = None
    for name in ("x", "y", "w", "h"):
        v = F.col(name)
        bad = v.isNull() | (v <= 0) | (v > 1)
        field = F.when(bad, F.lit(name)) if field is None else field.when(bad, F.lit(name))
        value = F.when(bad, v) if value is None else value.when(bad, v)
    return staged.select("*", field.alias("reject_field"), value.cast("double").alias("reject_value"))


def yolo_bounds_check(surviving: DataFrame) -> DataFrame:
    return with_bounds_check(surviving).select("path", "obj_pos", "reject_field", "reject_value")


def yolo_label_lines(surviving: DataFrame) -> DataFrame:
    """``<class_id - 1> x y w h`` with six decimals, for in-bounds boxes."""
    checked = with_bounds_check(surviving).where(F.col("reject_field").isNull())
    line = F.concat_ws(" ", (F.col("class_id") - 1).cast("string"),
                       six_decimals(F.col("x")), six_decimals(F.col("y")),
                       six_decimals(F.col("w")), six_decimals(F.col("h")))
    return checked.select("path", "stem", "obj_pos", line.alias("line"))


def yolo_reject_counts(surviving: DataFrame, assignment: DataFrame) -> DataFrame:
    """Rejected boxes per set and failing field (a stem in two sets counts twice)."""
    rejects = with_bounds_check(surviving).where(F.col("reject_field").isNotNull()).select("stem", "reject_field")
    return (rejects.join(assignment.select("stem", "split"), "stem")
            .groupBy("split", "reject_field").agg(F.count(F.lit(1)).alias("n")))


def coco_bbox_table(surviving: DataFrame, y_anchor: str = "top") -> DataFrame:
    w = (F.col("xmax") - F.col("xmin")).cast("double")
    h = (F.col("ymax") - F.col("ymin")).cast("double")
    return surviving.select("path", "obj_pos", coco_bbox(y_anchor).alias("bbox"), (w * h).alias("area"))
