"""Box geometry as column expressions: sizes, centres, areas and relative coordinates.

Widths are ``xmax - xmin`` with no +1, so degenerate and inverted boxes give
zero or negative sizes.  Sizes are computed in 64-bit integers, so no corner
values can stop a job; a width or height that does not fit an int is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _difference(high: str, low: str) -> Column:
    return F.col(high).cast("long") - F.col(low).cast("long")


def bbox_w(xmin: str = "xmin", xmax: str = "xmax") -> Column:
    return _difference(xmax, xmin).try_cast("int")


def bbox_h(ymin: str = "ymin", ymax: str = "ymax") -> Column:
    return _difference(ymax, ymin).try_cast("int")


def area() -> Column:
    """``(xmax - xmin) * (ymax - ymin)`` as bigint; null beyond its range."""
    return F.try_multiply(_difference("xmax", "xmin"), _difference("ymax", "ymin"))


def x_center() -> Column:
    return F.col("xmax").cast("double") - _difference("xmax", "xmin").cast("double") / 2.0


def y_center() -> Column:
    return F.col("ymax").cast("double") - _difference("ymax", "ymin").cast("double") / 2.0


def with_geometry(boxes: DataFrame) -> DataFrame:
    """Add ``bbox_w, bbox_h, x_center, y_center, area``."""
    return boxes.select(
        "*",
        bbox_w().alias("bbox_w"),
        bbox_h().alias("bbox_h"),
        x_center().alias("x_center"),
        y_center().alias("y_center"),
        area().alias("area"),
    )


def relative(value: Column, size: str) -> Column:
    """``value / size``, null when the size is null or zero."""
    s = F.col(size)
    return F.when(s.isNotNull() & (s != 0), value.cast("double") / s.cast("double"))


def with_yolo_coordinates(boxes: DataFrame) -> DataFrame:
    """Add relative centre and size ``x, y, w, h`` against the declared image size."""
    return boxes.select(
        "*",
        relative(x_center(), "width").alias("x"),
        relative(y_center(), "height").alias("y"),
        relative(bbox_w(), "width").alias("w"),
        relative(bbox_h(), "height").alias("h"),
    )


def coco_bbox(y_anchor: str = "top") -> Column:
    """``[xmin, y, w, h]`` with ``y = ymin`` (top-left anchor) or ``ymax`` (bottom)."""
    if y_anchor not in ("top", "bottom"):
        raise ValueError("y_anchor must be 'top' or 'bottom'")
    y = F.col("ymin") if y_anchor == "top" else F.col("ymax")
    return F.array(F.col("xmin").cast("int"), y.cast("int"), bbox_w(), bbox_h())
