"""Overlapping tiles of large images, with the boxes they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _starts(low: str, high: str, size: str, side: int, step: int) -> Column:
    """Starts of the tiles that overlap a box along one axis of an image."""
    n, first, last = F.col(size).cast("long"), F.col(low).cast("long"), F.col(high).cast("long")
    end = F.greatest(n - side, F.lit(0))
    # Multiples of the step between the first tile that ends after the box begins
    # and the last one that starts before the box ends.
    begin = F.greatest(F.lit(0), F.floor((first - side) / step) + 1)
    stop = F.least(F.ceil(last / step), F.ceil((n - side) / step)) - 1
    regular = F.when(begin <= stop, F.transform(F.sequence(begin, stop), lambda k: k * step)).otherwise(
        F.array().cast("array<bigint>"))
    return F.filter(F.array_append(regular, end), lambda at: (at < last) & (F.least(at + side, n) > first))


def tile_boxes(boxes: DataFrame, side: int = 128, step: int = 96, share: float = 0.5) -> DataFrame:
    """One row per tile and box with at least ``share`` of the box's area in the tile.

    ``boxes`` hold the pixel size of their image in ``image_width, image_height``.
    Tiles start at every multiple of ``step``, and the last one ends with the
    image.  Corners are cut to the tile and measured from ``tile_x, tile_y``; the
    tile's own size is ``tile_width, tile_height``.  Boxes without an area are left out.
    """
    if not 0 < step <= side or not 0 < share <= 1:
        raise ValueError("tiles need 0 < step <= side and 0 < share <= 1")
    area = ((F.col("xmax").cast("double") - F.col("xmin")) * (F.col("ymax").cast("double") - F.col("ymin")))
    rows = (boxes.where("xmin < xmax and ymin < ymax").withColumn("_area", area)
            .withColumn("tile_x", F.explode(_starts("xmin", "xmax", "image_width", side, step)))
            .withColumn("tile_y", F.explode(_starts("ymin", "ymax", "image_height", side, step))))
    for axis, size in (("x", "width"), ("y", "height")):
        start = F.col(f"tile_{axis}")
        rows = rows.withColumn(f"tile_{size}", F.least(F.lit(side), F.col(f"image_{size}") - start))
        rows = rows.withColumns({f"{axis}min": F.greatest(F.col(f"{axis}min") - start, F.lit(0)),
                                 f"{axis}max": F.least(F.col(f"{axis}max") - start, F.col(f"tile_{size}"))})
    inside = (F.col("xmax") - F.col("xmin")).cast("double") * (F.col("ymax") - F.col("ymin"))
    ints = ("tile_x", "tile_y", "tile_width", "tile_height", "xmin", "ymin", "xmax", "ymax")
    return rows.where(inside >= share * F.col("_area")).drop("_area").withColumns({c: F.col(c).cast("int") for c in ints})
