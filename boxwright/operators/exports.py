"""Per-image export naming shared by every export format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_paths(assignment: DataFrame, prefix: str = "data", ext: str = "png") -> DataFrame:
    """``image_name = stem.ext``, ``label_name = stem.txt`` and the image-list
    entry ``prefix/split/image_name``; stems keep their exact bytes."""
    image_name = F.concat(F.col("stem"), F.lit("." + ext))
    return assignment.select(
        "split", "stem",
        image_name.alias("image_name"),
        F.concat(F.col("stem"), F.lit(".txt")).alias("label_name"),
        F.concat_ws("/", F.lit(prefix), F.col("split"), image_name).alias("list_entry"),
    )
