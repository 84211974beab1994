"""Classification crops: choosing boxes by raw class id and naming their files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwright.functions.geometry import area
from boxwright.operators.common import broadcast_bounded
from boxwright.sources.voc import is_valid_box


def class_folder(raw_id: str = "raw_id", name: str = "name"):
    """``<raw_id>_<catalog name with blanks as _>``."""
    return F.concat(F.col(raw_id).cast("string"), F.lit("_"), F.regexp_replace(F.col(name), " ", "_"))


def crop_manifest(boxes: DataFrame, class_catalog: DataFrame, raw_ids: Sequence[int],
                  min_area: int = 1024) -> DataFrame:
    """Valid boxes of the listed raw ids with area above ``min_area``, each named
    ``<folder>/<filename stem>_<crop_pos><ext>``; ``crop_pos`` counts the file's
    selected boxes from 0 in document order, across classes."""
    ids = sorted({int(v) for v in raw_ids})
    chosen = (boxes.where(is_valid_box() & F.col("raw_id").isin(ids))
              .withColumn("area", area()).where(F.col("area") > min_area))
    names = broadcast_bounded(class_catalog.select(F.col("class_id").alias("raw_id"), "name"))
    pos = (F.row_number().over(Window.partitionBy("path").orderBy("obj_pos")) - 1).cast("int")
    fname = F.col("filename")
    has_ext = fname.rlike(r"\.[^./]*$")
    base = F.when(has_ext, F.regexp_extract(fname, r"^(.*)\.[^./]*$", 1)).otherwise(fname)
    ext = F.when(has_ext, F.regexp_extract(fname, r"(\.[^./]*)$", 1)).otherwise(F.lit(""))
    staged = chosen.join(names, "raw_id").withColumn("crop_pos", pos)
    rel = F.concat(class_folder(), F.lit("/"), base, F.lit("_"), F.col("crop_pos").cast("string"), ext)
    return staged.select("path", "stem", "obj_pos", "raw_id", "crop_pos", rel.alias("rel_path"),
                         "xmin", "ymin", "xmax", "ymax")


def crop_folders(class_catalog: DataFrame, raw_ids: Sequence[int]) -> DataFrame:
    """``(raw_id, folder)`` for every requested raw id present in the catalog."""
    ids = sorted({int(v) for v in raw_ids})
    return (class_catalog.where(F.col("class_id").isin(ids))
            .select(F.col("class_id").alias("raw_id"), class_folder("class_id", "name").alias("folder")))
