"""File inventory, image/label pairing and pairing problems.

Stems are compared byte for byte.  A plain Spark file scan silently skips
zero-byte files and names starting with ``_`` or ``.``; the inventory keeps
them and flags them instead, so they cannot vanish unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.text import drop_extension, extension, last_segment


def _classify(files: DataFrame, ext: str) -> DataFrame:
    name = last_segment(F.col("path"))
    kind = (F.when(F.col("path").endswith("." + ext), F.lit("image"))
            .when(F.col("path").endswith(".xml"), F.lit("label"))
            .otherwise(F.lit("other")))
    return files.select(
        "path",
        drop_extension(name).alias("stem"),
        kind.alias("kind"),
        extension(name).alias("ext_found"),
        F.col("length").cast("long").alias("length"),
        ((F.col("length") == 0) | name.startswith("_") | name.startswith(".")).alias("skipped_by_scan"),
    )


def file_inventory(image_files: DataFrame, current_labels: DataFrame, ext: str = "png") -> DataFrame:
    """One row per image file and per current annotation file."""
    images = image_files.select("path", "length")
    labels = current_labels.select("path", "length")
    return _classify(images.unionByName(labels), ext)


def paired_images(inventory: DataFrame, annotations: DataFrame) -> DataFrame:
    """Stems with exactly one non-empty image and exactly one sound annotation.

    Each side is reduced to one row per stem (partial aggregation, one
    shuffle on ``stem``); the join then reuses that hash partitioning.
    """
    img = (inventory.where(F.col("kind") == "image")
           .groupBy("stem")
           .agg(F.count(F.lit(1)).alias("n_img"),
                F.min("path").alias("image_path"),
                F.min("length").alias("image_length"))
           .where((F.col("n_img") == 1) & (F.col("image_length") > 0)))
    lbl_kinds = inventory.where(F.col("kind") == "label").select("path")
    lbl = (annotations.join(lbl_kinds, "path", "left_semi")
           .groupBy("stem")
           .agg(F.count(F.lit(1)).alias("n_lbl"),
                F.min("path").alias("label_path"),
                F.bool_or("corrupt").alias("corrupt"),
                F.min("width").alias("width"),
                F.min("height").alias("height"))
           .where((F.col("n_lbl") == 1) & ~F.col("corrupt")))
    return img.join(lbl, "stem").select(
        "stem", "image_path", "label_path",
        F.col("width").cast("int").alias("width"), F.col("height").cast("int").alias("height"))


def unmatched_files(inventory: DataFrame) -> DataFrame:
    """Stems whose image and label counts differ, with the missing kind and how many."""
    counts = (inventory.where(F.col("kind").isin("image", "label"))
              .groupBy("stem")
              .agg(F.count_if(F.col("kind") == "image").alias("n_img"),
                   F.count_if(F.col("kind") == "label").alias("n_lbl")))
    diff = F.col("n_lbl") - F.col("n_img")
    return counts.where(diff != 0).select(
        "stem",
        F.when(diff > 0, F.lit("image")).otherwise(F.lit("label")).alias("missing"),
        F.abs(diff).cast("int").alias("n"),
    )
