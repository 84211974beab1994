"""Boxes of written exports, read back from their files.

Each reader returns ``split, stem, class_id`` and pixel corners.  A whole set is
read in parallel: exports hold one record per line.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.functions.text import drop_extension, last_segment
from boxwright.sinks.exports import paths_per_set, read_csv_export

BOX = ("split", "stem", "class_id", "xmin", "ymin", "xmax", "ymax")


def _union(tables: Sequence[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def _stem(name: str) -> Column:
    return F.coalesce(drop_extension(last_segment(F.col(name))), F.lit(""))


def csv_boxes(spark: SparkSession, out: str, split_names: Sequence[str]) -> DataFrame:
    """The boxes of ``<set>_labels.csv``; the stem is that of the file name, empty without one."""
    return _union([read_csv_export(spark, out, name).select(
        F.lit(name).alias("split"), _stem("filename").alias("stem"), F.col("class").alias("class_id"), *BOX[3:])
        for name in split_names])


def coco_boxes(spark: SparkSession, out: str, split_names: Sequence[str]) -> DataFrame:
    """The boxes of ``annotations/instances_<set>.json`` with a top-left anchor, joined to their images."""
    record = "file_name string, id long, image_id long, category_id int, bbox array<long>"
    tables = []
    for name, path in paths_per_set(os.path.join(out, "annotations"), [f"instances_{s}" for s in split_names], ".json").items():
        lines = spark.read.option("lineSep", "\n").text(path)
        tables.append(lines.select(F.lit(name.removeprefix("instances_")).alias("split"),
                                   F.from_json(F.rtrim("value", F.lit(",")), record).alias("r")).select("split", "r.*"))
    records = _union(tables)
    images = records.where("file_name is not null").select("split", F.col("id").alias("image_id"), _stem("file_name").alias("stem"))
    boxes = records.where("image_id is not null").drop("id", "file_name").join(images, ["split", "image_id"])
    x, y, w, h = (F.col("bbox")[i] for i in range(4))
    return boxes.select("split", "stem", F.col("category_id").alias("class_id"), *[
        value.cast("int").alias(name) for value, name in ((x, "xmin"), (y, "ymin"), (x + w, "xmax"), (y + h, "ymax"))])


def _label_files(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for split, stem in zip(*(batch.column(c).to_pylist() for c in ("split", "stem"))):
                with open(os.path.join(folder, split, f"{stem}.txt"), encoding="utf-8", newline="\n") as file:
                    texts.append(file.read())
            yield batch.append_column("text", pa.array(texts, pa.string()))
    return read


def yolo_boxes(spark: SparkSession, out: str, split_names: Sequence[str], sizes: DataFrame) -> DataFrame:
    """The boxes of all label files named by the image lists ``<set>.txt``.

    ``sizes`` gives the ``width`` and ``height`` of each ``stem``, which relative
    coordinates are multiplied by.  Corners are rounded to whole pixels.
    """
    # Tasks open the files by name: a folder scan would pass over names that start with "_" or ".".
    listed = _union([spark.read.option("lineSep", "\n").text(path).where("value != ''").select(
        F.lit(name).alias("split"), _stem("value").alias("stem")) for name, path in paths_per_set(out, split_names, ".txt").items()])
    texts = listed.repartition("stem").mapInArrow(_label_files(out), "split string, stem string, text string")
    lines = texts.select("split", "stem", F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
    parts = lines.select("split", "stem", F.split("line", " ").alias("p")).join(sizes.select("stem", "width", "height"), "stem")
    x, y, w, h = (F.col("p")[i].cast("double") for i in range(1, 5))
    corners = {"xmin": (x - w / 2) * F.col("width"), "ymin": (y - h / 2) * F.col("height"),
               "xmax": (x + w / 2) * F.col("width"), "ymax": (y + h / 2) * F.col("height")}
    return parts.select("split", "stem", (F.col("p")[0].cast("int") + 1).alias("class_id"),
                        *[F.round(value).cast("int").alias(name) for name, value in corners.items()])
