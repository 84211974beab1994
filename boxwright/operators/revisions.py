"""What annotators changed between successive versions of an annotation file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwright.operators.common import broadcast_bounded
from boxwright.sources.voc import explode_boxes, parse_annotations, valid_boxes

CORNERS = ("xmin", "ymin", "xmax", "ymax")


def class_confusions(label_files: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """How often boxes of one class became another class in the next version of their file.

    Boxes match when their corners are equal and unique in both versions.
    ``share`` is the part of all matched boxes of ``from_id`` that changed to
    ``to_id``.  Corrupt versions are passed over; repeated deliveries count once.
    """
    # Files with one version need not be parsed, so only their small columns are read.
    several = (label_files.groupBy("path").agg(F.min("modified_at").alias("a"), F.max("modified_at").alias("b"))
               .where("a < b").select("path"))
    versions = (label_files.join(several, "path", "left_semi").groupBy("path", "modified_at")
                .agg(F.any_value("content").alias("content")))
    sound = parse_annotations(versions).where(~F.col("corrupt")).checkpoint()
    following = F.lead("modified_at").over(Window.partitionBy("path").orderBy("modified_at"))
    order = sound.select("path", "modified_at").withColumn("next_at", following)
    exploded = explode_boxes(sound.withColumn("path", F.struct("path", "modified_at")))
    unique = (valid_boxes(exploded).groupBy("path", *CORNERS)
              .agg(F.min("raw_id").alias("raw_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
              .select("path.path", "path.modified_at", *CORNERS, "raw_id"))
    later = unique.select("path", F.col("modified_at").alias("next_at"), *CORNERS, F.col("raw_id").alias("to_id"))
    pairs = (unique.withColumnRenamed("raw_id", "from_id").join(order, ["path", "modified_at"])
             .join(later, ["path", "next_at", *CORNERS]).groupBy("from_id", "to_id").agg(F.count(F.lit(1)).alias("changed")))
    compared = F.sum("changed").over(Window.partitionBy("from_id"))  # one row per pair of classes
    names = class_catalog.select("class_id", "name")
    confused = pairs.withColumn("compared", compared).where("from_id != to_id")
    for side in ("from", "to"):
        side_names = names.select(F.col("class_id").alias(f"{side}_id"), F.col("name").alias(f"{side}_name"))
        confused = confused.join(broadcast_bounded(side_names), f"{side}_id", "left")
    return confused.select("from_id", "to_id", "from_name", "to_name", "changed", "compared",
                           (F.col("changed") / F.col("compared")).alias("share"))
