"""Input checks gathered into one findings table, and quality per capture session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.geometry import area
from boxwright.sources.voc import is_valid_box

FINDINGS_SCHEMA = "check string, subject string, obj_pos int, detail string"


def _finding(df: DataFrame, check, subject, obj_pos, detail) -> DataFrame:
    def col(v):
        return v if not isinstance(v, str) else F.col(v)
    return df.select((F.lit(check) if isinstance(check, str) else check).alias("check"),
                     col(subject).cast("string").alias("subject"),
                     (F.lit(None) if obj_pos is None else col(obj_pos)).cast("int").alias("obj_pos"),
                     (F.lit(None) if detail is None else col(detail)).cast("string").alias("detail"))


def validate(annotations: DataFrame, boxes: DataFrame, unknown: DataFrame, unmatched: DataFrame,
             mismatches: DataFrame | None, duplicates: DataFrame) -> DataFrame:
    """One row per finding: corrupt files, bad class texts, bad corners, unknown
    classes, unverified files, unpaired stems, size mismatches, duplicate names."""
    corners = ["xmin", "ymin", "xmax", "ymax"]
    bad_corner = F.lit(False)
    for c in corners:
        bad_corner = bad_corner | F.col(c).isNull()
    parts = [
        _finding(annotations.where("corrupt"), "corrupt", "path", None, "reason"),
        _finding(boxes.where(F.col("raw_id").isNull()), "class_text", "path", "obj_pos", "name_text"),
        _finding(boxes.where(bad_corner), "corners", "path", "obj_pos",
                 F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in corners])),
        _finding(unknown, "unknown_class", "path", "obj_pos", "raw_id"),
        _finding(annotations.where(~F.col("corrupt") & ~F.col("verified")), "unverified", "path", None, None),
        _finding(unmatched, F.concat(F.lit("missing_"), F.col("missing")), "stem", None, "n"),
        _finding(duplicates, "duplicate_name", F.array_join(F.col("class_ids").cast("array<string>"), ","), None,
                 "name"),
    ]
    if mismatches is not None:
        size = F.concat(F.col("declared_width").cast("string"), F.lit("x"), F.col("declared_height").cast("string"),
                        F.lit("/"), F.col("image_width").cast("string"), F.lit("x"),
                        F.col("image_height").cast("string"))
        parts.append(_finding(mismatches, "size_mismatch", "stem", None, F.coalesce(size, F.lit(None))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_by_session(annotations: DataFrame, boxes: DataFrame, unknown: DataFrame,
                       unmatched: DataFrame) -> DataFrame:
    """Per capture session: files, corrupt, unverified, boxes, bad class texts,
    unknown classes, degenerate boxes and labels without an image.

    Each measure is a partial aggregate by session, so a session holding a
    large share of all files costs no more shuffle than any other."""
    files = annotations.groupBy("session").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("corrupt")).alias("corrupt"),
        F.count_if(~F.col("corrupt") & ~F.col("verified")).alias("unverified"))
    flagged = boxes.join(unknown.select("path", "obj_pos", F.lit(True).alias("unknown")), ["path", "obj_pos"], "left")
    per_box = flagged.groupBy("session").agg(
        F.count(F.lit(1)).alias("boxes"),
        F.count_if(F.col("raw_id").isNull()).alias("bad_class_text"),
        F.count_if(F.col("unknown").isNotNull()).alias("unknown_class"),
        F.count_if(is_valid_box() & (area() <= 0)).alias("degenerate"))
    missing = (unmatched.where(F.col("missing") == "image").select("stem")
               .join(annotations.select("stem", "session"), "stem")
               .groupBy("session").agg(F.count_distinct("stem").alias("missing_image")))
    out = files.join(per_box, "session", "left").join(missing, "session", "left")
    cols = ["files", "corrupt", "unverified", "boxes", "bad_class_text", "unknown_class", "degenerate",
            "missing_image"]
    return out.select("session", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
