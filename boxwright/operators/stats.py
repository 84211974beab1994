"""Class distribution, general and per-class statistics, split scoring.

Every statistic is one hash aggregate with map-side partial aggregation, so a
hot class or a hot set costs no more than any other.  Per-class tables are
driven from the class map (catalog-sized), so classes without boxes appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.operators.common import with_scalars
from boxwright.operators.taxonomy import class_names

BUCKETS = (("tiny", None, 256), ("small", 256, 1024), ("medium", 1024, 9216), ("large", 9216, None))


def assigned_boxes(surviving: DataFrame, assignment: DataFrame) -> DataFrame:
    """Surviving boxes joined to their sets on stem (a stem in two sets appears twice)."""
    return surviving.join(assignment.select("stem", "split", *[c for c in ("split_pos",) if c in assignment.columns]),
                          "stem")


def box_counts(surviving: DataFrame, assignment: DataFrame) -> DataFrame:
    return (assigned_boxes(surviving, assignment)
            .groupBy("class_id", "split").agg(F.count(F.lit(1)).alias("n_boxes")))


def set_targets(names: Sequence[str], weights: Sequence[float], normalize: bool = True) -> Column:
    """Array of ``(split, split_pos, target)`` structs: each set's target share in
    percent (the raw weight when not normalising)."""
    if len(names) != len(weights) or not names:
        raise ValueError("one weight per set name is required")
    total = float(sum(weights))
    return F.array(*[
        F.struct(F.lit(n).alias("split"), F.lit(i).alias("split_pos"),
                 F.lit((float(w) / total * 100.0) if normalize else float(w)).alias("target"))
        for i, (n, w) in enumerate(zip(names, weights), start=1)])


def class_distribution(counts: DataFrame, resolution: DataFrame, names: Sequence[str],
                       weights: Sequence[float], normalize: bool = True) -> DataFrame:
    """Per final class and set: count, the class total, fraction and target delta.

    The class-by-set grid is generated by exploding the (parameter-sized) list
    of sets for every final class; the counts are left-joined onto it.
    """
    classes = resolution.where(F.col("status").isin("kept", "remapped")).select("class_id").distinct()
    grid = classes.select("class_id", F.explode(set_targets(names, weights, normalize)).alias("t")) \
        .select("class_id", "t.split", "t.split_pos", "t.target")
    joined = grid.join(counts, ["class_id", "split"], "left").fillna(0, subset=["n_boxes"])
    total = F.sum("n_boxes").over(Window.partitionBy("class_id"))
    staged = joined.withColumn("total", total)
    fraction = F.when(F.col("total") > 0, F.col("n_boxes") / F.col("total") * 100.0).otherwise(0.0)
    delta = F.when(F.col("total") > 0, F.col("target") - fraction).otherwise(0.0)
    return staged.select(
        F.col("class_id").cast("int").alias("class_id"), "split", "split_pos",
        F.col("total").cast("long").alias("total"), F.col("n_boxes").cast("long").alias("n_boxes"),
        fraction.alias("fraction"), F.col("target").alias("target"), delta.alias("delta"))


def class_distribution_wide(distribution: DataFrame, resolution: DataFrame, split_names: Sequence[str]) -> DataFrame:
    """One row per class: name, total, and count, fraction and delta per set."""
    wide = (distribution.groupBy("class_id")
            .pivot("split", list(split_names))
            .agg(F.first("n_boxes").alias("n"), F.first("fraction").alias("fraction"),
                 F.first("delta").alias("delta"), F.first("total").alias("total")))

    def of(split: str, measure: str):
        # Set names come from list files and may hold any character.
        return F.col("`" + f"{split}_{measure}".replace("`", "``") + "`")

    total = F.coalesce(*[of(s, "total") for s in split_names])
    cols = [F.col("class_id"), F.col("class_name").alias("class"), total.cast("long").alias("n_total")]
    for s in split_names:
        cols += [of(s, "n").cast("long").alias(f"n_{s}"), of(s, "fraction").alias(f"fraction_{s}"),
                 of(s, "delta").alias(f"delta_{s}")]
    return wide.join(F.broadcast(class_names(resolution)), "class_id", "left").select(*cols)


def class_totals(distribution: DataFrame) -> DataFrame:
    return distribution.groupBy("class_id").agg(F.max("total").alias("total"))


def empty_classes(distribution: DataFrame, resolution: DataFrame) -> DataFrame:
    empty = class_totals(distribution).where(F.col("total") == 0)
    return empty.join(class_names(resolution), "class_id").select("class_id", "class_name")


def class_support(distribution: DataFrame, rare: int = 100, enough: int = 75) -> DataFrame:
    return class_totals(distribution).select(
        "class_id", "total", (F.col("total") < rare).alias("is_rare"),
        (F.col("total") >= enough).alias("counts_for_balance"))


def worst_class_delta(distribution: DataFrame, split: str, min_boxes: int = 75) -> DataFrame:
    """The eligible class of ``split`` with the largest |delta|, ties to the lowest id."""
    eligible = distribution.where((F.col("split") == split) & (F.col("total") >= min_boxes))
    best = eligible.agg(F.min_by(F.struct("class_id", "total", "n_boxes", "delta"),
                                 F.struct((-F.abs(F.col("delta"))).alias("a"), F.col("class_id").alias("b")))
                        .alias("w"), F.count(F.lit(1)).alias("_n"))
    return best.where(F.col("_n") > 0).select("w.class_id", "w.total", "w.n_boxes", "w.delta")


def _general_measures() -> list[Column]:
    return [
        F.count_distinct("filename").cast("long").alias("images"),
        F.avg("width").alias("avg_width"), F.min("width").alias("min_width"), F.max("width").alias("max_width"),
        F.avg("height").alias("avg_height"), F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
    ]


GENERAL = ("images", "avg_width", "min_width", "max_width", "avg_height", "min_height", "max_height")


def general_stats(surviving: DataFrame) -> DataFrame:
    """Distinct images and box-weighted image size measures, one row."""
    return surviving.agg(*_general_measures())


def stats_by_split(surviving: DataFrame, assignment: DataFrame) -> DataFrame:
    """``general_stats`` per set, plus ``full`` over all sets when there are two or more.

    A set without boxes has 0 images and no measures.

    One aggregation with grouping sets (per set, and the grand total) instead
    of a union of separate scans.
    """
    boxes = assigned_boxes(surviving, assignment)
    n_sets = assignment.agg(F.count_distinct("split").alias("_sets"))
    rolled = boxes.rollup("split").agg(*_general_measures(), F.grouping("split").alias("_g"))
    measured = rolled.select(F.when(F.col("_g") == 1, F.lit(None)).otherwise(F.col("split")).alias("of"), "_g", *GENERAL)
    # The grand total has no set name; a struct key tells it from the sets.
    sets = assignment.select("split", F.lit(0).cast("tinyint").alias("_g")).distinct()
    total = n_sets.where("_sets >= 2").select(F.lit("full").alias("split"), F.lit(1).cast("tinyint").alias("_g"))
    wanted = sets.unionByName(total)
    same = (wanted["_g"] == measured["_g"]) & ((wanted["_g"] == 1) | (wanted["split"] == measured["of"]))
    return wanted.join(F.broadcast(measured), same, "left").select(
        "split", F.coalesce("images", F.lit(0)).cast("long").alias("images"), *GENERAL[1:])


def size_buckets(surviving: DataFrame) -> DataFrame:
    a = F.col("area")
    conds = {"tiny": a <= 256, "small": (a > 256) & (a <= 1024), "medium": (a > 1024) & (a <= 9216), "large": a > 9216}
    agg = surviving.groupBy("class_id").agg(F.count(F.lit(1)).alias("_n"),
                                            *[F.count_if(c).alias(k) for k, c in conds.items()])
    return agg.select("class_id", *[F.col(k).cast("long").alias(k) for k in conds],
                      *[(F.col(k) / F.col("_n") * 100.0).alias(f"pct_{k}") for k in conds])


CLASS_STATS_COLUMNS = [
    "class_id", "class", "examples",
    "bbox_area_tiny", "fraction_tiny_bbox_%", "bbox_area_small", "fraction_small_bbox_%",
    "bbox_area_medium", "fraction_medium_bbox_%", "bbox_area_large", "fraction_large_bbox_%",
    "avg_xmin", "avg_ymin", "avg_xmax", "avg_ymax",
    "min_x_center", "min_y_center", "min_bbox_w", "min_bbox_h",
    "avg_x_center", "avg_y_center", "avg_bbox_w", "avg_bbox_h",
    "max_x_center", "max_y_center", "max_bbox_w", "max_bbox_h",
    "avg_bbox_area", "min_bbox_area", "max_bbox_area",
    "avg_rel_x_center", "avg_rel_y_center", "avg_rel_bbox_w", "avg_rel_bbox_h",
]


def class_stats(surviving: DataFrame, resolution: DataFrame, splits: Sequence[str] | None = None) -> DataFrame:
    """The 34-column per-class profile, for every final class.

    Relative measures are ratios of means times 100 (``avg(x_center) /
    avg(width) * 100``).  A class without boxes has 0 examples and -1 in every
    other measure.  With ``splits`` the boxes carry a ``split`` column and the
    profile is computed per listed set and for ``full`` (the bag union of all
    sets) in one grouping-sets aggregation.
    """
    w = (F.col("xmax") - F.col("xmin")).cast("double")
    h = (F.col("ymax") - F.col("ymin")).cast("double")
    xc = F.col("xmax").cast("double") - w / 2
    yc = F.col("ymax").cast("double") - h / 2
    a = F.col("area")
    buckets = {"tiny": a <= 256, "small": (a > 256) & (a <= 1024), "medium": (a > 1024) & (a <= 9216), "large": a > 9216}
    measures = [F.count(F.lit(1)).alias("examples")]
    for k, c in buckets.items():
        measures.append(F.count_if(c).alias(f"bbox_area_{k}"))
    measures += [F.avg(c).alias(f"avg_{c}") for c in ("xmin", "ymin", "xmax", "ymax")]
    for fn, name in ((F.min, "min"), (F.avg, "avg"), (F.max, "max")):
        measures += [fn(xc).alias(f"{name}_x_center"), fn(yc).alias(f"{name}_y_center"),
                     fn(w).alias(f"{name}_bbox_w"), fn(h).alias(f"{name}_bbox_h")]
    measures += [F.avg(a).alias("avg_bbox_area"), F.min(a).alias("min_bbox_area"), F.max(a).alias("max_bbox_area"),
                 F.avg("width").alias("_avg_width"), F.avg("height").alias("_avg_height")]
    names = class_names(resolution)
    if splits is not None:
        agg = (surviving.groupingSets([["split", "class_id"], ["class_id"]], "split", "class_id")
               .agg(*measures, F.grouping("split").alias("_g"))
               .withColumn("split", F.when(F.col("_g") == 1, F.lit("full")).otherwise(F.col("split")))
               .drop("_g"))
        labels = [*splits, "full"]
        grid = names.select("*", F.explode(F.array(*[F.lit(s) for s in labels])).alias("split"))
        group = ["split"]
    else:
        agg = surviving.groupBy("class_id").agg(*measures)
        grid = names
        group = []
    joined = grid.join(agg, [*group, "class_id"], "left")
    present = F.col("examples").isNotNull()

    def measure(expr: Column) -> Column:
        return F.when(present, expr.cast("double")).otherwise(F.lit(-1.0))

    out = [*group, F.col("class_id"), F.col("class_name").alias("class"),
           F.coalesce(F.col("examples"), F.lit(0)).cast("long").alias("examples")]
    for k in buckets:
        out.append(F.when(present, F.col(f"bbox_area_{k}")).otherwise(F.lit(-1)).cast("long").alias(f"bbox_area_{k}"))
        out.append(measure(F.col(f"bbox_area_{k}") / F.col("examples") * 100.0).alias(f"fraction_{k}_bbox_%"))
    for c in CLASS_STATS_COLUMNS[11:30]:
        out.append(measure(F.col(c)).alias(c))
    rel = {"avg_rel_x_center": ("avg_x_center", "_avg_width"), "avg_rel_y_center": ("avg_y_center", "_avg_height"),
           "avg_rel_bbox_w": ("avg_bbox_w", "_avg_width"), "avg_rel_bbox_h": ("avg_bbox_h", "_avg_height")}
    for name, (num, den) in rel.items():
        out.append(measure(F.try_divide(F.col(num), F.col(den)) * 100.0).alias(name))
    return joined.select(*out)
