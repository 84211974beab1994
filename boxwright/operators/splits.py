"""Reproducible shuffles, exact ratio splits and split summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.operators.common import with_scalars
from boxwright.operators.ranking import (boundary_bucket, md5_prefix_bucket, rank_within,
                                         string_boundaries)

DEFAULT_SETS = ("train", "val")
DEFAULT_WEIGHTS = (0.9, 0.1)
DEFAULT_SUFFIX = "2018"


def shuffle_key(seed: int | None, stem: str = "stem") -> Column:
    """Lower-case hex MD5 of ``'<seed>:<stem>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(stem)))


def shuffle_images(paired: DataFrame, seed: int | None = None) -> DataFrame:
    """``(stem, pos)``: 1-based rank by the seeded digest, then by stem bytes.

    Without a seed the rank is by stem.  The rank is computed bucket by
    bucket (``rank_within``), so no task sees more than one bucket.
    """
    stems = paired.select("stem")
    if seed is not None:
        keyed = stems.withColumn("_key", shuffle_key(seed))
        ranked = rank_within(keyed, [], ["_key", "stem"], [md5_prefix_bucket(F.col("_key"))],
                             out="pos", bounded_buckets=True)
    else:
        bounds = string_boundaries(stems, "stem")
        ranked = rank_within(stems, [], ["stem"], [boundary_bucket("stem", bounds)],
                             out="pos", bounded_buckets=True)
    return ranked.select("stem", "pos")


def quotas(n: Column, weights: Sequence[float]) -> list[Column]:
    """Exact set sizes for ``n`` images: set i >= 2 gets floor(n * w_i / sum(w)),
    the first set the remainder."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    rest = [F.floor(n.cast("double") * F.lit(float(w)) / F.lit(total)).cast("long") for w in weights[1:]]
    first = n.cast("long")
    for r in rest:
        first = first - r
    return [first, *rest]


def assign_by_quota(ranked: DataFrame, names: Sequence[str], weights: Sequence[float],
                    suffix: str = "", total: Column | None = None) -> DataFrame:
    """Map 1-based ``pos`` to set names by cumulative quotas (the first set first)."""
    if len(names) != len(weights) or not names:
        raise ValueError("one weight per set name is required")
    n_rows = ranked.agg(F.count(F.lit(1)).alias("_total"))
    staged = with_scalars(ranked, n_rows) if total is None else ranked
    n = F.col("_total") if total is None else total
    sizes = quotas(n, weights)
    split = None
    split_pos = None
    upper = F.lit(0).cast("long")
    for i, (name, size) in enumerate(zip(names, sizes), start=1):
        upper = upper + size
        cond = F.col("pos") <= upper
        split = F.when(cond, F.lit(f"{name}{suffix}")) if split is None else split.when(cond, F.lit(f"{name}{suffix}"))
        split_pos = F.when(cond, F.lit(i)) if split_pos is None else split_pos.when(cond, F.lit(i))
    return staged.select("*", split.alias("split"), split_pos.cast("int").alias("split_pos")).drop("_total")


def split_by_ratio(paired: DataFrame, names: Sequence[str] = DEFAULT_SETS,
                   weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int | None = None,
                   suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """``(stem, split, split_pos, pos)``: exact-size sets over consecutive positions."""
    shuffled = shuffle_images(paired, seed)
    return assign_by_quota(shuffled, names, weights, suffix).select("stem", "split", "split_pos", "pos")


def restrict_to_paired(assignment: DataFrame, paired: DataFrame) -> DataFrame:
    """Keep assignment rows whose stem is a paired image."""
    return assignment.join(paired.select("stem"), "stem", "left_semi")


def with_split_order(assignment: DataFrame) -> DataFrame:
    """Ensure ``split_pos``: list assignments order their sets by name."""
    if "split_pos" in assignment.columns:
        return assignment
    names = assignment.select("split").distinct()
    ordered = names.select("split", F.dense_rank().over(Window.orderBy("split")).cast("int").alias("split_pos"))
    return assignment.join(F.broadcast(ordered), "split")


def split_summary(assignment: DataFrame) -> DataFrame:
    """Images per set and their share of all assigned images."""
    per_set = assignment.groupBy("split").agg(F.count_distinct("stem").alias("images"))
    total = per_set.agg(F.sum("images").alias("_all"))
    return (with_scalars(per_set, total)
            .select("split", F.col("images").cast("long").alias("images"),
                    (F.col("images") / F.col("_all") * 100.0).alias("percent")))


def round_half_away(value: Column, digits: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``) to ``digits`` decimals."""
    return F.round(value, digits)

