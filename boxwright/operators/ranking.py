"""Exact dense ranks without moving all rows into one task.

``Window.orderBy`` with no partition key sends every row to a single task.
Instead rows are grouped into buckets by a prefix of the sort key; the small
table of bucket counts gives each bucket its offset (a running sum), and the
rank is that offset plus ``row_number`` inside the bucket.  Each bucket is
sorted by its own task, and the result equals the global rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence, bucket: Sequence[Column],
                out: str = "rank", bounded_buckets: bool = False) -> DataFrame:
    """Add ``out``: the 1-based row number within ``group`` ordered by ``order``.

    ``bucket`` must be a prefix of the ordering: rows of a smaller bucket
    always sort before rows of a larger one.  ``order`` must be a total order
    within a group.  With ``bounded_buckets`` the bucket-offset table has a
    fixed maximum size (such as a hash prefix) and is broadcast.
    """
    group = list(group)
    bcols = [f"_bucket{i}" for i in range(len(bucket))]
    staged = df.select("*", *[b.alias(n) for b, n in zip(bucket, bcols)])
    counts = staged.groupBy(*group, *bcols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, *bcols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if bounded_buckets:
        offsets = F.broadcast(offsets)
    joined = staged.join(offsets, [*group, *bcols])
    inside = Window.partitionBy(*group, *bcols).orderBy(*order)
    return (joined.withColumn(out, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
            .drop(*bcols, "_offset", "_n"))


def md5_prefix_bucket(key: Column, hex_digits: int = 3) -> Column:
    """Bucket of a lower-case hex digest by its first hex digits (16**n buckets)."""
    return F.substring(key, 1, hex_digits)


def string_boundaries(df: DataFrame, col: str, n_buckets: int = 256, sample_rows: int = 50_000) -> list[str]:
    """Approximate quantiles of a string column from an unbiased sample.

    Values are sampled by their hash (not by ``rand``, so the sample does not
    depend on partitioning), at a rate that gives about ``sample_rows`` of them
    whatever the size of the table.
    """
    total = df.count()
    drawn = F.pmod(F.xxhash64(col), F.lit(max(1, total // sample_rows))) == 0
    values = sorted({r[0] for r in df.select(col).where(drawn).collect() if r[0] is not None},
                    key=lambda s: s.encode("utf-8"))
    step = max(1, len(values) // n_buckets)
    return values[step::step][: n_buckets - 1]


def boundary_bucket(col: str, boundaries: list[str]) -> Column:
    """Index of the range a value falls into, given sorted boundaries."""
    if not boundaries:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in boundaries])
    return F.size(F.filter(arr, lambda b: b <= F.col(col)))
