"""Annotation deliveries: the current version of every annotation file.

A path may be delivered several times (re-annotations) and a delivery may be
repeated exactly.  The current row of a path is the one with the greatest
``modified_at``; rows equal in ``(path, modified_at)`` are copies, so the
choice never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.text import last_segment


def label_stem(path):
    """Last path segment with a final, case-sensitive ``.xml`` removed."""
    return F.regexp_replace(last_segment(path), r"\.xml$", "")


def current_label_files(label_files: DataFrame) -> DataFrame:
    """One row per path: its newest delivery and how many versions were seen.

    The newest time and the set of delivery times per path come from a hash
    aggregate over the small columns; the content of the newest delivery is
    then fetched by an equi-join on ``(path, modified_at)``.  Exact repeats
    (equal path and time) are copies, so any one of them is the current row.
    """
    latest = label_files.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.size(F.collect_set("modified_at")).cast("int").alias("versions"))
    # XML is many times larger than its compressed size in storage, on which estimates
    # rest: unhinted, all contents could be broadcast, and then be parsed by one task.
    rows = label_files.join(latest.hint("merge"), ["path", "modified_at"])
    # Joined rows all carry their path's newest time, so de-duplicating on the
    # join keys equals de-duplicating on path, and reuses the join's
    # partitioning and order (no further shuffle or sort).
    current = rows.groupBy("path", "modified_at").agg(
        *[F.any_value(c).alias(c) for c in ("session", "length", "content", "versions")])
    return current.select(
        "path",
        label_stem(F.col("path")).alias("stem"),
        "session", "modified_at", "length", "content", "versions",
    )


def first_and_current(label_files: DataFrame) -> DataFrame:
    """For paths delivered with two or more distinct times: first and current content."""
    # Most paths have one version; the small columns tell which ones need their content read.
    times = label_files.groupBy("path").agg(F.min("modified_at").alias("a"), F.max("modified_at").alias("b"))
    agg = label_files.join(times.where("a < b").select("path"), "path", "left_semi").groupBy("path").agg(
        F.min_by(F.struct("modified_at", "content"), "modified_at").alias("first"),
        F.max_by(F.struct("modified_at", "content"), "modified_at").alias("cur"),
        F.size(F.collect_set("modified_at")).alias("versions"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "path",
        F.col("versions").cast("int").alias("versions"),
        F.col("first.modified_at").alias("first_at"),
        F.col("cur.modified_at").alias("current_at"),
        F.col("first.content").alias("first_content"),
        F.col("cur.content").alias("current_content"),
    )
