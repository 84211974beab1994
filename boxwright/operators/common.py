"""Small relational helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest configuration-derived table (class map, rule set) that is broadcast.
MAX_BROADCAST_BYTES = 64 << 20


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    ``one_row`` is a global aggregate, so it has exactly one row; it is
    broadcast and joined on a constant key (a hash join, not a product).
    """
    key = "_scalar_key"
    return (df.withColumn(key, F.lit(0))
            .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key)
            .drop(key))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_bounded(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast a configuration-derived table (class map, rule set) after
    checking its estimated size; beyond the bound the planner (with adaptive
    execution) chooses the join strategy instead."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
