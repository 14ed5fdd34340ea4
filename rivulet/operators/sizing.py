"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast on the strength of the plan's own size estimate.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes and projections);
    computed from the plan without running a job."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast when the estimate is under ``limit``; otherwise leave
    the choice to the planner (sort-merge join, or AQE's run-time switch
    when the measured shuffle output turns out small)."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df
