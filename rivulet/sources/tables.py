"""Reading logs and changelogs.

Every log row carries ``seq`` (arrival order).  A producer may deliver a
record twice; such copies share ``seq`` and are equal in every column, so
``records`` keeps one row per ``seq``.  Changelog helpers turn the log into
the table it describes: last arrival per key, tombstones removing the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table; selecting ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def records(df: DataFrame, order: str = "seq") -> DataFrame:
    """One row per record: copies delivered twice share ``order``.

    A hash aggregate on the arrival number; ``seq`` is unique per record so
    the shuffle is free of skew whatever the key distribution.  Copies are
    equal in every column, so row filters may be applied before this step,
    where they reach the Parquet scan and shrink the shuffle.
    """
    return df.dropDuplicates([order])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "seq",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the highest ``order`` per key (last arrival wins).

    ``max_by`` over a struct is a partial aggregate, so a hot key is
    combined map-side before the shuffle.  Copies of one record are equal,
    so no de-duplication is needed first.
    """
    keep = [c for c in (columns or df.columns) if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in keep]), F.col(order))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def table_snapshot(df: DataFrame, keys: Sequence[str], order: str = "seq",
                   deleted: str | None = "deleted",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of a changelog: last arrival per key, null keys dropped,
    keys whose last change is a tombstone removed."""
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    src = df.where(not_null) if not_null is not None else df
    cols = list(columns or src.columns)
    if deleted and deleted not in cols:
        cols.append(deleted)
    if order not in cols:
        cols.append(order)
    snap = latest_per_key(src, keys, order, cols)
    if deleted:
        snap = snap.where(~F.coalesce(F.col(deleted), F.lit(False)))
    return snap


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition equating ``cols`` on both sides, nulls matching nulls."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
