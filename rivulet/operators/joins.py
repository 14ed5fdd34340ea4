"""Time-bounded and temporal joins.

``interval_join`` pairs same-key records whose times lie within a bound.
A plain equi-join on the key with a time filter compares every pair of a
key's records; here both sides are bucketed by time (one bucket per bound)
and joined on ``(key, bucket)``, so a record meets only the other side's
records of three buckets.

``temporal_lookup`` finds, for each event, the deciding change of a
changelog among the changes at or before the event's time: the one with the
highest rank (for example ``seq`` for "last arrival", or ``(ts, seq)`` for
"latest version").  Events and changes are merged in ``(key, time bucket)``
partitions where a running maximum carries the best change forward in
time; the best change of earlier buckets comes from a small per-bucket
table.  The whole history is kept, with no retention limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import col

# Width of the time buckets that split a key's rows over tasks; results do
# not depend on it, a hot key's rows per task do.
BUCKET_MS = 60_000


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ms: str, right_ms: str, within_ms: int) -> DataFrame:
    """Inner join of rows with equal non-null keys and ``|left_ms - right_ms|
    <= within_ms`` (bounds included).  Column names of the sides must be
    distinct."""
    w = max(int(within_ms), 1)
    lb = F.floor(F.col(left_ms) / w).cast("bigint")
    lx = (left.where(F.col(left_key).isNotNull() & F.col(left_ms).isNotNull())
              .withColumn("_jb", F.explode(F.sequence(lb - 1, lb + 1))))
    rx = (right.where(F.col(right_key).isNotNull() & F.col(right_ms).isNotNull())
               .withColumn("_rjb", F.floor(F.col(right_ms) / w).cast("bigint")))
    cond = ((lx[left_key] == rx[right_key]) & (lx["_jb"] == rx["_rjb"])
            & (F.abs(lx[left_ms] - rx[right_ms]) <= F.lit(within_ms)))
    return lx.join(rx, cond).drop("_jb", "_rjb")


def temporal_lookup(events: DataFrame, changes: DataFrame, *, event_key: str, change_key: str,
                    event_ms: str, change_ms: str, rank: Sequence[str | Column],
                    values: Sequence[str], out: str = "match",
                    bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``out`` to every event: a struct ``(rank..., values...)`` of the
    change with the highest ``rank`` among the changes of the same key with
    ``change_ms <= event_ms``; null when there is none or the event key is
    null.  ``rank`` columns are read from ``changes`` and must be non-null.
    """
    rank_cols = [col(r) for r in rank]
    cand = F.struct(*[c.alias(f"_r{i}") for i, c in enumerate(rank_cols)],
                    *[F.col(v) for v in values])
    ev_cols = events.columns
    ev = (events.where(F.col(event_key).isNotNull())
                .select(F.col(event_key).alias("_k"), F.col(event_ms).alias("_t"),
                        F.lit(1).alias("_kind"), F.struct(*ev_cols).alias("_ev"),
                        F.lit(None).cast(changes.select(cand).schema[0].dataType).alias("_cand")))
    ch = (changes.where(F.col(change_key).isNotNull() & F.col(change_ms).isNotNull())
                 .select(F.col(change_key).alias("_k"), F.col(change_ms).alias("_t"),
                         F.lit(0).alias("_kind"),
                         F.lit(None).cast(events.select(F.struct(*ev_cols)).schema[0].dataType)
                          .alias("_ev"),
                         cand.alias("_cand")))
    both = ev.unionByName(ch).withColumn("_tb", F.floor(F.col("_t") / bucket_ms).cast("bigint"))
    part = ["_k", "_tb"]
    both = both.repartition(*[F.col(c) for c in part])
    w = Window.partitionBy(*part).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    local = both.withColumn("_local", F.max("_cand").over(w))
    wb = Window.partitionBy("_k").orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    carry = (both.groupBy(*part).agg(F.max("_cand").alias("_bmax"))
                 .select(*part, F.max("_bmax").over(wb).alias("_carry")))
    found = (local.where(F.col("_kind") == 1).join(carry, part, "left")
                  .select("_ev.*", F.greatest("_local", "_carry").alias(out)))
    unkeyed = events.where(F.col(event_key).isNull()).withColumn(
        out, F.lit(None).cast(found.schema[out].dataType))
    return found.unionByName(unkeyed)


def next_in_time(df: DataFrame, keys: Sequence[str], ts_ms: str, order: str, cols: Sequence[str],
                 out: str = "next", bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``out``: struct of ``cols`` from the key's next row in
    ``(ts_ms, order)`` order, null for the last row.  Rows are ordered
    inside ``(key, time bucket)``; the first row of the next non-empty
    bucket closes each bucket."""
    keys = list(keys)
    part = keys + ["_tb"]
    d = (df.withColumn("_tb", F.floor(F.col(ts_ms) / bucket_ms).cast("bigint"))
           .repartition(*[F.col(c) for c in part]))
    s = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(*part).orderBy(ts_ms, order)
    d = d.withColumn("_local_next", F.lead(s).over(w))
    first = F.min_by(s, F.struct(F.col(ts_ms), F.col(order)))
    wb = Window.partitionBy(*keys).orderBy("_tb")
    heads = (d.groupBy(*part).agg(first.alias("_head"))
              .select(*part, F.lead("_head").over(wb).alias("_next_head")))
    d = d.join(heads, part, "left")
    return (d.withColumn(out, F.coalesce(F.col("_local_next"), F.col("_next_head")))
             .drop("_tb", "_local_next", "_next_head"))
