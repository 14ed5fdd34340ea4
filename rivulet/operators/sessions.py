"""Gap sessions and data-defined sliding windows over epoch-ms times.

Both are defined by the data of one key ordered by time, so the natural
``Window.partitionBy(key)`` would give a hot key to one task.  Sessions cut
the time axis into buckets: rows are ordered inside ``(key, bucket)`` and
the few facts that cross a bucket edge (the previous bucket's last time,
the latest session start before the bucket) come from a small per-bucket
table.  Bucket width is a parallelism setting only; results do not depend
on it.

Sliding windows never pair a window with the records inside it, which is
quadratic for a dense key.  Counts are differences of running counts taken
at the window bounds (``prefix_counts``), and per-value counts produce each
(window, value) pair once, from the value's first time in the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets that split a key's rows over tasks; results do
# not depend on it, a hot key's rows per task do.
BUCKET_MS = 60_000


def gap_sessions(df: DataFrame, keys: Sequence[str], ts_ms: str, gap_ms: int, *,
                 order: str = "seq", out: str = "session_start",
                 bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``out``: the time of the first record of the row's session.

    Sorted by time per key, consecutive records at most ``gap_ms`` apart
    (inclusive) share a session.  Rows with equal times are ordered by
    ``order`` and always share a session.
    """
    keys = list(keys)
    part = keys + ["_tb"]
    d = (df.withColumn("_tb", F.floor(F.col(ts_ms) / bucket_ms).cast("bigint"))
           .repartition(*[F.col(c) for c in part]))
    w = Window.partitionBy(*part).orderBy(ts_ms, order)
    wb = Window.partitionBy(*keys).orderBy("_tb")

    d = d.withColumn("_prev_local", F.lag(ts_ms).over(w))
    last_in_bucket = (d.groupBy(*part).agg(F.max(ts_ms).alias("_bmax"))
                       .select(*part, F.lag("_bmax").over(wb).alias("_prev_bucket")))
    d = d.join(last_in_bucket, part, "left")
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_bucket"))
    d = d.withColumn("_is_start", prev.isNull() | (F.col(ts_ms) - prev > F.lit(gap_ms)))
    start_ts = F.when(F.col("_is_start"), F.col(ts_ms))
    d = d.withColumn("_local", F.max(start_ts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    carry = (d.groupBy(*part).agg(F.max(start_ts).alias("_bs"))
              .select(*part, F.max("_bs").over(wb.rowsBetween(Window.unboundedPreceding, -1))
                      .alias("_carry")))
    d = d.join(carry, part, "left")
    return (d.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
             .drop("_tb", "_prev_local", "_prev_bucket", "_is_start", "_local", "_carry"))


# Order units per millisecond in the time-ordered scans below: records sort
# before the queries made at the same millisecond.
_UNITS = 2
# Order units per block of a time-ordered scan (about 30 s of one key's data).
TIME_SPAN = 1 << 16


def prefix_counts(records: DataFrame, queries: DataFrame, keys: Sequence[str], ts_ms: str,
                  at: str, out: str = "_count", span: int = TIME_SPAN) -> DataFrame:
    """Add ``out`` to every query row: the number of ``records`` of the same
    key with ``ts_ms`` at or before the query's time ``at``.

    Records (weight 1) and queries (weight 0) meet in one running sum per
    key over time, computed by the blocked ordered scan, so the work is
    linear in records plus queries whatever a key's density.
    """
    from rivulet.operators.scans import Running, cut_lineage, ordered_scan

    keys = list(keys)
    qcols = [c for c in queries.columns if c not in keys]
    rec = records.select(*keys, (F.col(ts_ms) * _UNITS).alias("_o"), F.lit(1).alias("_w"),
                         F.lit(None).cast("struct<" + ",".join(
                             f"{f.name}:{f.dataType.simpleString()}"
                             for f in queries.select(*qcols).schema) + ">").alias("_q"))
    qry = queries.select(*keys, (F.col(at) * _UNITS + 1).alias("_o"), F.lit(0).alias("_w"),
                         F.struct(*qcols).alias("_q"))
    # the scan reads its input twice; write the union once
    both = cut_lineage(rec.unionByName(qry))
    scanned = ordered_scan(both, keys, "_o", span=span, running=[Running(out, "sum", "_w")])
    return scanned.where(F.col("_w") == 0).select(*keys, "_q.*", F.col(out).cast("bigint").alias(out))


def record_windows(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int) -> DataFrame:
    """The distinct data-defined sliding windows of each key: every record
    time t gives ``[t - size, t]`` and ``[t + 1, t + 1 + size]``."""
    keys = list(keys)
    t = F.col(ts_ms)
    return (df.select(*keys, F.explode(F.array(
                F.struct((t - size_ms).alias("s"), t.alias("e")),
                F.struct((t + 1).alias("s"), (t + 1 + size_ms).alias("e")))).alias("w"))
              .select(*keys, F.col("w.s").alias("window_start"), F.col("w.e").alias("window_end"))
              .dropDuplicates([*keys, "window_start", "window_end"]))


def sliding_window_counts(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                          out: str = "view_count") -> DataFrame:
    """Records per data-defined sliding window (see ``record_windows``),
    windows holding no record left out.

    A window's count is the key's running record count at its end minus
    that just before its start; both come from ``prefix_counts``, so no
    window is ever paired with the records inside it.
    """
    keys = list(keys)
    w = record_windows(df, keys, ts_ms, size_ms)
    ends = w.select(*keys, "window_start", "window_end", F.col("window_end").alias("_at"),
                    F.lit(1).alias("_sign"))
    starts = w.select(*keys, "window_start", "window_end",
                      (F.col("window_start") - 1).alias("_at"), F.lit(-1).alias("_sign"))
    counted = prefix_counts(df.select(*keys, ts_ms), ends.unionByName(starts), keys, ts_ms, "_at")
    return (counted.groupBy(*keys, "window_start", "window_end")
                   .agg(F.sum(F.col("_sign") * F.col("_count")).alias(out))
                   .where(F.col(out) > 0))


def sliding_window_value_counts(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                                value: str, out: str = "views") -> DataFrame:
    """Per data-defined sliding window of each key (see ``record_windows``),
    the records of every distinct ``value`` inside it: one row per key,
    window and value present.

    Output-sensitive: each (window, value) pair is produced exactly once,
    from the value's first time inside the window.  For a distinct time t of
    a (key, value) whose previous time is p, those windows have starts in
    ``[max(p + 1, t - size), t]``.  The key's window starts are ranked, the
    start interval becomes a rank interval through ``prefix_counts``, and
    the ranks are expanded and equi-joined back to the windows.  The count
    of a pair is a difference of two prefix counts of the (key, value)
    records.  Nothing pairs a window with every record inside it.
    """
    from rivulet.operators.scans import Neighbor, cut_lineage, ordered_scan

    keys = list(keys)
    w = record_windows(df, keys, ts_ms, size_ms)
    starts = w.select(*keys, F.col("window_start").alias("_t"))
    ranked = prefix_counts(starts, w, keys, "_t", "window_start", out="_rank")

    times = df.groupBy(*keys, value, ts_ms).agg(F.count(F.lit(1)).alias("_m"))
    times = ordered_scan(times, [*keys, value], ts_ms,
                         neighbors=[Neighbor("_prev", [ts_ms], "prev")])
    t = F.col(ts_ms)
    lo = F.coalesce(F.greatest(F.col(f"_prev.{ts_ms}") + 1, t - size_ms), t - size_ms)
    ask = times.select(*keys, value, ts_ms, lo.alias("_lo"))
    asks = (ask.select(*keys, value, ts_ms, (F.col("_lo") - 1).alias("_at"), F.lit(False).alias("_hi"))
               .unionByName(ask.select(*keys, value, ts_ms, t.alias("_at"), F.lit(True).alias("_hi"))))
    bounds = (prefix_counts(starts, asks, keys, "_t", "_at", out="_r")
              .groupBy(*keys, value, ts_ms)
              .agg(F.max(F.when(~F.col("_hi"), F.col("_r"))).alias("_rlo"),
                   F.max(F.when(F.col("_hi"), F.col("_r"))).alias("_rhi")))
    pairs = (bounds.where(F.col("_rhi") > F.col("_rlo"))
                   .select(*keys, value, F.explode(F.sequence(F.col("_rlo") + 1, F.col("_rhi")))
                           .alias("_rank"))
                   .join(ranked, [*keys, "_rank"])
                   .select(*keys, value, "window_start", "window_end"))
    pairs = cut_lineage(pairs)

    ends = pairs.select(*keys, value, "window_start", "window_end",
                        F.col("window_end").alias("_at"), F.lit(1).alias("_sign"))
    begins = pairs.select(*keys, value, "window_start", "window_end",
                          (F.col("window_start") - 1).alias("_at"), F.lit(-1).alias("_sign"))
    counted = prefix_counts(df.select(*keys, value, ts_ms), ends.unionByName(begins),
                            [*keys, value], ts_ms, "_at")
    return (counted.groupBy(*keys, "window_start", "window_end", value)
                   .agg(F.sum(F.col("_sign") * F.col("_count")).alias(out)))
