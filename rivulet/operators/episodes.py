"""Threshold episodes: runs of a key's readings at or above a threshold.

Per key in arrival order, a reading at or above the threshold opens an
episode or extends the open one; a lower reading closes it (the closing
reading is not part of it).  An episode is emitted with reason ``fifth``
whenever it reaches a multiple of ``every`` readings, and with ``closed``
when a low reading ends it.  With a timeout, an open episode whose last
reading lies more than ``timeout_ms`` below its partition's stream time is
emitted with ``timeout`` and dropped before the record that moved stream
time is applied.

The episode rules only look at the previous reading of the same key, so
the work is a blocked scan (previous row, running counts) followed by one
aggregate per episode; no key is processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scans import BLOCK_SPAN, Neighbor, Running, cut_lineage, ordered_scan

EPISODE_COLUMNS = ["key", "start_seq", "reading_count", "reason", "start_time", "end_time",
                   "readings", "average_temp"]


def threshold_episodes(df: DataFrame, keys: Sequence[str], *, order: str = "seq",
                       ts_ms: str = "ts_ms", value: str = "reading", threshold: float = 45.0,
                       every: int = 5, timeout_ms: int | None = None,
                       partition_cols: Sequence[str] = ("log_partition",),
                       span: int = BLOCK_SPAN) -> DataFrame:
    """Emit episode rows (see module doc).  ``df`` has one row per record
    with non-null key and value.  With ``timeout_ms`` the timeout is judged
    on the stream time of ``partition_cols`` (the highest ``ts_ms`` seen so
    far there), and ``keys`` should include those columns."""
    keys = list(keys)
    base = df.withColumn("_high", F.col(value) >= F.lit(threshold))
    if timeout_ms is not None:
        base = ordered_scan(base, list(partition_cols), order, span=span,
                            running=[Running("_st", "max", ts_ms)])
    base = cut_lineage(ordered_scan(base, keys, order, span=span,
                                    neighbors=[Neighbor("_prev", ["_high", ts_ms], "prev"),
                                               Neighbor("_next", [order], "next")]))
    prev_high = F.coalesce(F.col("_prev._high"), F.lit(False))
    if timeout_ms is not None:
        timed_out = prev_high & (F.col("_st") > F.col(f"_prev.{ts_ms}") + F.lit(timeout_ms))
    else:
        timed_out = F.lit(False)
    base = base.withColumn("_timeout_before", timed_out)
    cont = F.col("_high") & prev_high & ~F.col("_timeout_before")
    base = base.withColumn("_start", F.col("_high") & ~cont)
    # every output below reads these rows; they are written once
    base = cut_lineage(ordered_scan(
        base, keys, order, span=span,
        running=[Running("_run", "count", F.when(F.col("_start"), F.lit(1))),
                 Running("_highs", "count", F.when(F.col("_high"), F.lit(1)))]))

    reading = F.struct(F.col(order).alias("o"), F.col(value).alias("v"), F.col(ts_ms).alias("t"))
    highs = base.where("_high")
    # one row per run; the reading list is attached only to emitted rows, so
    # no intermediate row carries a run's list before the fifth-row filter
    runs = (highs.groupBy(*keys, "_run")
                 .agg(F.min("_highs").alias("_first_high"), F.count(F.lit(1)).alias("_n")))
    lists = (highs.groupBy(*keys, "_run")
                  .agg(F.sort_array(F.collect_list(reading)).alias("_list")))

    # k-th reading of a run hits a multiple of ``every``
    fifth = (highs.select(*keys, "_run", "_highs").join(runs, [*keys, "_run"])
                  .withColumn("_k", F.col("_highs") - F.col("_first_high") + 1)
                  .where(F.col("_k") % every == 0)
                  .select(*keys, "_run", "_k", F.lit("fifth").alias("reason")))
    # a low reading right after an open episode closes it
    closing = (base.where(~F.col("_high") & prev_high & ~F.col("_timeout_before"))
                   .select(*keys, "_run", F.lit("closed").alias("reason")))
    ended = [closing]
    if timeout_ms is not None:
        # the record that moved stream time past the previous reading's deadline
        before = (base.where("_timeout_before")
                      .select(*keys, (F.col("_run") - F.col("_high").cast("int")).alias("_run"),
                              F.lit("timeout").alias("reason")))
        # the key's last reading: cut later by any record of its partition
        parts = (base.groupBy(*partition_cols)
                     .agg(F.max(order).alias("_last_order"), F.max(ts_ms).alias("_final_st")))
        tail = (base.where(F.col("_next").isNull() & F.col("_high"))
                    .join(parts, list(partition_cols))
                    .where((F.col("_last_order") > F.col(order))
                           & (F.col("_final_st") > F.col(ts_ms) + F.lit(timeout_ms)))
                    .select(*keys, "_run", F.lit("timeout").alias("reason")))
        ended += [before, tail]
    whole = ended[0]
    for e in ended[1:]:
        whole = whole.unionByName(e)
    whole = (whole.join(runs, [*keys, "_run"])
                  .select(*keys, "_run", F.col("_n").alias("_k"), "reason"))

    emitted = fifth.unionByName(whole).join(lists, [*keys, "_run"])
    part = F.slice(F.col("_list"), 1, F.col("_k"))
    total = F.aggregate(part, F.lit(0.0), lambda acc, x: acc + x["v"])
    key_col = "key" if "key" in keys else keys[-1]
    return emitted.select(
        F.col(key_col).alias("key"),
        F.col("_list")[0]["o"].alias("start_seq"),
        F.col("_k").cast("int").alias("reading_count"),
        "reason",
        F.col("_list")[0]["t"].alias("start_time"),
        F.element_at(part, -1)["t"].alias("end_time"),
        F.transform(part, lambda x: x["v"]).alias("readings"),
        (total / F.col("_k")).alias("average_temp"))
