"""Page-view jobs: per-key counts, sessions and sliding windows.

Stream time for the page-view stream is the highest ``ts`` among all
records up to a record's arrival (the stream has no partition column), and
a record is late when ``ts + gap + grace`` (sessions) or ``ts + size +
grace`` (sliding windows) is below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import epoch_ms, utc_date_of_ts
from rivulet.operators.scans import Running, ordered_scan, stream_time
from rivulet.operators.sessions import (gap_sessions, sliding_window_counts,
                                        sliding_window_value_counts)
from rivulet.sources.tables import read_table, records

SECOND_MS = 1_000


def page_views(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_views")


def timed_views(spark: SparkSession, base: str) -> DataFrame:
    """One row per record with ``ts_ms`` and the stream's ``stream_time``."""
    v = page_views(spark, base).withColumn("ts_ms", epoch_ms("ts"))
    return stream_time(v, [], "ts_ms", "stream_time", "seq", dedupe=True)


def page_view_count_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Views per record key."""
    return view_counts(records(page_views(spark, base)))


def view_counts(v: DataFrame) -> DataFrame:
    """Views per record key; usable on a batch or a streaming frame."""
    return (v.where(F.col("key").isNotNull())
             .groupBy("key").agg(F.count(F.lit(1)).alias("view_count")))


def page_view_running_count(spark: SparkSession, base: str) -> DataFrame:
    """The count each key's table entry shows after every view (1, 2, 3 ...)."""
    v = page_views(spark, base).select("seq", "key").where(F.col("key").isNotNull())
    scanned = ordered_scan(v, ["key"], "seq", dedupe=True,
                           running=[Running("running_count", "count")])
    return scanned.select("seq", "key", F.col("running_count").cast("bigint").alias("running_count"))


def page_view_unique_users_approx(spark: SparkSession, base: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct visitors per URL and UTC day (HyperLogLog).

    A sketch has ``2 ** log_size`` cells; at 14 its relative standard deviation
    is below 0.01.  It holds single values until there are many, so small
    groups take little memory and are counted almost exactly.  Repeated rows do not change a
    distinct count, so no de-duplication shuffle is needed, and the sketch
    is merged map-side.
    """
    v = page_views(spark, base).select("ts", "user_id", "url").where(F.col("url").isNotNull())
    return (v.groupBy("url", utc_date_of_ts("ts").alias("view_day"))
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).alias("users_estimate")))


def _kept(spark, base, horizon_ms: int, need_url: bool) -> DataFrame:
    v = timed_views(spark, base).where(F.col("key").isNotNull())
    if need_url:
        v = v.where(F.col("url").isNotNull())
    return v.where(F.col("ts_ms") + F.lit(horizon_ms) >= F.col("stream_time"))


def page_view_session_count(spark: SparkSession, base: str, gap_ms: int = 60 * SECOND_MS,
                            grace_ms: int = 30 * SECOND_MS) -> DataFrame:
    """Views per user session (gap one minute, thirty seconds of grace)."""
    kept = gap_sessions(_kept(spark, base, gap_ms + grace_ms, False), ["key"], "ts_ms", gap_ms)
    return (kept.groupBy("key", "session_start")
                .agg(F.max("ts_ms").alias("session_end"), F.count(F.lit(1)).alias("view_count"))
                .select("key", "session_start", "session_end", "view_count"))


def session_url_counts(spark: SparkSession, base: str, gap_ms: int = 120 * SECOND_MS) -> DataFrame:
    kept = gap_sessions(_kept(spark, base, gap_ms, True), ["key"], "ts_ms", gap_ms)
    per_url = (kept.groupBy("key", "session_start", "url")
                   .agg(F.count(F.lit(1)).alias("views")))
    ends = kept.groupBy("key", "session_start").agg(F.max("ts_ms").alias("session_end"))
    return per_url.join(ends, ["key", "session_start"]).select(
        "key", "session_start", "session_end", "url", "views")


def page_view_session_url_counts(spark: SparkSession, base: str) -> DataFrame:
    """URL counts per user session with a two-minute gap, no grace."""
    return session_url_counts(spark, base)


def page_view_sessions_on_close(spark: SparkSession, base: str,
                                gap_ms: int = 120 * SECOND_MS) -> DataFrame:
    """Per-session URL counts, only for sessions closed by the final stream time."""
    # the final stream time is one value: a scalar subquery, not a join
    final = page_views(spark, base).agg(F.max(epoch_ms("ts"))).scalar()
    rows = session_url_counts(spark, base, gap_ms)
    return rows.where(F.col("session_end") + F.lit(gap_ms) < final)


def page_view_sliding_count(spark: SparkSession, base: str, size_ms: int = 30 * SECOND_MS,
                            grace_ms: int = SECOND_MS) -> DataFrame:
    """Views per user over data-defined 30 s sliding windows, 1 s of grace."""
    kept = _kept(spark, base, size_ms + grace_ms, False)
    return sliding_window_counts(kept, ["key"], "ts_ms", size_ms)


def page_view_sliding_url_counts(spark: SparkSession, base: str,
                                 size_ms: int = 30 * SECOND_MS) -> DataFrame:
    """Per user and sliding window, views of each URL (the window's URL map, flattened)."""
    kept = _kept(spark, base, size_ms, True)
    return sliding_window_value_counts(kept, ["key"], "ts_ms", size_ms, "url")
