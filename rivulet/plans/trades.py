"""Trading jobs over the ``trades`` log and the ``listings`` reference table.

``trades`` is keyed by symbol and skewed (one symbol carries about a tenth
of the rows), so every job either aggregates with map-side combining or
uses the blocked scans of ``rivulet.operators.scans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import epoch_ms, utc_date_of_ts
from rivulet.functions.layout import key_partition, reserved_partition
from rivulet.operators.joins import interval_join
from rivulet.operators.lookback import trailing_frames, with_position
from rivulet.operators.scans import BLOCK_SPAN, Neighbor, Running, cut_lineage, ordered_scan
from rivulet.operators.sizing import broadcast_if_small
from rivulet.session import run_folder
from rivulet.sources.outputs import write_outputs
from rivulet.sources.tables import latest_per_key, read_table, records

def shares_or_zero():
    """Shares with a null count as 0 (the wire format's default)."""
    return F.coalesce(F.col("number_shares"), F.lit(0))


def trades(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, "trades", list(cols) or None)


def listings(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, "listings", list(cols) or None)


def daily_symbol_summary(spark: SparkSession, base: str) -> DataFrame:
    """Trades per symbol and UTC day with volume, enriched with the listing.

    Aggregation runs before the lookup, so the join sees one row per symbol
    and day; the listing table is broadcast only when its estimate is small.
    """
    t = records(trades(spark, base, "seq", "ts", "symbol", "share_price", "number_shares"))
    daily = (t.withColumn("trade_day", utc_date_of_ts("ts"))
              .groupBy("symbol", "trade_day")
              .agg(F.count(F.lit(1)).alias("trade_count"),
                   F.sum(shares_or_zero().cast("bigint")).alias("shares"),
                   F.sum(shares_or_zero() * F.col("share_price")).alias("dollar_volume")))
    lst = broadcast_if_small(listings(spark, base, "symbol", "company_name", "market_segment"))
    return (daily.join(lst, "symbol", "left")
                 .select("symbol", "trade_day", "company_name", "market_segment",
                         "trade_count", "shares", "dollar_volume"))


def cross_trade_surveillance(spark: SparkSession, base: str, within_ms: int = 30_000) -> DataFrame:
    """Purchases and sales of one symbol by one broker within ``within_ms`` of
    each other, with the number of all their trades in it.

    Trades get a new key, broker and symbol.  They are written once under it;
    the count combines before its shuffle, and the join parts a busy broker's
    trades by time.
    """
    t = trades(spark, base, "seq", "ts", "trade_id", "symbol", "number_shares", "is_purchase", "broker")
    once = latest_per_key(t.withColumn("_first", -F.col("seq")), ["trade_id"], "_first").where("broker is not null")
    keyed = cut_lineage(once.select("seq", "is_purchase", shares_or_zero().alias("shares"), epoch_ms("ts").alias("ms"),
                                    F.struct("broker", "symbol").alias("group")))
    buys, sells = (keyed.where(side).select(*[F.col(c).alias(f"{name}_{c}") for c in ("seq", "shares", "ms", "group")])
                   for name, side in (("buy", F.col("is_purchase")), ("sell", ~F.col("is_purchase"))))
    counts = keyed.groupBy(F.col("group").alias("buy_group")).agg(F.count(F.lit(1)).alias("group_trades"))
    return (interval_join(buys, sells, "buy_group", "sell_group", "buy_ms", "sell_ms", within_ms).join(counts, "buy_group")
            .select("buy_seq", "sell_seq", "buy_group.broker", "buy_group.symbol", (F.col("sell_ms") - F.col("buy_ms")).alias("gap_ms"),
                    F.least("buy_shares", "sell_shares").alias("crossed_shares"), "group_trades"))


def stock_transaction_totals(spark: SparkSession, base: str) -> DataFrame:
    """Bought and sold share and dollar volume per symbol, with price range."""
    return stock_totals(records(trades(spark, base, "seq", "symbol", "share_price",
                                       "number_shares", "is_purchase")))


def stock_totals(t: DataFrame) -> DataFrame:
    """The per-symbol aggregate; usable on a batch or a streaming frame."""
    buy = F.coalesce(F.col("is_purchase"), F.lit(False))
    shares = shares_or_zero().cast("bigint")
    dollars = shares_or_zero() * F.col("share_price")
    zero_l, zero_d = F.lit(0).cast("bigint"), F.lit(0.0)
    return (t.groupBy("symbol")
             .agg(F.sum(F.when(buy, shares).otherwise(zero_l)).alias("purchase_share_volume"),
                  F.sum(F.when(~buy, shares).otherwise(zero_l)).alias("sales_share_volume"),
                  F.sum(F.when(buy, dollars).otherwise(zero_d)).alias("purchase_dollar_amount"),
                  F.sum(F.when(~buy, dollars).otherwise(zero_d)).alias("sales_dollar_amount"),
                  F.max("share_price").alias("highest_price"),
                  F.min("share_price").alias("lowest_price")))


def trade_sale_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each trade with its total value and record metadata."""
    t = records(trades(spark, base, "seq", "key", "symbol", "share_price", "number_shares",
                       "log_partition", "ts"))
    return t.select("seq", "key", "symbol", (shares_or_zero() * F.col("share_price")).alias("total"),
                    "log_partition", "ts")


def trade_name_prefix_counts(spark: SparkSession, base: str) -> DataFrame:
    """Re-key trades by the first six characters of the customer name and count."""
    t = records(trades(spark, base, "seq", "customer_name"))
    return (t.where(F.col("customer_name").isNotNull())
             .select(F.substring("customer_name", 1, 6).alias("new_key"))
             .groupBy("new_key").agg(F.count(F.lit(1)).alias("record_count")))


def trade_retry_dedup(spark: SparkSession, base: str) -> DataFrame:
    """First arrival of each trade id, with the number of retried copies."""
    t = records(trades(spark, base, "seq", "trade_id", "symbol", "share_price",
                       "number_shares", "is_purchase"))
    first = F.min_by(F.struct("seq", "symbol", "share_price", "number_shares", "is_purchase"),
                     F.col("seq"))
    return (t.groupBy("trade_id")
             .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
             .select("trade_id", "f.*", "copies"))


def retried_trade_report(dedup: DataFrame) -> DataFrame:
    """Trade ids delivered more than once (the report output)."""
    return dedup.where(F.col("copies") > 1).select("trade_id", "copies")


def trade_reserved_partition_layout(spark: SparkSession, base: str,
                                    partitions: int = 12) -> DataFrame:
    """Place trades into ``partitions`` outputs, partition 0 reserved for CUSTOM."""
    t = records(trades(spark, base, "seq", "key"))
    placed = t.withColumn("out_partition", reserved_partition("key", partitions))
    return write_outputs(placed.where(F.col("out_partition").isNotNull()).select("seq", "key", "out_partition"),
                         run_folder(spark, "reserved_layout"), "out_partition")


def unplaced_trades(spark: SparkSession, base: str) -> DataFrame:
    """Records the reserved layout cannot place (null key)."""
    return records(trades(spark, base, "seq", "key", "ts").where(F.col("key").isNull()))


def trade_key_repartition(spark: SparkSession, base: str, partitions: int = 10) -> DataFrame:
    """Every trade row, unchanged, spread by key over ``partitions`` partitions.

    Each output partition is spread over a task for every block of ``seq``,
    so writing with ``partitionBy('out_partition')`` needs no further shuffle
    and no task holds a whole partition of a large log.  Rows without a key go
    to all partitions alike.
    """
    t = trades(spark, base, "seq", "key", "symbol", "share_price", "number_shares")
    placed = t.withColumn("out_partition",
                          F.coalesce(key_partition("key", partitions),
                                     F.pmod(F.coalesce("seq", F.lit(0)), F.lit(partitions)).cast("int")))
    return placed.repartition("out_partition", F.floor(F.col("seq") / F.lit(BLOCK_SPAN)))


def trade_event_time_repair(spark: SparkSession, base: str) -> DataFrame:
    """Event time from the payload; invalid times (negative or null) take the
    highest valid time seen earlier in the same source partition."""
    t = trades(spark, base, "seq", "log_partition", "trade_time")
    valid = F.col("trade_time").isNotNull() & (F.col("trade_time") >= 0)
    scanned = ordered_scan(t.withColumn("_valid_time", F.when(valid, F.col("trade_time"))),
                           ["log_partition"], "seq", dedupe=True,
                           running=[Running("_best", "max", "_valid_time", inclusive=False)])
    chosen = F.when(valid, F.col("trade_time")).otherwise(F.col("_best"))
    return (scanned.where(chosen.isNotNull())
                   .select("seq", "log_partition",
                           F.timestamp_millis(chosen).alias("event_time"),
                           (~valid).alias("repaired")))


def unrepairable_trades(spark: SparkSession, base: str) -> DataFrame:
    """Trades with an invalid time and no earlier valid one in their partition."""
    t = trades(spark, base, "seq", "log_partition", "trade_time")
    valid = F.col("trade_time").isNotNull() & (F.col("trade_time") >= 0)
    scanned = ordered_scan(t.withColumn("_valid_time", F.when(valid, F.col("trade_time"))),
                           ["log_partition"], "seq", dedupe=True,
                           running=[Running("_best", "max", "_valid_time", inclusive=False)])
    return scanned.where(~valid & F.col("_best").isNull()).select("seq", "log_partition", "trade_time")


def segment_share_volume(spark: SparkSession, base: str) -> DataFrame:
    """Share and dollar volume per market segment over each symbol's latest trade.

    Reading the log as a table (last arrival per key) is what retracts a
    symbol's earlier trade; the latest rows are one per symbol, so the
    listing lookup and final aggregate are small.
    """
    t = trades(spark, base, "seq", "key", "share_price", "number_shares").where(F.col("key").isNotNull())
    current = latest_per_key(t, ["key"], "seq", ["share_price", "number_shares"])
    lst = broadcast_if_small(listings(spark, base, "symbol", "market_segment"))
    joined = current.join(lst, current["key"] == lst["symbol"], "left")
    return (joined.groupBy("market_segment")
                  .agg(F.sum(shares_or_zero().cast("bigint")).alias("share_volume"),
                       F.sum(shares_or_zero() * F.col("share_price")).alias("dollar_volume")))


def moving_average_differentials(t: DataFrame, lookback: int = 20) -> DataFrame:
    """Per key in ``seq`` order: mean price and volume of the last ``lookback``
    records (0 until there are that many) and each record's percentage
    differential against the mean left by the records before it (1.0 when
    that mean is 0).  ``t`` holds one row per record with ``seq``, ``key``,
    ``share_price`` and ``volume``."""
    pos = cut_lineage(with_position(t, ["key"], "seq", "pos", dedupe=False))
    n = lookback
    frames = {
        "_p_incl": (F.avg("share_price"), -(n - 1), 0),
        "_p_prev": (F.avg("share_price"), -n, -1),
        "_v_incl": (F.avg("volume"), -(n - 1), 0),
        "_v_prev": (F.avg("volume"), -n, -1),
    }
    w = trailing_frames(pos, ["key"], "pos", frames, lookback=n)
    full = F.col("pos") >= n
    prev_full = F.col("pos") - 1 >= n
    avg_p = F.when(full, F.col("_p_incl")).otherwise(F.lit(0.0))
    avg_v = F.when(full, F.col("_v_incl")).otherwise(F.lit(0.0))
    prev_p = F.when(prev_full, F.col("_p_prev")).otherwise(F.lit(0.0))
    prev_v = F.when(prev_full, F.col("_v_prev")).otherwise(F.lit(0.0))

    def diff(value, prev):
        return F.when(prev == 0, F.lit(1.0)).otherwise((value / prev - 1) * 100)

    return w.select("seq", "key", "log_partition", "ts",
                    diff(F.col("share_price"), prev_p).alias("price_differential"),
                    avg_p.alias("average_price"),
                    diff(F.col("volume").cast("double"), prev_v).alias("share_differential"),
                    avg_v.alias("average_volume"))


def _differential_input(spark: SparkSession, base: str) -> DataFrame:
    t = trades(spark, base, "seq", "key", "log_partition", "ts", "share_price", "number_shares")
    return (records(t.where(F.col("key").isNotNull()))
                      .withColumn("volume", shares_or_zero().cast("double")))


def trade_moving_average_differential(spark: SparkSession, base: str) -> DataFrame:
    """Price and volume differentials against the previous 20-trade mean."""
    d = moving_average_differentials(_differential_input(spark, base))
    return d.select("seq", "key", "price_differential", "average_price",
                    "share_differential", "average_volume")


def stock_performance_alerts(spark: SparkSession, base: str, tick_ms: int = 10_000,
                             threshold: float = 0.02) -> DataFrame:
    """Alerts at stream-time ticks per source partition.

    Each partition is replayed in ``seq`` order.  Its stream time is the
    running maximum of ``ts``; the first record fires the first tick, and a
    later record fires one whenever stream time enters a new ``tick_ms``
    interval counted from the first record's time.  A tick lists every key
    of the partition whose latest differential (price or volume) is at or
    above ``threshold``.

    Instead of scanning all keys at every tick, each record's differentials
    are valid from its own ``seq`` until the key's next record.  Ticks are
    numbered per partition, every alerting record is expanded to exactly the
    tick numbers inside its validity range, and the tick times are attached
    by an equi-join on ``(partition, tick number)``.  Work is proportional to
    the output.
    """
    all_t = records(trades(spark, base, "seq", "key", "log_partition", "ts",
                           "share_price", "number_shares"))
    # stream time after each record and after the record before it, per
    # partition over all records (null keys too); stream time is monotone,
    # so a tick fires exactly when its interval index grows
    st = ordered_scan(all_t.withColumn("ts_ms", epoch_ms("ts")), ["log_partition"], "seq",
                      running=[Running("st", "max", "ts_ms"),
                               Running("_st_prev", "max", "ts_ms", inclusive=False),
                               Running("_first", "min", F.struct("seq", "ts_ms"), total=True)])
    st = st.where(F.col("log_partition").isNotNull()).withColumn("first_ms", F.col("_first.ts_ms"))

    def interval(c):
        return F.floor((F.col(c) - F.col("first_ms")) / tick_ms)
    is_tick = F.col("_st_prev").isNull() | (interval("st") > interval("_st_prev"))
    ticked = F.when(F.col("is_tick"), F.lit(1))
    st = ordered_scan(st.withColumn("is_tick", is_tick), ["log_partition"], "seq",
                      running=[Running("ticks_upto", "count", ticked),
                               Running("total_ticks", "count", ticked, total=True)])
    st = cut_lineage(st)
    ticks = (st.where("is_tick")
               .select("log_partition", F.col("ticks_upto").alias("tick_no"),
                       F.timestamp_millis(F.col("st")).alias("tick_time")))

    keyed = st.where(F.col("key").isNotNull()).withColumn(
        "volume", shares_or_zero().cast("double"))
    diffs = moving_average_differentials(keyed.select(
        "seq", "key", "log_partition", "ts", "share_price", "volume"))
    # first tick at or after the record, last tick before the key's next record
    marks = st.select("seq", "ticks_upto", "total_ticks", F.col("is_tick").cast("int").alias("_it"))
    d = cut_lineage(diffs.join(marks, "seq"))
    d = d.withColumn("first_tick", F.col("ticks_upto") - F.col("_it") + 1)
    d = d.withColumn("_before_me", F.col("ticks_upto") - F.col("_it"))
    d = ordered_scan(d, ["log_partition", "key"], "seq",
                     neighbors=[Neighbor("_next", ["_before_me"], "next")])
    last_tick = F.coalesce(F.col("_next._before_me"), F.col("total_ticks"))
    alert = (F.col("price_differential") >= threshold) | (F.col("share_differential") >= threshold)
    spans = (d.where(alert & (last_tick >= F.col("first_tick")))
              .select("log_partition", "key", "price_differential", "share_differential",
                      F.explode(F.sequence(F.col("first_tick"), last_tick)).alias("tick_no")))
    return (spans.join(ticks, ["log_partition", "tick_no"])
                 .select("log_partition", "tick_time", "key",
                         "price_differential", "share_differential"))


def stock_alerts_wall_clock(spark: SparkSession, base: str, tick_ms: int = 10_000,
                            deadline_ms: int = 15 * 60_000, threshold: float = 0.02) -> DataFrame:
    """Alerts on a wall-clock schedule that is cancelled after a deadline.

    A replay stands in for the wall clock with each partition's arrival
    clock: the running maximum of ``ts`` in ``seq`` order.  The schedule
    starts at the partition's first arrival and fires every ``tick_ms``
    whether or not records arrive.  The first record arriving
    ``deadline_ms`` or more after the start cancels it, so ticks strictly
    before that record are kept; without such a record the ticks run until
    the partition's last arrival.  A record is visible to every tick at or
    after its arrival.  Each tick lists the keys of the partition whose
    latest differential (price or volume) is at or above ``threshold``.

    Ticks lie on a fixed grid, so a tick's time follows from its number and
    no tick table is built: each alerting record is expanded to the tick
    numbers between its arrival and its key's next record (at most
    ``deadline_ms / tick_ms`` per record), keeping the work proportional to
    the output.
    """
    all_t = records(trades(spark, base, "seq", "key", "log_partition", "ts",
                           "share_price", "number_shares"))
    clocked = ordered_scan(all_t.withColumn("ts_ms", epoch_ms("ts")), ["log_partition"], "seq",
                           running=[Running("clock", "max", "ts_ms"),
                                    Running("last_ms", "max", "ts_ms", total=True),
                                    Running("_first", "min", F.struct("seq", "ts_ms"), total=True)])
    clocked = clocked.where(F.col("log_partition").isNotNull()).withColumn("start_ms", F.col("_first.ts_ms"))
    late = F.col("clock") - F.col("start_ms") >= deadline_ms
    clocked = cut_lineage(ordered_scan(clocked, ["log_partition"], "seq",
                                       running=[Running("cancel_ms", "min", F.when(late, F.col("clock")), total=True)]))
    elapsed_cancel = F.col("cancel_ms") - F.col("start_ms")
    total = F.when(F.col("cancel_ms").isNotNull(), F.ceil(elapsed_cancel / tick_ms) - 1) \
             .otherwise(F.floor((F.col("last_ms") - F.col("start_ms")) / tick_ms))
    total = F.greatest(total, F.lit(0)).cast("bigint")

    keyed = clocked.where(F.col("key").isNotNull()).withColumn(
        "volume", shares_or_zero().cast("double"))
    diffs = moving_average_differentials(keyed.select(
        "seq", "key", "log_partition", "ts", "share_price", "volume"))
    first_tick = F.greatest(F.lit(1), F.ceil((F.col("clock") - F.col("start_ms")) / tick_ms))
    marks = clocked.select("seq", "start_ms", total.alias("total_ticks"), first_tick.cast("bigint").alias("first_tick"))
    d = cut_lineage(diffs.join(marks, "seq"))
    d = ordered_scan(d, ["log_partition", "key"], "seq",
                     neighbors=[Neighbor("_next", ["first_tick"], "next")])
    last_tick = F.least(F.coalesce(F.col("_next.first_tick") - 1, F.col("total_ticks")),
                        F.col("total_ticks"))
    alert = (F.col("price_differential") >= threshold) | (F.col("share_differential") >= threshold)
    spans = (d.where(alert & (last_tick >= F.col("first_tick")))
              .select("log_partition", "key", "start_ms", "price_differential",
                      "share_differential",
                      F.explode(F.sequence(F.col("first_tick"), last_tick)).alias("tick_no")))
    return spans.select("log_partition",
                        F.timestamp_millis(F.col("start_ms") + F.col("tick_no") * tick_ms)
                         .alias("tick_time"),
                        "key", "price_differential", "share_differential")
