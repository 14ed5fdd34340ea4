"""Scheduled stock alerts against a plain-Python replay of each partition."""

import math
from collections import defaultdict, deque

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rivulet.plans import trades
from tests.compare import assert_same_rows, rows_of

LOOKBACK = 20


def replay(base):
    """Records once each, grouped by partition in seq order, with ts in ms."""
    seen, parts = set(), defaultdict(list)
    for r in sorted(pq.read_table(f"{base}/trades.parquet").to_pylist(), key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        r["ts_ms"] = int(r["ts"].timestamp() * 1000)
        parts[r["log_partition"]].append(r)
    return parts


class Performance:
    """Price and volume means over the last 20 records and the latest
    differentials against the mean before each record."""

    def __init__(self):
        self.prices, self.volumes = deque(), deque()
        self.avg_p = self.avg_v = 0.0
        self.diff_p = self.diff_v = None

    @staticmethod
    def _diff(value, avg):
        return (value / avg - 1) * 100 if avg != 0 else 1.0

    @staticmethod
    def _push(values, x):
        values.append(x)
        if len(values) > LOOKBACK:
            values.popleft()
        return sum(values) / len(values) if len(values) == LOOKBACK else 0.0

    def add(self, price, volume):
        self.diff_p = self._diff(price, self.avg_p)
        self.diff_v = self._diff(volume, self.avg_v)
        self.avg_p = self._push(self.prices, price)
        self.avg_v = self._push(self.volumes, volume)


def alerting(store, threshold):
    return [(k, p.diff_p, p.diff_v) for k, p in store.items()
            if p.diff_p >= threshold or p.diff_v >= threshold]


def brute_wall_clock(base, tick_ms=10_000, deadline_ms=900_000, threshold=0.02):
    """Ticks fire every ``tick_ms`` from the first arrival; a tick sees every
    record that arrived at or before it, so it fires just before the first
    record arriving later.  The first record ``deadline_ms`` after the start
    cancels the schedule; without one, ticks run until the last arrival."""
    out = []
    for part, rows in replay(base).items():
        start, clock, store, cancelled, k = rows[0]["ts_ms"], rows[0]["ts_ms"], {}, False, 1
        for r in rows:
            clock = max(clock, r["ts_ms"])
            while not cancelled and start + k * tick_ms < clock:
                out += [(part, start + k * tick_ms, *a) for a in alerting(store, threshold)]
                k += 1
            if clock - start >= deadline_ms:
                cancelled = True
            if r["key"] is not None:
                store.setdefault(r["key"], Performance()).add(
                    r["share_price"], float(r["number_shares"] or 0))
        while not cancelled and start + k * tick_ms <= clock:
            out += [(part, start + k * tick_ms, *a) for a in alerting(store, threshold)]
            k += 1
    return out


def as_ms(df):
    return rows_of(df.withColumn("tick_time", F.unix_millis("tick_time")))


def test_wall_clock_alerts_match_replay(spark, odd):
    got = as_ms(trades.stock_alerts_wall_clock(spark, odd))
    assert_same_rows(got, brute_wall_clock(odd))


def test_wall_clock_alerts_cancel_early(spark, odd):
    """A short deadline cuts the schedule after the first minute."""
    got = as_ms(trades.stock_alerts_wall_clock(spark, odd, deadline_ms=60_000))
    want = brute_wall_clock(odd, deadline_ms=60_000)
    assert_same_rows(got, want)
    # every tick comes before the first record arriving a minute or more
    # after the start, which cancels the schedule
    cancel = {}
    for p, rows in replay(odd).items():
        clock = rows[0]["ts_ms"]
        for r in rows:
            clock = max(clock, r["ts_ms"])
            if clock - rows[0]["ts_ms"] >= 60_000:
                cancel[p] = clock
                break
    assert cancel
    assert all(t < cancel.get(p, float("inf")) for p, t, *_ in got)


def brute_stream_time(base, tick_ms=10_000, threshold=0.02):
    """Stream time is the highest ts so far; the first record fires a tick,
    and so does each record whose stream time enters a later interval
    (counted from the first record's time).  A tick fires after its record."""
    out = []
    for part, rows in replay(base).items():
        first, st, store, last_iv = rows[0]["ts_ms"], None, {}, None
        for r in rows:
            st = r["ts_ms"] if st is None else max(st, r["ts_ms"])
            if r["key"] is not None:
                store.setdefault(r["key"], Performance()).add(
                    r["share_price"], float(r["number_shares"] or 0))
            iv = math.floor((st - first) / tick_ms)
            if last_iv is None or iv > last_iv:
                out += [(part, st, *a) for a in alerting(store, threshold)]
                last_iv = iv
    return out


def test_stream_time_alerts_match_replay(spark, odd):
    got = as_ms(trades.stock_performance_alerts(spark, odd))
    assert_same_rows(got, brute_stream_time(odd))
