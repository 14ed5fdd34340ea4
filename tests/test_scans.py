"""Ordered scans on a made-up log where one key holds most rows and one
record is delivered many times."""

import random

from pyspark.sql import functions as F

from rivulet.operators.scans import Neighbor, Running, ordered_scan
from tests.compare import assert_same_rows, rows_of


def make_rows():
    rng = random.Random(7)
    rows = []
    for seq in range(3000):
        key = "hot" if rng.random() < 0.8 else rng.choice(["a", "b", "c", None])
        value = None if rng.random() < 0.05 else rng.randint(-50, 50)
        rows.append((seq, key, value))
    # one record delivered two hundred times
    rows += [rows[1234]] * 200
    rng.shuffle(rows)
    return rows


def expected(rows):
    by_key = {}
    for seq, key, value in sorted(set(rows)):
        by_key.setdefault(key, []).append((seq, value))
    out = []
    for key, items in by_key.items():
        total, best, count = None, None, 0
        for i, (seq, value) in enumerate(items):
            if value is not None:
                total = value if total is None else total + value
                best = value if best is None else max(best, value)
            count += 1
            prev = items[i - 1][0] if i else None
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            out.append((seq, key, value, total, best, count, prev, nxt))
    return out


def test_totals_cover_the_whole_key(spark):
    rows = sorted(set(make_rows()), key=lambda r: r[0])
    df = spark.createDataFrame(rows, "seq long, key string, value int").where("key is not null")
    scanned = ordered_scan(df, ["key"], "seq", span=64,
                           running=[Running("n", "count", total=True), Running("best", "max", "value", total=True),
                                    Running("first", "min", F.struct("seq", "value"), total=True)])
    by_key = {}
    for seq, key, value in rows:
        by_key.setdefault(key, []).append((seq, value))
    exp = [(seq, key, len(by_key[key]), max(v for _, v in by_key[key] if v is not None), by_key[key][0][0])
           for seq, key, _ in rows if key is not None]
    assert_same_rows(rows_of(scanned.select("seq", "key", F.col("n").cast("long"), "best", F.col("first.seq"))), exp)


def test_hot_key_scan_matches_sequential(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "seq long, key string, value int")
    scanned = ordered_scan(df, ["key"], "seq", dedupe=True, null_safe_keys=True, span=64,
                           running=[Running("total", "sum", "value"),
                                    Running("best", "max", "value"),
                                    Running("n", "count")],
                           neighbors=[Neighbor("prev", ["seq"], "prev"),
                                      Neighbor("next", ["seq"], "next")])
    got = scanned.select("seq", "key", "value", "total", "best", F.col("n").cast("long"),
                         F.col("prev.seq"), F.col("next.seq"))
    assert_same_rows(rows_of(got), expected(rows))
    # the hot key is split over many tasks rather than held by one; run-time
    # coalescing of small partitions is switched off to see the split
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(conf)
    spark.conf.set(conf, "false")
    try:
        parts = (scanned.where(F.col("key") == "hot")
                        .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        spark.conf.set(conf, old)
    assert parts > 1
