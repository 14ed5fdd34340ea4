"""A time-limited, size-capped buffer of keyed updates, replayed in parallel.

Updates to windowed keys are held before they are passed on.  An entry is
held under its key with the time it was first held; a later update to a
held key replaces the value but keeps that time.  After each update the
buffer releases, oldest first, every entry held ``limit_ms`` or more before
the current stream time, and then, while it holds more than
``max_entries``, the oldest entries early.  The cap spans all keys of a
source partition, so the buffer is sequential per partition.

A partition's updates are cut into blocks of ``rows_per_block`` positions
that run in parallel, each in one ``applyInPandas`` group.  A block first
replays the last ``halo_rows`` updates of the block before it from an empty
buffer (warm-up, nothing emitted) and records the buffer it reaches; it
then replays its own updates and records the buffer at its end.  Block 0
starts from the true, empty buffer.  Where a block's warm-up buffer equals
the end buffer of the block before, its replay is exact; where it differs,
the block is replayed again starting from that end buffer, and the check is
repeated until every boundary agrees.  Only disagreeing blocks are re-run,
the intermediate results are checkpointed to cut lineage, and no group ever
holds more than one block plus its halo.
"""

from __future__ import annotations

import heapq
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scans import Running, ordered_scan

ROWS_PER_BLOCK = 1 << 20
HALO_ROWS = 1 << 14

OUTPUT_SCHEMA = ("kind string, log_partition int, blk bigint, seq bigint, key string, "
                 "window_start bigint, value bigint, release string, state string")


def _replay(rows: pd.DataFrame, init: str | None, limit_ms: int, max_entries: int,
            partition, blk) -> pd.DataFrame:
    held: dict[tuple[str, int], list] = {}
    order: list[tuple[int, str, int]] = []
    if init:
        for t, k, w, v in json.loads(init):
            held[(k, w)] = [t, v]
            order.append((t, k, w))
        heapq.heapify(order)
    out = []

    def snapshot(kind):
        state = json.dumps(sorted([t, k, w, v] for (k, w), (t, v) in held.items()))
        out.append((kind, partition, blk, None, None, None, None, None, state))

    def release(seq, reason, emit):
        t, k, w = heapq.heappop(order)
        _, v = held.pop((k, w))
        if emit:
            out.append(("emit", partition, blk, seq, k, w, v, reason, None))

    rows = rows.sort_values("seq")
    halo = rows["halo"].to_numpy()
    if init is not None:
        snapshot("start_given")
    elif not halo.any():
        snapshot("start")
    warm = bool(halo.any())
    for seq, k, w, v, t, st, h in zip(rows["seq"].to_numpy(), rows["key"].to_numpy(),
                                      rows["window_start"].to_numpy(), rows["value"].to_numpy(),
                                      rows["entry_time"].to_numpy(), rows["stream_time"].to_numpy(),
                                      halo):
        if warm and not h:
            snapshot("start")
            warm = False
        entry = held.get((k, int(w)))
        if entry is None:
            held[(k, int(w))] = [int(t), int(v)]
            heapq.heappush(order, (int(t), k, int(w)))
        else:
            entry[1] = int(v)
        expiry = int(st) - limit_ms
        while order and order[0][0] <= expiry:
            release(int(seq), "time_limit", not h)
        while len(held) > max_entries:
            release(int(seq), "buffer_full", not h)
    if warm:
        snapshot("start")
    snapshot("end")
    return pd.DataFrame(out, columns=["kind", "log_partition", "blk", "seq", "key",
                                      "window_start", "value", "release", "state"])


def _block_function(limit_ms: int, max_entries: int):
    def run(key, rows: pd.DataFrame, inits: pd.DataFrame) -> pd.DataFrame:
        partition, blk = int(key[0]), int(key[1])
        init = inits["state"].iloc[0] if len(inits) else None
        return _replay(rows, init, limit_ms, max_entries, partition, blk)
    return run


def release_buffer(updates: DataFrame, limit_ms: int, max_entries: int,
                   rows_per_block: int = ROWS_PER_BLOCK,
                   halo_rows: int = HALO_ROWS) -> DataFrame:
    """Releases of the buffer described in the module doc.

    ``updates`` holds one row per update with ``log_partition`` (int),
    ``seq`` (arrival order), ``key`` (string), ``window_start`` (bigint),
    ``value`` (bigint, the entry's new value) and ``entry_time`` (bigint ms,
    the update's own time, used when the key is not held).  Stream time is
    the running maximum of ``entry_time`` per partition.  Returns
    ``log_partition, key, window_start, value, released_at_seq, release``
    where ``release`` is ``time_limit`` or ``buffer_full``.
    """
    if halo_rows >= rows_per_block:
        raise ValueError("halo_rows must be smaller than rows_per_block")
    spark = updates.sparkSession
    timed = ordered_scan(updates, ["log_partition"], "seq", dedupe=False,
                         running=[Running("stream_time", "max", "entry_time"),
                                  Running("_pos", "count")])
    blk = F.floor((F.col("_pos") - 1) / rows_per_block).cast("bigint")
    own = timed.withColumn("blk", blk).withColumn("halo", F.lit(False))
    offset = (F.col("_pos") - 1) - F.col("blk") * rows_per_block
    halo = (own.where(offset >= rows_per_block - halo_rows)
               .withColumn("blk", F.col("blk") + 1).withColumn("halo", F.lit(True)))
    cols = ["log_partition", "blk", "seq", "key", "window_start", "value", "entry_time",
            "stream_time", "halo"]
    # the block input is read by every pass; a reliable checkpoint keeps
    # re-runs from recomputing the scans
    blocked = own.select(*cols).unionByName(halo.select(*cols)).checkpoint()
    run = _block_function(limit_ms, max_entries)
    no_init = spark.createDataFrame([], "log_partition int, blk bigint, state string")

    def replay(rows: DataFrame, inits: DataFrame) -> DataFrame:
        return (rows.groupBy("log_partition", "blk")
                    .cogroup(inits.groupBy("log_partition", "blk"))
                    .applyInPandas(run, OUTPUT_SCHEMA))

    result = replay(blocked, no_init).checkpoint()
    while True:
        ends = (result.where(F.col("kind") == "end")
                      .select("log_partition", (F.col("blk") + 1).alias("blk"),
                              F.col("state").alias("prev_end")))
        starts = result.where(F.col("kind").isin("start", "start_given")).select(
            "log_partition", "blk", F.col("state").alias("start"))
        bad = (starts.join(ends, ["log_partition", "blk"])
                     .where(F.col("start") != F.col("prev_end"))
                     .select("log_partition", "blk", F.col("prev_end").alias("state"))
                     .checkpoint())
        if bad.isEmpty():
            break
        keys = bad.select("log_partition", "blk")
        rerun_rows = blocked.where(~F.col("halo")).join(keys, ["log_partition", "blk"], "left_semi")
        redone = replay(rerun_rows, bad)
        result = (result.join(keys, ["log_partition", "blk"], "left_anti")
                        .unionByName(redone).checkpoint())
    return (result.where(F.col("kind") == "emit")
                  .select("log_partition", "key", "window_start", "value",
                          F.col("seq").alias("released_at_seq"), "release"))
