"""Streaming jobs over the tables split into several files, so each run
sees several micro-batches; a second run from the same checkpoint checks
restarts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.compare import assert_same_rows, rows_of


def split_table(src_base, name, dest_base, parts, first=None, mixed=False):
    """Copy table ``name`` into ``dest_base/name/`` as ``parts`` files in seq
    order; only the first ``first`` files when given.  With ``mixed`` each
    file holds records from the whole log."""
    t = pq.read_table(f"{src_base}/{name}.parquet").sort_by("seq")
    folder = os.path.join(dest_base, name)
    os.makedirs(folder, exist_ok=True)
    n = t.num_rows
    if mixed:
        t = t.take(sorted(range(n), key=lambda k: (k * 7919 % parts, k)))
    for i in range(parts if first is None else first):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return dest_base


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


def test_upsert_table_writes_in_proportion_to_changes(spark, work):
    from rivulet.streaming.sinks import UpsertTable
    table = UpsertTable(f"{work}/t", ["k"], "seq", "deleted")
    schema = "k string, seq long, v int, deleted boolean"
    first = [(f"k{i}", i, i, False) for i in range(40)] + [(None, 99, 0, False)]
    table.add(spark.createDataFrame(first, schema), 0)
    # one key updated, one deleted; the batch is replayed
    second = spark.createDataFrame([("k3", 100, -3, False), ("k7", 101, None, True)], schema)
    table.add(second, 1)
    table.add(second, 1)
    table.add(spark.createDataFrame([("k7", 50, 7, False), ("k8", 102, 8, False)], schema), 2)
    want = [(f"k{i}", i, i) for i in range(40) if i not in (3, 7, 8)] + [("k3", 100, -3), ("k8", 102, 8)]
    assert_same_rows(rows_of(table.current(spark).select("k", "seq", "v")), want)
    assert sorted(os.listdir(f"{work}/t/runs")) == ["0-0", "0-1", "1-1", "2-2"]
    assert spark.read.parquet(f"{work}/t/runs/2-2").count() == 2
    # without the merged run its parts are read
    os.rename(f"{work}/t/runs/0-1/_SUCCESS", f"{work}/t/runs/0-1/unfinished")
    assert_same_rows(rows_of(table.current(spark).select("k", "seq", "v")), want)


def exact_window_counts(odd):
    seen, counts = set(), {}
    for r in pq.read_table(f"{odd}/sensor_readings.parquet").to_pylist():
        if r["seq"] in seen or r["key"] is None or r["ts"] is None:
            continue
        seen.add(r["seq"])
        start = int(r["ts"].timestamp() * 1000) // 60_000 * 60_000
        counts[(r["key"], start)] = counts.get((r["key"], start), 0) + 1
    return {k: (k[0], k[1], k[1] + 60_000, n) for k, n in counts.items()}
