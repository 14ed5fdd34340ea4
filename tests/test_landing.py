"""The raw log landed with quarantine, and profiles read while a stream runs."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.plans import ingest
from rivulet.sources.payloads import JSON_TOPICS


def profiles(spark, base):
    found = defaultdict(lambda: [0, 0, 0, 0.0, None, None])
    for r in ingest.user_event_dispatch(spark, base).where("event_type is not null and user_id is not null").collect():
        own = found[r.user_id]
        own[["login", "search", "purchase"].index(r.event_type)] += 1
        own[3] += r.amount or 0
        if r.event_ms is not None:
            own[4] = r.event_ms if own[4] is None else min(own[4], r.event_ms)
            own[5] = r.event_ms if own[5] is None else max(own[5], r.event_ms)
    return [(user, *own) for user, own in found.items()]


def test_student_ids_are_numbers(spark, tmp_path):
    # made-up events
    ids = {1: "7", 2: '"8"', 3: "true", 4: "null", 5: '"x"'}
    rows = [(seq, "school-events", f'{{"event": {{"student": {{"id": {i}}}}}}}'.encode()) for seq, i in ids.items()]
    spark.createDataFrame(rows, "seq long, topic string, value binary").write.parquet(f"{tmp_path}/raw_records.parquet")
    found = {r.seq: r.student_id for r in ingest.school_event_fields(spark, str(tmp_path)).collect()}
    assert found == {1: 7, 2: 8, 3: None, 4: None, 5: None}
