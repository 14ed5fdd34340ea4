"""Rows written to an output for each route."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import ingest
from rivulet.session import checkpoint_root


def only_run(spark, job):
    """The newest run of a job."""
    root = f"{checkpoint_root(spark)}/{job}".removeprefix("file:")
    return max((f"{root}/{run}" for run in os.listdir(root)), key=os.path.getmtime)


def test_events_without_a_member_are_quarantined(spark, odd, tmp_path):
    # every seventh event is replaced by one made up here, without a member
    empty = F.when(F.col("seq") % 7 == 0, F.lit(b'{"key": "k"}')).otherwise(F.col("value"))
    log = spark.read.parquet(f"{odd}/raw_records.parquet").where("topic = 'user-events'")
    log.withColumn("value", empty).write.parquet(f"{tmp_path}/raw_records.parquet")
    events = ingest.user_event_dispatch(spark, str(tmp_path)).collect()
    quarantined = spark.read.parquet(f"{only_run(spark, 'user_events')}/output=quarantined").collect()
    assert {r.seq for r in quarantined} == {r.seq for r in events if r.event_type is None} != set()
