"""How late the records of each log arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import epoch_ms, utc_date_of_ts
from rivulet.operators.percentiles import smallest_covering
from rivulet.operators.scans import cut_lineage, stream_time
from rivulet.sources.tables import read_table

LOGS = ("trades", "sensor_readings", "purchases", "coffee_orders", "page_views", "loan_applications", "raw_records")


def stream_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """Records, late records and their lateness per log and UTC day.

    A record is as late as its timestamp is behind the highest one that has
    arrived in its log so far.  A window or join that waits ``p99_lateness_ms``
    beyond its end misses at most one record in a hundred of that day.
    """
    logs = reduce(DataFrame.unionByName, (
        read_table(spark, base, name, ["seq", "ts"]).withColumn("stream", F.lit(name)) for name in LOGS))
    timed = stream_time(logs.select("stream", "seq", utc_date_of_ts("ts").alias("event_day"), epoch_ms("ts").alias("ts_ms")), ["stream"])
    late = cut_lineage(timed.select("stream", "event_day", (F.col("stream_time") - F.col("ts_ms")).alias("lateness_ms")))
    keys = ["stream", "event_day"]
    totals = late.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("lateness_ms") > 0).alias("late_records"),
                                     F.max("lateness_ms").alias("max_lateness_ms"))
    return (totals.join(smallest_covering(late, keys, "lateness_ms", 99, "p99_lateness_ms"), keys)
            .select(*keys, "records", "late_records", "p99_lateness_ms", "max_lateness_ms"))
