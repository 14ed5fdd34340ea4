"""Incremental capture of a table whose timestamp column is set on every
insert and update (timestamp mode).

A run reads ``last < ts <= high``.  On a Parquet table the bounds are
pushed into the scan; on a database table ``jdbc_capture`` turns them into
the query's WHERE clause and splits the range over partitions.  Each
run adds its mark to a small table under the job's folder, only after the
captured rows were written, so a failed run is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def captured_between(df: DataFrame, ts: str, last: dt.datetime | None,
                     high: dt.datetime | None) -> DataFrame:
    """Rows with ``last < ts <= high`` (an open bound when None)."""
    out = df
    if last is not None:
        out = out.where(F.col(ts) > F.lit(last))
    if high is not None:
        out = out.where(F.col(ts) <= F.lit(high))
    return out


def jdbc_capture(spark: SparkSession, url: str, table: str, ts: str, last: dt.datetime,
                 high: dt.datetime, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """The same capture from a database table, read in ``partitions`` ranges of ``ts``."""
    span = (high - last) / partitions
    bounds = [last + span * i for i in range(partitions + 1)]
    preds = [f"{ts} > TIMESTAMP '{bounds[i]:%Y-%m-%d %H:%M:%S.%f}' AND "
             f"{ts} <= TIMESTAMP '{bounds[i + 1]:%Y-%m-%d %H:%M:%S.%f}'" for i in range(partitions)]
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


def read_mark(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The highest mark that a run saved, or None before the first.  A mark
    that cannot be read is an error, not a first run."""
    try:
        marks = spark.read.schema("high timestamp").parquet(f"{folder}/mark")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return marks.agg(F.max("high")).first()[0]


def save_mark(spark: SparkSession, folder: str, high: dt.datetime) -> None:
    """Add the mark of a run to those of earlier runs."""
    spark.createDataFrame([(high,)], "high timestamp").coalesce(1).write.mode("append").parquet(f"{folder}/mark")


def capture_run(spark: SparkSession, source: DataFrame, ts: str, folder: str, high: dt.datetime,
                transform=lambda d: d, initial: dt.datetime | None = None) -> DataFrame:
    """One incremental run: read after the saved mark up to ``high``,
    transform (mask) and append to ``folder/changes``, then save ``high``."""
    last = read_mark(spark, folder) or initial
    rows = transform(captured_between(source, ts, last, high))
    rows.write.mode("append").parquet(f"{folder}/changes")
    save_mark(spark, folder, high)
    return spark.read.parquet(f"{folder}/changes")
