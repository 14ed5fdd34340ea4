"""Student change capture and the search-index upsert built from it.

The source is a database table whose ``ts`` is set on insert and update.
Each run reads only rows with ``last < ts <= high`` (the timestamp mode of
an incremental source; deletions are never seen), masks the SSN before
anything is written, and saves ``high`` as the next run's mark after the
write succeeded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.incremental import captured_between
from rivulet.sources.tables import read_table

MASKED_SSN = "xxx-xx-xxxx"
DEFAULT_LAST = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
DEFAULT_HIGH = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)
COLUMNS = ["key", "ssn", "email", "full_name", "address", "state", "major", "overnight",
           "preferences", "ts"]


def keyed_and_masked(rows: DataFrame) -> DataFrame:
    """Captured rows keyed by user name, SSN replaced by a constant."""
    return rows.select(F.col("user_name").alias("key"), F.lit(MASKED_SSN).alias("ssn"),
                       *[c for c in COLUMNS if c not in ("key", "ssn")])


def student_change_capture(spark: SparkSession, base: str, last: dt.datetime = DEFAULT_LAST,
                           high: dt.datetime = DEFAULT_HIGH) -> DataFrame:
    """Rows inserted or updated after ``last`` up to ``high``."""
    students = read_table(spark, base, "students")
    return keyed_and_masked(captured_between(students, "ts", last, high))


def search_index(captured: DataFrame) -> DataFrame:
    """Upsert by document id (the key): the record with the latest ``ts`` wins."""
    latest = F.max_by(F.struct("ssn", "email", "full_name", "major", "ts"), F.col("ts"))
    return captured.groupBy("key").agg(latest.alias("d")).select("key", "d.*")


def student_search_index_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The index after every capture run from the earliest to the latest row."""
    students = read_table(spark, base, "students")
    return search_index(keyed_and_masked(captured_between(students, "ts", None, None)))
