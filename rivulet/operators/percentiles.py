"""Exact percentiles of large groups without sorting them.

A window that sorts a group's values puts the group into one task.  Here the
values are counted first, and the range that holds the percentile is narrowed
``BITS`` bits at a time: each step counts at most ``2 ** BITS`` ranges a group
and keeps one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scans import cut_lineage

#: Bits of the value that one step settles.
BITS = 10


def smallest_covering(values: DataFrame, keys: Sequence[str], value: str, percent: int, out: str) -> DataFrame:
    """For each group of ``keys`` the smallest ``value`` that at least
    ``percent`` (1 to 100) percent of the group's rows do not exceed, as ``out``.

    Values are whole numbers from 0 on; null values are left out, and so are
    groups that have no others.  Keys must not be null.
    """
    keys = list(keys)
    counts = cut_lineage(values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("bigint").alias("_value"))
                         .agg(F.count(F.lit(1)).alias("_n")))
    highest = counts.agg(F.max("_value")).first()[0] or 0
    needed = F.floor((F.sum("_n") * percent + 99) / 100).cast("bigint")
    # a range is all values with the same upper bits; the first one holds every value
    state = counts.groupBy(*keys).agg(needed.alias("_needed")).withColumn("_range", F.lit(0).cast("bigint"))
    upto = Window.partitionBy(*keys).orderBy("_next")
    for step in reversed(range(max(1, -(-highest.bit_length() // BITS)))):
        inside = (counts.join(state, keys).where(F.shiftright("_value", (step + 1) * BITS) == F.col("_range"))
                  .groupBy(*keys, "_needed", F.shiftright("_value", step * BITS).alias("_next")).agg(F.sum("_n").alias("_n")))
        state = (inside.withColumn("_upto", F.sum("_n").over(upto))
                 .where("_upto >= _needed and _upto - _n < _needed")
                 .select(*keys, (F.col("_needed") - F.col("_upto") + F.col("_n")).alias("_needed"), F.col("_next").alias("_range")))
    return state.select(*keys, F.col("_range").alias(out))
