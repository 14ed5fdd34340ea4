"""Output layout: which output partition a record goes to.

The placement rules follow the producer-side partitioners of the stream
jobs: equal keys always share a partition, and one key may be reserved for
partition 0.  The hash is Spark's own (64-bit xxHash), evaluated on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.columns import col


def key_partition(key: str | Column, partitions: int) -> Column:
    """Partition ``0 .. partitions-1`` chosen by the key alone; null for a null key."""
    return F.when(col(key).isNotNull(),
                  F.pmod(F.xxhash64(col(key)), F.lit(partitions)).cast("int"))


def reserved_partition(key: str | Column, partitions: int, reserved_key: str = "CUSTOM") -> Column:
    """Partition 0 for ``reserved_key``; other keys hash into ``1 .. partitions-1``.
    A null key cannot be placed and gives null."""
    hashed = (F.pmod(F.xxhash64(col(key)), F.lit(partitions - 1)) + 1).cast("int")
    return (F.when(col(key).isNull(), F.lit(None).cast("int"))
             .when(col(key) == F.lit(reserved_key), F.lit(0))
             .otherwise(hashed))
