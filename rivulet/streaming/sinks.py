"""Idempotent micro-batch sinks.

``foreachBatch`` runs a batch function with the batch id.  A replay after a
failure calls it again with the same id and the same rows, so every output
of a batch is written to its own ``batch_id=<n>`` folder with overwrite:
the replay replaces what a failed attempt left instead of adding to it.

Tables that a stream keeps current are ``RunTable``s: each batch appends a run
of its own changes, and runs are merged now and then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import latest_per_key
from rivulet.streaming.io import filesystem as _fs


def batch_folders(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the complete batch folders (``_SUCCESS`` present) under ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<n>`` (overwrite)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All committed batches of an idempotent sink."""
    return spark.read.option("basePath", folder).parquet(
        *[f"{folder}/batch_id={i}" for i in batch_folders(spark, folder)])


def fan_out(outputs: dict[str, Callable[[DataFrame], DataFrame]], folder: str,
            prepare: Callable[[DataFrame], DataFrame] = lambda d: d):
    """Batch function writing several outputs from one prepared batch; the
    prepared rows are persisted so each output reuses them."""
    def run(batch: DataFrame, batch_id: int) -> None:
        ready = prepare(batch).persist()
        try:
            for name, make in outputs.items():
                write_batch(make(ready), f"{folder}/{name}", batch_id)
        finally:
            ready.unpersist()
    return run


class RunTable:
    """A table kept current from the changes of micro-batches.

    Batch ``n`` writes its changes as run ``n-n``.  Whenever ``n + 1`` is a
    multiple of a power of two, the runs of so many last batches are merged into
    one.  A change is thus written again as often as the number of batches
    doubles, and a reader merges only a few runs.  A batch that is replayed
    writes the same runs again.  Runs that a longer one covers stay, so readers
    that still use them are not disturbed.

    ``merge`` reduces changes to one row for each key, and gives the same
    whether it is applied to all rows or to merged parts of them.
    """

    def __init__(self, folder: str, merge: Callable[[DataFrame], DataFrame]):
        self.folder, self.merge = folder.rstrip("/"), merge

    def runs(self, spark: SparkSession, first: int = 0, last: int | None = None, longest: int | None = None) -> list[str]:
        """Complete runs that cover the batches from ``first`` to ``last``,
        the longest first choice among those of at most ``longest`` batches."""
        fs, root = _fs(spark, f"{self.folder}/runs")
        found = []
        for status in fs.listStatus(root) if fs.exists(root) else []:
            a, b = map(int, status.getPath().getName().split("-"))
            within = a >= first and (last is None or b <= last) and (longest is None or b - a < longest)
            if within and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append((a, -b, status.getPath().toString()))
        chosen, covered = [], first - 1
        for a, minus_b, path in sorted(found):
            if a > covered:
                chosen.append(path)
                covered = -minus_b
        return chosen

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes of a batch, then merge runs that are due."""
        spark, size = changes.sparkSession, 1
        rows = self.merge(changes)
        while True:
            rows.write.mode("overwrite").parquet(f"{self.folder}/runs/{batch_id + 1 - size}-{batch_id}")
            if (batch_id + 1) % (2 * size):
                return
            parts = self.runs(spark, batch_id + 1 - 2 * size, batch_id, size)
            rows, size = self.merge(self._read(spark, parts)), 2 * size

    @staticmethod
    def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.parquet(*paths)

    def current(self, spark: SparkSession) -> DataFrame:
        """The table after all complete batches."""
        paths = self.runs(spark)
        if not paths:
            raise FileNotFoundError(f"no batch has been written under {self.folder}")
        return self.merge(self._read(spark, paths))


class UpsertTable(RunTable):
    """A keyed table: the last arrival of a key wins, tombstones remove it, and
    changes without a key are left out."""

    def __init__(self, folder: str, keys: Sequence[str], order: str = "seq", deleted: str | None = "deleted"):
        self.keys, self.order, self.deleted = list(keys), order, deleted
        super().__init__(folder, lambda rows: latest_per_key(rows.dropna(subset=self.keys), self.keys, self.order))

    def batch_function(self) -> Callable[[DataFrame, int], None]:
        return self.add

    def current(self, spark: SparkSession) -> DataFrame:
        rows = super().current(spark)
        return rows.where(~F.coalesce(F.col(self.deleted), F.lit(False))).drop(self.deleted) if self.deleted else rows
