"""Dropping lines that many documents share, while documents arrive in batches.

The number of documents that hold a line is kept in sorted runs.  A batch is
merge-joined with the runs of earlier ones: lines that are known to be common
already are left out, the others become a run of their own.  Two runs of a
level are merged into one of the next, so there are never more runs than the
logarithm of the number of batches.  All runs are dealt into the same buckets
of line hashes and sorted by them; no join shuffles them again.

Lines are compared by 64-bit hashes, without white space at their ends and with
A to Z as lower case.  Empty lines are never common.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_folder
from rivulet.sources.tables import read_table

#: Documents that must hold a line for it to be dropped.
ENOUGH_DOCUMENTS = 10
#: The files of a table are taken in so many batches at most.
BATCHES = 5
SPACE = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column) -> Column:
    """What tells a line from others; null if it is empty."""
    key = F.translate(F.trim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)
    return F.when(key != "", F.xxhash64(key))


class LineRuns:
    """Runs of ``line`` and ``docs`` below ``folder``.

    A run is named for the batches that it covers.  Runs that a larger one
    covers are no longer read, but stay.  Batches can be added in later
    sessions too.  ``buckets`` is fixed by the first run; it defaults to the
    session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, enough: int = ENOUGH_DOCUMENTS,
                 buckets: int | None = None):
        self.spark, self.folder, self.enough = spark, folder, enough
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[tuple[int, int, DataFrame]] = []
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        found = []
        for status in files.listStatus(path) if files.exists(path) else []:
            if files.exists(status.getPath().suffix("/_SUCCESS")):
                first, last, dealt, _ = status.getPath().getName().split("-")
                found.append((int(first), -int(last), int(dealt), status.getPath().toString()))
        for first, last, self.buckets, run in sorted(found):
            if not self.runs or first > self.runs[-1][1]:
                self.runs.append((first, -last, self._opened(run)))

    def _opened(self, path: str) -> DataFrame:
        """A written run with its buckets, which only the catalog can state."""
        name = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {name} (line BIGINT, docs BIGINT) USING parquet "
                       f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return run

    def _write(self, counts: DataFrame, first: int, last: int) -> tuple[int, int, DataFrame]:
        path, name = f"{self.folder}/{first}-{last}-{self.buckets}-{uuid.uuid4().hex}", f"line_run_{uuid.uuid4().hex}"
        counts.select("line", "docs").write.bucketBy(self.buckets, "line").sortBy("line").option("path", path).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")
        return first, last, self._opened(path)

    def _merge_last(self) -> None:
        """Make one run of the last two."""
        (first, _, a), (_, last, b) = self.runs[-2:]
        both = a.join(b.withColumnRenamed("docs", "more"), "line", "full")
        docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
        self.runs[-2:] = [self._write(both.select("line", docs.alias("docs")), first, last)]

    def common(self) -> DataFrame:
        """``line`` of all lines that enough documents hold."""
        while len(self.runs) > 1:
            self._merge_last()
        return self.runs[0][2].where(F.col("docs") >= self.enough).select("line")

    def add(self, docs: DataFrame, text_col: str = "text", number: int | None = None) -> None:
        """Count a batch.  One whose ``number`` (from 0, in order) is known
        already is not counted again."""
        due = self.runs[-1][1] + 1 if self.runs else 0
        if number is not None and number != due:
            if number > due:
                raise ValueError(f"batch {due} is due, not {number}")
            return
        lines = F.array_distinct(F.transform(text_lines(F.col(f"`{text_col}`")), line_hash))
        counts = (docs.select(F.explode(lines).alias("line")).where("line is not null")
                  .groupBy("line").agg(F.count("*").alias("docs")))
        known = F.lit(0)
        for k, (*_, run) in enumerate(self.runs):
            counts = counts.join(run.withColumnRenamed("docs", f"known_{k}"), "line", "left")
            known = known + F.coalesce(f"known_{k}", F.lit(0))
        self.runs.append(self._write(counts.where(known < self.enough), due, due))
        while len(self.runs) > 1 and self.runs[-2][1] - self.runs[-2][0] == self.runs[-1][1] - self.runs[-1][0]:
            self._merge_last()


def without_lines(docs: DataFrame, common: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``deduped``: ``n_lines`` and ``n_dropped`` of
    each text and the ``kept`` lines joined again.

    Where lines fall is found once for each distinct text.  Rows may repeat and
    other columns may have any name; a column ``deduped`` is replaced.
    """
    text = F.col(f"`{text_col}`")
    key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    common = common.select(F.col("line").alias("_line"))
    drops = (docs.where(text.isNotNull())
             .select(key.alias("_text"), F.posexplode(F.transform(text_lines(text), line_hash)).alias("_at", "_line"))
             .where("_line is not null").join(common, "_line", "left_semi")
             .groupBy("_text").agg(F.collect_set("_at").alias("_drop")))
    lines = text_lines(text)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drop"))
    some = F.col("_drop").isNotNull()
    deduped = F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.when(some, F.size("_drop")), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(some, F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n"))
        .otherwise(F.coalesce(text, F.lit(""))).alias("kept"))
    names = [f"`{c}`" for c in docs.columns if c != "deduped"]
    return (docs.withColumn("_text", key).join(drops, "_text", "left").select(*names, deduped.alias("deduped")))


def drop_common_lines(batches: Iterable[DataFrame], docs: DataFrame, folder: str, text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that enough documents of all ``batches`` hold."""
    runs = LineRuns(docs.sparkSession, folder)
    for number, batch in enumerate(batches):
        runs.add(batch, text_col, number)
    if not runs.runs:
        runs.add(docs.limit(0), text_col)
    return without_lines(docs, runs.common(), text_col)


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """All ``documents`` without the lines that at least ten of them share;
    the files of the table are the batches in which they arrived."""
    docs = read_table(spark, base, "documents")
    files = sorted(docs.inputFiles())
    size = max(1, math.ceil(len(files) / BATCHES))
    batches = (spark.read.schema(docs.schema).parquet(*files[at:at + size]) for at in range(0, len(files), size))
    result = drop_common_lines(batches, docs, run_folder(spark, "line_runs"))
    return result.select("doc_id", "deduped.n_lines", "deduped.n_dropped", F.sha2("deduped.kept", 256).alias("kept_sha256"))
