"""Reading tables as streams and running queries to completion.

A log table is read with the file stream source: the folder is the source
path and ``pathGlobFilter`` selects the table's files, so new files that
land beside it are picked up by later triggers.  ``max_files`` bounds each
micro-batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.sources.tables import table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any scheme)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None,
                pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``base`` with the
    table's declared schema.  ``base`` may hold one ``<name>.parquet`` file,
    or a folder of part files named ``<name>.parquet`` or ``<name>``."""
    folder = base.rstrip("/")
    single = table_path(base, name)
    parts = next((p for p in (single, f"{folder}/{name}") if is_folder(spark, p)), None)
    if parts:
        folder, glob = parts, pattern or "*.parquet"
        schema = spark.read.parquet(folder).schema
    else:
        glob = pattern or posixpath.basename(single)
        schema = spark.read.parquet(single).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB, on local disk and in the
    checkpoint, instead of in memory.  A query takes over the settings when it
    starts; the session gets its own back."""
    conf = SparkSession.getActiveSession().conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now from the checkpoint's position, in
    as many micro-batches as the source limits allow, then stop."""
    q = start(writer.trigger(availableNow=True), checkpoint)
    q.awaitTermination()
    return q


def distinct_records(stream: DataFrame, within: str | None = None, ts: str = "ts") -> DataFrame:
    """Drop later copies of a record (rows sharing ``seq``) from a stream.

    Without ``within`` the de-duplication is exact across all micro-batches
    and restarts, and its state holds every ``seq`` seen, growing with the
    log.  With ``within`` (a delay such as ``"1 hour"``) the stream gets a
    watermark of that delay on ``ts`` and ``dropDuplicatesWithinWatermark``
    keeps each ``seq`` only until the watermark passes it: state stays
    bounded, copies arriving within the delay are removed, and records
    older than the watermark are dropped as late.
    """
    if within is None:
        return stream.dropDuplicates(["seq"])
    return stream.withWatermark(ts, within).dropDuplicatesWithinWatermark(["seq"])
