"""Session helpers: a session configured the way the jobs expect, and the
shared checkpoint folder that streaming jobs and lineage cuts write to."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(app_name: str = "rivulet", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and Arrow enabled.

    On a cluster leave ``master`` unset so spark-submit decides; pass it for
    local runs.  ``shuffle_partitions`` should be sized so one shuffle
    partition is a few hundred MB at the target data size; AQE coalesces
    small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # lineage cuts are reliable checkpoints; let Spark delete each one
        # once nothing refers to it, so long runs do not fill the folder
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ship_library(spark)
    return spark


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Spark's Python workers.

    Pandas UDFs and stateful processors defined here are pickled by
    reference, so every Python worker must import ``rivulet``.  The package
    is zipped once per Spark context on the driver and added with
    ``addPyFile`` (executors fetch it), and the zip is put on the
    ``PYTHONPATH`` that Python functions carry, which the driver-side setup
    of a stateful processor uses.  Where the package is installed on every
    machine this is harmless.

    Rows may hold whole documents, so Arrow batches are kept to about 2 MB
    unless the cluster's configuration states a size.
    """
    sc = spark.sparkContext
    if getattr(sc, "_rivulet_shipped", False):
        return
    if not sc.getConf().contains(_BATCH_BYTES):
        spark.conf.set(_BATCH_BYTES, "2m")
    # an object that repeats a key is complete JSON; its last member counts
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="rivulet-lib-")
    archive = shutil.make_archive(os.path.join(folder, "rivulet"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    sc.addPyFile(archive)
    current = sc.environment.get("PYTHONPATH")
    sc.environment["PYTHONPATH"] = archive if not current else f"{archive}{os.pathsep}{current}"
    sc._rivulet_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, state and compacted tables live below it, so they
    survive the loss of any executor.  Raises when the session names none:
    a machine-local fallback would not survive on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example with SparkContext.setCheckpointDir)")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
