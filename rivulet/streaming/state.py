"""Reading a running aggregate's state instead of recomputing it.

Spark's state data source (``format("statestore")``) reads the state of a
stateful operator at the checkpoint's last committed batch.  For a
streaming aggregate the value columns are the aggregation buffers; for the
sums and counts used here they equal the current results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROLLUP_COLUMNS = ["approved_count", "approved_amount", "rejected_count", "rejected_amount"]


def state_rows(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame:
    return (spark.read.format("statestore").option("operatorId", operator_id)
                 .load(checkpoint))


def rollup_lookup(spark: SparkSession, checkpoint: str, keys: Sequence[str]) -> DataFrame:
    """Current rollup rows for the requested term buckets (absent keys give
    no row); the requested keys are a small literal list, broadcast."""
    st = state_rows(spark, checkpoint)
    key_field = st.schema["key"].dataType.fieldNames()[0]
    # buffers are matched to the output columns by position
    as_rollup = "struct<" + ",".join(f"{c}:{t}" for c, t in zip(
        ROLLUP_COLUMNS, ["bigint", "double", "bigint", "double"])) + ">"
    rows = st.select(F.col("key").getField(key_field).alias("term_bucket"),
                     F.col("value").cast(as_rollup).alias("v")).select("term_bucket", "v.*")
    wanted = spark.createDataFrame([(k,) for k in keys], "term_bucket string")
    return (rows.join(F.broadcast(wanted), "term_bucket")
                .select("term_bucket", F.col("approved_count").cast("bigint"),
                        F.col("approved_amount").cast("double"),
                        F.col("rejected_count").cast("bigint"),
                        F.col("rejected_amount").cast("double")))
