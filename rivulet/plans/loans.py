"""Loan application jobs: decisions by debt ratio and rating, routing, a
repeatable review sample and the rollup by term bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_folder
from rivulet.sources.outputs import write_outputs
from rivulet.sources.tables import read_table, records

# Decision rules: (highest debt ratio, rating that must be exceeded).
TOPOLOGY_RULE = (0.49, 550)
LISTENER_RULE = (0.33, 650)
# Review sample: a draw 0..99 above this value is copied (24 percent).
REVIEW_ABOVE = 75
# Term buckets: upper bounds (inclusive) in months, then the open bucket.
TERM_BUCKETS = [(10, "SHORT"), (15, "SHORT-MID"), (19, "MID-LONG")]
OPEN_BUCKET = "LONG"


def applications(spark: SparkSession, base: str) -> DataFrame:
    return records(read_table(spark, base, "loan_applications"))


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def debt_ratio() -> Column:
    """``(debt/12 + amount/(term*12)) / (income/12)`` with nulls as 0; null
    when the result is not a finite number (e.g. a zero term or income)."""
    monthly_debt = _num("reported_debt") / 12
    monthly_loan = F.try_divide(_num("amount_requested"), _num("term") * 12)
    r = F.try_divide(monthly_debt + monthly_loan, _num("reported_income") / 12)
    finite = ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    return F.when(r.isNotNull() & finite, r)


def decide(df: DataFrame, rule: tuple[float, int] = TOPOLOGY_RULE) -> DataFrame:
    """Add ``ratio``, ``approved`` and ``route``; the input's flag is ignored."""
    max_ratio, min_rating = rule
    rating = F.coalesce(F.col("credit_rating"), F.lit(0))
    d = df.withColumn("ratio", debt_ratio())
    ok = F.col("ratio").isNotNull() & (F.col("ratio") <= max_ratio) & (rating > min_rating)
    return (d.withColumn("approved", ok)
             .withColumn("route", F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected"))))


def loan_application_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Each application written, with its decision, to the accepted or rejected output."""
    written = write_outputs(decide(applications(spark, base)), run_folder(spark, "loan_decisions"), "route")
    return written.select("seq", "customer_id", "ratio", "approved", "route")


def loan_listener_decisions(spark: SparkSession, base: str) -> DataFrame:
    """The same by the stricter rule of the listener."""
    written = write_outputs(decide(applications(spark, base), LISTENER_RULE), run_folder(spark, "loan_listener"), "route")
    return written.select("seq", "customer_id", "ratio", "approved", "route")


def review_draw(seq: str = "seq") -> Column:
    """A draw 0..99 that depends only on the record's ``seq`` (64-bit xxHash),
    so reruns and retries choose the same records."""
    return F.pmod(F.xxhash64(F.col(seq)), F.lit(100))


def loan_qa_sample(spark: SparkSession, base: str) -> DataFrame:
    """Which applications are reviewed; those are written to the review output."""
    a = applications(spark, base)
    write_outputs(a.where(review_draw() > REVIEW_ABOVE), run_folder(spark, "loan_review"))
    return a.select("seq", (review_draw() > REVIEW_ABOVE).alias("qa_review"))


def term_bucket(term: str = "term") -> Column:
    t = F.coalesce(F.col(term), F.lit(0))
    expr = None
    for bound, name in TERM_BUCKETS:
        expr = F.when(t <= bound, F.lit(name)) if expr is None else expr.when(t <= bound, F.lit(name))
    return expr.otherwise(F.lit(OPEN_BUCKET))


def rollup(decided: DataFrame) -> DataFrame:
    """Approved and rejected counts and amounts per term bucket; usable on a
    batch or a streaming frame."""
    amount = _num("amount_requested")
    ok = F.col("approved")
    return (decided.groupBy(term_bucket().alias("term_bucket"))
                   .agg(F.count_if(ok).alias("approved_count"),
                        F.sum(F.when(ok, amount).otherwise(F.lit(0.0))).alias("approved_amount"),
                        F.count_if(~ok).alias("rejected_count"),
                        F.sum(F.when(~ok, amount).otherwise(F.lit(0.0))).alias("rejected_amount")))


def loan_term_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rollup(decide(applications(spark, base)))
