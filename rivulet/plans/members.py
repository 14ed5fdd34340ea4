"""Rewards-member changelog jobs and the joins that read the member table.

``member_changes`` is a changelog keyed by ``member_id``: the last arrival
(highest ``seq``) wins and a tombstone (``deleted``) removes the member.
The versioned view orders each member's changes by event time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import epoch_ms, item_total, null_as_empty, null_as_text, trimmed
from rivulet.operators.joins import next_in_time, temporal_lookup
from rivulet.sources.tables import latest_per_key, read_table, records, table_snapshot

MEMBER_FIELDS = ["first_name", "last_name", "address", "year_joined", "age"]


def member_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "member_changes")


def member_table(changes: DataFrame) -> DataFrame:
    """Current members: last arrival per member, deletions removed."""
    return table_snapshot(changes, ["member_id"], "seq", "deleted",
                          ["member_id", "seq", "ts", *MEMBER_FIELDS, "deleted"]).drop("deleted")


def member_table_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The current rewards-member table."""
    return member_table(member_changes(spark, base)).select(
        "member_id", "seq", "ts", *MEMBER_FIELDS)


def member_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every member version with its validity interval in event time."""
    c = records(member_changes(spark, base).where(F.col("member_id").isNotNull()))
    c = c.withColumn("ts_ms", epoch_ms("ts"))
    n = next_in_time(c, ["member_id"], "ts_ms", "seq", ["ts"], "next")
    return (n.where(~F.col("deleted"))
             .select("seq", "member_id", F.col("ts").alias("valid_from"),
                     F.col("next.ts").alias("valid_to"), *MEMBER_FIELDS))


def member_filtered_table(spark: SparkSession, base: str, letter: str = "g") -> DataFrame:
    """Members whose latest change passes the test (first name contains
    ``letter``); a failing update or a deletion removes the member."""
    c = member_changes(spark, base).where(F.col("member_id").isNotNull())
    latest = latest_per_key(c, ["member_id"], "seq", ["seq", "deleted", "first_name", "last_name"])
    passes = ~F.col("deleted") & F.coalesce(F.col("first_name").contains(letter), F.lit(False))
    return latest.where(passes).select("member_id", "seq", "first_name", "last_name")


def filtered_table_changelog(changes: DataFrame, letter: str = "g") -> DataFrame:
    """The filtered table's changelog: each change either upserts the member
    (passes) or deletes it downstream (fails or is a tombstone)."""
    passes = ~F.col("deleted") & F.coalesce(F.col("first_name").contains(letter), F.lit(False))
    return (changes.where(F.col("member_id").isNotNull())
                   .select("seq", "member_id", (~passes).alias("deleted"),
                           F.when(passes, F.col("first_name")).alias("first_name"),
                           F.when(passes, F.col("last_name")).alias("last_name")))


def member_mapped_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Each member update mapped to a display name; tombstones pass through."""
    c = records(member_changes(spark, base).where(F.col("member_id").isNotNull()))
    name = F.concat(F.upper(trimmed(null_as_empty("first_name"))), F.lit(" "),
                    F.upper(trimmed(null_as_empty("last_name"))))
    return c.select("seq", "member_id", "deleted",
                    F.when(~F.col("deleted"), name).alias("display_name"))


def parity_group(member_id) -> F.Column:
    """'even' or 'odd' by the parity of the id read as an integer, else null."""
    t = trimmed(member_id)
    last = F.substring(t, -1, 1)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"),
                  F.when(last.isin("0", "2", "4", "6", "8"), F.lit("even")).otherwise(F.lit("odd")))


def member_parity_count(spark: SparkSession, base: str) -> DataFrame:
    """Live members per parity group.

    A member's group follows from its id, so the groups ever used are the
    groups of all ids seen; a deletion or re-creation only changes whether
    the member counts, which the table read (last arrival per id) settles.
    """
    c = member_changes(spark, base).where(F.col("member_id").isNotNull())
    latest = latest_per_key(c, ["member_id"], "seq", ["deleted"])
    return (latest.groupBy(parity_group(F.col("member_id")).alias("member_group"))
                  .agg(F.sum(F.when(~F.col("deleted"), 1).otherwise(0)).cast("bigint")
                        .alias("live_members")))


def member_count_deltas(changes: DataFrame) -> DataFrame:
    """The retraction stream behind ``member_parity_count``: for each change,
    -1 for the group the member counted in before and +1 for the group it
    counts in after.  Summing ``delta`` per group gives the live counts at
    any point of the log."""
    from rivulet.operators.scans import Neighbor, ordered_scan
    c = changes.where(F.col("member_id").isNotNull())
    scanned = ordered_scan(c, ["member_id"], "seq", dedupe=True,
                           neighbors=[Neighbor("_prev", ["deleted"], "prev")])
    group = parity_group(F.col("member_id"))
    was_live = F.coalesce(~F.col("_prev.deleted"), F.lit(False))
    is_live = ~F.col("deleted")
    delta = is_live.cast("int") - was_live.cast("int")
    return scanned.select("seq", group.alias("member_group"), delta.alias("delta"))


def purchases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchases")


def member_spend_by_join_year(spark: SparkSession, base: str) -> DataFrame:
    """Retail spend of current members grouped by the year they joined.

    Purchases are first reduced to one row per customer (map-side combined),
    so the join with the member table carries one row per customer.
    """
    p = records(purchases(spark, base).select("seq", "customer_id", "purchased_items"))
    per_customer = (p.groupBy("customer_id")
                     .agg(F.count(F.lit(1)).alias("n"),
                          F.sum(item_total("purchased_items")).alias("spend")))
    m = member_table(member_changes(spark, base)).select("member_id", "year_joined")
    joined = per_customer.join(m, per_customer["customer_id"] == m["member_id"])
    return (joined.groupBy("year_joined")
                  .agg(F.sum("n").cast("bigint").alias("purchase_count"),
                       F.count(F.lit(1)).alias("members"),
                       F.sum("spend").cast("double").alias("spend")))


def click_user_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Page views enriched with the member's name and address current on arrival.

    The deciding change is the last arrival (highest ``seq``) among the
    member's changes dated at or before the view; views of unknown or
    deleted members give no row.
    """
    v = records(read_table(spark, base, "page_views", ["seq", "ts", "user_id", "url"]))
    v = v.withColumn("_member", F.col("user_id").cast("string")).withColumn("ts_ms", epoch_ms("ts"))
    c = records(member_changes(spark, base)).withColumn("ts_ms", epoch_ms("ts"))
    j = temporal_lookup(v, c, event_key="_member", change_key="member_id", event_ms="ts_ms",
                        change_ms="ts_ms", rank=["seq"],
                        values=["deleted", "first_name", "last_name", "address"])
    m = F.col("match")
    text = F.concat(null_as_text(m["first_name"]), F.lit(" "), null_as_text(m["last_name"]),
                    F.lit("@"), null_as_text(m["address"]), F.lit(" clicked "), null_as_text("url"))
    return (j.where(m.isNotNull() & ~m["deleted"])
             .select("seq", "user_id", m["_r0"].alias("member_seq"), text.alias("description")))


def purchase_member_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase with its member's name and join year, null when none."""
    p = records(purchases(spark, base).select("seq", "ts", "customer_id")).withColumn(
        "ts_ms", epoch_ms("ts"))
    c = records(member_changes(spark, base)).withColumn("ts_ms", epoch_ms("ts"))
    j = temporal_lookup(p, c, event_key="customer_id", change_key="member_id", event_ms="ts_ms",
                        change_ms="ts_ms", rank=["seq"],
                        values=["deleted", "first_name", "last_name", "year_joined"])
    m = F.col("match")
    ok = m.isNotNull() & ~m["deleted"]
    name = F.concat(null_as_empty(m["first_name"]), F.lit(" "), null_as_empty(m["last_name"]))
    return j.select("seq", "customer_id", F.when(ok, name).alias("member_name"),
                    F.when(ok, m["year_joined"]).alias("year_joined"))


def purchase_member_asof_join(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase with the member version valid at its event time."""
    p = records(purchases(spark, base).select("seq", "ts", "customer_id")).withColumn(
        "ts_ms", epoch_ms("ts"))
    c = records(member_changes(spark, base)).withColumn("ts_ms", epoch_ms("ts"))
    j = temporal_lookup(p, c, event_key="customer_id", change_key="member_id", event_ms="ts_ms",
                        change_ms="ts_ms", rank=["ts_ms", "seq"],
                        values=["deleted", "address", "year_joined"])
    m = F.col("match")
    return (j.where(m.isNotNull() & ~m["deleted"])
             .select("seq", "customer_id", m["_r1"].alias("member_seq"),
                     m["address"].alias("address"), m["year_joined"].alias("year_joined")))
