"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Whole epochs of a source come first; the
rest of its budget is filled with the documents of the smallest exponential
keys, ``-ln(u) / quality``, where ``u`` is a hash of the document, so that
better documents come in more often and reruns agree.

Documents are never sorted or shuffled as a whole: counts by key range find
the range in which a source's budget ends, and only that range is sorted to
get the key at which selection stops.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

#: Weights of the sources in order of their names, repeated.
WEIGHTS = (5, 2, 1)
#: Words in the mix as a share of all words.
SHARE = 1.5
#: Most often that a source is repeated.
MOST_EPOCHS = 2
#: Up to so many sources, tables with a row for each are sent to every task.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column, size: Column) -> Column:
    """Half for texts whose words are oddly short or long, else 1."""
    letters = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(letters.between(3, 12), F.lit(1.0)).otherwise(F.lit(0.5))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Targets share ``SHARE`` of all words by weight; none exceeds
    ``MOST_EPOCHS`` times its source, and what is over goes to the others by
    weight.  That is one common factor on the weights: with sources in the
    order in which they reach their limit, the largest factor that the sources
    from there on would get.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(every) - 1) % len(WEIGHTS) + 1)
    limit = F.col("source_size") * MOST_EPOCHS
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight)
            .withColumn("factor", (SHARE * F.sum("source_size").over(everything) - before) / onward)
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("factor").over(everything)))
            .drop("weight", "factor"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        quality: Column | None = None, into: str = "mix") -> DataFrame:
    """All rows of ``docs`` with a struct ``into``: ``size`` (words),
    ``source_size``, ``target``, ``copies`` (times that the mix has the
    document) and ``taken`` (``copies * size``).  A column of that name is
    replaced.

    A null source is a source of its own and comes last.  Null and empty texts
    have size 0.  ``quality`` must be above 0; null counts as 1.  Equal rows
    have equal keys and are taken alike.
    """
    text, source = F.col(f"`{text_col}`"), F.col(f"`{source_col}`")
    size = word_count(text)
    quality = F.coalesce(text_quality(text, size) if quality is None else quality, F.lit(1.0))
    u = (F.pmod(F.xxhash64(F.col(f"`{id_col}`"), text, F.lit(8)), F.lit(1 << 40)) + F.lit(0.5)) / F.lit(float(1 << 40))
    # 1 - exp(-key / 2) keeps the order of the keys, lies between 0 and 1 and
    # is spread about evenly
    place = 1 - F.pow(u, 0.5 / quality)

    rows = docs.select(source.alias("source"), size.alias("size"), place.alias("place"))
    # as many key ranges as documents in a range: neither counts nor sorts grow large
    ranges = max(1, math.isqrt(docs.count()))
    at = F.floor(F.col("place") * ranges).cast("long").alias("at")
    counted = rows.groupBy("source", at).agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = (targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")).checkpoint())

    few = targets.count() <= BROADCAST_SOURCES

    def with_source(table: DataFrame, other: DataFrame) -> DataFrame:
        other = other.withColumnRenamed("source", "_source")
        other = F.broadcast(other) if few else other
        return table.join(other, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    running = Window.partitionBy("source").orderBy("at")
    last = (with_source(counted, targets.select("source", "rest"))
            .withColumn("before", F.sum("size").over(running) - F.col("size"))
            .where("before <= rest and rest < before + size").select("source", "at", "before", "rest"))
    # the document in which the budget ends is taken if that comes nearer to it
    within = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ends = (with_source(rows.withColumn("_at", at), last).where("_at = at")
            .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
            .groupBy("source", "at").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("end"))
            .select("source", F.coalesce("end", F.col("at") / ranges - 1e-15).alias("end")))
    plan = with_source(targets, ends).select(
        F.col("source").alias("_mix_source"), F.struct("source_size", "target", "epochs", "end").alias("_mix"))

    mine = F.col("_mix.epochs") + F.when((F.col("_mix.epochs") < MOST_EPOCHS) & (F.col("_mix_place") <= F.col("_mix.end")), 1).otherwise(0)
    return (docs.withColumns({"_mix_size": size, "_mix_place": place})
            .join(F.broadcast(plan) if few else plan, source.eqNullSafe(F.col("_mix_source")), "left")
            .withColumn(into, F.struct(F.col("_mix_size").alias("size"), F.col("_mix.source_size").alias("source_size"),
                                        F.col("_mix.target").alias("target"), mine.cast("int").alias("copies"),
                                        (mine * F.col("_mix_size")).cast("long").alias("taken")))
            .drop("_mix_size", "_mix_place", "_mix_source", "_mix"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How often the mix takes each of the ``documents``."""
    mixed = mix(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "source", "mix.*")
