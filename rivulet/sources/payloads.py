"""Decoding undecoded log payloads (``key`` and ``value`` as bytes).

JSON is parsed once into Spark's ``VARIANT`` type with ``try_parse_json``;
fields are then read by path with ``try_variant_get``, which also accepts
numbers written as quoted strings.  Everything stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import col, decode_utf8, header_value
from rivulet.sources.tables import read_table, records

JSON_TOPICS = ["user-activity", "school-events", "user-events", "transport-events", "heroes",
               "quote-feed", "fx-payments", "beer-purchases"]


def topic_records(spark: SparkSession, base: str, topic: str, dedupe: bool = True) -> DataFrame:
    """Records of one topic of the raw log (the topic filter reaches the scan)."""
    raw = read_table(spark, base, "raw_records").where(F.col("topic") == F.lit(topic))
    return records(raw) if dedupe else raw


def whole_json(text: str | Column) -> Column:
    """Text parsed as JSON; null unless it is one complete value.

    Spark's parser stops after the first value and ignores what follows, so
    the text must also parse as the only element of an array and as the only
    member of an object, where nothing may follow it.
    """
    t = col(text)
    alone = (F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(t))


def with_json(df: DataFrame, value: str = "value", out: str = "doc") -> DataFrame:
    """Add ``out``: the value parsed as JSON (null for null, non-UTF-8 or
    invalid input) and ``<out>_is_object``."""
    text = decode_utf8(value)
    doc = whole_json(text)
    return (df.withColumn(out, doc)
              .withColumn(f"{out}_is_object",
                          F.coalesce(F.startswith(F.schema_of_variant(F.col(out)), F.lit("OBJECT")),
                                     F.lit(False))))


def is_object(v: str | Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.coalesce(F.startswith(F.schema_of_variant(col(v)), F.lit("OBJECT")), F.lit(False))


def field(doc: str | Column, path: str, dtype: str) -> Column:
    """Field at a JSON path as ``dtype``; null when absent or not convertible."""
    return F.try_variant_get(col(doc), path, dtype)


def json_failure_reason(value: str | Column) -> Column:
    """``encoding`` for bytes that are not UTF-8, ``syntax`` for text that is
    not one JSON value, null for valid JSON and for null values."""
    v = col(value)
    s = v.cast("string")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
             .when(~F.is_valid_utf8(s), F.lit("encoding"))
             .when(whole_json(s).isNull(), F.lit("syntax")))


def header_int(headers: str | Column, name: str) -> Column:
    """First header ``name`` decoded as an integer."""
    return header_value(col(headers), name).cast("string").try_cast("int")
