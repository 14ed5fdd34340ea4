"""Column helpers shared by the jobs.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money arithmetic: prices carry at most a few decimals, so sums are
# done in decimal and reported as double.
MONEY = "decimal(38,6)"

MS_PER_DAY = 86_400_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A double amount as an exact decimal (null when it cannot be held)."""
    return col(c).try_cast(MONEY)


def item_total(items: str | Column = "purchased_items") -> Column:
    """Exact sum over items of quantity times price; null fields count as 0
    (the wire format's defaults) and an empty or null list gives 0."""
    zero = F.lit(0).cast(MONEY)

    def add(acc: Column, x: Column) -> Column:
        q = F.coalesce(x["quantity"], F.lit(0)).cast(MONEY)
        p = F.coalesce(money(x["price"]), zero)
        return (acc + (q * p).cast(MONEY)).cast(MONEY)

    return F.coalesce(F.aggregate(col(items), zero, add), zero)


def item_units(items: str | Column = "purchased_items") -> Column:
    """Sum of item quantities, nulls as 0."""
    return F.coalesce(
        F.aggregate(col(items), F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("bigint")),
        F.lit(0).cast("bigint"))


def epoch_ms(ts: str | Column) -> Column:
    """Timestamp to epoch milliseconds (time-zone independent)."""
    return F.unix_millis(col(ts))


def utc_date_of_ts(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(col(ts)) / MS_PER_DAY).cast("int"))


def utc_date_of_ms(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(col(ms) / MS_PER_DAY).cast("int"))


def parse_utc(text: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text with ``pattern`` as UTC; null when it does not match."""
    return F.try_to_timestamp(F.concat(col(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def mask_card(card: str | Column) -> Column:
    """``xxxx-xxxx-xxxx-`` plus the last four characters of the group after
    the last dash (of the whole number when it has none); null stays null."""
    last_group = F.substring_index(col(card), "-", -1)
    return F.when(col(card).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("xxxx-xxxx-xxxx-"), F.right(last_group, F.lit(4))))


def decode_utf8(b: str | Column) -> Column:
    """Binary to text; null when the bytes are not valid UTF-8."""
    s = col(b).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def java_double_text(x: str | Column) -> Column:
    """Double as Java prints it (``45.0``, ``101.25``, ``1.0E10``)."""
    return col(x).cast("string")


def round_half_even_2(x: str | Column) -> Column:
    """Round to two decimals half-to-even on the double's exact binary value
    (``2.675`` is stored below 2.675 and gives 2.67), as DecimalFormat does."""
    return F.call_function("format_number", col(x), F.lit("###.##")).try_cast("double")


def trimmed(s: str | Column) -> Column:
    """Remove surrounding white space (Unicode aware)."""
    return F.regexp_replace(col(s), r"(?U)^\s+|\s+$", "")


def null_as_empty(s: str | Column) -> Column:
    return F.coalesce(col(s), F.lit(""))


def null_as_text(s: str | Column) -> Column:
    """A null part printed as the text ``null``, as Java string concatenation does."""
    return F.coalesce(col(s).cast("string"), F.lit("null"))


def header_value(headers: str | Column, key: str) -> Column:
    """Value of the first header named ``key`` (binary), null when absent."""
    first = F.get(F.filter(col(headers), lambda h: h["key"] == F.lit(key)), 0)
    return first["value"]


def has_header(headers: str | Column, key: str) -> Column:
    return F.exists(F.coalesce(col(headers), F.array()), lambda h: h["key"] == F.lit(key))
