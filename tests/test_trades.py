import pytest
from pyspark.sql import functions as F

from rivulet.plans import trades
from rivulet.plans.reference import reference_sql
from tests.compare import assert_matches_sql, rows_of

SQL_CHECKED = ["daily_symbol_summary", "stock_transaction_totals", "trade_sale_totals",
               "trade_name_prefix_counts", "trade_retry_dedup", "trade_event_time_repair",
               "segment_share_volume", "trade_moving_average_differential",
               "cross_trade_surveillance"]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, duck, request, name, which):
    base = request.getfixturevalue(which)
    df = getattr(trades, name)(spark, base)
    assert_matches_sql(df, duck(base), reference_sql(name))


def test_reserved_layout_places_custom_first(spark, odd, duck):
    df = trades.trade_reserved_partition_layout(spark, odd)
    rows = rows_of(df)
    expected = duck(odd).execute(
        "SELECT count(DISTINCT seq) FROM trades WHERE key IS NOT NULL").fetchall()[0][0]
    assert len(rows) == expected
    by_key = {}
    for seq, key, part in rows:
        assert 0 <= part < 12
        assert (part == 0) == (key == "CUSTOM")
        by_key.setdefault(key, set()).add(part)
    assert all(len(p) == 1 for p in by_key.values())


def test_key_repartition_keeps_rows(spark, odd, duck):
    df = trades.trade_key_repartition(spark, odd)
    rows = rows_of(df)
    source = duck(odd).execute(
        "SELECT seq, key, symbol, share_price, number_shares FROM trades").fetchall()
    assert sorted(map(repr, (r[:5] for r in rows))) == sorted(map(repr, source))
    parts = {}
    for r in rows:
        assert 0 <= r[5] < 10
        if r[1] is not None:
            parts.setdefault(r[1], set()).add(r[5])
    assert all(len(p) == 1 for p in parts.values())
    # physical layout follows the reported partition
    ids = df.select("out_partition", F.spark_partition_id().alias("pid")).distinct().collect()
    assert len({r.out_partition for r in ids}) == len(ids)
