"""Reference SQL kept beside the jobs.

Some reports can be stated as one SQL query over the input tables.  Those
statements (DuckDB dialect, tables registered as views under their own
names) live in ``rivulet/plans/sql/<report>.sql`` and serve as an
independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources

# Streaming jobs whose result after the whole log equals a batch report,
# so the batch report's statement checks them too.
SAME_RESULT_AS = {
    "streaming_page_view_counts": "page_view_count_by_key",
    "streaming_trade_differentials": "trade_moving_average_differential",
    "streaming_coffee_promotions": "coffee_purchase_promotions",
    "streaming_member_upsert_table": "member_table_snapshot",
}


def reference_sql(name: str) -> str:
    file = SAME_RESULT_AS.get(name, name)
    return resources.files("rivulet.plans").joinpath("sql", f"{file}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files("rivulet.plans").joinpath("sql")
    own = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(own + list(SAME_RESULT_AS))
