"""Sales credited to staff, while purchases and staff records both change.

A purchase counts for the department that its employee belonged to at the time.
The change that decides this can arrive after the purchase, so both are kept in
state for each employee: changes by ``seq``, purchases in a page for each day.
A late change looks only at the days from its own time on, and moves the
purchases that it decides from one department to another.

An employee's purchases are dealt out over several groups, to which every change
of the employee goes, so one task need not hold all purchases of a busy till.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.functions.columns import MONEY, item_total

#: Groups over which the purchases of one employee are dealt.
SHARES = 8
DAY_US = 86_400_000_000
#: Revenue is counted in whole millionths.
UNITS = 1_000_000

STAFF_SCHEMA = ("staff string, share int, department string, purchase_count bigint, revenue bigint, "
                "purchase_seq bigint, matched boolean, revision bigint")
#: A null text as a key; others follow an equals sign.
NONE = ""


def coded(text: Column) -> Column:
    """A text that may be null as a key that is not."""
    return F.coalesce(F.concat(F.lit("="), text), F.lit(NONE))


def decoded(text: str) -> Column:
    return F.when(F.col(text) != NONE, F.substring(text, 2, 2**31 - 1))


def staff_events(purchases: DataFrame, employees: DataFrame) -> DataFrame:
    """Both logs as one, each row with the group that it belongs to."""
    sold = purchases.select(
        coded(F.col("employee_id")).alias("staff"), F.pmod(F.xxhash64("seq"), F.lit(SHARES)).cast("int").alias("share"),
        F.lit(True).alias("is_purchase"), "seq", F.unix_micros("ts").alias("at"),
        (item_total("purchased_items") * UNITS).cast("bigint").alias("revenue"),
        F.lit(None).cast("string").alias("department"), F.lit(False).alias("deleted"))
    changed = employees.where("employee_id is not null").select(
        coded(F.col("employee_id")).alias("staff"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"),
        F.lit(False).alias("is_purchase"), "seq", F.unix_micros("ts").alias("at"), F.lit(0).cast("bigint").alias("revenue"),
        coded(F.col("department")).alias("department"), F.coalesce("deleted", F.lit(False)).alias("deleted"))
    return sold.unionByName(changed)


class Departments:
    """Which department counts at a time: that of the highest ``seq`` among the
    changes up to then."""

    def __init__(self, changes: dict[int, tuple[int, str, bool]]):
        order = sorted(changes, key=lambda seq: changes[seq][0])
        self.times = np.array([changes[seq][0] for seq in order], np.int64)
        self.deciding = np.maximum.accumulate(np.array(order, np.int64)).tolist()
        self.departments = [None, *(None if changes[seq][2] else changes[seq][1] for seq in self.deciding)]

    def at(self, times: list[int]) -> list[str | None]:
        return [self.departments[k] for k in np.searchsorted(self.times, times, "right").tolist()]


class StaffSalesProcessor(StatefulProcessor):
    """Emits the new totals of departments and whether purchases are matched."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.changes = handle.getMapState("changes", "seq bigint", "at bigint, department string, deleted boolean")
        self.days = handle.getMapState("purchases", "day bigint", "seq array<bigint>, at array<bigint>, revenue array<bigint>")
        self.totals = handle.getMapState("totals", "department string", "purchase_count bigint, revenue bigint")
        self.revision = handle.getValueState("revision", "revision bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        events = pd.concat(list(rows)).drop_duplicates(["is_purchase", "seq"])
        known = {k[0]: tuple(v) for k, v in self.changes.iterator()}
        fresh = {r.seq: (r.at, r.department, r.deleted) for r in events[~events["is_purchase"]].itertuples() if r.seq not in known}
        before, after = Departments(known), Departments(known | fresh)
        for seq, change in fresh.items():
            self.changes.updateValue((seq,), change)
        counts, revenue, matched = Counter(), Counter(), {}

        def count(department: str | None, seq: int, amount: int, sign: int) -> None:
            if sign > 0:
                matched[seq] = department is not None
            if department is not None:
                counts[department] += sign
                revenue[department] += sign * amount

        if fresh:
            first = min(at for at, *_ in fresh.values())
            for (day,), page in self.days.iterator():
                if day >= first // DAY_US:
                    for seq, amount, old, new in zip(page[0], page[2], before.at(page[1]), after.at(page[1]), strict=True):
                        if old != new:
                            count(old, seq, amount, -1)
                            count(new, seq, amount, 1)
        arrived = defaultdict(list)
        for r in events[events["is_purchase"]].itertuples():
            arrived[r.at // DAY_US].append((r.seq, r.at, r.revenue))
        for day, sold in arrived.items():
            page = self.days.getValue((day,)) if self.days.containsKey((day,)) else ([], [], [])
            held = set(page[0])
            sold = [s for s in sold if s[0] not in held]
            if sold:
                for (seq, _, amount), department in zip(sold, after.at([at for _, at, _ in sold]), strict=True):
                    count(department, seq, amount, 1)
                self.days.updateValue((day,), tuple([*old, *new] for old, new in zip(page, zip(*sold, strict=True), strict=True)))
        if not counts and not matched:
            return
        revision = (self.revision.get()[0] if self.revision.exists() else 0) + 1
        self.revision.update((revision,))
        out = [(*key, None, None, None, seq, is_matched, revision) for seq, is_matched in matched.items()]
        for department, n in counts.items():
            total = self.totals.getValue((department,)) if self.totals.containsKey((department,)) else (0, 0)
            total = (total[0] + n, total[1] + revenue[department])
            self.totals.updateValue((department,), total)
            out.append((*key, department, *total, None, None, revision))
        frame = pd.DataFrame(out, columns=["staff", "share", "department", "purchase_count", "revenue", "purchase_seq", "matched", "revision"])
        yield frame.astype({c: "Int64" for c in ("purchase_count", "revenue", "purchase_seq")} | {"matched": "boolean"})

    def close(self) -> None:
        pass


def sales_by_department(totals: DataFrame) -> DataFrame:
    """One row per employee and department from the totals of all groups."""
    units = F.sum("revenue").cast("decimal(38,0)")
    return (totals.where("purchase_count > 0").groupBy("staff", "department")
            .agg(F.sum("purchase_count").alias("purchase_count"), (units / F.lit(UNITS)).cast(MONEY).cast("double").alias("revenue"))
            .select(decoded("staff").alias("employee_id"), decoded("department").alias("department"), "purchase_count", "revenue"))
