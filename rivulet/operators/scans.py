"""Order-dependent scans that stay parallel when one key is hot.

Many stream rules depend on arrival order: stream time is the highest
timestamp seen so far in a partition, a running count numbers a key's
records, a rule looks at the previous record of the same key.  A plain
``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a key holding a third of the data becomes a third of the job in
one task.

``ordered_scan`` splits each key's rows into blocks of consecutive ``seq``
values.  Because ``seq`` is unique per record, a block holds at most
``span`` rows whatever the key distribution.  Running aggregates are
computed inside each block and completed with the totals of the earlier
blocks of the same key, taken from a small per-block table (a prefix scan
over blocks).  The previous / next row of a key comes from the same block
or, at block edges, from the neighbouring non-empty block.  One shuffle
on ``(keys, block)`` serves the de-duplication, every local window and the
join with the block table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import col

# Largest number of consecutive seq values in one block.  With unique seq
# values a block never holds more rows than this.
BLOCK_SPAN = 1 << 20

_BLK = "_blk"


@dataclass(frozen=True)
class Running:
    """A running aggregate over a key's rows in order.

    ``kind`` is ``max``, ``min``, ``sum`` or ``count``; ``inclusive`` says
    whether the row itself is part of its own frame.  ``sum`` of values that
    are all null is null; ``count`` counts rows where ``value`` is not null
    (all rows when ``value`` is None).  With ``total`` the frame is the whole
    key, so each row gets the key's final value without a join on the key.
    """
    out: str
    kind: str
    value: str | Column | None = None
    inclusive: bool = True
    total: bool = False


@dataclass(frozen=True)
class Neighbor:
    """Struct of ``cols`` from the previous (``prev``) or next (``next``)
    row of the same key; null when there is none."""
    out: str
    cols: Sequence[str]
    direction: str = "prev"


def _value(r: Running) -> Column:
    if r.kind == "count":
        return F.lit(1) if r.value is None else F.when(col(r.value).isNotNull(), F.lit(1))
    return col(r.value)


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "max":
        return F.greatest(local, carry)
    if kind == "min":
        return F.least(local, carry)
    if kind == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    both_null = local.isNull() & carry.isNull()
    return F.when(~both_null, F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)))


def _agg(kind: str, v: Column) -> Column:
    """Aggregate used inside a block, over the block table and for the carry;
    counts are sums of per-row ones."""
    return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}[kind](v)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: str = "seq", *,
                 running: Sequence[Running] = (), neighbors: Sequence[Neighbor] = (),
                 dedupe: bool = False, null_safe_keys: bool = False,
                 span: int = BLOCK_SPAN) -> DataFrame:
    """Add running aggregates and neighbour rows per key in ``order``.

    ``keys`` may be empty (one sequence over the whole input).  With
    ``dedupe`` the rows sharing ``order`` are reduced to one first (copies of
    a record share every column, so they fall into the same block).  Set
    ``null_safe_keys`` when a key column can be null and null is a group of
    its own.
    """
    keys = list(keys)
    part = keys + [_BLK]
    if dedupe:
        # before the shuffle, so the map-side partial aggregate collapses the
        # copies of a record even when one record has a huge number of them
        df = df.dropDuplicates(keys + [order])
    d = df.withColumn(_BLK, F.floor(F.col(order) / F.lit(span)).cast("bigint"))
    d = d.repartition(*[F.col(c) for c in part])

    # Values evaluated once per row, so both the block table and the local
    # windows read the same column.
    run_cols = [(r, f"_rv{i}") for i, r in enumerate(running)]
    nb_cols = [(n, f"_nv{i}") for i, n in enumerate(neighbors)]
    for r, name in run_cols:
        d = d.withColumn(name, _value(r))
    for n, name in nb_cols:
        d = d.withColumn(name, F.struct(*[F.col(c) for c in n.cols]))

    # Per-block table: totals, and first / last rows for neighbours.
    block_aggs = []
    for r, name in run_cols:
        block_aggs.append(_agg(r.kind, F.col(name)).alias(f"{name}_b"))
    for n, name in nb_cols:
        if n.direction == "prev":
            block_aggs.append(F.max_by(F.col(name), F.col(order)).alias(f"{name}_b"))
        else:
            block_aggs.append(F.min_by(F.col(name), F.col(order)).alias(f"{name}_b"))

    local = d
    wl = Window.partitionBy(*part).orderBy(order)
    for r, name in run_cols:
        if r.total:
            continue
        end = 0 if r.inclusive else -1
        frame = wl.rowsBetween(Window.unboundedPreceding, end)
        local = local.withColumn(f"{name}_l", _agg(r.kind, F.col(name)).over(frame))
    for n, name in nb_cols:
        fn = F.lag if n.direction == "prev" else F.lead
        local = local.withColumn(f"{name}_l", fn(F.col(name)).over(wl))

    if not block_aggs:
        return local.drop(_BLK)

    blocks = d.groupBy(*part).agg(*block_aggs)
    wb = Window.partitionBy(*keys).orderBy(_BLK)
    carry_cols = []
    for r, name in run_cols:
        before = wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing if r.total else -1)
        carry_cols.append(_agg(r.kind, F.col(f"{name}_b")).over(before).alias(f"{name}_c"))
    for n, name in nb_cols:
        fn = F.lag if n.direction == "prev" else F.lead
        carry_cols.append(fn(F.col(f"{name}_b")).over(wb).alias(f"{name}_c"))
    carry = blocks.select(*part, *carry_cols)

    if null_safe_keys:
        renamed = carry.select(*[F.col(c).alias(f"_k_{c}") for c in part],
                               *[c for c in carry.columns if c not in part])
        cond = None
        for c in part:
            e = local[c].eqNullSafe(renamed[f"_k_{c}"])
            cond = e if cond is None else cond & e
        joined = local.join(renamed, cond, "left").drop(*[f"_k_{c}" for c in part])
    else:
        joined = local.join(carry, part, "left")

    out = joined
    for r, name in run_cols:
        carried = F.col(f"{name}_c")
        if r.total:
            out = out.withColumn(r.out, F.coalesce(carried, F.lit(0)) if r.kind == "count" else carried)
        else:
            out = out.withColumn(r.out, _combine(r.kind, F.col(f"{name}_l"), carried))
    for n, name in nb_cols:
        out = out.withColumn(n.out, F.coalesce(F.col(f"{name}_l"), F.col(f"{name}_c")))
    drop = [_BLK] + [c for c in out.columns if c.startswith(("_rv", "_nv"))]
    return out.drop(*drop)


def stream_time(df: DataFrame, partition_cols: Sequence[str], ts_ms: str = "ts_ms",
                out: str = "stream_time", order: str = "seq", *, dedupe: bool = True,
                inclusive: bool = True, span: int = BLOCK_SPAN) -> DataFrame:
    """Stream time of each record: the highest ``ts_ms`` among records of
    its source partition(s) with ``order`` up to its own (strictly before it
    when ``inclusive`` is false)."""
    return ordered_scan(df, partition_cols, order, dedupe=dedupe, span=span,
                        running=[Running(out, "max", ts_ms, inclusive)])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the
    written copy.

    Each ordered scan reads its input twice (local windows and block totals)
    and column pruning makes the two reads differ, so chained scans would
    otherwise recompute, and re-read from the source, everything before them
    once per branch.  The checkpoint is reliable: it lives in the shared
    ``spark.checkpoint.dir``, so a lost executor costs a re-read, not a
    recomputation.  The written copy keeps its partitioning.
    """
    return df.checkpoint(eager=True)
