"""Bounded look-back per key (the last N records) without one task per key.

Records are numbered per key in arrival order by a blocked scan; the dense
positions are then cut into blocks of ``rows_per_block`` positions, and the
last ``lookback`` rows of each block are copied into the next block as a
halo.  A window with a bounded frame inside ``(key, position block)`` then
sees every row it needs, and a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scans import BLOCK_SPAN, Running, ordered_scan

ROWS_PER_BLOCK = 1 << 16


def with_position(df: DataFrame, keys: Sequence[str], order: str = "seq", out: str = "pos",
                  *, dedupe: bool = True, span: int = BLOCK_SPAN) -> DataFrame:
    """1-based position of each record within its key in ``order``."""
    return ordered_scan(df, keys, order, dedupe=dedupe, span=span,
                        running=[Running(out, "count")])


def trailing_frames(df: DataFrame, keys: Sequence[str], pos: str,
                    frames: dict[str, tuple[Column, int, int]], lookback: int,
                    rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Evaluate window aggregates whose frames reach at most ``lookback`` rows
    back, per key ordered by the dense position ``pos``.

    ``frames`` maps an output column to ``(aggregate, start, end)`` with
    ``-lookback <= start <= end <= 0`` (row offsets as in ``rowsBetween``).
    """
    if rows_per_block <= lookback:
        raise ValueError("rows_per_block must exceed lookback")
    keys = list(keys)
    blk = F.floor((F.col(pos) - 1) / rows_per_block).cast("bigint")
    own = df.withColumn("_pblk", blk).withColumn("_halo", F.lit(False))
    offset = (F.col(pos) - 1) - F.col("_pblk") * rows_per_block
    halo = (own.where(offset >= rows_per_block - lookback)
               .withColumn("_pblk", F.col("_pblk") + 1)
               .withColumn("_halo", F.lit(True)))
    both = own.unionByName(halo)
    w = Window.partitionBy(*keys, "_pblk").orderBy(pos)
    out = both
    for name, (agg, start, end) in frames.items():
        out = out.withColumn(name, agg.over(w.rowsBetween(start, end)))
    return out.where(~F.col("_halo")).drop("_pblk", "_halo")
