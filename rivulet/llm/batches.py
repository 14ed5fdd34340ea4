"""Helpers for functions that read a partition as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches in which the rows of a group
    follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        same = None
        for k in keys:
            column = batch.column(k)
            here = pc.equal(column, column[-1])
            same = here if same is None else pc.and_(same, here)
        cut = pc.index(same, True).as_py()
        if held and (cut or any(held[-1].column(k)[-1] != batch.column(k)[-1] for k in keys)):
            first = batch.slice(0, cut)
            yield pa.Table.from_batches([*held, first])
            held = [batch.slice(cut)]
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
