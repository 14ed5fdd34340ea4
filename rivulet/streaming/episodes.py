"""Threshold episodes kept by a stateful streaming processor.

The stream form of ``rivulet.operators.episodes.threshold_episodes``
without timeouts: per sensor, a run of readings at or above the threshold
is an episode; every ``every``-th reading of a run emits the run so far
(``fifth``) and the first low reading after a run emits the whole run
(``closed``).

A reading that arrives late can lengthen, split or join runs.  Episodes that
it changes are emitted again with a higher ``revision``, and those that no
longer hold are emitted as ``removed``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.streaming.arrivals import ArrivalLog, gathered
from rivulet.streaming.replay import ReplayedLog

EPISODE_SCHEMA = ("key string, start_seq bigint, reading_count int, reason string, "
                  "start_time bigint, end_time bigint, readings array<double>, "
                  "average_temp double, revision bigint, removed boolean")
#: What tells one episode row from another.
EPISODE_IDENTITY = ["key", "start_seq", "reading_count", "reason"]
_COLUMNS = [*EPISODE_IDENTITY, "start_time", "end_time", "readings", "average_temp", "revision", "removed"]


class EpisodeProcessor(StatefulProcessor):
    """Emits changed episode rows per key; see the module doc."""

    def __init__(self, threshold: float = 45.0, every: int = 5):
        self.threshold = threshold
        self.every = every

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.log = ArrivalLog(handle, {"reading": "double", "ts_ms": "bigint"})

    def _low(self, readings: pd.DataFrame) -> int:
        return int((readings["reading"] < self.threshold).sum())

    def _episodes(self, readings: pd.DataFrame) -> dict[tuple, tuple]:
        """Episode rows by start, number of readings and reason."""
        found: dict[tuple, tuple] = {}
        values: list[float] = []
        start = start_time = end_time = 0

        def emit(reason: str) -> None:
            found[start, len(values), reason] = (start_time, end_time, tuple(values), sum(values) / len(values))

        for seq, reading, ts in zip(*(readings[c].tolist() for c in ("seq", "reading", "ts_ms")), strict=True):
            if not reading < self.threshold:
                if not values:
                    start, start_time = seq, ts
                values.append(reading)
                end_time = ts
                if len(values) % self.every == 0:
                    emit("fifth")
            elif values:
                emit("closed")
                values = []
        return found

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in self.log.in_order(gathered(rows, ["seq", "reading", "ts_ms"])):
            # a low reading before the new ones parts them from earlier runs
            stretch = self.log.merge(batch, self._low, 1)
            if stretch is None:
                continue
            # the stretch may begin inside a run; that run ends before the new readings
            low = (stretch.after["reading"] < self.threshold).to_numpy()
            begin = stretch.after["seq"].iloc[int(low.argmax())] if stretch.start else stretch.after["seq"].iloc[0]
            old, now = (self._episodes(part[part["seq"] >= begin]) for part in (stretch.before, stretch.after))
            out = [(key[0], *name, *row, stretch.revision, False) for name, row in now.items() if old.get(name) != row]
            out += [(key[0], *name, *row, stretch.revision, True) for name, row in old.items() if name not in now]
            if out:
                yield pd.DataFrame(out, columns=_COLUMNS)

    def close(self) -> None:
        pass


class TimedEpisodes:
    """The rule for the readings of one log partition in ``seq`` order: as above
    for each key, but an episode also ends (``timeout``) once its last reading
    lies more than ``timeout_ms`` below the partition's highest time so far.

    Known between records are that time and the open episodes.
    """

    START = (-(1 << 63), {})

    def __init__(self, threshold: float, every: int, timeout_ms: int):
        self.threshold, self.every, self.timeout_ms = threshold, every, timeout_ms

    def __call__(self, known: tuple, records: Iterator[tuple]) -> tuple[dict[tuple, tuple], tuple]:
        stream_time, open_episodes = known[0], dict(known[1])
        earliest, rows = min((e[2] for e in open_episodes.values()), default=0), {}

        def emit(key: str, reason: str, start_seq: int, start_time: int, end_time: int, values: tuple) -> None:
            rows[key, start_seq, len(values), reason] = (start_time, end_time, values, sum(values) / len(values))

        for seq, key, ts, reading in records:
            stream_time = max(stream_time, ts)
            if open_episodes and earliest < stream_time - self.timeout_ms:
                for idle in [k for k, e in open_episodes.items() if e[2] < stream_time - self.timeout_ms]:
                    emit(idle, "timeout", *open_episodes.pop(idle))
                earliest = min((e[2] for e in open_episodes.values()), default=0)
            if not reading < self.threshold:
                start_seq, start_time, _, values = open_episodes.get(key, (seq, ts, ts, ()))
                earliest = min(earliest, ts) if open_episodes else ts
                open_episodes[key] = episode = (start_seq, start_time, ts, (*values, reading))
                if len(episode[3]) % self.every == 0:
                    emit(key, "fifth", *episode)
            elif key in open_episodes:
                emit(key, "closed", *open_episodes.pop(key))
        return rows, (stream_time, open_episodes)


class EpisodeAlertProcessor(StatefulProcessor):
    """Emits changed episode rows per log partition."""

    def __init__(self, threshold: float = 45.0, every: int = 5, timeout_ms: int = 10_000):
        self.rule = TimedEpisodes(threshold, every, timeout_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.log = ReplayedLog(handle, {"key": "string", "ts_ms": "bigint", "reading": "double"}, self.rule, TimedEpisodes.START)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for out in batched(self.log.add(gathered(rows, self.log.names)), 1000):
            yield pd.DataFrame(out, columns=_COLUMNS)

    def close(self) -> None:
        pass
