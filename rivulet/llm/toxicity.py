"""Toxicity scores: a small recurrent network over all windows of a text.

Every word has two kinds of input: what the labelled texts say about the word
itself and about the letter runs inside it, so that unseen forms of a known
root count too.  A gated recurrent network reads each window of words in both
directions, attention pools its states, and a text scores as its worst window.
Windows overlap by half and cover the whole text.

The network is trained in numpy on a sample of labelled rows of bounded
expected size (``SAMPLE`` rows of each class).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.word_hashes import pieces, span_hashes, text_buffer, word_spans
from rivulet.session import ship_library
from rivulet.sources.tables import read_table

#: Rows of each class to learn from, as an expected number.
SAMPLE = 1500
WINDOW, STRIDE = 24, 12
STATES = 8
INPUTS = 4
SLOTS = 1 << 19
#: Weight of the prior in the log-odds of a word or letter run.
PRIOR = 4.0

#: Everything in ASCII but letters parts words.
SEPARATORS = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])


def _slots(raw: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the words, the slot of each word, and for each byte the slots
    of the runs of five and of four letters that begin there (0: no run).
    A run may begin with the separator before a word."""
    starts, ends = word_spans(raw, firsts, SEPARATORS)
    words = (span_hashes(raw, starts, ends) >> np.uint64(45)).astype(np.int64) % (SLOTS - 1) + 1
    letter = np.zeros(len(raw) + 5, bool)
    letter[:len(raw)] = ~SEPARATORS[raw]
    code = np.zeros(len(raw) + 5, np.uint64)
    code[:len(raw)] = np.where(letter[:len(raw)], raw, 32)
    n = len(raw)
    four = code[:n] | code[1:n + 1] << np.uint64(8) | code[2:n + 2] << np.uint64(16) | code[3:n + 3] << np.uint64(24)
    whole = letter[1:n + 1] & letter[2:n + 2] & letter[3:n + 3]
    runs = []
    for key, ok in ((four | code[4:n + 4] << np.uint64(32), whole & letter[4:n + 4]), (four, whole)):
        slot = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(45)).astype(np.int64) % (SLOTS - 1) + 1
        runs.append(np.where(ok, slot, 0))
    return starts, words, *runs


def _inputs(tables: np.ndarray, starts: np.ndarray, words: np.ndarray, five: np.ndarray, four: np.ndarray) -> np.ndarray:
    """What the network reads of each word."""
    out = np.zeros((len(words), INPUTS), np.float32)
    if len(words):
        begin = np.maximum(starts - 1, 0)
        out[:, 0] = tables[0][words]
        out[:, 1] = np.maximum.reduceat(tables[1][five], begin)
        out[:, 2] = np.maximum.reduceat(tables[2][four], begin)
        out[:, 3] = 0.25
    return out


def _read(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, bool]]:
    offsets, data = text_buffer(pc.utf8_lower(texts.cast(pa.large_string())))
    for i, j, raw, whole in pieces(offsets, data):
        yield i, j, raw, (offsets[i:j] - offsets[i] if j > i + 1 else np.zeros(1, np.int64)), whole


def _own_slots(text: str) -> list[np.ndarray]:
    """The slots of words and of letter runs that a text has."""
    parts = [_slots(raw, firsts)[1:] for _, _, raw, firsts, _ in _read(pa.array([text]))]
    return [np.unique(np.concatenate(kind)).astype(np.int32) for kind in zip(*parts, strict=True)]


def _text_inputs(tables: np.ndarray, text: str) -> np.ndarray:
    return np.concatenate([_inputs(tables, *_slots(raw, firsts)) for _, _, raw, firsts, _ in _read(pa.array([text]))])


def _log_odds(slots: list[list[np.ndarray]], toxic: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each slot, how much more often toxic texts have it."""
    counts = np.zeros((2, 3, SLOTS), np.float32)
    for k in rows:
        for t, own in enumerate(slots[k]):
            counts[int(toxic[k]), t, own] += 1
    share = min(max(toxic[rows].mean() if len(rows) else 0, 1e-3), 1 - 1e-3)
    odds = np.log((counts[1] + PRIOR * share) / (counts[0] + PRIOR * (1 - share))) - np.log(share / (1 - share))
    odds[:, 0] = 0
    return np.clip(odds / 4, -1, 2).astype(np.float32)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of all windows (a row each; the place after the
    last word pads) and the text of each window."""
    sizes = np.diff(bounds)
    number = np.maximum(np.ceil((sizes - WINDOW) / STRIDE).astype(np.int64), 0) + 1
    text = np.repeat(np.arange(len(sizes)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    place = (bounds[:-1][text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(place < bounds[1:][text][:, None], place, bounds[-1]).astype(np.int32), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


class Network:
    """Two gated recurrent layers, one for each direction, and attention."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        h = STATES
        self.p = {}
        for d in "fb":
            self.p[f"{d}x"] = rng.normal(0, 0.5, (INPUTS, 3 * h))
            self.p[f"{d}h"] = rng.normal(0, 0.3, (h, 3 * h))
            self.p[f"{d}0"] = np.zeros(3 * h)
        self.p["attend"] = rng.normal(0, 0.3, 2 * h)
        self.p["out"] = rng.normal(0, 0.3, 2 * h)
        self.p["bias"] = np.full(1, -1.0)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def forward(self, x: np.ndarray, places: np.ndarray, keep: bool = False):
        """Chance of toxicity for windows given by the places of their words
        in ``x``, whose last row is padding."""
        p, h, n = self.p, STATES, len(places)
        states = np.empty((WINDOW, n, 2 * h), np.float32)
        saved = {}
        for k, d in enumerate("fb"):
            s, trail = np.zeros((n, h), np.float32), []
            for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
                g = x[places[:, t]] @ p[f"{d}x"] + p[f"{d}0"]
                u = s @ p[f"{d}h"]
                zr = _sigmoid(g[:, :2 * h] + u[:, :2 * h])
                z, r = zr[:, :h], zr[:, h:]
                new = np.tanh(g[:, 2 * h:] + r * u[:, 2 * h:])
                if keep:
                    trail.append((t, s, z, r, new, u[:, 2 * h:]))
                s = new + z * (s - new)
                states[t, :, k * h:(k + 1) * h] = s
            saved[d] = trail
        weight = np.exp(np.tanh(states @ p["attend"]) * np.float32(4))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        chance = _sigmoid(pooled @ p["out"] + p["bias"])
        return (chance, states, weight, pooled, saved) if keep else chance

    def gradients(self, x: np.ndarray, places: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        chance, states, weight, pooled, saved = self.forward(x, places, keep=True)
        p, h = self.p, STATES
        error = ((chance - label) / len(label)).astype(np.float32)
        grad = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_states = weight[..., None] * d_pooled
        toward = (states * d_pooled).sum(axis=2)
        bent = np.tanh(states @ p["attend"])
        d_score = weight * (toward - (weight * toward).sum(axis=0)) * 4 * (1 - bent ** 2)
        grad["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states += d_score[..., None] * p["attend"]
        for k, d in enumerate("fb"):
            gx, gh, g0 = np.zeros_like(p[f"{d}x"]), np.zeros_like(p[f"{d}h"]), np.zeros_like(p[f"{d}0"])
            back = np.zeros((len(label), h), np.float32)
            for t, s, z, r, new, u in reversed(saved[d]):
                ds = back + d_states[t, :, k * h:(k + 1) * h]
                d_new = ds * (1 - z) * (1 - new ** 2)
                d_gate = np.hstack([ds * (s - new) * z * (1 - z), d_new * u * r * (1 - r), d_new])
                d_inner = np.hstack([d_gate[:, :2 * h], d_new * r])
                gx += x[places[:, t]].T @ d_gate
                g0 += d_gate.sum(axis=0)
                gh += s.T @ d_inner
                back = ds * z + d_inner @ p[f"{d}h"].T
            grad |= {f"{d}x": gx, f"{d}h": gh, f"{d}0": g0}
        return grad

    def fit(self, x: np.ndarray, places: np.ndarray, label: np.ndarray, steps: int, rng, moments: dict) -> None:
        for _ in range(steps):
            batch = rng.integers(0, len(label), 192)
            moments["n"] = moments.get("n", 0) + 1
            for k, g in self.gradients(x, places[batch], label[batch]).items():
                m, v = moments.get(k, (0.0, 0.0))
                m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                moments[k] = (m, v)
                step = m / (1 - 0.9 ** moments["n"]) / (np.sqrt(v / (1 - 0.99 ** moments["n"])) + 1e-6)
                self.p[k] = (self.p[k] - 0.01 * step).astype(np.float32)


def worst_windows(network: Network, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Highest chance among the windows of each text, all windows, and the
    number of the window that has it."""
    padded = np.vstack([x, np.zeros((1, INPUTS), np.float32)])
    places, text = _windows(bounds)
    chance = np.concatenate([network.forward(padded, places[k:k + 4096]) for k in range(0, len(places), 4096)])
    order = np.lexsort((-chance, text))
    best = order[np.searchsorted(text[order], np.arange(len(bounds) - 1))]
    return chance[best], places, best


class Scorer:
    """A trained network with its word and letter tables."""

    def __init__(self, texts: list[str], toxic: np.ndarray, seed: int = 5):
        slots = [_own_slots(t) for t in texts]
        rng = np.random.default_rng(seed)
        self.network, self.tables = Network(), _log_odds(slots, toxic, np.arange(len(texts)))
        # the network trains on tables learned from the other half of the texts
        half = rng.permutation(len(texts)) % 2
        x = [np.zeros((0, INPUTS), np.float32)] * len(texts)
        for side in (0, 1):
            tables = _log_odds(slots, toxic, np.flatnonzero(half != side))
            for k in np.flatnonzero(half == side):
                x[k] = _text_inputs(tables, texts[k])
        del slots
        bounds = np.cumsum([0] + [len(v) for v in x])
        x = np.concatenate([*x, np.zeros((0, INPUTS), np.float32)])
        places, text = _windows(bounds)
        padded = np.vstack([x, np.zeros((1, INPUTS), np.float32)])
        strong = np.sort(padded[:, :3].sum(axis=1)[places], axis=1)[:, -3:].sum(axis=1)
        order = np.lexsort((-strong, text))
        best = order[np.searchsorted(text[order], np.arange(len(texts)))]
        moments: dict = {}
        for steps in (250, 150, 150):
            others = rng.integers(0, len(places), len(texts))
            others = others[toxic[text[others]] == 0]
            chosen = np.concatenate([best, others[:len(others) // 2]])
            self.network.fit(padded, places[chosen], toxic[text[chosen]].astype(np.float32), steps, rng, moments)
            best = worst_windows(self.network, x, bounds)[2]

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for each text; a text without words scores 0."""
        scores, held = np.zeros(len(texts)), []
        for i, j, raw, firsts, whole in _read(texts):
            starts, *slots = _slots(raw, firsts)
            held.append(_inputs(self.tables, starts, *slots))
            if whole:
                x = held[0] if len(held) == 1 else np.concatenate(held)
                held = []
                bounds = np.append(np.searchsorted(starts, firsts) if j > i + 1 else [0], len(x))
                chance = worst_windows(self.network, x, bounds)[0]
                scores[i:j] = np.where(np.diff(bounds) > 0, chance, 0)
        return scores


def fit(docs: DataFrame, labels: DataFrame) -> Scorer | None:
    """Learn from ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``,
    ``toxic``); null without labelled texts.  Rows without an id or label are
    left out, and of repeated labels of a document the highest counts."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col("toxic") == value, F.lit(SAMPLE / n)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return Scorer(rows["text"].to_pylist(), rows["toxic"].to_numpy()) if rows.num_rows else None


def toxicity(docs: DataFrame, scorer: Scorer | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5) for
    each row.  Null and empty texts, and all texts if nothing was learned,
    score 0."""
    ship_library(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = scorer.score(batch.column(1)) if scorer else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score.astype(float)),
                                              pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, predicted int")


def civil(docs: DataFrame, scorer: Scorer | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, as they are."""
    ship_library(docs.sparkSession)
    place = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scorer.score(batch.column(place)) < 0.5)) if scorer else batch

    return docs.mapInArrow(run, docs.schema)


def held_out(modulus: int, remainder: int):
    """Whether a document is kept for testing; without an id it is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(True))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from four fifths of ``labels``."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(~held_out(5, 0))
    scored = toxicity(docs, fit(docs, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
