"""Encoding texts to the ids of a SentencePiece BPE model, and back.

BPE merges pairs of symbols, best first, over a whole text.  The outcome can be
told locally: a sequence of pieces is the encoding of its text exactly if each
two neighbours are the encoding of theirs.  Encoding is then a search for the
one path of compatible pieces through a text, a max-plus scan in which a step
weighs 0 or minus infinity.

A text of ordinary length is one part, which the model's own library encodes.
Very long texts are split into parts.  For each part a transfer matrix tells
which states at its end (the piece that reaches over or up to the cut) follow
from which states at its start.  The matrices of a text are combined, which
fixes the state at each cut, and every part is then traced on its own: up to
its first word by the scan, from there on, as no piece reaches over the start
of a word, by the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rivulet.session import ship_library
from rivulet.sources.tables import read_table

#: Longer texts are split into parts of so many characters.
PART = 1 << 16
#: Pairs of pieces that a task remembers.
REMEMBERED = 300_000
SPACE = "▁"
LAST, NEVER_WAITS = float("-inf"), float("inf")

Start = tuple[int, str]


@lru_cache(2)
def library(proto: bytes) -> SentencePieceProcessor:
    """The model, loaded once in each process."""
    return SentencePieceProcessor(model_proto=proto)


@lru_cache(2)
def pieces_of(proto: bytes) -> Pieces:
    return Pieces(proto)


class Pieces:
    """Vocabulary of a model with byte fallback and no normalisation."""

    def __init__(self, proto: bytes):
        self.proto = proto
        self.model = model = library(proto)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.names) if model.is_byte(i)}
        special = {i for i in range(len(self.names)) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.ids = {p: i for i, p in enumerate(self.names) if i not in special}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.left: dict[str, tuple] = {}
        self.right: dict[str, tuple] = {}
        for piece in list(self.ids):
            self.grow(piece)

    def __reduce__(self):
        return pieces_of, (self.proto,)

    def grow(self, piece: str) -> None:
        """Record how merging builds a piece: for either edge the symbols that
        stand there one after another, each with the score at which the next
        replaces it.  A merge waits for its parts, so it counts no higher than
        they do.  A piece that merging does not arrive at is dropped."""
        parts = [(c, NEVER_WAITS, ((c, LAST),), ((c, LAST),)) for c in piece]
        while len(parts) > 1:
            best = max(((self.scores[a[0] + b[0]], -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                        if a[0] + b[0] in self.scores), default=None)
            if best is None:
                del self.ids[piece]
                return
            k = -best[1]
            a, b = parts[k], parts[k + 1]
            at, name = min(best[0], a[1], b[1]), a[0] + b[0]
            parts[k:k + 2] = [(name, at, (*a[2][:-1], (a[0], at), (name, LAST)), (*b[3][:-1], (b[0], at), (name, LAST)))]
        self.left[piece], self.right[piece] = parts[0][2:]

    def fits(self, a: str, b: str) -> bool:
        """Whether ``b`` may follow ``a`` (empty at the start): merging both
        never joins symbols over the edge between them.  Of equal merges the
        left one comes first."""
        if not a:
            return True
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            befores, afters = self.right.get(a) or ((a, LAST),), self.left.get(b) or ((b, LAST),)
            i = j = 0
            known = True
            while True:
                (x, x_until), (y, y_until) = befores[i], afters[j]
                joined = self.scores.get(x + y)
                if joined is not None and joined > x_until and joined >= y_until:
                    known = False
                    break
                if x_until == y_until == LAST:
                    break
                if x_until >= y_until:
                    i += 1
                else:
                    j += 1
            self.pairs[a, b] = known
        return known

    def reach(self, text: str, at: int, last: str, end: int) -> dict[int, str]:
        """For each place up to ``end`` that a path from ``at`` after the piece
        ``last`` comes to, the piece that ends there."""
        found = {at: last}
        for stop in range(at + 1, end + 1):
            for start in range(stop - 1, max(at, stop - self.longest) - 1, -1):
                before = found.get(start)
                if before is not None:
                    piece = text[start:stop]
                    if (piece in self.ids or stop == start + 1) and self.fits(before, piece):
                        found[stop] = piece
                        break
        return found

    def spell(self, pieces: Iterable[str]) -> list[int]:
        out: list[int] = []
        for p in pieces:
            known = self.ids.get(p)
            out += [known] if known is not None else [self.bytes[b] for b in p.encode()]
        return out

    def trace(self, text: str, at: int = 0, last: str = "") -> list[int]:
        """Ids of ``text`` from ``at``, after the piece ``last``."""
        found, pieces, stop = self.reach(text, at, last, len(text)), [], len(text)
        while stop > at:
            pieces.append(found[stop])
            stop -= len(found[stop])
        return self.spell(reversed(pieces))

    def decode_part(self, ids: Iterable[int]) -> str:
        """The characters of ids, with marked spaces."""
        parts, held = [], bytearray()
        for i in ids:
            byte = self.byte_of.get(i)
            if byte is not None:
                held.append(byte)
                continue
            if held:
                parts.append(held.decode("utf-8", "replace"))
                held.clear()
            parts.append(self.names[i])
        return "".join(parts) + held.decode("utf-8", "replace")

    def first_word(self, text: str, start: int, end: int) -> int | None:
        """The first place from ``start`` to ``end`` where a word begins."""
        found = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, max(start, 1), end)
        return found.start() if found else None

    def states(self, text: str, cut: int) -> list[Start]:
        """All states at a cut: where a piece ends that begins before it."""
        return [(stop, text[start:stop]) for start in range(max(0, cut - self.longest), cut)
                for stop in range(cut, min(len(text), start + self.longest) + 1)
                if text[start:stop] in self.ids or stop == start + 1]

    def transfer(self, text: str, low: int, high: int, starts: list[Start]) -> dict[Start, list[Start]]:
        """For each state at ``low`` the states at ``high`` that follow."""
        def onward(at: int, last: str) -> list[Start]:
            if at >= high:
                return [(at, last)]
            found = self.reach(text, at, last, high)
            return [s for s in self.states(text, high)
                    if (before := found.get(s[0] - len(s[1]))) is not None and self.fits(before, s[1])]

        word = self.first_word(text, low + self.longest, high - self.longest)
        if word is None:
            return {s: onward(*s) for s in starts}
        final = word
        while (later := self.first_word(text, final + 1, high)) is not None:
            final = later
        ends = onward(final, "")
        return {s: ends for s in starts if word in self.reach(text, *s, word)}


def combine(matrices: list[dict[Start, list[Start]]]) -> list[Start]:
    """The state at each cut on the one path through all parts."""
    alive = [set(matrices[0])]
    for matrix in matrices:
        alive.append({end for s in alive[-1] for end in matrix.get(s, ())})
    path = [next(iter(alive[-1]))]
    for matrix, states in zip(reversed(matrices), reversed(alive[:-1]), strict=True):
        path.append(next(s for s in states if path[-1] in matrix.get(s, ())))
    return path[::-1]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", part: int = PART) -> DataFrame:
    """``doc_id``, ``part``, ``ids`` and ``restored`` (decoding gives back the
    characters) for each text, or for each part of a text longer than ``part``
    characters.  Null and empty texts have no ids; the ids of a long text are
    those of its parts in order."""
    ship_library(docs.sparkSession)
    with open(model_file, "rb") as f:
        pieces = pieces_of(f.read())
    margin, proto = pieces.longest, pieces.proto
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    schema = "doc_id long, part int, ids array<int>, restored boolean"

    def short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = library(proto)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = [t or "" for t in batch.column(1).slice(at, 256).to_pylist()]
                ids = model.encode(some, num_threads=1)
                same = [back == t.replace(SPACE, " ") for back, t in zip(model.decode(ids), some, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 256), pa.array([0] * len(some), pa.int32()),
                                                  pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                                                 ["doc_id", "part", "ids", "restored"])

    # each part comes with the characters around it
    marked = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    parts = (texts.where(F.length("text") > part).select("doc_id", marked.alias("text")).withColumn("row", F.monotonically_increasing_id())
             .withColumn("n", F.length("text"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / part).cast("int"))))
             .withColumn("from", F.greatest(F.lit(0), F.col("part") * part - margin))
             .select("doc_id", "row", "part", (F.col("part") * part - F.col("from")).alias("low"),
                     (F.least(F.col("n"), (F.col("part") + 1) * part) - F.col("from")).alias("high"),
                     F.substring(F.col("text"), F.col("from") + 1, F.lit(part + 2 * margin)).alias("text"))
             .checkpoint())

    def matrices(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for r in frame.itertuples():
                starts = pieces.states(r.text, r.low) if r.part else [(0, "")]
                moves = pieces.transfer(r.text, r.low, r.high, starts)
                rows.append((r.row, r.part, [{"a": s[0] - r.low, "p": s[1], "b": e[0] - r.high, "q": e[1]} for s, ends in moves.items() for e in ends]))
            yield pd.DataFrame(rows, columns=["row", "part", "moves"])

    def states(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("part")
        chain = []
        for moves in frame["moves"]:
            matrix: dict[Start, list[Start]] = {}
            for m in moves:
                matrix.setdefault((m["a"], m["p"]), []).append((m["b"], m["q"]))
            chain.append(matrix)
        chain[-1] = {s: [e for e in ends if e[0] == 0] for s, ends in chain[-1].items()}
        path = combine(chain)
        return pd.DataFrame({"row": frame["row"], "part": frame["part"], "begin": [s[0] for s in path[:-1]],
                             "last": [s[1] for s in path[:-1]], "end": [s[0] for s in path[1:]]})

    def long(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for r in frame.itertuples():
                text, at = r.text[:r.high + r.end], r.low + r.begin
                word = pieces.first_word(text, at + 1, len(text))
                ids = (pieces.trace(text, at, r.last) if word is None
                       else pieces.trace(text[:word], at, r.last)
                       + (pieces.model.encode(text[word + 1:]) or pieces.spell([SPACE])))
                rows.append((r.doc_id, r.part, ids, pieces.decode_part(ids) == text[at:]))
            yield pd.DataFrame(rows, columns=["doc_id", "part", "ids", "restored"])

    moves = parts.mapInPandas(matrices, "row long, part int, moves array<struct<a: int, p: string, b: int, q: string>>")
    fixed = moves.groupBy("row").applyInPandas(states, "row long, part int, begin int, last string, end int")
    return (texts.where(F.coalesce(F.length("text"), F.lit(0)) <= part).mapInArrow(short, schema)
            .unionByName(parts.join(fixed, ["row", "part"]).mapInPandas(long, schema)))


def model_path(folder: str | None = None) -> str:
    """The BPE model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Ids of all ``documents``, decoded again as a check."""
    return encode(read_table(spark, base, "documents"), model_path()).withColumn("n_ids", F.size("ids"))
