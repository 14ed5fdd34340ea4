"""How the tokens of two tokenizers lie over each other.

A text is encoded with a leading space by a byte-level BPE (A) and by a
SentencePiece model (B).  Byte offsets where tokens of both end cut the tokens
into groups; every A token of a group is linked with every B token of it.  How
many documents of the corpus hold a pair of ids linked tells which B ids usually
stand for an A id.

1. Rows are shuffled by their whole text.  Each distinct text is encoded once,
   and its ids are written.
2. The linked pairs of each text are counted as often as the text occurs.
3. Each distinct text is measured by these counts, and its measures are joined
   to the rows that hold it.

A text that one of the tokenizers does not give back byte by byte has no tokens,
nor has a null or empty one.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rivulet.session import run_folder, ship_library
from rivulet.sources.tables import read_table

#: Longer texts are encoded in parts of about so many characters.
PART = 1 << 17
#: Texts that are aligned together.
TOGETHER = 256
#: Pairs with over this share of all links (one of so many) are looked up where
#: the texts are; there are fewer than this.  Others are joined.
FREQUENT = 300_000
#: A pair of ids as one number.
SHIFT = 20

#: How a byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Tokenizer:
    """Encodes texts and knows the bytes of each id."""

    def __init__(self, token_bytes: list[bytes], encode: Callable[[str], np.ndarray]):
        self.token_bytes, self.encode = token_bytes, encode
        self.lengths = np.array([len(b) for b in token_bytes], np.int64)

    def restores(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())) == text


@lru_cache(2)
def byte_level(path: str) -> Tokenizer:
    """The tokenizer of a byte-level BPE's JSON file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # printable characters stand for their own byte, others follow from 256 on
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    return Tokenizer(token_bytes, lambda text: encoding.encode_to_numpy(" " + text, disallowed_special=()))


@lru_cache(2)
def pieces(path: str) -> Tokenizer:
    """The tokenizer of a SentencePiece model, which puts a space before a text."""
    model = SentencePieceProcessor(model_file=path)
    token_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]
    return Tokenizer(token_bytes, lambda text: np.array(model.encode(text, num_threads=1), np.uint32))


def parts(text: str, size: int = PART) -> Iterator[str]:
    """Parts of a text without the single space between them.  No token reaches
    over such a space, which each part gets back when it is encoded."""
    at = 0
    while len(text) - at > size:
        cut = text.find(" ", at + size)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1:cut + 2].isspace() or cut + 1 == len(text)):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:]


def encode_both(text: str, a: Tokenizer, b: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of both tokenizers; none if one does not give the text back."""
    found = []
    for part in parts(text):
        ids_a, ids_b, raw = a.encode(part), b.encode(part), b" " + part.encode()
        # byte-level tokens are stretches of the text, so their length is enough
        if a.lengths[ids_a].sum() != len(raw) or not b.restores(ids_b, raw):
            return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        found.append((ids_a, ids_b))
    return tuple(np.concatenate(ids) for ids in zip(*found, strict=True))


def groups(ids_a: np.ndarray, ids_b: np.ndarray, a: Tokenizer, b: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the A and of the B tokens in each group, over one or more
    texts that follow each other."""
    ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    at = np.searchsorted(ends_b, ends_a)
    shared = np.flatnonzero(ends_b[np.minimum(at, len(ends_b) - 1)] == ends_a) if len(ends_a) else at
    return np.diff(shared + 1, prepend=0), np.diff(at[shared] + 1, prepend=0)


def links(ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(owner, pair, times)`` for each distinct pair that an owner's groups
    link; ``owner`` tells to which text a group belongs."""
    group_a, group_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
    times_a, times_b = np.ones(len(ids_a), np.int64), np.ones(len(ids_b), np.int64)
    if np.any(n_a * n_b > 64):
        # repeated ids of a group are counted first, so that long groups of few ids stay small
        keys_a, times_a = np.unique(group_a << SHIFT | ids_a, return_counts=True)
        keys_b, times_b = np.unique(group_b << SHIFT | ids_b, return_counts=True)
        group_a, ids_a, group_b, ids_b = keys_a >> SHIFT, keys_a & (1 << SHIFT) - 1, keys_b >> SHIFT, keys_b & (1 << SHIFT) - 1
        n_b = np.bincount(group_b, minlength=len(n_a))
    first_b = np.cumsum(n_b) - n_b
    reach = n_b[group_a]
    left = np.repeat(np.arange(len(ids_a)), reach)
    right = np.arange(len(left)) - np.repeat(np.cumsum(reach) - reach, reach) + np.repeat(first_b[group_a], reach)
    pair, owners, times = ids_a[left] << SHIFT | ids_b[right], owner[group_a[left]], times_a[left] * times_b[right]
    key = owners << 2 * SHIFT | pair
    if len(key) == times.sum():
        key.sort()
        at = np.flatnonzero(np.diff(key, prepend=-1))
        times = np.diff(at, append=len(key))
        key = key[at]
    else:
        key, place = np.unique(key, return_inverse=True)
        times = np.bincount(place, times, len(key)).astype(np.int64)
    return key >> 2 * SHIFT, key & (1 << 2 * SHIFT) - 1, times


class Speller:
    """Writes groups as ``a1,a2|b1;a3|b2``."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.ends = [len(a.lengths), len(b.lengths)]
        self.names = [b"%d%s" % (i, mark) for n, marks in zip(self.ends, ((b",", b"|"), (b",", b";")), strict=True)
                      for mark in marks for i in range(n)]

    def digests(self, ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, tokens: list[int]) -> list[str]:
        """SHA-256 of the groups of texts with so many tokens each; '' without any."""
        to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
        size_a, size_b = self.ends
        name_a, name_b = ids_a.copy(), ids_b + 2 * size_a
        name_a[to_a - 1] += size_a
        name_b[to_b - 1] += size_b
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.repeat(to_b - n_b, n_a)] = name_a
        order[np.arange(len(ids_b)) + np.repeat(to_a, n_b)] = name_b
        spelled, out, at = list(map(self.names.__getitem__, order.tolist())), [], 0
        for n in tokens:
            out.append(hashlib.sha256(b"".join(spelled[at:at + n])[:-1]).hexdigest() if n else "")
            at += n
        return out


def _aligned(raw_a: list[bytes], raw_b: list[bytes], a: Tokenizer, b: Tokenizer) -> tuple[np.ndarray, ...]:
    """Ids of several texts, numbers of tokens in each group, and the text of each group."""
    ids_a, ids_b = (np.frombuffer(b"".join(raw), "<u4").astype(np.int64) for raw in (raw_a, raw_b))
    n_a, n_b = groups(ids_a, ids_b, a, b)
    row_of = np.repeat(np.arange(len(raw_a)), [len(r) // 4 for r in raw_a])
    return ids_a, ids_b, n_a, n_b, row_of[np.cumsum(n_a) - 1]


def align(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``MEASURES`` and ``groups_sha256`` for each row.

    ``n_best`` counts the links whose pair is the most frequent of its A id in
    the corpus (ties included), ``count_sum`` adds up for all links how many
    documents hold their pair.  Repeated rows count as documents of their own,
    also without an id; other columns may have any name.
    """
    spark = docs.sparkSession
    ship_library(spark)
    text = F.col(f"`{text_col}`")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text.alias("text"))
    key = [F.xxhash64("text").alias("key_a"), F.xxhash64(F.lit(1), F.col("text")).alias("key_b")]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(a_file), pieces(b_file)
        speller = Speller(a, b)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                n, ids = some.num_rows, [encode_both(t, a, b) for t in some.column("text").to_pylist()]
                raw_a, raw_b = ([i[k].astype("<u4").tobytes() for i in ids] for k in (0, 1))
                ids_a, ids_b, n_a, n_b, owner = aligned = _aligned(raw_a, raw_b, a, b)
                sizes = [[len(r) // 4 for r in raw] for raw in (raw_a, raw_b)]
                row, pair, _ = links(*aligned)
                pair, place = np.unique(pair, return_inverse=True)
                docs_of = np.bincount(place, some.column("copies").to_numpy()[row], len(pair)).astype(np.int64)
                # the pairs of all these texts stand with the first
                bounds = pa.array([0, *[len(pair)] * n], pa.int32())
                counts = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(pair), pa.array(docs_of)], ["pair", "docs"]))
                yield pa.RecordBatch.from_arrays(
                    [some.column("key_a"), some.column("key_b"), *(pa.array(x, pa.int64()) for x in sizes),
                     pa.array(np.bincount(owner, minlength=n)), pa.array(np.bincount(owner, n_a * n_b, n).astype(np.int64)),
                     pa.array(speller.digests(ids_a, ids_b, n_a, n_b, [x + y for x, y in zip(*sizes, strict=True)])),
                     pa.array(raw_a), pa.array(raw_b), counts],
                    ["key_a", "key_b", *MEASURES[:4], "groups_sha256", "a", "b", "pairs"])

    folder = run_folder(spark, "token_alignment")
    (rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select(*key, "copies", "text")
     .mapInArrow(encoded, "key_a long, key_b long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                          "a binary, b binary, pairs array<struct<pair: long, docs: long>>")
     .write.option("compression", "zstd").parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    (texts.select(F.inline("pairs")).groupBy("pair").agg(F.sum("docs").alias("docs")).write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    # one row for each id of A's vocabulary
    best = pairs.groupBy(F.shiftright("pair", SHIFT).alias("id")).agg(F.max("docs").alias("most"))
    pairs = (pairs.join(F.broadcast(best), F.shiftright("pair", SHIFT) == F.col("id"))
             .select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")))
    total = pairs.agg(F.sum("docs")).first()[0] or 0
    often = pairs.where(F.col("docs") > total / FREQUENT).toArrow().sort_by("pair")
    known, docs_of, is_best = (often.column(c).to_numpy() for c in ("pair", "docs", "best"))
    shared = spark.sparkContext.broadcast((known, docs_of, is_best.astype(np.int64)))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(a_file), pieces(b_file)
        known, docs_of, is_best = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                owner, pair, times = links(*_aligned(some.column("a").to_pylist(), some.column("b").to_pylist(), a, b))
                place = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
                here = known[place] == pair if len(known) else np.zeros(len(pair), bool)
                place, n = place[here], some.num_rows
                sums = [np.bincount(owner[here], w[place] * times[here], n).astype(np.int64) for w in (is_best, docs_of)]
                # a text's own row has no pair; a number below 0 spreads these rows over the tasks of the join
                own = np.concatenate([np.arange(n), owner[~here]])
                rest = int((~here).sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column("key_a").take(pa.array(own)), some.column("key_b").take(pa.array(own)),
                     pa.array(np.concatenate([-1 - np.abs(some.column("key_a").to_numpy() >> 1), pair[~here]])),
                     pa.array(np.concatenate([np.zeros(n, np.int64), times[~here]])),
                     *(pa.array(np.concatenate([s, np.zeros(rest, np.int64)])) for s in sums)],
                    ["key_a", "key_b", "pair", "times", "n_best", "count_sum"])

    looked_up = (texts.where("n_a > 0").select("key_a", "key_b", "a", "b")
                 .mapInArrow(measured, "key_a long, key_b long, pair long, times long, n_best long, count_sum long"))
    rare = pairs.where(F.col("docs") <= total / FREQUENT)
    sums = (looked_up.join(rare, "pair", "left").groupBy("key_a", "key_b")
            .agg(F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("count_sum") + F.coalesce(F.col("times") * F.col("docs"), F.lit(0))).alias("count_sum")))
    measures = texts.drop("a", "b", "pairs").join(sums, ["key_a", "key_b"], "left")
    return (rows.select("doc_id", *key).join(measures, ["key_a", "key_b"], "left")
            .select("doc_id", *(F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES),
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def document_alignment(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """All ``documents`` under the two tokenizers in ``folder``, by default the
    one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                 os.path.join(folder, "piece_bpe_32k.model"))
