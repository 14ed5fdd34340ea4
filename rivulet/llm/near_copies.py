"""Near copies of documents: a forest of sorted MinHash signatures.

Two documents are linked when the sets of their five-word shingles have a
Jaccard similarity of at least 0.75; documents that reach each other by links
form a component.

1. Each text gets a MinHash signature.  Texts with equal sets become one.
2. The signatures are sorted in several orders, each beginning with other
   elements.  In a sorted order the documents with the longest common prefix
   are neighbours, so a fixed number of neighbours looks deeper in regions
   where many signatures begin alike and shallower elsewhere.  Neighbours
   whose whole signatures agree enough are candidates.
3. Groups of candidates are brought together with their texts, and links are
   confirmed on the full shingle sets.  A group with very many shingles is
   split into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.batches import whole_groups
from rivulet.llm.components import components, local_roots
from rivulet.llm.word_hashes import hashed_words, shingle_hashes
from rivulet.session import ship_library
from rivulet.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
HASHES = 64
ORDERS = 16
NEIGHBOURS = 8
#: Two signatures of documents at the similarity of a link agree in fewer
#: elements than this in about one of ten thousand cases.
LEAST_AGREEING = 35
#: Shingles that one task compares at once.
BLOCK_SHINGLES = 2_000_000

_FACTORS = np.random.default_rng(20).integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The ``HASHES`` MinHash values of a non-empty set."""
    low = np.full(HASHES, (1 << 32) - 1, np.uint32)
    seeds = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(seeds), 2048):
        x = seeds[at:at + 2048, None] * _FACTORS
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        low = np.minimum(low, x.min(axis=0))
    return low


def order_keys(signatures: np.ndarray) -> np.ndarray:
    """Sort keys, one column for each order, from four elements of 16 bits."""
    short = (signatures & np.uint32(0xFFFF)).astype(np.uint64)
    keys = np.zeros((len(short), ORDERS), np.uint64)
    for k in range(4):
        keys = (keys << np.uint64(16)) | short[:, [(4 * o + k) % HASHES for o in range(ORDERS)]]
    return keys.view(np.int64)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, bounds, words in hashed_words(batch.column(1)):
            n = len(bounds) - 1
            sizes, one, two = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            signatures = np.zeros((n, HASHES), np.uint32)
            for k in range(n):
                shingles = shingle_hashes(words[bounds[k]:bounds[k + 1]], SHINGLE_WORDS)
                if len(shingles):
                    sizes[k], one[k] = len(shingles), shingles.sum()
                    two[k] = (shingles * (shingles >> np.uint64(7))).sum()
                    signatures[k] = signature(shingles)
            agree = (signatures ^ (signatures >> np.uint32(8))).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), pa.array(sizes), pa.array(one.view(np.int64)),
                 pa.array(two.view(np.int64)),
                 pa.FixedSizeListArray.from_arrays(pa.array(order_keys(signatures).ravel()), ORDERS).cast(pa.list_(pa.int64())),
                 pa.array([row.tobytes() for row in agree], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys", "agree"])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between near rows of a sorted order, as stars."""
    carried = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        order = batch.column("order").to_numpy(zero_copy_only=False)
        head = batch.column("key").to_numpy(zero_copy_only=False) >> 32
        agree = np.frombuffer(b"".join(batch.column("agree").to_pylist()), np.uint8).reshape(n, HASHES)
        if carried is not None:
            ids, order, head, agree = (np.concatenate(x) for x in zip(carried, (ids, order, head, agree), strict=True))
        a, b = [], []
        for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            near = np.flatnonzero((order[step:] == order[:-step]) & (head[step:] == head[:-step]))
            near = near[(agree[near] == agree[near + step]).sum(axis=1) >= LEAST_AGREEING]
            a.append(ids[near])
            b.append(ids[near + step])
        carried = tuple(x[-NEIGHBOURS:] for x in (ids, order, head, agree))
        if a and sum(map(len, a)):
            node, root = local_roots(np.concatenate(a), np.concatenate(b))
            other = node != root
            yield pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(root[other])], ["a", "b"])


def linked(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """For each set the smallest index that it reaches by links.

    Walks each component breadth first.  A set is compared with those not yet
    reached only, so a group in which all are alike takes few steps.
    """
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mine = [place[s:s + n] for s, n in zip(starts, sizes, strict=True)]
    root = np.arange(len(sets))
    left = np.arange(len(sets))
    marked = np.zeros(len(values), np.int64)
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            own = queue.pop()
            marked[mine[own]] = 1
            near = left[(100 * np.minimum(sizes[left], sizes[own]) >= percent * np.maximum(sizes[left], sizes[own]))]
            if len(near):
                ends = np.cumsum(sizes[near])
                shared = np.add.reduceat(marked[np.concatenate([mine[k] for k in near])], ends - sizes[near])
                hit = near[100 * shared >= percent * (sizes[near] + sizes[own] - shared)]
                root[hit] = first
                queue.extend(hit.tolist())
                left = np.setdiff1d(left, hit, assume_unique=True)
            marked[mine[own]] = 0
    return root


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["component", "i", "j"]):
        ids = table.column("doc_id").to_numpy()
        keys = [table.column(k).to_numpy() for k in ("component", "i", "j")]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        sets = []
        for chunk in table.column("text").chunks:
            for _, bounds, words in hashed_words(chunk):
                sets += [shingle_hashes(words[s:e], SHINGLE_WORDS) for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
        a, b = [], []
        for s, e in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            if e - s > 1:
                a.append(ids[s:e])
                b.append(ids[s:e][linked(sets[s:e])])
        if a:
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A text without words has no shingles and is linked with nothing; nor is a
    row without an id (its component is null, and it is kept).  Rows that
    share an id count as one document.  ``component_id`` is the smallest id in
    the component, whose row is kept.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    sketches = texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_a long, set_b long, "
                                           "keys array<long>, agree binary").checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (sketches.where("doc_id is not null and n_shingles > 0").groupBy(*same_set)
               .agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys"), F.first("agree").alias("agree"))
               .checkpoint())
    ordered = (classes.select(F.col("rep").alias("doc_id"), "agree", F.posexplode("keys").alias("order", "key"))
               .repartitionByRange("order", "key").sortWithinPartitions("order", "key"))
    near = components(ordered.mapInArrow(_neighbours, "a long, b long"))

    members = near.join(classes.select(F.col("rep").alias("node"), "n_shingles"), "node")
    blocks = (members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
              .select("component", F.ceil(F.col("total") / F.lit(BLOCK_SHINGLES)).cast("int").alias("n")))
    own = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
    other = F.explode(F.expr("if(n = 1, array(0), filter(sequence(0, n - 1), x -> x <> own))"))
    dealt = (members.join(blocks, "component").withColumn("own", own)
             .select("node", "component", "own", other.alias("other"))
             .select(F.col("node").alias("doc_id"), "component", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j")))
    links = (dealt.join(texts.where("doc_id is not null"), "doc_id")
             .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
             .mapInArrow(_confirmed, "a long, b long"))
    found = components(links)

    return (sketches.select("doc_id", *same_set)
            .join(classes.select(*same_set, "rep"), same_set, "left")
            .join(found.withColumnRenamed("node", "rep"), "rep", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among all ``documents``."""
    return near_copies(read_table(spark, base, "documents"))
