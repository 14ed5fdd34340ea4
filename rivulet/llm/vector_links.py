"""Near copies among embeddings by counting collisions of projections.

Vectors of a label are sorted along many random directions.  Two vectors
collide in an order if one lies in the window around the other.  Vectors whose
cosine is at least the threshold collide in most orders, so pairs with enough
collisions are verified, and the count is calibrated to lose about one link in
ten thousand.

To keep windows short in large labels, each order first parts the vectors by
the sides that they lie on of some random planes.  How many planes, and with
them how many orders, follows from the number of vectors of the label.
Neither pairs nor links are ever written: a task adds up the links of its
vectors and passes on one edge for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.batches import whole_groups
from rivulet.llm.components import components, local_roots
from rivulet.session import ship_library
from rivulet.sources.tables import read_table

COSINE = 0.98
#: Collisions that a pair needs to be verified.
LEAST_COLLISIONS = 2
#: Share of links at the threshold that may be missed.
MISSED = 1e-4
#: Half a window, in standard deviations of the difference of a linked pair.
DEVIATIONS = 2.5
#: Vectors on one side of all planes that are aimed at.
CELL = 512
#: Vectors that one task compares at once.
BLOCK = 4096
#: Pairs that are held in memory at once.
PAIRS = 1 << 20


@lru_cache
def orders_needed(planes: int) -> int:
    """Orders in which a pair at the threshold collides often enough."""
    same_side = 1 - math.acos(COSINE) / math.pi
    p = same_side ** planes * math.erf(DEVIATIONS / math.sqrt(2))
    n = LEAST_COLLISIONS
    while sum(math.comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(LEAST_COLLISIONS)) > MISSED:
        n += 1
    return n


@lru_cache
def directions(size: int, planes: int) -> tuple[np.ndarray, np.ndarray]:
    """For vectors of ``size``: the direction of each order, and its planes."""
    n = orders_needed(planes)
    drawn = np.random.default_rng([size, planes]).normal(size=(size, n * (planes + 1)))
    return drawn[:, :n], drawn[:, n:]


def places(units: np.ndarray, planes: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of each vector in each order, and its cell."""
    along, across = directions(units.shape[1], planes)
    sides = (units @ across > 0).reshape(len(units), along.shape[1], planes)
    return units @ along, sides @ (1 << np.arange(planes, dtype=np.int64))


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cell_links(ids: np.ndarray, copies: np.ndarray, units: np.ndarray, planes: int, order: int,
               salt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the vectors of a cell that collide in ``order`` first:
    the number of vectors linked to each, and the ends of the links.  Where
    salts differ, only pairs of different salts count."""
    along, cells = places(units, planes)
    reach = DEVIATIONS * math.sqrt(2 - 2 * COSINE)
    rank = np.argsort(along[:, order], kind="stable")
    line = along[rank, order]
    number = np.searchsorted(line, line + reach, "right") - np.arange(len(line)) - 1
    total, a, b = np.zeros(len(ids), np.int64), [], []
    mixed = salt.min() != salt.max()
    done = np.cumsum(number)
    at = 0
    while at < len(line):
        to = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS, "right")))
        n = number[at:to]
        x = np.repeat(np.arange(at, to), n)
        y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(n) - n, n)
        x, y = rank[x], rank[y]
        if mixed:
            x, y = x[salt[x] != salt[y]], y[salt[x] != salt[y]]
        count, first = np.zeros(len(x), np.int8), np.full(len(x), -1, np.int8)
        for o in range(along.shape[1]):
            hit = (cells[x, o] == cells[y, o]) & (np.abs(along[x, o] - along[y, o]) <= reach)
            count += hit
            first[hit & (first < 0)] = o
        keep = (count >= LEAST_COLLISIONS) & (first == order)
        x, y = x[keep], y[keep]
        for k in range(0, len(x), 1 << 16):
            s, t = x[k:k + (1 << 16)], y[k:k + (1 << 16)]
            near = np.einsum("ij,ij->i", units[s], units[t]) >= COSINE
            s, t = s[near], t[near]
            np.add.at(total, s, copies[t])
            np.add.at(total, t, copies[s])
            if len(s):
                node, root = local_roots(s, t)
                a.append(node)
                b.append(root)
        at = to
    none = np.zeros(0, np.int64)
    return total, np.concatenate([none, *a]), np.concatenate([none, *b])


def _deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cell of each vector in each order."""
    for batch in batches:
        planes, sizes = batch.column("planes").to_numpy(), batch.column("size").to_numpy()
        for p, size in {*zip(planes.tolist(), sizes.tolist(), strict=True)}:
            some = batch.filter(pa.array((planes == p) & (sizes == size)))
            _, cells = places(unit_vectors(some.column("embedding")), p)
            n, orders = cells.shape
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(some.column("rep").to_numpy(), orders)), pa.array(np.tile(np.arange(orders, dtype=np.int32), n)),
                 pa.array(cells.ravel())], ["rep", "order", "cell"])


def _link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["label", "size", "order", "cell", "i", "j"]
    for table in whole_groups(batches, keys):
        columns = [table.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for s, e in zip([0, *cuts], [*cuts, table.num_rows], strict=True):
            if e - s < 2:
                continue
            part = table.slice(s, e - s).combine_chunks()
            ids = part.column("rep").to_numpy()
            total, a, b = cell_links(ids, part.column("copies").to_numpy(), unit_vectors(part.column("embedding").combine_chunks()),
                                     part.column("planes")[0].as_py(), part.column("order")[0].as_py(), part.column("salt").to_numpy())
            linked = np.flatnonzero(total)
            if len(linked):
                node, root = local_roots(a, b)
                yield pa.RecordBatch.from_arrays([pa.array(ids[node]), pa.array(total[node]), pa.array(ids[root])], ["rep", "links", "root"])


def vector_links(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of
    ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors that are null, zero or not finite, or have no label or id, are
    linked with nothing.  Only vectors of one length are compared.  Equal
    vectors are linked and are compared with others once.
    """
    ship_library(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    sound = F.expr("vec_id is not null and label is not null and embedding is not null and exists(embedding, x -> x <> 0) "
                   "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    key = ["label", "hash_a", "hash_b"]
    rows = rows.withColumns({"sound": F.coalesce(sound, F.lit(False)), "hash_a": F.xxhash64("embedding"), "hash_b": F.xxhash64(F.lit(1), "embedding")})
    classes = (rows.where("sound").groupBy(*key)
               .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
               .withColumn("size", F.size("embedding")))
    planes = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / CELL))).cast("int").alias("planes")
    classes = classes.join(classes.groupBy("label", "size").agg(planes), ["label", "size"]).checkpoint()

    dealt = classes.select("rep", "planes", "size", "embedding").mapInArrow(_deal, "rep long, order int, cell long")
    dealt = dealt.join(classes.select("rep", "label", "size"), "rep").checkpoint()
    cell = ["label", "size", "order", "cell"]
    large = dealt.groupBy(*cell).count().where(F.col("count") > BLOCK).select(*cell, F.ceil(F.col("count") / BLOCK).cast("int").alias("n"))
    salted = (dealt.join(large, cell, "left").withColumn("n", F.coalesce("n", F.lit(1)))
              .withColumn("salt", F.pmod(F.xxhash64("rep"), F.col("n")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .select("rep", *cell, "salt", F.least("salt", "other").alias("i"), F.greatest("salt", "other").alias("j")))
    groups = [*cell, "i", "j"]
    found = (salted.join(classes.select("rep", "copies", "planes", "embedding"), "rep")
             .repartition(*groups).sortWithinPartitions(*groups)
             .mapInArrow(_link, "rep long, links long, root long").checkpoint())
    member = components(found.select("rep", "root")).withColumnRenamed("node", "rep")
    known = (classes.select(*key, "rep", "copies").join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
             .join(member, "rep", "left").withColumn("sound", F.lit(True)))
    return (rows.drop("embedding").join(known, [*key, "sound"], "left")
            .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "rep", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among all ``embeddings``."""
    return vector_links(read_table(spark, base, "embeddings"))
