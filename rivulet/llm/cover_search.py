"""Exact search for the largest inner products with two cover trees.

Queries and data are both indexed by trees of nested balls.  For a node of
queries and a node of data, the products of all their vectors are bounded by
the centres and radii.  If that bound is below the worst score that any query
of the node still needs, the pair is left out with everything below it.

Data are dealt into groups of near vectors.  A first pass over a fixed number
of vectors gives every query a score to beat, which rules out whole groups
before any data move.  Each task then searches one group of data for one group
of queries.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import ship_library
from rivulet.sources.tables import read_table

BEST = 5
#: Vectors in a leaf of a tree.
LEAF = 128
#: Vectors of data and of queries that one task searches, about.
DATA_ROWS, QUERY_ROWS = 16_384, 2_048
#: Most groups of queries; each has a summary on every task.
MOST_GROUPS = 256
#: Data that give queries a first score to beat.
FIRST_ROWS = 4_096


@dataclass
class Node:
    """A ball around ``centre`` with the rows in it, and the balls inside."""
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    parts: list[Node]


def cover_tree(x: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Balls whose radius halves from level to level where the data allow it:
    a row joins the first centre in reach, else it becomes a centre."""
    rows = np.arange(len(x)) if rows is None else rows
    centre = x[rows].mean(axis=0)
    away = np.sqrt(((x[rows] - centre) ** 2).sum(axis=1))
    radius = float(away.max())
    parts: list[Node] = []
    if len(rows) > LEAF and radius > 0:
        # of rows that lie far from each other, halving would make a ball of each
        left, reach, most = rows[np.argsort(-away, kind="stable")], radius / 2, math.ceil(2 * len(rows) / LEAF)
        groups: list[np.ndarray] = []
        while len(left):
            apart = np.sqrt(((x[left] - x[left[0]]) ** 2).sum(axis=1))
            near = apart <= reach
            if near.sum() * most < len(rows):
                near = apart <= np.partition(apart, min(len(left), LEAF) - 1)[min(len(left), LEAF) - 1]
            groups.append(left[near])
            left = left[~near]
        parts = [cover_tree(x, g) if len(groups) > 1 else Node(g, centre, radius, float(np.sqrt(centre @ centre)), []) for g in groups]
    return Node(rows, centre, radius, float(np.sqrt(centre @ centre)), parts)


def bound(a: Node, b: Node) -> float:
    """No product of a vector in ``a`` and one in ``b`` is larger."""
    top = float(a.centre @ b.centre) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
    return top + 1e-9 * abs(top) + 1e-6


class Best:
    """The best scores so far of each query; ties go to the smaller id."""

    def __init__(self, queries: int, k: int, worst: np.ndarray):
        self.score = np.repeat(np.asarray(worst, float)[:, None], k, axis=1)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        k = self.score.shape[1]
        score = np.hstack([self.score[rows], score])
        ids = np.hstack([self.id[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((ids, -score), axis=1)[:, :k]
        self.score[rows] = np.take_along_axis(score, order, axis=1)
        self.id[rows] = np.take_along_axis(ids, order, axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, worst: np.ndarray) -> Best:
    """The best ``k`` rows of ``data`` for each query that reach its ``worst``
    score; a query's own id is left out."""
    best = Best(len(queries), k, worst)
    a, b = cover_tree(queries), cover_tree(data)
    heap, n = [(-bound(a, b), 0, a, b)], 0
    while heap:
        top, _, a, b = heapq.heappop(heap)
        if -top < best.score[a.rows, -1].min():
            continue
        if not a.parts and not b.parts:
            score = queries[a.rows] @ data[b.rows].T
            score[query_ids[a.rows][:, None] == ids[b.rows]] = -np.inf
            best.add(a.rows, score, ids[b.rows])
            continue
        split = a.parts and (not b.parts or a.radius > b.radius)
        for part in a.parts if split else b.parts:
            n += 1
            pair = (part, b) if split else (a, part)
            heapq.heappush(heap, (-bound(*pair), n, *pair))
    return best


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def largest_products(vectors: DataFrame, is_query: Column, k: int = BEST) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each query
    among ``vectors`` (``vec_id``, ``embedding``) the ``k`` other rows with the
    largest inner products of ``floor(256 * x)``, ties by smaller id.

    Rows without an id, and vectors that are null, empty or not finite, take
    no part; only vectors of one length are compared.  Products must stay
    below 2 ** 53.  A row that repeats an id is the same vector.
    """
    ship_library(vectors.sparkSession)
    sound = F.expr("vec_id is not null and size(embedding) > 0 "
                   "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = (vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("query"), whole_numbers(F.col("embedding")).alias("x"))
            .dropDuplicates(["vec_id"]).withColumn("size", F.size("x")).checkpoint())
    sizes = rows.groupBy("size").agg(F.count("*").alias("n"), F.count_if("query").alias("q")).collect()
    found = None
    for row in sizes:
        part = _search_length(rows.where(F.col("size") == row["size"]), row["n"], row["q"], k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_length(rows: DataFrame, n: int, n_queries: int, k: int) -> DataFrame:
    drawn = F.xxhash64("vec_id", F.lit(5))
    first = rows.select("vec_id", "x").orderBy(drawn).limit(FIRST_ROWS).toArrow()
    first_ids, first_x = first.column("vec_id").to_numpy(), matrix(first.column("x"))
    groups = min(MOST_GROUPS, math.ceil(n_queries / QUERY_ROWS)) or 1
    nodes = math.ceil(n / DATA_ROWS)
    pivots = first_x[:min(len(first_x), MOST_GROUPS)]

    def nearest(x: np.ndarray, among: np.ndarray) -> np.ndarray:
        return np.argmin((among * among).sum(axis=1) - 2 * x @ among.T, axis=1)

    def open_queries(batches):
        """Group of each query and the score that it has to beat."""
        for batch in batches:
            if batch.num_rows:
                ids, x = batch.column("vec_id").to_numpy(), matrix(pa.chunked_array([batch.column("x")]))
                best = Best(len(ids), k, np.full(len(ids), -np.inf))
                for at in range(0, len(ids), 512):
                    some = np.arange(at, min(at + 512, len(ids)))
                    score = x[some] @ first_x.T
                    score[ids[some][:, None] == first_ids] = -np.inf
                    best.add(some, score, first_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), batch.column("x"), pa.array(nearest(x, pivots[:groups]).astype(np.int32)), pa.array(best.score[:, -1])],
                    ["vec_id", "x", "g", "worst"])

    queries = (rows.where("query").select("vec_id", "x").mapInArrow(open_queries, "vec_id long, x array<double>, g int, worst double").checkpoint())
    # a summary of each of at most MOST_GROUPS groups: extent in each dimension and worst score
    spans = (queries.select("g", "worst", F.posexplode("x").alias("d", "v")).groupBy("g", "d")
             .agg(F.min("v").alias("low"), F.max("v").alias("high"), F.min("worst").alias("worst")).orderBy("g", "d").toArrow())
    size = first_x.shape[1]
    known = spans.column("g").to_numpy()[::size]
    low, high = (spans.column(c).to_numpy().reshape(-1, size) for c in ("low", "high"))
    worst = spans.column("worst").to_numpy().reshape(-1, size)[:, 0]

    def deal(batches):
        """Each vector for every group in which it can still be among the best."""
        for batch in batches:
            if batch.num_rows and len(known):
                x = matrix(pa.chunked_array([batch.column("x")]))
                top = np.maximum(x, 0) @ high.T + np.minimum(x, 0) @ low.T
                row, group = np.nonzero(top >= worst)
                node = (nearest(x, pivots) * nodes // len(pivots)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(row)), batch.column("x").take(pa.array(row)),
                                                  pa.array(known[group]), pa.array(node[row])], ["vec_id", "x", "g", "node"])

    # groups that came out large are split by id
    data = rows.select("vec_id", "x").mapInArrow(deal, "vec_id long, x array<double>, g int, node int")
    blocks = F.greatest(F.lit(1), F.ceil(F.count("*") / DATA_ROWS)).cast("int")
    data = data.checkpoint()
    counts = data.groupBy("g", "node").agg(blocks.alias("blocks"))
    data = data.join(counts, ["g", "node"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    slices = queries.groupBy("g").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("slices"))
    data = data.join(slices, "g").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    queries = (queries.join(slices, "g").withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int"))
               .join(counts, "g").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    keys = ["g", "slice", "node", "block"]

    def find(some: pa.Table, others: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if some.num_rows and others.num_rows:
            ids = some.column("vec_id").to_numpy()
            best = search(matrix(some.column("x")), ids, matrix(others.column("x")), others.column("vec_id").to_numpy(), k,
                          some.column("worst").to_numpy())
            row, place = np.nonzero((best.id < np.iinfo(np.int64).max) & np.isfinite(best.score))
            out = {"query_id": ids[row], "vec_id": best.id[row, place], "score": best.score[row, place].astype(np.int64)}
        return pa.table(out, pa.schema([(c, pa.int64()) for c in out]))

    return (queries.select(*(F.col(c).alias(f"for_{c}") for c in keys), "vec_id", "x", "worst").groupBy(*(f"for_{c}" for c in keys))
            .cogroup(data.select(*keys, "vec_id", "x").groupBy(*keys)).applyInArrow(find, "query_id long, vec_id long, score long"))


def embedding_products(spark: SparkSession, base: str) -> DataFrame:
    """Best five products for every fiftieth of the ``embeddings``."""
    return largest_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
