"""Connected components of graphs held as DataFrames of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rounds needed grow with the logarithm of the longest chain of links.
MAX_ROUNDS = 60
#: A node with over this share of all links (one of so many) is a hub.  A link
#: has two ends, so there are fewer than twice as many hubs.
HUB_SHARE = 1000


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes in the links ``a[i] - b[i]`` and the smallest node that each
    reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[:len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = np.minimum(new, new[root])
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for
    every node in ``links`` (two columns of whole numbers).

    Nodes are hung under their smallest neighbour in alternating passes over
    the larger and the smaller neighbours until nothing changes.  Each pass
    aggregates before it shuffles.  What is known of the nodes with very many
    links goes to every task, so that no task gathers the links of one node.
    Passes are written to the session's checkpoint folder.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u <> v").distinct().checkpoint())
    state, size = None, edges.count()
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"), F.count("*").alias("links"))
        hub = F.col("links") > size / HUB_SHARE
        hubs = F.broadcast(least.where(hub).select("u", F.col("m").alias("hub_m")))
        upward = both.where("v > u").join(hubs, "u", "left")
        hung = (upward.where("hub_m is not null").select("v", F.col("hub_m").alias("m"))
                .unionByName(upward.where("hub_m is null").join(least.where(~hub), "u").select("v", "m"))
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = (hung.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003),
                              F.count_distinct("u")).first())
        if now == state and now[0] == now[2]:
            break
        state, size = now, now[0]
    else:
        raise RuntimeError("links form chains that are too long for the allowed rounds")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
