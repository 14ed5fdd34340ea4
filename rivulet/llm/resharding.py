"""Moving documents to new shards with the fewest moved bytes.

The sizes of the old shards and the capacities of the new ones give a flow
problem on a few dozen nodes.  Its solution says how many bytes each old shard
hands to each new one.  Old shards are then dealt out in blocks of texts, the
largest first, so that the planned sizes are met closely.  Only byte counts of
blocks are gathered for this; documents are moved by the write alone.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import run_folder
from rivulet.sources.tables import read_table

OLD_SHARDS, NEW_SHARDS = 32, 40
#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Blocks of texts, by hash, that an old shard is moved in.
BLOCKS = 1 << 12
#: Documents that are numbered together, about.
SLOT_ROWS = 20_000


def transfers(sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard at the least cost, where bytes
    that keep their shard number cost nothing and all others the same.

    Sends flow along cheapest paths until all is placed; ``capacities`` must
    hold all ``sizes``.
    """
    flow: dict[tuple[int, int], int] = {}
    left, room = dict(sizes), dict(capacities)
    while any(left.values()):
        cost = {("old", o): 0 for o in sizes if left[o]}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        queue = deque(cost)
        while queue:
            node = queue.popleft()
            side, k = node
            if side == "old":
                steps = [(("new", n), int(n != k)) for n in capacities]
            else:
                steps = [(("old", o), -int(o != k)) for o in sizes if flow.get((o, k))]
            for to, price in steps:
                if to not in cost or cost[node] + price < cost[to]:
                    cost[to], came[to] = cost[node] + price, node
                    queue.append(to)
        end = min((n for n in cost if n[0] == "new" and room[n[1]]), key=lambda n: (cost[n], n[1]))
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:], strict=False))
        amount = min(left[path[0][1]], room[end[1]], *(flow[b[1], a[1]] for a, b in steps if a[0] == "new"))
        for a, b in steps:
            pair = (a[1], b[1]) if a[0] == "old" else (b[1], a[1])
            flow[pair] = flow.get(pair, 0) + (amount if a[0] == "old" else -amount)
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return {k: v for k, v in flow.items() if v}


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def assign_blocks(blocks: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """``(old shard, block, new shard)`` for blocks of ``(old shard, block,
    bytes)``: each goes where most of its old shard's planned flow is open,
    the largest first."""
    sizes: dict[int, int] = {}
    for old, _, n in blocks:
        sizes[old] = sizes.get(old, 0) + n
    total = sum(sizes.values())
    capacities = {n: total // shards + (n < total % shards) for n in range(shards)}
    open_flow: dict[int, dict[int, int]] = {old: {} for old in sizes}
    for (old, new), n in transfers(sizes, capacities).items():
        open_flow[old][new] = n
    placed = []
    for old, block, n in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        parts = open_flow[old]
        new = max(parts, key=lambda k: (parts[k], k == old, -k))
        parts[new] -= n
        placed.append((old, block, new))
    return placed


def reshard(docs: DataFrame, old_shard: Column, shards: int = NEW_SHARDS, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """``docs`` with ``old_shard`` and ``shard`` (from 0), the new shards being
    near to equal in bytes.  Columns that have these names are replaced.

    Texts move in blocks, so equal texts in one old shard stay together.  A
    block that outweighs half a new shard is parted into smaller ones; only if
    the copies of one text do so alone are they spread by row.  A null text
    counts as empty.  ``old_shard`` must be a number of a bounded range: the
    driver gets ``3 * BLOCKS`` byte counts for each old shard at most.
    """
    text, row_id = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")

    def block(*of: Column) -> Column:
        return F.pmod(F.xxhash64(*of), F.lit(BLOCKS)).cast("int")

    content = F.coalesce(text, F.lit(""))
    rows = docs.withColumns({"old_shard": old_shard.cast("int"), "_block": block(content)})

    def counted(rows: DataFrame) -> list[tuple[int, int, int]]:
        return [tuple(r) for r in rows.groupBy("old_shard", "_block").agg(F.sum(text_bytes(text))).collect()]

    blocks = counted(rows)
    half = sum(b[2] for b in blocks) / shards / 2
    for level, parts in enumerate((block(content, F.lit(2)), block(row_id, F.lit(1))), 1):
        heavy = [b[0] * 3 * BLOCKS + b[1] for b in blocks if b[2] > half and b[2] > 64 * OVERHEAD]
        if not heavy:
            break
        is_heavy = (F.col("old_shard") * 3 * BLOCKS + F.col("_block")).isin(heavy)
        rows = rows.withColumn("_block", F.when(is_heavy, level * BLOCKS + parts).otherwise(F.col("_block")))
        blocks = counted(rows)
    plan = pa.Table.from_pydict(dict(zip(("old_shard", "_block", "shard"),
                                         map(list, zip(*assign_blocks(blocks, shards), strict=True)), strict=False))
                                or {"old_shard": [], "_block": [], "shard": []},
                                pa.schema([("old_shard", pa.int32()), ("_block", pa.int32()), ("shard", pa.int32())]))
    return rows.join(F.broadcast(docs.sparkSession.createDataFrame(plan)), ["old_shard", "_block"]).drop("_block")


def rewrite_shards(resharded: DataFrame, old_folder: str, new_folder: str) -> DataFrame:
    """All documents with their ``shard`` after a move.

    ``old_folder`` has a folder for each old shard.  Only shards that gain or
    lose documents are written, to ``new_folder``; the others are read where
    they are.  Nothing is removed: old folders of changed and of emptied shards
    are no longer read.
    """
    moved = resharded.where("shard <> old_shard").select(F.explode(F.array("shard", "old_shard")).alias("shard"))
    changed = F.col("shard").isin([r[0] for r in moved.distinct().collect()])
    rows = resharded.drop("old_shard")
    rows.where(changed).write.partitionBy("shard").parquet(new_folder)
    old, new = (rows.sparkSession.read.schema(rows.schema).parquet(folder) for folder in (old_folder, new_folder))
    return old.where(~changed).unionByName(new)


def numbered(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``slot``, which counts the rows of each ``shard`` from 0.

    Rows are dealt into parts by id, counted, and numbered within their part.
    """
    parts = max(1, rows.count() // (NEW_SHARDS * SLOT_ROWS))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_part").count()
              .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(F.col(f"`{id_col}`")))
    return (dealt.withColumn("_nth", within).join(starts, ["shard", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_nth") - 1).drop("_part", "_start", "_nth"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Writes all ``documents`` in 32 shards by text hash, moves them to 40 of
    equal bytes, and returns where each document lies in them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    folder = run_folder(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    by_hash = F.pmod(F.xxhash64(text, F.lit(1)), F.lit(OLD_SHARDS)).cast("int")
    docs.withColumn("shard", by_hash).write.partitionBy("shard").parquet(f"{folder}/old")
    old = spark.read.schema("doc_id long, text string, shard int").parquet(f"{folder}/old").withColumnRenamed("shard", "old_shard")
    written = rewrite_shards(reshard(old, F.col("old_shard")), f"{folder}/old", f"{folder}/new")
    rows = written.select("doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), "shard")
    return numbered(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                 F.lit(None).cast("int").alias("grown_shard"))
