"""Resharding a corpus to new capacities while moving the fewest bytes.

Old shards are divided into blocks of documents by a hash.  The sizes of the old shards and the
capacities of the new ones form a minimum-cost flow problem, in which only bytes that change their
shard cost anything.  Blocks are then handed out along the flow.  The number of blocks is fixed, so
the problem stays as small for a hundred terabytes as for a test.  At last the documents of all shards
that gain or lose any are written anew.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from warehouse_kit.session import run_dir
from warehouse_kit.tables import read_table

SHARDS = 24
OLD_SHARDS = 16
BLOCKS_PER_SHARD = 2048
#: Bytes a document takes besides its text.
DOCUMENT_OVERHEAD = 8
#: Columns that tell a document's place; those of the input are replaced.
PLACE = ("old_shard", "shard", "slot")


def minimum_cost_flow(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to bring from each old shard to each new one, ``{(old, new): bytes}``.

    Bytes that stay under their number are free, all others cost the same.  Flow is added along
    cheapest paths, which may also take back earlier flow.  Capacities must hold all sizes.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    supply, room = dict(enumerate(sizes)), dict(enumerate(capacities))
    while any(supply.values()):
        cost = {("old", i): 0 for i, left in supply.items() if left}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for i in supply:
                for j in room:
                    old, new, price = ("old", i), ("new", j), int(i != j)
                    if old in cost and cost[old] + price < cost.get(new, 9e9):
                        cost[new], came[new], changed = cost[old] + price, old, True
                    if flow[i, j] and new in cost and cost[new] - price < cost.get(old, 9e9):
                        cost[old], came[old], changed = cost[new] - price, new, True
        end = min((("new", j) for j, left in room.items() if left), key=lambda node: cost[node])
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        back = [flow[to[1], at[1]] for at, to in steps if at[0] == "new"]
        amount = min([supply[path[-1][1]], room[end[1]], *back])
        for at, to in steps:
            if at[0] == "old":
                flow[at[1], to[1]] += amount
            else:
                flow[to[1], at[1]] -= amount
        supply[path[-1][1]] -= amount
        room[end[1]] -= amount
    return {edge: amount for edge, amount in flow.items() if amount}


def assign_blocks(blocks: list[tuple[int, int, int]], shards: int) -> list[int]:
    """New shard of each ``(old shard, block, bytes)``, so that all new shards get near equal bytes.

    Large blocks are placed first, each where most of its old shard's flow is still to come.
    """
    sizes = [0] * (max((old for old, _, _ in blocks), default=0) + 1)
    for old, _, size in blocks:
        sizes[old] += size
    total = sum(sizes)
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    left: dict[int, dict[int, int]] = defaultdict(dict)
    for (old, new), amount in minimum_cost_flow(sizes, capacities).items():
        left[old][new] = amount
    placed = [0] * len(blocks)
    for k in sorted(range(len(blocks)), key=lambda k: (-blocks[k][2], blocks[k][:2])):
        open_to = left[blocks[k][0]]
        placed[k] = max(open_to, key=lambda new: (open_to[new], -new))
        open_to[placed[k]] -= blocks[k][2]
    return placed


def _measured(documents: DataFrame) -> DataFrame:
    """Add ``size``, the text's bytes in UTF-8 plus 8, and ``text_crc32``; null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + DOCUMENT_OVERHEAD).cast("long")
    return documents.withColumns({"size": size, "text_crc32": F.crc32(text.cast("binary"))})


def reshard(documents: DataFrame, shards: int = SHARDS, old_shards: int = OLD_SHARDS) -> DataFrame:
    """Every row with its ``size, text_crc32`` and new place: ``old_shard, shard, slot``.

    ``slot`` numbers a shard's rows from 0.  Without a column ``old_shard`` the documents count as
    spread over ``old_shards`` by a hash of their id.  Repeated rows get a slot each.  The documents are
    read more than once, so they should be stored.
    """
    old = F.col("old_shard") if "old_shard" in documents.columns else F.pmod(F.xxhash64("doc_id"), F.lit(old_shards))
    measured = _measured(documents.withColumn("old_shard", old.cast("int")).drop("shard", "slot"))
    columns = [c for c in measured.columns if c != "old_shard"]
    block = F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(BLOCKS_PER_SHARD)).cast("int")
    measured = measured.withColumn("_block", block)
    # At most old_shards * BLOCKS_PER_SHARD rows, whatever the size of the corpus.
    rows = measured.groupBy("old_shard", "_block").agg(F.sum("size"), F.count(F.lit(1))).collect()
    rows = sorted(tuple(r) for r in rows)
    before: dict[int, int] = defaultdict(int)
    plan = []
    for (old_shard, number, _, count), shard in zip(rows, assign_blocks([r[:3] for r in rows], shards)):
        plan.append((old_shard, number, shard, before[shard]))
        before[shard] += count
    blocks = documents.sparkSession.createDataFrame(plan, "old_shard int, _block int, shard int, _first long")
    # A block has one shard; naming it here lets a choice of shards be made before texts are shuffled.
    order = Window.partitionBy("shard", "old_shard", "_block").orderBy("doc_id", "text_crc32", "size")
    placed = measured.join(F.broadcast(blocks), ["old_shard", "_block"])
    return placed.withColumn("slot", F.col("_first") + F.row_number().over(order) - 1).select(*columns, *PLACE)


def rewrite_affected(placed: DataFrame, path: str) -> list[int]:
    """Write the documents of every shard that gains or loses rows, one folder ``shard=N`` each.

    ``placed`` is a result of :func:`reshard`.  Shards whose rows all stay are not written again; the
    numbers of the others are returned.
    """
    moved = placed.where("old_shard <> shard").select(F.explode(F.array("old_shard", "shard")).alias("shard"))
    affected = sorted(r.shard for r in moved.distinct().collect())
    placed.where(F.col("shard").isin(affected)).drop("size", "text_crc32").write.partitionBy("shard").parquet(path)
    return affected


def resharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All documents as they lie in their new shards, with the columns of :func:`reshard`.

    Affected shards are written to a new folder of the shared storage and read from there, the others
    from where they are.
    """
    placed = reshard(documents, shards)
    path = run_dir(documents.sparkSession, "shards")
    affected = rewrite_affected(placed, path)
    written = documents.sparkSession.read.schema(placed.drop("size", "text_crc32").schema).parquet(path)
    written = _measured(written).select(placed.columns)
    if set(range(shards)) <= set(affected):
        return written
    return written.unionByName(placed.where(~F.col("shard").isin(affected)))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all ``documents`` after they were written to 24 shards of near equal bytes."""
    return place_documents(spark, read_table(spark, tables_dir, "documents"), tables_dir).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "old_shard"
    )


def place_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in their new shards, with the law that holds for the shards (near equal bytes)."""
    return resharded(docs).withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
