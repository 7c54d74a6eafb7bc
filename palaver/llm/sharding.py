"""Reshard a corpus by a minimum-cost flow: even shards for the fewest moved bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.common import scratch_path, stored, with_running_total

SHARDS = 8


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def cheapest_flow(supply: list[int], demand: list[int], cost: np.ndarray) -> np.ndarray:
    """Flow from each supply to each demand with the least total cost.

    Sends along the shortest path of the residual network until all supply is placed.
    ``supply`` and ``demand`` have equal sums. Cost per unit is ``cost[i, j]``.
    """
    flow = np.zeros((len(supply), len(demand)), np.int64)
    left, room = np.array(supply, np.int64), np.array(demand, np.int64)
    while left.any():
        far = np.where(left > 0, 0.0, np.inf)  # to each supply
        from_demand = np.full(len(supply), -1)
        near = np.full(len(demand), np.inf)  # to each demand
        from_supply = np.zeros(len(demand), int)
        for _ in range(len(supply) + len(demand)):  # Bellman-Ford
            ahead = far[:, None] + cost
            better = ahead.min(axis=0) < near - 1e-9
            near[better], from_supply[better] = ahead.min(axis=0)[better], ahead.argmin(axis=0)[better]
            back = np.where(flow > 0, near[None, :] - cost, np.inf)
            closer = back.min(axis=1) < far - 1e-9
            far[closer], from_demand[closer] = back.min(axis=1)[closer], back.argmin(axis=1)[closer]
            if not better.any() and not closer.any():
                break
        end = int(np.where(room > 0, near, np.inf).argmin())
        path, at = [], end
        while True:
            source = int(from_supply[at])
            path.append((source, at, 1))
            if from_demand[source] < 0:
                break
            at = int(from_demand[source])
            path.append((source, at, -1))
        sent = min([int(room[end]), int(left[path[-1][0]])] + [int(flow[i, j]) for i, j, sign in path if sign < 0])
        for i, j, sign in path:
            flow[i, j] += sign * sent
        left[path[-1][0]] -= sent
        room[end] -= sent
    return flow


@dataclass
class ShardPlan:
    """Where documents go: the old shards that live on, and blocks of each old shard by place.

    ``homes`` are the old shards that live on, largest first. ``blocks[i]`` lists, in order of
    place, (last place, new shard) for the documents of old shard i; those of all dissolved
    shards come last. ``untouched`` are the shards that neither give nor take.
    """

    homes: list
    blocks: list[list[tuple[int, int]]]
    untouched: list[int]
    moved: int

    def shard(self, home: Column, place: Column) -> Column:
        """The new shard of a document."""
        def of(blocks: list[tuple[int, int]]) -> Column:
            chosen = F.lit(blocks[-1][1] if blocks else 0)
            for last, shard in reversed(blocks[:-1]):
                chosen = F.when(place <= last, shard).otherwise(chosen)
            return chosen
        chosen = of(self.blocks[-1])
        for name, blocks in zip(self.homes, self.blocks):
            chosen = F.when(home.eqNullSafe(F.lit(name)), of(blocks)).otherwise(chosen)
        return chosen.cast("int")


def document_place() -> Column:
    """A document's fixed, random-looking place within its shard."""
    return F.xxhash64("doc_id", "text")


def plan_shards(docs: DataFrame, home: str, shards: int = SHARDS, capacities: list[int] | None = None) -> ShardPlan:
    """Blocks to move so that the shards reach their capacities (equal ones by default).

    ``home`` names the column with a document's present shard. The largest old shards live
    on, each as the new shard whose capacity has the same rank: no other pairing keeps more
    bytes in place. Keeping a byte costs nothing, moving one costs one; a minimum-cost flow over the
    shards' sizes says how many bytes go where, and a running total over each old shard
    turns that into blocks of whole documents. Only sums per shard reach the driver.
    """
    weights = capacities or [1] * shards
    sized = stored(docs.select(F.col(home).alias("_home"), text_size(F.col("text")).alias("_size"),
                               document_place().alias("_place")))
    largest = sized.groupBy("_home").agg(F.sum("_size").alias("_sum")).orderBy(F.desc("_sum"), "_home").limit(len(weights)).collect()
    homes = [row["_home"] for row in largest]
    node = F.lit(len(homes))
    for i, name in enumerate(homes):
        node = F.when(F.col("_home").eqNullSafe(F.lit(name)), i).otherwise(node)
    sized = sized.withColumn("_node", node)
    sums = {row["_node"]: row["_sum"] for row in sized.groupBy("_node").agg(F.sum("_size").alias("_sum")).collect()}
    supply = [sums.get(i, 0) for i in range(len(homes) + 1)]
    total = sum(supply)
    borders = [total * sum(weights[:i]) // sum(weights) for i in range(len(weights) + 1)]
    demand = [b - a for a, b in zip(borders, borders[1:])]
    cost = np.ones((len(supply), len(demand)))
    heirs = sorted(range(len(weights)), key=lambda j: -weights[j])[:len(homes)]
    cost[np.arange(len(homes)), heirs] = 0
    flow = cheapest_flow(supply, demand, cost)

    middle = F.col("_before") + F.col("_size") / 2
    shard = F.lit(None).cast("int")
    for i, row in enumerate(flow):
        ends, targets = np.cumsum(row[row > 0]).tolist(), np.flatnonzero(row).tolist()
        chosen = F.lit(targets[-1] if targets else 0)
        for end, target in reversed(list(zip(ends[:-1], targets))):
            chosen = F.when(middle < end, target).otherwise(chosen)
        shard = F.when(F.col("_node") == i, chosen).otherwise(shard)
    lasts = (with_running_total(sized, ["_node"], "_place", "_size", "_before").withColumn("_to", shard)
             .groupBy("_node", "_to").agg(F.max("_place").alias("_last")).orderBy("_node", "_last", "_to").collect())
    blocks = [[(row["_last"], row["_to"]) for row in lasts if row["_node"] == i] for i in range(len(supply))]
    kept = flow * (cost == 0)
    untouched = [j for i, j in enumerate(heirs) if flow[i].sum() == flow[:, j].sum() == kept[i, j]]
    return ShardPlan(homes, blocks, untouched, int((flow - kept).sum()))


def rewrite_shards(docs: DataFrame, home: str, plan: ShardPlan, folder: str) -> DataFrame:
    """Write the shards that change to ``folder`` (one subfolder each) and return the new corpus.

    Shards that neither give nor take documents are read where they are. The result has the
    columns of ``docs`` and ``to_shard``.
    """
    dealt = docs.withColumn("to_shard", plan.shard(F.col(home), document_place()))
    changed = ~F.col("to_shard").isin(plan.untouched) if plan.untouched else F.lit(True)
    dealt.where(changed).hint("rebalance", F.col("to_shard")).write.partitionBy("to_shard").parquet(folder)
    written = docs.sparkSession.read.schema(dealt.schema).parquet(folder)
    return written.unionByName(dealt.where(~changed)) if plan.untouched else written


def resharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, from the files they lie in.

    Returns doc_id, size, text_crc32, law ('bytes'), shard, slot (position in the shard) and
    grown_shard (null: no shard count is planned ahead), read from the rewritten shards.
    """
    docs = (spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "text", "lang", "source", "n_chars", F.col("_metadata.file_path").alias("file")))
    corpus = rewrite_shards(docs, "file", plan_shards(docs, "file"), scratch_path(spark))
    rows = stored(corpus.select("doc_id", text_size(F.col("text")).alias("size"),
                                F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                                F.col("to_shard").alias("shard"), document_place().alias("_place"), F.lit(1).alias("_one")))
    return (with_running_total(rows, ["shard"], "_place", "_one", "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
                    F.lit(None).cast("int").alias("grown_shard")))
