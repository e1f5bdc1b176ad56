"""Assigning documents to shards through a weighted tree of regions, racks and shards.

A document descends from the root to a region, from there to a rack, and on to a shard. At each level the children of the
node reached draw a number from the document's id, heavier ones smaller numbers more often, and the smallest draw wins.
Each child so wins in proportion to the weight below it. When weights change, documents move only into or out of the
subtrees that they belong to. A shard that is added later forms a region of its own: no other weight changes, so
documents move into that shard and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocklens.llm.tables import read_documents

SHARDS = 40
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4
# Stored with every row besides its text.
ROW_OVERHEAD = 16
ROWS_PER_BLOCK = 20_000

Tree = dict[int, dict[int, dict[int, float]]]


def even_tree(shards: int, founding: int = SHARDS) -> Tree:
    """Region -> rack -> shard -> weight: the founding shards in full racks, each later one in a region of its own."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK if shard < founding else founding + shard
        region = rack // RACKS_PER_REGION if shard < founding else rack
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def weighted_draw(key: Column, level: str, node: int, weight: float) -> Column:
    """Exponential draw with rate ``weight`` from the hash of the key and the node."""
    uniform = (F.xxhash64(key, F.lit(level), F.lit(node)).bitwiseAND(F.lit(2**52 - 1)) + F.lit(0.5)) / F.lit(float(2**52))
    return -F.ln(uniform) / F.lit(weight)


def winner(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The node with the smallest draw."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = [F.struct(weighted_draw(key, level, node, w).alias("draw"), F.lit(node).alias("node")) for node, w in weights.items()]
    return F.least(*draws).getField("node")


def choose_shard(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Adds column ``name``: the shard that each row's key descends to. Only children of the nodes reached draw."""
    racks = {rack: shards for region in tree.values() for rack, shards in region.items()}
    weight = {rack: sum(shards.values()) for rack, shards in racks.items()}
    levels = [
        ("region", {None: {region: sum(weight[rack] for rack in below) for region, below in tree.items()}}),
        ("rack", {region: {rack: weight[rack] for rack in below} for region, below in tree.items()}),
        ("shard", racks),
    ]
    reached = None
    for level, children in levels:
        chosen = F.lit(None)
        for parent, weights in children.items():
            found = winner(F.col(key), level, weights)
            chosen = found if parent is None else F.when(F.col(reached) == parent, found).otherwise(chosen)
        reached = f"{name}_{level}"
        rows = rows.withColumn(reached, chosen)
    return rows.withColumnRenamed(reached, name).drop(f"{name}_region", f"{name}_rack")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every row in one of ``shards`` shards and number the rows of each shard from 0.

    Needs ``doc_id`` and ``text``; other columns are ignored. The id alone decides the shard, so rows with a repeated
    id land together, rows with NULL ids share one shard, and NULL text only counts as no bytes. Slots follow a hash
    of the id within the shard. An empty table gives an empty result.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; ``grown_shard`` is the shard the row would be
    in if there were one more.
    """
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    founding = min(shards, SHARDS)
    placed = choose_shard(sized, "doc_id", even_tree(shards, founding), "shard")
    placed = choose_shard(placed, "doc_id", even_tree(shards + 1, founding), "grown_shard")
    # A shard grows with the corpus, so its rows are numbered in blocks of bounded size.
    blocks = docs.count() // (shards * ROWS_PER_BLOCK) + 1
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first_slots = (
        placed.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    )
    in_block = Window.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32")
    return (
        placed.withColumn("position", F.row_number().over(in_block) - 1)
        .join(first_slots, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("position")).cast("long").alias("slot"),
            "grown_shard",
        )
    )


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document of the corpus."""
    return assign_shards(read_documents(spark, folder))
