"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.tables import join_lookup, stored


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``); the root is the component's smallest node.

    Large-star and small-star steps take turns: the first hangs each node's larger neighbours on its smallest one, the
    second its smaller ones, until every node hangs on its root. Minima are combined before the shuffle, and the nodes
    with the most neighbours get theirs by broadcast, so no task gathers the neighbours of one node. Each step is stored,
    which also keeps the plans small.
    """
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    fingerprint = F.count("*"), F.bit_xor(F.xxhash64("a", "b"))
    before, state = None, edges.agg(*fingerprint).first()
    while state != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("copies")).withColumn("least", F.least("a", "least"))
        large = join_lookup(both, least, "a", 2 * state[0]).where("b > a").selectExpr("b AS a", "least AS b")
        large = stored(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("copies"))
        hung = join_lookup(large, least, "a", state[0])
        small = hung.where("b <> least").selectExpr("b AS a", "least AS b").union(least.selectExpr("a", "least AS b"))
        edges = stored(small.distinct(), "links")
        before, state = state, edges.agg(*fingerprint).first()
    roots = edges.select("b").distinct().selectExpr("b AS node", "b AS root")
    return edges.selectExpr("a AS node", "b AS root").union(roots)
