"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored


def _to_smallest(links: DataFrame, centre: str, other: str) -> DataFrame:
    """Link every node ``other`` of a star, and its ``centre``, to the star's smallest node.

    The smallest nodes are written before they are joined, so that Spark can split the links of
    a centre that very many nodes have.
    """
    smallest = stored(links.groupBy(centre).agg(F.least(F.min(other), F.col(centre)).alias("root")), "components")
    return links.join(smallest, centre)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``, where ``component`` is the
    smallest node of its component. Pairs may repeat and run either way; none gives none.

    Alternates two steps until nothing changes: each node links its larger neighbours,
    then its smaller ones, to the smallest node it knows. Every component becomes a star
    around its smallest node in about as many rounds as its diameter has binary digits.
    Each round is written to shared storage, so lineage stays short.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .where("node > to").distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or state[0] == 0:
            return links.select("node", F.col("to").alias("component")).unionByName(
                links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = (_to_smallest(both, "node", "to").where("to > node")
                 .select(F.col("to").alias("node"), F.col("root").alias("to")))
        small = _to_smallest(large.distinct(), "node", "to")
        links = stored(small.select(F.col("to").alias("node"), F.col("root").alias("to"))
                       .unionByName(small.select("node", F.col("root").alias("to")))
                       .where("node > to").distinct(), "components")
