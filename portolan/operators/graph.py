"""Connected components of linked records.

Links are contracted in alternating steps: first every record hands its larger
neighbours to the smallest record it knows, then every record hands its smaller
neighbours to the smallest of them.  The number of rounds grows with the
logarithm of the longest chain, not with its length, and there is no limit on
it.  Each round's links are checkpointed to the shared checkpoint folder, which
cuts the lineage; a record with very many links is only the key of minimum
aggregates and of joins that adaptive execution can split.  Once a round has few
links left, counted before it starts, the smallest neighbours go to every executor
and the round shuffles no links for its joins.

Records that share a key are linked through the smallest record that holds it,
so a key shared by a million records gives a million links, never the pairs
between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.sources.tables import in_sized_tasks, materialize


#: Smallest neighbours of up to so many links (16 bytes each) are broadcast.
_FEW_LINKS = 500_000


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``node, component`` for every node of ``links``: the smallest node reachable from it, in any number of steps.

    Links with a null end and links of a node to itself count as no link.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    high, low = F.greatest(left, right), F.least(left, right)
    edges = materialize(links.where(F.col(left) != F.col(right)).select(high.alias("high"), low.alias("low")).distinct())
    now, before = state(edges), None
    while now != before and now[0]:
        side = F.broadcast if now[0] <= _FEW_LINKS else lambda df: df
        edges = in_sized_tasks(edges, now[0])
        both = in_sized_tasks(edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))), now[0])
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        larger = both.where("low > high").join(side(least), "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(side(least), "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialize(in_sized_tasks(smaller.unionByName(least.select("high", F.col("least").alias("low"))).distinct(), now[0]))
        now, before = state(edges), now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``node, component``: the smallest node id reachable through shared keys.

    ``nodes`` holds the node ids; ``edges`` one row per (node, key).  Nodes without a shared key are their own component.
    """
    held = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct()
    first = held.groupBy("key").agg(F.min("node").alias("first"))
    found = connected_components(held.join(first, "key"), "node", "first")
    return nodes.select(F.col(node).alias("node")).distinct().join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component"))


def component_sizes(components: DataFrame, node: str = "node") -> DataFrame:
    """Adds ``component_size``: members of each component (counted per component, then joined back)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
