"""Friendship-graph reports: connected groups, influence rank and triangles.

Nodes are the distinct members of the raw users table; an undirected edge
joins two members when either lists the other. Ids that are not members and
self-links are ignored, and a member with several rows uses all its lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.graph import connected_components, stationary_rank, triangle_counts, undirected_edges
from revlens.plans.activity import friend_edges
from revlens.sources.raw import RawTables


def friendship_graph(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """(nodes with ``id``, undirected edges ``src, dst`` in both directions)."""
    nodes = raw.users.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    pairs = friend_edges(raw.users).select(F.col("user_id").alias("a"), F.col("friend_id").alias("b"))
    return nodes, undirected_edges(nodes, pairs)


def friend_graph_components(raw: RawTables) -> DataFrame:
    """Each member's component (its smallest member id) and the component's size."""
    nodes, edges = friendship_graph(raw)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def friend_influence_rank(raw: RawTables, damping: float = 0.85) -> DataFrame:
    """Stationary random-walk rank of every member (scores sum to 1)."""
    nodes, edges = friendship_graph(raw)
    return stationary_rank(nodes, edges, damping=damping).select(F.col("id").alias("user_id"), "score")


def friend_triangle_counts(raw: RawTables) -> DataFrame:
    """Per member: distinct neighbours, triangles through them and clustering coefficient."""
    nodes, edges = friendship_graph(raw)
    counts = triangle_counts(nodes, edges)
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return counts.select(
        F.col("id").alias("user_id"),
        "degree",
        "triangles",
        F.when(F.col("degree") >= 2, F.col("triangles") / pairs).alias("clustering"),
    )
