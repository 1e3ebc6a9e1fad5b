"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: each replaces a node's edges by edges to the smallest
node it knows, until every component is a star around its smallest node. Steps are aggregations
and equi-joins, so a node with very many edges is combined on the map side and its join partition
can be split; nothing is gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.sinks.tables import cut_lineage


#: Edges that one task sends to a shuffle; fewer and larger tasks leave fewer and larger files.
EDGES_PER_TASK = 250_000


def _stars(edges: DataFrame, tasks: int) -> DataFrame:
    """Edges (a, b) with each ``a``'s smallest known node, itself included, as ``root``."""
    edges = edges.coalesce(tasks)
    nearest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    return edges.join(nearest.coalesce(tasks), "a").coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table with long columns ``a`` and ``b``.

    ``component`` is the smallest node reachable. Self-loops, repeated edges and either direction
    are fine; an edge with a null end is ignored. No edges give no rows.
    """
    edges = cut_lineage(edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
                        .where("a is not null and b is not null").distinct())
    loops = edges.where("a = b").select(F.col("a").alias("node"))
    state, before = edges.where("a <> b"), None
    n_edges = edges.count()
    while True:
        tasks = 2 * n_edges // EDGES_PER_TASK + 1
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both, tasks).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = _stars(large, tasks)
        state = cut_lineage(small.select("a", F.col("root").alias("b"))
                            .union(small.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")))
                            .where("a <> b").distinct().coalesce(tasks))
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, n_edges = now, now[0]
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    found = state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
    alone = loops.join(found, "node", "left_anti").select("node", F.col("node").alias("component")).distinct()
    return found.union(alone)
