"""Connected components of an undirected graph held as an edge DataFrame.

Two steps alternate until no edge changes. The large-star step ties every larger neighbour of a
node to the smallest node it knows; the small-star step does so with its smaller neighbours and
itself. Both keep the graph connected as it was, and whole trees merge at their roots, so the
rounds grow with the logarithm of the number of nodes, not with the length of the longest path.
In the end each node has one edge, to the smallest node of its component.

A round is two partially aggregated ``min`` and two joins on node id; a node with very many
edges is a skewed join key, which adaptive execution splits. Lineage is cut every round with a
table in the shared checkpoint folder, so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakstats.session import new_work_path


def _staged(edges: DataFrame) -> DataFrame:
    path = new_work_path(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _tie(edges: DataFrame) -> DataFrame:
    """Tie node ``v`` of each edge (u, v) to the smallest node that u knows, itself included."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (and of ``nodes``, a one-column
    DataFrame of extra, possibly isolated nodes); component = smallest node id reachable
    from the node, itself included. Node ids must be comparable (strings or numbers); edges
    with a null end are left out."""
    pairs = _staged(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")))  # edges may be costly to find
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    if nodes is not None:
        ends = ends.union(nodes.select(F.col(nodes.columns[0]).alias("node")))
    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    current = _staged(pairs.where(F.col("a") != F.col("b")).select(larger, smaller).distinct())
    ends = _staged(ends.where(F.col("node").isNotNull()).distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _tie(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = _staged(large.where(F.col("u") != F.col("v")))
        tied = _tie(large)
        small = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(tied.select("u", F.col("m").alias("v")))
        current = _staged(small.where(F.col("u") != F.col("v")).distinct())
    return (ends.join(current.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))
