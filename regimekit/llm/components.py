"""Connected components of a link table, in Spark, without driver state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.sources.tables import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node that is larger than the node to the
    smallest node of the neighbourhood, the node itself included."""
    both = edges.select("node", "root").union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.where("root > node")
        .join(least, "node")
        .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
    )


def _to_lower(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.where("node != root").union(least.select("node", F.col("least").alias("root"))).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every linked node, as (node, component).

    ``links`` holds undirected links between integer nodes ``a`` and ``b``;
    ``component`` is the smallest node reachable. Nodes without a link to
    another node are not returned. Links are rewired towards smaller nodes
    until every component is a star, which takes about the logarithm of its
    longest path. Each round is a written table, so a lost executor costs no
    earlier round. A node with very many links is only ever aggregated, or
    joined on, never gathered.
    """
    edges = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("root").alias("component"))
        before = state
        edges = materialize(_to_lower(_to_smallest(edges)), "links")
