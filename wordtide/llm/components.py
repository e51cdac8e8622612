"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.frames import stored, checkpoint_with_metrics


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(nodes.select(F.col("node").alias("low"), "smallest"), "low")
    return joined.select("high", F.col("smallest").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(nodes.select(F.col("node").alias("high"), "smallest"), "high")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, component)`` for each linked node. A component's id is its smallest node.

    The number of iterations is logarithmic in the component size, and no task ever collects a
    node's adjacency list. Self-loops and edges with a null endpoint are ignored.
    """
    edges = links.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = edges.where("high != low")
    steps = cycle([_large_star, _small_star])
    while True:
        edges = stored(edges.distinct())
        neighbours = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes, metrics = checkpoint_with_metrics(
            neighbours.groupBy("node").agg(
                F.least("node", F.min("neighbour")).alias("smallest"),
                F.count("*").alias("degree"),
            ),
            unsettled=F.count_if(F.expr("smallest < node AND degree > 1")),
        )
        if not metrics["unsettled"]:
            return nodes.select("node", F.col("smallest").alias("component"))
        edges = next(steps)(edges, nodes)
