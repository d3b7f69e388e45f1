"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
step shortens every path, so even long paths converge in few iterations. No step increases the edge
count or collects a whole component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from playmart.operators.joins import lookup_join
from playmart.session import checkpoint_to_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in two-column ``edges`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = edges.columns
    graph = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    graph = checkpoint_to_parquet(graph.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(graph):
        graph = checkpoint_to_parquet(_small_star(_large_star(graph)))
    return graph.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    edges_with_min = lookup_join(edges, min_neighbours, ["low"])
    return edges_with_min.select(
        "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = lookup_join(edges, _find_min_neighbours(edges), ["high"], "inner")
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
