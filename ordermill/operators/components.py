"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
passes is logarithmic in path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edges.columns
    graph = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    graph = materialize(graph.filter(col("node") != col("root")).distinct(), "links")
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)), "links")
    return graph


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = lookup_join(edges, min_neighbours, "root")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, min_neighbours, "node", "inner")
    return joined.select(
        new_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.min("neighbour").alias("smallest"), count("*").alias("degree")
    )
    return degrees.filter("smallest < node AND degree > 1").isEmpty()
