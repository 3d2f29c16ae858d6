"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter. Neighbourhoods are aggregated with ``min`` and joined back,
never collected, so high-degree nodes are handled safely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from hourgrid.storage.scratch import Workspace, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    The minimum nodes themselves are omitted from the result.
    """
    with Workspace(edge_list.sparkSession, "contraction") as workspace:
        edges = workspace.store(_orient_edges(edge_list))
        while not _is_star_forest(edges):
            edges = workspace.store(_small_star(_large_star(edges)), replacing=edges)
        return materialize(edges.toDF("node", "component"), "components")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``neighbour``, dropping self-loops and duplicates."""
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    reversed_edges = edges.selectExpr("neighbour AS node", "node AS greater")
    joined_df = reversed_edges.join(_min_neighbours(edges), "node", "left")
    return _orient_edges(joined_df.selectExpr("greater", "coalesce(least, node)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(_min_neighbours(edges), "node")
    return _orient_edges(
        joined_df.selectExpr("IF(neighbour = least, node, neighbour)", "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star's centre or a leaf with a single edge to its centre."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_leaf)"
    )
    node_stats = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or("is_leaf").alias("is_leaf")
    )
    return node_stats.filter("is_leaf AND edges > 1").isEmpty()
