"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
shortens paths geometrically, whereas label propagation needs one iteration per hop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.operators.joins import join_skewed
from wattfold.operators.sizing import materialized_fits_broadcast
from wattfold.sources.workspace import materialize_as_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no output row.

    ``edge_list`` must have two non-null columns of the same type. Internally, every edge points from
    a ``node`` to a smaller ``root``.
    """
    src, dst = edge_list.columns
    edges = edge_list.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize_as_table(edges.distinct())
    # Neither step increases the edge count, so one size check covers all iterations.
    can_broadcast = materialized_fits_broadcast(edges)
    while not _is_star_forest(edges):
        edges = materialize_as_table(
            _small_star(_large_star(edges, can_broadcast), can_broadcast)
        )
    return edges


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, can_broadcast: bool
) -> DataFrame:
    """Add ``least``, the minimum of the given endpoint and its neighbours, to each edge."""
    min_neighbours = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("root").alias("least")
    )
    joined = join_skewed(
        edges, min_neighbours, [endpoint_col], "left", small=can_broadcast
    )
    return joined.withColumn("least", F.coalesce("least", endpoint_col))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "root", can_broadcast).select(
        "node", F.col("least").alias("root")
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = _with_min_neighbour(edges, "node", can_broadcast)
    return edges_with_min.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("node", F.lit(1).alias("down")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.sum("down").alias("down")
    )
    return degrees.where((F.col("down") > 0) & (F.col("edges") > 1)).isEmpty()
