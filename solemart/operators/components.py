"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases
the edge count, and the number of steps is logarithmic in a chain's length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.operators.joins import join_lookup
from solemart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node of its ``component``.

    The minimum nodes themselves and isolated nodes are omitted.
    """
    endpoints = edges.columns
    edges = _materialize_distinct_edges(
        edges.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_distinct_edges(
            _small_star(_materialize_distinct_edges(_large_star(edges)))
        )
    return edges.toDF("node", "component")


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high <> low").distinct(), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbor, if smaller."""
    min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
        F.min(edges["low"]).alias("least")
    )
    return join_lookup(
        edges, min_neighbors, ["low"], "left", spread_by=["high"]
    ).selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other lower neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    return join_lookup(edges, min_neighbors, ["high"], spread_by=["low"]).selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbor has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
