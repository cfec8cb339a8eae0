"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows logarithmically with path length, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens.operators.skew import with_group_aggregates
from sokolens.session import materialize, release_materialized


def _with_min_neighbour(
    edges_df: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    return with_group_aggregates(edges_df, [node_col], least=F.min(neighbour_col))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, child, parent, parent, child) AS (node, other)"
    )
    children_df = _with_min_neighbour(bidirectional_df, "node", "other").filter(
        "other > node"
    )
    return children_df.selectExpr("other AS child", "least(node, least) AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    parents_df = _with_min_neighbour(edges_df, "child", "parent")
    return parents_df.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("any(is_child) AND count(*) > 1").alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each non-root node to its component's root (the minimum node) as `parent`.

    `links_df` has the columns `child` and `parent`, with `child` greater than `parent`. Only the latest
    edges stay materialized, and the result can be freed with `release_materialized`.
    """
    edges_df = materialize(links_df.distinct())
    while not _has_converged(edges_df):
        large_star_df = materialize(_large_star(edges_df).distinct())
        release_materialized(edges_df)
        edges_df = materialize(_small_star(large_star_df).distinct())
        release_materialized(large_star_df)
    return edges_df


def group_linked(links_df: DataFrame, id_col: str, via: str) -> DataFrame:
    """Group ids that are transitively connected through shared `via` values.

    `links_df` must be deduplicated. Each id is mapped to `group_id`, the minimum id in its group.
    The minimum ids themselves and singletons have no output row and add no iteration cost.
    """
    linked_df = _with_min_neighbour(links_df.select(id_col, via), via, id_col).filter(
        F.col(id_col) != F.col("least")
    )
    edges_df = linked_df.select(
        F.col(id_col).alias("child"), F.col("least").alias("parent")
    )
    return connected_components(edges_df).toDF(id_col, "group_id")
