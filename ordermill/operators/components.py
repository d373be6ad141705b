"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of edges never grows, and each iteration halves the length of a chain.
"""

from pyspark.sql import DataFrame

from ordermill.functions.sql import named_columns
from ordermill.operators.keys import join_null_safe
from ordermill.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, returned as `parent`.

    Each input edge must point from a `node` to a smaller `parent`. The smallest node in a component
    has no output row of its own.
    """
    edges = materialize(edges.distinct())
    while not is_star_forest(edges):
        edges = materialize(_merge_parents(_compress_paths(edges)))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_columns(lowest="min(parent)"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_null_safe(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Link each node and all of its other parents to its smallest parent."""
    joined = join_null_safe(edges, _get_min_parents(edges), ["node"], "inner")
    relinked = joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return relinked.distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, has_parent)"
    )
    nodes = endpoints.groupBy("member").agg(
        *named_columns(unsettled="bool_or(has_parent) AND count(*) > 1")
    )
    return nodes.where("unsettled").isEmpty()
