"""Connected components of a graph, computed by contracting each one into a star rooted at its smallest node.

Each iteration combines the star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), with pointer jumping. The number of edges never grows, and path lengths shrink
geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup
from starmart.operators.skew import KeySample
from starmart.runtime import IterationCheckpointer, materialize, scratch_scope

_POINTER_JUMPS_PER_ITERATION = 4


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes get no row of their own.

    `input_edges` must have two columns of the same type, holding the endpoints of each edge.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    checkpointer = IterationCheckpointer(input_edges.sparkSession)
    edges = checkpointer.advance(edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        with scratch_scope():
            edges = checkpointer.advance(_contract(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(is_node) AND count(*) > 1 AS is_inner"))
        .where("is_inner")
        .isEmpty()
    )


def _contract(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to the smallest of them, then shorten paths by pointer jumping."""
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    parents = materialize(edges.groupBy(node).agg(F.min(root).alias("parent")))
    root_parents = parents.withColumnRenamed("node", "root")
    key_sample = KeySample(edges, ["node"], ["root"])
    contracted = lookup(edges, parents, "node", skew_of=key_sample).select(
        F.when(root == parent, node).otherwise(root).alias("node"), parent.alias("root")
    )
    for _ in range(_POINTER_JUMPS_PER_ITERATION):
        joined = lookup(contracted, root_parents, "root", "left", skew_of=key_sample)
        contracted = joined.select(node, F.coalesce(parent, root).alias("root"))
    return contracted.distinct()
