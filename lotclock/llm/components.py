"""Connected components of a document graph, computed by iterative contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from lotclock.storage.scratch import Workspace


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Return distinct edges from the larger id (``doc_id``) to the smaller (``component_id``)."""
    endpoints = greatest(src, dst).alias("doc_id"), least(src, dst).alias(
        "component_id"
    )
    return edges.select(*endpoints).filter("doc_id != component_id").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = array(
        struct(col("doc_id").alias("node"), lit(True).alias("points")),
        struct(col("component_id").alias("node"), lit(False).alias("points")),
    )
    not_converged = (bool_or("points") & (count("*") > 1)).alias("unsettled")
    nodes = edges.select(inline(endpoints)).groupBy("node").agg(not_converged)
    return nodes.filter("unsettled").count() == 0


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``doc_id`` to the smallest id in its component, given edges as two id columns.

    The smallest document in a component has no row of its own. In each iteration, a node's parent
    is its smallest neighbour. The edge to the parent is redirected to the grandparent, and every
    other edge is replaced by one between its endpoints' parents, so the number of iterations is
    logarithmic in the length of the longest path.
    """
    edges = workspace.store(_orient_edges(pairs, *pairs.columns))
    while not _is_star_forest(edges):
        parents = workspace.store(
            edges.groupBy("doc_id").agg(F.min("component_id").alias("parent"))
        )
        edges_with_parents = edges.join(parents, "doc_id").join(
            parents.toDF("component_id", "its_parent"), "component_id", "left"
        )
        new_src = expr("if(component_id = parent, doc_id, parent)")
        new_dst = coalesce("its_parent", "component_id")
        contracted = workspace.store(
            _orient_edges(edges_with_parents, new_src, new_dst)
        )
        workspace.discard(edges, parents)
        edges = contracted
    return edges
