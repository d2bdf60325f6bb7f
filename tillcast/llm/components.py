"""Connected components, computed in memory within a task or distributed over a DataFrame of edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns
from tillcast.scaling.lookup import salted_join
from tillcast.sources.workspace import materialize, sized


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find array with new edges merged in. ``roots[node]`` is its component's smallest node."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def find_connected_components(
    edges_df: DataFrame, n_edges: int | None = None
) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``parent`` to one edge per node, to its component's minimum.

    Each iteration hooks every node to its smallest parent, shortcuts that edge to the grandparent, and
    moves the node's other edges to the parents of their endpoints (Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components", 2019). The edge count never grows, path lengths
    halve with each iteration, and the joins are salted to handle skew at the roots of large components.

    Args:
        n_edges: Approximate upper bound on the number of edges, used to size each iteration.
    """
    edges_df = materialize(edges_df.select("node", "parent").distinct(), n_edges)
    while True:
        hooks_df = sized(
            edges_df.groupBy("node").agg(F.min("parent").alias("hook")), n_edges
        )
        with_hook_df = sized(
            salted_join(edges_df, hooks_df, ["node"], "parent"), n_edges
        )
        grandparents_df = hooks_df.toDF("parent", "grandparent")
        joined_df = sized(
            salted_join(
                with_hook_df, grandparents_df, ["parent"], "node", "left", like=edges_df
            ),
            n_edges,
        )

        is_hook = F.col("parent") == F.col("hook")
        src = F.when(is_hook, F.col("node")).otherwise(F.col("hook"))
        dst = F.coalesce("grandparent", "parent")
        endpoints = alias_columns(node=F.greatest(src, dst), parent=F.least(src, dst))
        changed = F.max(~is_hook | F.col("grandparent").isNotNull())
        updated_df = materialize(
            joined_df.groupBy(*endpoints).agg(changed.alias("changed")), n_edges
        )
        edges_df = updated_df.filter(F.col("node") != F.col("parent")).drop("changed")
        if updated_df.filter("changed").count() == 0:
            return edges_df
