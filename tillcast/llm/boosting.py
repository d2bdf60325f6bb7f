"""Gradient-boosted trees for binary classification, with training and inference in pure Spark SQL.

Features are discretized into quantile bins, and rows with identical bins are aggregated. Each tree
level takes one aggregation of gradients by node, feature and bin. Only that histogram, whose size is
bounded by the settings, is collected to the driver. The model is a sum of ``IF`` expressions.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.sources.workspace import materialize

_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class BoostingSettings:
    """Ensemble size and regularization: ``ridge`` penalizes leaf values and ``min_gain`` limits splits."""

    n_trees: int = 12
    depth: int = 3
    n_bins: int = 32
    learning_rate: float = 0.5
    ridge: float = 1.0
    min_gain: float = 1.0
    max_step: float = 2.0


@dataclass
class Node:
    """A tree node: either a leaf with a ``value`` or a split on ``feature <= threshold``."""

    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    children: tuple["Node", ...] = ()

    def sql(self, leaf_sql=lambda node: f"{node.value!r}D") -> str:
        """Render the tree as a SQL expression that evaluates to ``leaf_sql(node)`` for each row's leaf."""
        if not self.children:
            return leaf_sql(self)
        left, right = (child.sql(leaf_sql) for child in self.children)
        return f"IF(`{self.feature}` <= {self.threshold!r}D, {left}, {right})"


def predict_probability(trees: Sequence[Node]) -> Column:
    """Predict the probability of the positive class. The trees' features must be available as columns."""
    return F.expr(_probability_sql(trees))


def fit_trees(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    settings: BoostingSettings = BoostingSettings(),
) -> list[Node]:
    """Fit trees to a boolean label, minimizing logistic loss with Newton steps. Features must not be null.

    The first tree is a single leaf with the prior log-odds. For empty input it predicts a probability of 0.5.
    """
    quantile_levels = ", ".join(
        str(index / settings.n_bins) for index in range(settings.n_bins + 1)
    )
    n_rows, n_positive, *quantiles = df.selectExpr(
        "count(*)",
        f"count_if(`{label_col}`)",
        *(
            f"percentile_approx(double(`{name}`), array({quantile_levels}))"
            for name in feature_cols
        ),
    ).first()
    trees = [Node(math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)))]
    if not 0 < n_positive < n_rows:
        return trees

    bins = [
        F.expr(_bin_upper_edge_sql(name, sorted(set(edges)))).alias(name)
        for name, edges in zip(feature_cols, quantiles)
    ]
    counts_df = df.groupBy(*bins).agg(
        F.count("*").alias("_n"), F.count_if(label_col).alias("_positive")
    )
    binned_df = materialize(counts_df.coalesce(math.ceil(n_rows / _ROWS_PER_TASK)))
    for _ in range(settings.n_trees):
        trees.append(_grow_tree(binned_df, feature_cols, trees, settings))
        if not trees[-1].children:
            break
    return trees


def _probability_sql(trees: Sequence[Node]) -> str:
    return f"1 / (1 + exp(-({' + '.join(tree.sql() for tree in trees)})))"


def _bin_upper_edge_sql(name: str, edges: Sequence[float]) -> str:
    """Build SQL that maps a value to its bin's upper edge, so a tree applies to both binned and raw values."""
    if len(edges) == 1:
        return f"{edges[0]!r}D"
    mid = len(edges) // 2
    return f"IF(`{name}` <= {edges[mid - 1]!r}D, {_bin_upper_edge_sql(name, edges[:mid])}, {_bin_upper_edge_sql(name, edges[mid:])})"


def _grow_tree(
    binned_df: DataFrame,
    feature_cols: Sequence[str],
    trees: Sequence[Node],
    settings: BoostingSettings,
) -> Node:
    scored_df = binned_df.selectExpr("*", f"{_probability_sql(trees)} AS _p")
    explode_sql = f"posexplode(array({', '.join(f'`{name}`' for name in feature_cols)})) AS (feature, edge)"
    root = Node()
    frontier = [root]
    for _ in range(settings.depth):
        node_indices = {
            id(node): node_index for node_index, node in enumerate(frontier)
        }
        node_index_sql = root.sql(lambda node: str(node_indices.get(id(node), -1)))
        histogram_df = (
            scored_df.selectExpr(
                f"{node_index_sql} AS node",
                "_n * _p - _positive AS g",
                "_n * _p * (1 - _p) AS h",
                explode_sql,
            )
            .groupBy("node", "feature", "edge")
            .sum("g", "h")
        )
        histograms_by_node = defaultdict(lambda: defaultdict(list))
        for node_index, feature_index, *bin_stats in sorted(histogram_df.collect()):
            histograms_by_node[node_index][feature_cols[feature_index]].append(
                bin_stats
            )
        for node_index, node in enumerate(frontier):
            _split_node(node, histograms_by_node[node_index], settings)
        frontier = [child for node in frontier for child in node.children]
        if not frontier:
            break
    return root


def _split_node(
    node: Node, histograms: dict[str, list], settings: BoostingSettings
) -> None:
    """Apply the best split if its gain exceeds ``min_gain``. Ties go to the earlier feature and lower edge."""

    def compute_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + settings.ridge)

    def make_leaf(gradient: float, hessian: float) -> Node:
        step = -settings.learning_rate * gradient / (hessian + settings.ridge)
        return Node(round(max(-settings.max_step, min(settings.max_step, step)), 6))

    best_gain = settings.min_gain
    for feature, bins in histograms.items():
        total_g, total_h = (math.fsum(row[index] for row in bins) for index in (1, 2))
        left_g = left_h = 0.0
        for edge, gradient, hessian in bins[:-1]:
            left_g = left_g + gradient
            left_h = left_h + hessian
            gain = (
                compute_score(left_g, left_h)
                + compute_score(total_g - left_g, total_h - left_h)
                - compute_score(total_g, total_h)
            )
            # The tolerance prevents floating-point summation order from breaking ties between equal splits.
            if gain > best_gain * (1 + 1e-9):
                best_gain, node.feature, node.threshold = gain, feature, edge
                node.children = make_leaf(left_g, left_h), make_leaf(
                    total_g - left_g, total_h - left_h
                )
