"""Gradient-boosted decision trees for binary classification, trained with aggregations and scored in SQL.

Features are quantile-binned, and identical rows are collapsed into counts. Each tree level then needs one
aggregation: the gradient and Hessian sums of the log loss per node, feature and bin (Chen and Guestrin, 2016).
Only these histograms are collected to the driver. Training uses all rows, with no subsampling.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from candlemill.sources.stores import materialize


class BoostingParams(NamedTuple):
    """Training hyperparameters. Training stops early when no root split of a new tree exceeds ``min_gain``."""

    trees: int = 30
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 4.0


@dataclass
class Node:
    """A tree node: a leaf with a ``value``, or a split that sends ``feature <= threshold`` to its ``low`` child."""

    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    low: "Node | None" = None
    high: "Node | None" = None

    def sql(self, leaf_sql=lambda node: f"{node.value!r}D") -> str:
        """Render the tree as nested SQL ``IF`` expressions, which evaluate to the leaf value by default."""
        if self.feature is None:
            return leaf_sql(self)
        return f"IF(`{self.feature}` <= {self.threshold!r}D, {self.low.sql(leaf_sql)}, {self.high.sql(leaf_sql)})"


class BoostedTrees(NamedTuple):
    """A trained model: the prior log-odds of the positive class, plus an additive ensemble of trees."""

    prior: float
    trees: list[Node]

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        return 1 / (
            1
            + F.exp(
                -F.expr(
                    " + ".join(
                        [f"{self.prior!r}D", *(tree.sql() for tree in self.trees)]
                    )
                )
            )
        )


def fit_boosted_trees(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model to a boolean label. Null features take the ``high`` branch. With empty input, it predicts 0.5."""
    binned_df = materialize(
        _bin_features(df, feature_cols, label_col, params.bins), "cells"
    )
    positives, total = (
        count or 0
        for count in binned_df.agg(F.sum("positives"), F.sum("total")).first()
    )
    model = BoostedTrees(math.log((positives + 0.5) / (total - positives + 0.5)), [])
    while (
        len(model.trees) < params.trees
        and (tree := _grow_tree(binned_df, feature_cols, model, params)).feature
    ):
        model.trees.append(tree)
    return model


def _bin_features(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, num_bins: int
) -> DataFrame:
    """Round each feature up to its next quantile, so a threshold splits raw and binned values identically."""
    percentiles = [(i + 1) / num_bins for i in range(num_bins)]
    values = [F.col(name).cast("double") for name in feature_cols]
    quantiles = df.agg(
        *(
            F.array_prepend(F.percentile_approx(value, percentiles), F.min(value))
            for value in values
        )
    )

    def bin_feature(name: str, edges: list[float] | None) -> Column:
        when_clauses = "".join(
            f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D "
            for edge in sorted(set(edges or [0.0]))
        )
        return F.expr(f"CASE {when_clauses} ELSE double('inf') END").alias(name)

    return df.groupBy(*map(bin_feature, feature_cols, quantiles.first())).agg(
        F.count_if(label_col).alias("positives"), F.count(label_col).alias("total")
    )


def _grow_tree(
    binned_df: DataFrame,
    feature_cols: Sequence[str],
    model: BoostedTrees,
    params: BoostingParams,
) -> Node:
    scored_df = binned_df.withColumn("probability", model.probability())
    root = Node()
    leaves = [root]
    for _ in range(params.depth):
        if not leaves:
            break
        leaf_indices = {id(leaf): i for i, leaf in enumerate(leaves)}
        histograms = (
            scored_df.withColumn(
                "leaf",
                F.expr(root.sql(lambda node: str(leaf_indices.get(id(node), -1)))),
            )
            .filter(F.col("leaf") >= 0)
            .select("*", F.posexplode(F.array(*feature_cols)).alias("feature", "edge"))
            .groupBy("leaf", "feature", "edge")
            .agg(
                F.expr("sum(total * probability - positives) AS gradient"),
                F.expr("sum(total * probability * (1 - probability)) AS curvature"),
            )
        )
        for leaf_index, histogram in groupby(
            sorted(histograms.collect()), key=lambda row: row["leaf"]
        ):
            _split_leaf(leaves[leaf_index], list(histogram), feature_cols, params)
        leaves = [
            child for leaf in leaves if leaf.feature for child in (leaf.low, leaf.high)
        ]
    return root


def _split_leaf(
    leaf: Node,
    histogram: list[Row],
    feature_cols: Sequence[str],
    params: BoostingParams,
) -> None:
    """Split a leaf in place at the bin edge with the highest gain, if that gain exceeds ``min_gain``."""
    totals = [
        sum(row[name] for row in histogram if row["feature"] == 0)
        for name in ("gradient", "curvature")
    ]

    def score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + params.penalty)

    def newton_step(gradient: float, hessian: float) -> Node:
        return Node(-params.learning_rate * gradient / (hessian + params.penalty))

    best_gain = params.min_gain
    for feature_index, bins in groupby(histogram, key=lambda row: row["feature"]):
        low = 0.0, 0.0
        for row in list(bins)[:-1]:
            low = low[0] + row["gradient"], low[1] + row["curvature"]
            high = totals[0] - low[0], totals[1] - low[1]
            # The tolerance stops floating-point summation order across tasks from breaking ties between splits.
            if (gain := score(*low) + score(*high) - score(*totals)) > best_gain * (
                1 + 1e-9
            ):
                best_gain, leaf.feature, leaf.threshold = (
                    gain,
                    feature_cols[feature_index],
                    row["edge"],
                )
                leaf.low, leaf.high = newton_step(*low), newton_step(*high)
