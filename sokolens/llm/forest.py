"""A random forest trained with Spark ML and scored as a SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens.llm.expressions import nested_literal, evaluate_once

NODES_TYPE = "array<struct<feature: int, threshold: double, left: int, right: int, vote: double>>"

# `toDebugString` lists each tree's splits and leaves in preorder.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def _add_subtree(
    parsed_nodes: Iterator[tuple[str, str, str]], nodes: list[dict]
) -> int:
    """Append the next node and its descendants, and return its index. A leaf's children point to the leaf itself."""
    feature, threshold, vote = next(parsed_nodes)
    node_index = len(nodes)
    node = {
        "feature": int(feature or 0),
        "threshold": float(threshold or 0),
        "vote": float(vote or 0),
    }
    nodes.append(node)
    for side in ("left", "right"):
        node[side] = _add_subtree(parsed_nodes, nodes) if feature else node_index
    return node_index


@dataclass(frozen=True)
class Forest:
    """A JSON-serialisable random forest that stores the nodes of all trees in one flat list."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, labelled_df: DataFrame, trees: int, depth: int, seed: int) -> Forest:
        """Train a forest to predict the boolean `label` from the numeric array `features`."""
        train_df = labelled_df.select(
            array_to_vector("features").alias("features"), F.col("label").cast("double")
        ).persist()
        try:
            model = RandomForestClassifier(
                numTrees=trees, maxDepth=depth, seed=seed
            ).fit(train_df)
        finally:
            train_df.unpersist()
        parsed_nodes = iter(_NODE_PATTERN.findall(model.toDebugString))
        nodes: list[dict] = []
        return cls(
            nodes, [_add_subtree(parsed_nodes, nodes) for _ in range(trees)], depth
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `score`, the fraction of trees that vote true.

        One small expression traverses the trees as literal data, which avoids per-node code generation.
        """
        nodes = nested_literal(self.nodes, NODES_TYPE)

        def select_child(node: Column, _: Column) -> Column:
            goes_left = F.col("features")[node["feature"]] <= node["threshold"]
            return nodes[F.when(goes_left, node["left"]).otherwise(node["right"])]

        def add_vote(total: Column, root: Column) -> Column:
            return (
                total
                + F.aggregate(
                    F.array_repeat(F.lit(0), self.depth), nodes[root], select_child
                )["vote"]
            )

        votes = F.aggregate(
            nested_literal(self.roots, "array<int>"), F.lit(0.0), add_vote
        )
        features_df = df.withColumn("features", evaluate_once(F.col("features")))
        return features_df.withColumn("score", votes / len(self.roots)).drop("features")
