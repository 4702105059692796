"""Boosted trees as flat arrays, scored in one vectorised step.

Scoring the first k of a model's trees by one transform a tree makes the plan grow with k. Here all nodes
are rows of a few arrays, and an Arrow-batched function walks all trees at once, level by level, so the
plan has the same size for ten trees and for ten thousand.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from slipcast.session import fresh_dir

#: Rows times trees that are walked at once.
CELLS = 1 << 20


class PackedTrees(NamedTuple):
    """Node arrays of trees x nodes. A leaf is its own left and right child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # times the tree's weight
    depth: int

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The sum of all trees' outputs for each row of features."""
        tree, out = np.arange(len(self.value)), np.zeros(len(rows))
        step = max(1, CELLS // max(1, len(tree)))
        for start in range(0, len(rows), step):
            x = rows[start : start + step]
            node = np.zeros((len(x), len(tree)), np.int32)
            for _ in range(self.depth):
                below = x[np.arange(len(x))[:, None], self.feature[tree, node]] <= self.threshold[tree, node]
                node = np.where(below, self.left[tree, node], self.right[tree, node])
            out[start : start + step] = self.value[tree, node].sum(1)
        return out


def pack(model, trees: int | None = None) -> PackedTrees:
    """The first ``trees`` trees, or all, of a fitted ``GBTRegressionModel``, read from its stored form."""
    if trees is not None and not 1 <= trees <= model.getNumTrees:
        raise ValueError(f"trees must be between 1 and {model.getNumTrees}")
    count = trees or model.getNumTrees
    spark = SparkSession.active()
    path = fresh_dir(spark, "packed_trees")
    model.write().save(path)
    # A model has at most its cap of trees, each with at most 2 ** (depth + 1) nodes.
    nodes = spark.read.parquet(f"{path}/data").where(F.col("treeID") < count).select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
    ).toPandas()
    tree, node = nodes["treeID"].to_numpy(), nodes["id"].to_numpy()
    shape = count, int(node.max()) + 1
    own = np.broadcast_to(np.arange(shape[1], dtype=np.int32), shape)
    arrays = {"feature": np.zeros(shape, np.int32), "threshold": np.zeros(shape), "left": own.copy(), "right": own.copy(), "value": np.zeros(shape)}
    inner = nodes["leftChild"].to_numpy() >= 0
    for name, column in (("feature", "featureIndex"), ("threshold", "threshold"), ("left", "leftChild"), ("right", "rightChild")):
        arrays[name][tree[inner], node[inner]] = nodes[column].to_numpy()[inner]
    arrays["value"][tree, node] = nodes["prediction"].to_numpy() * np.array(model.treeWeights)[tree]
    return PackedTrees(**arrays, depth=max(1, model.getOrDefault("maxDepth")))


def prediction(packed: PackedTrees, vector: Column) -> Column:
    """The model's output for a column of assembled features."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(packed.predict(np.stack(rows.to_numpy())) if len(rows) else np.zeros(0))

    return score(vector_to_array(vector))
