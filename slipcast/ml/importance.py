"""Permutation importance of features on rows that a model has not seen."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipcast.ml import folds, packed_trees

#: Errors are summed as decimals, so that the sum does not depend on the order of the rows.
_EXACT = "decimal(30,12)"


def permutation_importance(rows: DataFrame, models: dict[int, PipelineModel], features: list[str], keys: list[str], seed: int, work: str) -> DataFrame:
    """feature, mae and mae_increase: the error over all ``rows`` (keys, fold, target, features), and what shuffling a feature adds to it.

    Each fold is predicted by ``models[fold]``. In a seeded random order of all rows, a shuffled feature
    takes its value, NULL or not, from the row before. A row is scored with each of its features shuffled
    in turn, so the rows are joined once and not once for each feature. ``work`` is a new folder.
    """
    base = rows.select(*keys, "fold", "target", *features, folds.seeded_hash(keys, seed).alias("__hash"))
    folds.global_positions(base, ["__hash", *keys], "__place").write.parquet(f"{work}/placed")
    placed = rows.sparkSession.read.parquet(f"{work}/placed")
    n = placed.count()
    lenders = placed.withColumn("__place", (F.col("__place") + 1) % F.lit(n)).select("__place", *features)
    for fold, model in models.items():
        prepared, packed = PipelineModel(stages=model.stages[:-1]), packed_trees.pack(model.stages[-1])
        own = prepared.transform(placed.where(F.col("fold") == fold)).select("__place", "target", vector_to_array("_features").alias("own"))
        lent = prepared.transform(lenders).select("__place", vector_to_array("_features").alias("lent"))
        scored = own.join(lent, "__place").select("target", _each_shuffled(packed)("own", "lent").alias("predictions"))
        scored.write.parquet(f"{work}/predictions/part={fold}")
    predictions = rows.sparkSession.read.parquet(f"{work}/predictions")
    error = lambda i: F.sum(F.abs(F.col("target") - F.col("predictions")[i]).cast(_EXACT)).cast("double") / n
    sums = predictions.agg(*[error(i).alias(f"e{i}") for i in range(len(features) + 1)])
    table = F.array(*[F.struct(F.lit(name).alias("feature"), F.col("e0").alias("mae"), (F.col(f"e{i}") - F.col("e0")).alias("mae_increase")) for i, name in enumerate(features, 1)])
    return sums.select(F.inline(table))


def _each_shuffled(packed: packed_trees.PackedTrees):
    """Predictions for a row as it is, then with each feature taken from the other row."""

    @F.pandas_udf("array<double>")
    def predict(own: pd.Series, lent: pd.Series) -> pd.Series:
        if not len(own):
            return pd.Series([], dtype=object)
        x, other = np.stack(own.to_numpy()), np.stack(lent.to_numpy())
        out = [packed.predict(x)]
        for i in range(x.shape[1]):
            changed = x.copy()
            changed[:, i] = other[:, i]
            out.append(packed.predict(changed))
        return pd.Series(list(np.stack(out, 1)))

    return predict
