"""The feature extraction as a ``pyspark.ml`` Transformer, for use inside ML pipelines.

It accepts either form of a segmented signal: the long form (keys, ``i``, ``x``) or the array
form (keys and one array of samples in time order per row), and returns one row per segment with
the requested features. Arrays are exploded with their positions first, so both forms run the
same native plan.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from slipcast.operators.features import extract_features
from slipcast.operators.segments import explode_arrays


def features_from_arrays(arrays: DataFrame, keys: list[str], samples_col: str = "samples", names: list[str] | None = None) -> DataFrame:
    """Features of the array form: each row's array is one segment in time order."""
    return extract_features(explode_arrays(arrays, keys, samples_col), keys, names)


class SegmentFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transforms a segmented signal into its feature table (all 87 features unless ``features`` is set)."""

    keyCols = Param(Params._dummy(), "keyCols", "segment key columns", typeConverter=TypeConverters.toListString)
    samplesCol = Param(Params._dummy(), "samplesCol", "array column of the array form; empty for the long form", typeConverter=TypeConverters.toString)
    features = Param(Params._dummy(), "features", "feature names in output order; empty for all", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, keyCols: list[str] | None = None, samplesCol: str = "", features: list[str] | None = None):
        super().__init__()
        self._setDefault(keyCols=["seg"], samplesCol="", features=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keys = self.getOrDefault(self.keyCols)
        names = self.getOrDefault(self.features) or None
        samples = self.getOrDefault(self.samplesCol)
        if samples:
            return features_from_arrays(dataset, keys, samples, names)
        return extract_features(dataset, keys, names)
