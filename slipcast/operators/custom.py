"""A user's own per-segment calculators next to the built-in ones.

The user writes a function from one segment's samples (a NumPy array in time order) to a dict
of named values and declares their Spark types. ``apply_segment_function`` runs it with
``applyInPandas``: Spark groups the long form by segment (the same clustering the built-in
features use), hands each segment to Python as one Arrow batch, and the typed results come back
as one row per segment. A segment is bounded by the segment size, so no group grows with the data.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def _ship_by_value(func: Callable) -> None:
    """Pickles the user's function with its module's code, so Python workers need not import it."""
    module = sys.modules.get(getattr(func, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins"):
        cloudpickle.register_pickle_by_value(module)


def apply_segment_function(
    long_df: DataFrame, keys: list[str], func: Callable[[np.ndarray], dict], outputs: list[StructField]
) -> DataFrame:
    """keys + the declared outputs of ``func`` for every segment of ``long_df`` (keys, i, x)."""
    key_fields = [f for f in long_df.schema.fields if f.name in keys]
    key_fields.sort(key=lambda f: keys.index(f.name))
    schema = StructType([*key_fields, *outputs])
    names = [f.name for f in outputs]
    _ship_by_value(func)

    def per_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        ordered = pdf.sort_values("i")
        values = func(ordered["x"].to_numpy(dtype="float64"))
        unknown = set(values) - set(names)
        if unknown:
            raise ValueError(f"the function returned undeclared output(s): {sorted(unknown)}")
        row = {k: ordered[k].iloc[0] for k in keys}
        row.update({n: values.get(n) for n in names})
        return pd.DataFrame([row], columns=[*keys, *names])

    return long_df.select(*keys, "i", "x").groupBy(*keys).applyInPandas(per_segment, schema)


def with_custom_features(
    features: DataFrame, long_df: DataFrame, keys: list[str], func: Callable[[np.ndarray], dict], outputs: list[StructField]
) -> DataFrame:
    """The feature table with the user's outputs appended after the built-in columns."""
    extra = apply_segment_function(long_df, keys, func, outputs)
    return features.join(extra, keys, "left")
