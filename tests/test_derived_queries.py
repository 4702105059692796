import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from slipcast.functions.registry import FEATURE_NAMES
from slipcast.operators import approx, segments
from slipcast.operators.custom import with_custom_features
from slipcast.operators.features import extract_features
from slipcast.plans import signal


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _sorted_samples(spark, folder):
    arrays = segments.segment_sample_arrays(spark.read.parquet(f"{folder}/acoustic_samples.parquet"), segments.DEFAULT_SIZE)
    return {(r.run_id, r.seg): np.sort(np.array(r.samples)) for r in arrays.collect()}


def test_approx_segment_percentiles_within_rank_error(spark, folder):
    exact = _sorted_samples(spark, folder)
    for r in signal.approx_segment_percentiles(spark, folder).collect():
        s = exact[(r.run_id, r.seg)]
        n = len(s)
        assert r.n == n
        for q in range(10, 100, 10):
            rank, e = (n - 1) * q / 100, 0.001 * n
            lo, hi = s[max(0, math.floor(rank - e))], s[min(n - 1, math.ceil(rank + e))]
            assert lo <= r[f"approx_percentile_{q}"] <= hi


def test_approx_run_percentiles_within_rank_error(spark, folder):
    exact = {}
    for (run, _), s in _sorted_samples(spark, folder).items():
        exact.setdefault(run, []).append(s)
    for r in signal.approx_run_percentiles(spark, folder).collect():
        s = np.sort(np.concatenate(exact[r.run_id]))
        n = len(s)
        assert r.n == n
        for q in (1, 10, 50, 90, 99):
            rank, e = (n - 1) * q / 100, 0.001 * n
            assert s[max(0, math.floor(rank - e))] <= r[f"approx_percentile_{q}"] <= s[min(n - 1, math.ceil(rank + e))]


def test_approx_unique_ratio_within_five_percent(spark, folder):
    exact = {(r.run_id, r.seg): r.ratio_unique_values for r in signal.unique_value_ratio(spark, folder).collect()}
    for r in signal.approx_unique_ratio(spark, folder).collect():
        assert abs(r.approx_ratio_unique_values - exact[(r.run_id, r.seg)]) <= 0.05 * exact[(r.run_id, r.seg)]


def test_arrays_explode_back_to_the_long_form(spark, folder):
    arrays = signal.segment_sample_arrays(spark, folder)
    back = segments.explode_arrays(arrays, ["run_id", "seg"])
    lf = signal.segment_long_form(spark, folder).select("run_id", "seg", "i", "x")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in lf.collect())
    assert arrays.where(F.size("samples") != F.col("n")).count() == 0
    targets = {(r.run_id, r.seg): r.target for r in signal.segment_targets(spark, folder).collect()}
    assert {(r.run_id, r.seg): r.target for r in arrays.collect()} == targets


def test_null_profile_counts_every_column(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    table = signal.segment_feature_job(spark, folder).collect()
    profile = {r.feature: r for r in signal.feature_null_profile(spark, folder).collect()}
    assert [profile[n].position for n in FEATURE_NAMES] == list(range(1, 88))
    for name in FEATURE_NAMES:
        assert profile[name].segments == len(table)
        assert profile[name].null_segments == sum(1 for row in table if row[name] is None)


def test_design_matrix_keeps_order_and_nulls(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    table = {(r.run_id, r.seg): r for r in signal.segment_feature_job(spark, folder).where("target IS NOT NULL").collect()}
    for r in signal.design_matrix(spark, folder).collect():
        src = table[(r.run_id, r.seg)]
        assert r.label == src.target and len(r.features) == 87
        assert all((a is None and src[n] is None) or a == float(src[n]) for a, n in zip(r.features, FEATURE_NAMES))


def _rms_and_span(x):
    return {"rms": float(np.sqrt(np.mean(x * x))), "span": float(x[-1] - x[0])}


def test_custom_function_sees_time_order(spark):
    rows = [(0, i, float(v)) for i, v in enumerate([3, -1, 4, 1, -5])] + [(1, 0, 2.0)]
    df = spark.createDataFrame(rows, "seg bigint, i bigint, x double").repartition(3).orderBy(F.rand(3))
    base = extract_features(df, ["seg"], ["mean"])
    out = with_custom_features(base, df, ["seg"], _rms_and_span, [StructField("rms", DoubleType()), StructField("span", DoubleType())])
    got = {r.seg: (r.mean, r.rms, r.span) for r in out.collect()}
    assert got[0] == (pytest.approx(0.4), pytest.approx(math.sqrt(52 / 5)), -8.0)
    assert got[1] == (2.0, 2.0, 0.0)
