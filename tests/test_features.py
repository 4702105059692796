import math
import random

import numpy as np
import pytest
from brute_force import features as brute_features

from slipcast.functions.registry import FEATURE_NAMES, resolve
from slipcast.operators import segments
from slipcast.operators.features import extract_features
from slipcast.plans import signal
from slipcast.sources.tables import read_table


def _long(spark, segments):
    rows = [(seg, i, float(v)) for seg, xs in segments.items() for i, v in enumerate(xs)]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "seg bigint, i bigint, x double").repartition(5)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-7)


# Made-up segments covering the edge cases: the documented vector, one sample, constants,
# n = 2 * lag and 2 * lag + 1, plateaus, negative zeros, band edges, long noisy runs.
def _segments():
    rng = np.random.default_rng(3)
    return {
        0: [1, 3, 2, 5, 5, -1, 0, 1],
        1: [7],
        2: [3, 3, 3, 3, 3],
        3: [-4000, 0, 4000],
        4: list(rng.integers(-50, 50, 20)),
        5: list(rng.integers(-5, 5, 21)),
        6: [0.0, -0.0, 1, -1, 0, 2, 2, 2, -3] * 30,
        7: list(np.round(np.cos(2 * np.pi * 10 * np.arange(1024) / 256) * 1000)),
        8: list(rng.integers(-6000, 6000, 2600)),
        9: [1, 2],
    }


@pytest.mark.parametrize("arrays", [True, False])
def test_every_feature_matches_numpy(spark, arrays):
    segs = _segments()
    got = {r["seg"]: r.asDict() for r in extract_features(_long(spark, segs), ["seg"], arrays=arrays).collect()}
    assert set(got) == set(segs)
    problems = []
    for seg, xs in segs.items():
        want = brute_features(xs)
        assert got[seg]["n"] == len(xs)
        for name in FEATURE_NAMES:
            if name.endswith("_angle") and want[name.replace("angle", "real")] is not None:
                a = complex(want[name.replace("angle", "real")], want[name.replace("angle", "imag")])
                if abs(a) < 1e-9 * math.sqrt(len(xs) * want["abs_energy"] + 1):
                    continue
                want[name] = 180.0 if want[name] == -180.0 else want[name]
            if not _close(got[seg][name], want[name]):
                problems.append((seg, name, got[seg][name], want[name]))
    assert not problems, problems[:10]


def test_both_plans_agree_on_the_tables(spark, data_root):
    samples = read_table(spark, f"{data_root}/odd", "acoustic_samples")
    one_pass = {(r.run_id, r.seg): r for r in signal.labelled_features(samples, 10_000).collect()}
    native = extract_features(segments.segment_long_form(samples, 10_000), segments.KEYS, label="label", arrays=False).collect()
    assert len(native) == len(one_pass) > 10
    for r in native:
        other = one_pass[r.run_id, r.seg]
        assert (r.n, r.target) == (other.n, other.target)
        assert not [name for name in FEATURE_NAMES if not name.endswith("_angle") and not _close(r[name], other[name])]


def test_documented_vector_values(spark):
    row = extract_features(_long(spark, {0: [1, 3, 2, 5, 5, -1, 0, 1]}), ["seg"]).first()
    assert row["percentile_10"] == pytest.approx(-0.3)
    assert row["skew"] == pytest.approx(0.256802427)
    assert row["kstat_4"] == pytest.approx(-25.771428571)
    assert row["binned_entropy_5"] == pytest.approx(1.559581156)
    assert (row["fft_2_real"], row["fft_2_imag"], row["fft_2_angle"]) == pytest.approx((4, 4, 45))
    assert (row["long_strk_above_mean"], row["long_strk_below_mean"]) == (2, 3)
    assert row["time_rev_asym_stat_1"] == pytest.approx(8.5)


def test_welch_on_a_pure_tone(spark):
    x = np.cos(2 * np.pi * 10 * np.arange(1024) / 256)
    row = extract_features(_long(spark, {0: list(x)}), ["seg"], ["spkt_welch_density_10"]).first()
    assert row["spkt_welch_density_10"] == pytest.approx(256 / 3)


def test_order_and_partitioning_do_not_matter(spark):
    segs = {k: v for k, v in _segments().items() if k in (0, 6, 8)}
    a = {r["seg"]: r.asDict() for r in extract_features(_long(spark, segs), ["seg"]).collect()}
    rows = [(seg, i, float(v)) for seg, xs in segs.items() for i, v in enumerate(xs)][::-1]
    other = spark.createDataFrame(rows, "seg bigint, i bigint, x double").repartition(1)
    b = {r["seg"]: r.asDict() for r in extract_features(other, ["seg"]).collect()}
    for seg in segs:
        for name in FEATURE_NAMES:
            assert _close(a[seg][name], b[seg][name]), (seg, name)


def test_subset_keeps_order_and_drops_repeats(spark):
    df = extract_features(_long(spark, {0: [1, 2, 3, 4]}), ["seg"], ["var", "mean", "var"])
    assert df.columns == ["seg", "n", "var", "mean"]
    with pytest.raises(ValueError, match="'Mean'"):
        resolve(["Mean"])


def test_subset_plans_only_needed_branches(spark):
    df = extract_features(_long(spark, {0: [1, 2, 3, 4]}), ["seg"], ["mean", "max"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan
    assert not any(node in plan for node in ("Window", "Sort", "Generate"))


def test_constant_segment_that_sums_inexactly(spark):
    names = ["mean", "skew", "kurtosis", "moment_3", "count_above_mean", "count_below_mean", "long_strk_above_mean", "long_strk_below_mean"]
    got = extract_features(_long(spark, {0: [0.1] * 1000}), ["seg"], names).select(names).first()
    assert tuple(got) == (0.1, None, None, 0.0, 0, 0, 0, 0)


def test_target_is_label_of_last_sample(spark):
    rows = [(0, i, float(i), lab) for i, lab in enumerate([0.2, 0.1, 9.0, 8.9])] + [(1, 0, 1.0, 5.0), (1, 1, 2.0, None)]
    df = spark.createDataFrame(rows, "seg bigint, i bigint, x double, label double")
    got = {r["seg"]: r["target"] for r in extract_features(df, ["seg"], ["mean"], label="label").collect()}
    assert got == {0: 8.9, 1: None}


def test_array_form_and_transformer_match_long_form(spark):
    from slipcast.operators.transformer import SegmentFeatures

    segs = {k: v for k, v in _segments().items() if k in (0, 4, 6)}
    arrays = spark.createDataFrame([(k, [float(v) for v in xs]) for k, xs in segs.items()], "seg bigint, samples array<double>")
    a = {r["seg"]: r.asDict() for r in SegmentFeatures(keyCols=["seg"], samplesCol="samples").transform(arrays).collect()}
    b = {r["seg"]: r.asDict() for r in SegmentFeatures(keyCols=["seg"]).transform(_long(spark, segs)).collect()}
    for seg in segs:
        for name in FEATURE_NAMES:
            assert _close(a[seg][name], b[seg][name]), (seg, name)
