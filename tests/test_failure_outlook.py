"""Precursors of a failure, feature screening, forecasts and errors on unseen runs, against plain recomputation."""

import math

import numpy as np
import pandas as pd
import pytest
from slipcast.operators import quality, screening
from slipcast.plans import training

SIZE = 10_000


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_precursor_profile_equals_a_walk_through_the_cycles(spark, monkeypatch, block):
    monkeypatch.setattr(quality, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = []
    for run in (1, 2):
        label = 3.0
        for n in range(60):
            label = 9.0 if rng.random() < 0.1 else label - 0.1
            x = [None, math.nan, math.inf][n % 3] if rng.random() < 0.1 else float(rng.integers(-9, 9))
            rows.append((run, n, x, [None, math.nan][n % 2] if rng.random() < 0.1 else label))
    cycles, last = [], {}
    for run, _, x, label in rows:
        if x is None or not math.isfinite(x) or label is None or math.isnan(label):
            continue
        if run not in last or label > last[run]:
            cycles.append([])
        cycles[-1].append(abs(x))
        last[run] = label
    parts = {}
    for c, cycle in enumerate(cycles):
        for j, x in enumerate(cycle):
            parts.setdefault(10 * j // len(cycle), []).append((c, x))
    samples = spark.createDataFrame(rows + rows[:30], "run_id long, sample_no long, acoustic_data double, time_to_failure double")
    found = {r.part: r for r in quality.failure_precursor_profile(samples).collect()}
    assert found.keys() == parts.keys()
    for part, held in parts.items():
        x, r = np.array([v for _, v in held]), found[part]
        assert (r.cycles, r.samples, r.max_abs) == (len({c for c, _ in held}), len(held), x.max())
        assert r.mean_abs == pytest.approx(x.mean()) and r.rms == pytest.approx(math.sqrt((x**2).mean()))
        assert r.mean_abs <= r.rms <= r.max_abs


def test_screening_equals_ranks_and_shares_in_memory(spark):
    rng = np.random.default_rng(7)
    train = pd.DataFrame({"target": rng.integers(0, 9, 80).astype(float), "a": rng.integers(0, 6, 80).astype(float), "b": rng.normal(size=80), "same": 1.0, "none": None})
    train.loc[::7, "a"] = None
    probe = pd.DataFrame({"a": rng.integers(2, 9, 30).astype(float), "b": rng.normal(1, 1, 30), "same": 1.0, "none": 2.0})
    schema = "a double, b double, same double, none double"
    plain = lambda t: [tuple(None if pd.isna(v) else float(v) for v in row) for row in t.itertuples(index=False)]
    frames = spark.createDataFrame(plain(train), f"target double, {schema}"), spark.createDataFrame(plain(probe), schema)
    found = {r.feature: r for r in screening.screen_features(*frames, ["a", "b", "same", "none"]).collect()}
    for name in ("a", "b"):
        known, other = train[train[name].notna()], probe[name]
        at = np.union1d(known[name], other)
        ks = max(abs((known[name] <= v).mean() - (other <= v).mean()) for v in at)
        assert found[name].ks == pytest.approx(ks)
        assert found[name].spearman == pytest.approx(known[name].rank().corr(known["target"].rank()))
        assert (found[name].train_values, found[name].probe_values) == (len(known), 30)
    assert found["same"].spearman is None and found["same"].ks == 0
    assert tuple(found["none"]) == ("none", 0, 30, None, None)
    empty = screening.screen_features(frames[0].limit(0), frames[1].limit(0), ["a"]).collect()
    assert [tuple(r) for r in empty] == [("a", 0, 0, None, None)]
