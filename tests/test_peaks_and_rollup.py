import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slipcast.functions.columns import is_finite
from slipcast.operators import peaks, rollup
from slipcast.plans import signal
from slipcast.sources.tables import read_table

SAMPLES = "run_id long, sample_no long, acoustic_data double, time_to_failure double"


def plain_supports(x):
    found = []
    for p in range(len(x)):
        s = 0
        while s < min(p, len(x) - 1 - p) and x[p] > x[p - s - 1] and x[p] > x[p + s + 1]:
            s += 1
        found.append(s)
    return found


@pytest.mark.parametrize("size", [1, 4, 16, 1000])
def test_supports_do_not_depend_on_blocks(spark, size):
    # Made-up runs: noise, slopes, plateaus, waves of growing height, one sample, and gaps in the numbers.
    r = random.Random(size)
    runs = {
        1: [0, 2, 1, 5, 1, 2, 0], 2: [r.randrange(9) for _ in range(90)], 3: list(range(40)) + list(range(40, 0, -1)), 4: [3.0] * 20, 5: [1.0],
        6: [float(i * (i % 7 == 0)) for i in range(100)], 7: [r.random() for _ in range(150)], 8: [100 - abs(50 - i) for i in range(101)],
    }
    rows = [(run, 3 * i, float(v), float(i) if i % 2 else None) for run, x in runs.items() for i, v in enumerate(x)]
    rows += rows[:50] + [(2, 1, None, 1.0), (7, 4, float("nan"), 1.0)]
    got = {(p.run_id, p.sample_no): (p.support, p.x, p.label) for p in peaks.peak_catalogue(spark.createDataFrame(rows, SAMPLES).repartition(3), 1, size * 3).collect()}
    assert got == {(run, 3 * i): (s, x[i], float(i) if i % 2 else None) for run, x in runs.items() for i, s in enumerate(plain_supports(x)) if s}


def test_catalogue_agrees_with_peak_counts(spark, data_root):
    samples = read_table(spark, f"{data_root}/sf0.01", "acoustic_samples")
    found = peaks.peak_catalogue(samples, 10, 5_000).cache()
    counts = found.groupBy("run_id").agg(*[F.count_if(F.col("support") >= s).alias(f"num_peaks_{s}") for s in (10, 50, 100, 500)])
    single = signal.peak_counts(spark, f"{data_root}/sf0.01")
    single = single.join(single.groupBy("run_id").count().where("count = 1").select("run_id"), "run_id").drop("seg", "n")
    got = {r.run_id: tuple(r)[1:] for r in counts.collect()}
    assert all(got[r.run_id] == tuple(r)[1:] for r in single.collect()) and single.count() > 1


def test_rollup_from_stored_summaries(spark, data_root):
    folder = f"{data_root}/odd"
    clean = read_table(spark, folder, "acoustic_samples").where(is_finite(F.col("acoustic_data"))).dropDuplicates(["run_id", "sample_no"]).toPandas()
    stations = {r.run_id: r.station for r in read_table(spark, folder, "runs").dropDuplicates(["run_id"]).collect()}
    missing = next(iter(stations))
    known = read_table(spark, folder, "runs").dropDuplicates(["run_id"]).where(F.col("run_id") != missing)
    stations.pop(missing)
    rows = rollup.amplitude_rollup(rollup.segment_summaries(read_table(spark, folder, "acoustic_samples"), 3_000), known).collect()
    clean["station"] = clean.run_id.map(stations)
    assert len(rows) == clean.run_id.nunique() + clean.station.nunique(dropna=False) + 1
    for r in rows:
        mine = {"run": clean.run_id == r.run_id, "station": clean.station.isna() if r.station is None else clean.station == r.station, "all": clean.run_id == clean.run_id}[r.level]
        x = np.sort(clean.acoustic_data[mine].to_numpy())
        n, distinct = len(x), len(np.unique(x))
        assert r.n == n and abs(r.approx_distinct - distinct) <= max(1, 0.05 * distinct)
        values = [r[f"approx_percentile_{q}"] for q in rollup.PERCENTILES]
        assert values == sorted(values)
        for q, value in zip(rollup.PERCENTILES, values, strict=True):
            rank = (n - 1) * q / 100
            assert x[max(0, int(np.floor(rank - 0.01 * n)))] <= value <= x[min(n - 1, int(np.ceil(rank + 0.01 * n)))]
