"""The model jobs on short segments, with few trees, so that the small tables hold enough of them."""

import pytest
from slipcast.operators import probes, segments
from slipcast.plans import signal, training
from slipcast.sources.tables import read_table

SIZE = 10_000


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_targets_found_before_the_shuffle_are_those_of_the_segments(spark, folder):
    samples = read_table(spark, folder, "acoustic_samples")
    fast = {tuple(r) for r in segments.last_labels(samples, SIZE).collect()}
    assert fast == {(r.run_id, r.seg, r.target) for r in segments.segment_targets(samples, SIZE).collect()}


def test_run_percentiles_do_not_depend_on_partitioning(spark, folder):
    results = []
    for n in (2, 64):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        results.append(sorted(map(tuple, signal.approx_run_percentiles(spark, folder).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_prediction_file_keeps_ids_and_rejects_repeats(spark, scratch):
    manifest = spark.createDataFrame([(0, " s1"), (1, "s2 ")], "ordinal long, seg_name string")
    predictions = spark.createDataFrame([(" s1", 1.0), ("s2 ", 2.0)], "seg_name string, time_to_failure double")
    assert [r.seg_name for r in training.export_predictions(predictions, manifest, f"{scratch}/p.csv").orderBy("line").collect()] == [" s1", "s2 "]
    with pytest.raises(ValueError, match="several predictions .*s2 "):
        training.export_predictions(predictions.union(predictions.where("time_to_failure = 2")), manifest, f"{scratch}/q.csv")


def test_every_missing_id_is_named(spark):
    manifest = spark.createDataFrame([(i, f"gone{i:02}") for i in range(60)], "ordinal long, seg_name string")
    empty = spark.createDataFrame([], "fold long, seg_name string, prediction double")
    with pytest.raises(ValueError) as error:
        training.export_predictions(empty, manifest, "unused", "prediction")
    assert all(f"gone{i:02}" in str(error.value) for i in range(60))


def test_probe_windows_scan_and_shuffle_the_samples_once(spark, folder):
    window = probes.probe_tail_segments(probes.read_probe_positions(spark, folder), probes.read_manifest(spark, folder), 100)
    window.collect()
    plan = window._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("probe_samples.parquet") == 1
