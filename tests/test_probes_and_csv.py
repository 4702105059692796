import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slipcast.operators import probes
from slipcast.sources.tables import read_in_file_order, with_file_order


def _write_probe_parquet(folder, rows_per_file, row_group_size=7):
    os.makedirs(folder, exist_ok=True)
    for k, rows in enumerate(rows_per_file):
        table = pa.table({"seg_name": [r[0] for r in rows], "acoustic_data": [float(r[1]) for r in rows]})
        pq.write_table(table, f"{folder}/part-{k:03d}.parquet", row_group_size=row_group_size)


def _expected_positions(rows_per_file):
    out, seen = [], {}
    for rows in rows_per_file:
        for seg, x in rows:
            i = seen.get(seg, 0)
            out.append((seg, i, float(x)))
            seen[seg] = i + 1
    return sorted(out)


def test_positions_follow_file_order_across_files(spark, scratch):
    # Made-up segments; one segment continues from the first file into the second,
    # and equal consecutive values are genuine samples.
    files = [
        [("seg_b", 5), ("seg_b", 5), ("seg_b", -1)] + [("seg_a", v) for v in range(20)],
        [("seg_a", 100), ("seg_a", 101)] + [("seg_c", v % 3) for v in range(15)],
    ]
    path = f"{scratch}/probe"
    _write_probe_parquet(path, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = sorted(tuple(r) for r in probes.probe_sample_positions(spark, path).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == _expected_positions(files)


def test_positions_fall_back_when_segments_interleave(spark, scratch):
    files = [[("s1", 1), ("s2", 2), ("s1", 3), ("s2", 4), ("s1", 5)]]
    path = f"{scratch}/probe"
    _write_probe_parquet(path, files)
    got = sorted(tuple(r) for r in probes.probe_sample_positions(spark, path).collect())
    assert got == _expected_positions(files)


def _manifest(spark, ids):
    return spark.createDataFrame([(k, s) for k, s in enumerate(ids)], "ordinal bigint, seg_name string")


def test_tail_keeps_the_last_samples_and_names_missing_ids(spark):
    pos = spark.createDataFrame([("a", i, float(i)) for i in range(10)] + [("b", i, float(-i)) for i in range(3)], "seg_name string, i bigint, x double")
    tail = probes.probe_tail_segments(pos, _manifest(spark, ["a", "b"]), size=4)
    got = sorted(tuple(r) for r in tail.collect())
    assert got == sorted([("a", k, float(6 + k)) for k in range(4)] + [("b", k, float(-k)) for k in range(3)])
    with pytest.raises(probes.MissingSegmentError, match="zz, zzz"):
        probes.probe_tail_segments(pos, _manifest(spark, ["a", "zzz", "zz"]), size=4)


def test_manifest_order_and_checks(spark, scratch):
    path = f"{scratch}/manifest.parquet"
    pq.write_table(pa.table({"seg_name": ["s9", " s1", "S1"], "time_to_failure": [0.0, 0.0, 0.0]}), path)
    got = [tuple(r) for r in probes.manifest_ingest(spark, path).orderBy("ordinal").collect()]
    assert got == [(0, "s9"), (1, " s1"), (2, "S1")]
    pq.write_table(pa.table({"seg_name": ["s9", "s9"], "time_to_failure": [0.0, 0.0]}), f"{scratch}/dup.parquet")
    with pytest.raises(ValueError, match="s9"):
        probes.manifest_ingest(spark, f"{scratch}/dup.parquet")


def test_coverage_and_inventory(spark):
    samples = spark.createDataFrame([("a",), ("a",), ("b",)], "seg_name string")
    manifest = _manifest(spark, ["a", "c"])
    cov = sorted(tuple(r) for r in probes.manifest_coverage_check(samples, manifest).collect())
    assert cov == [("b", "unlisted"), ("c", "missing")]
    inv = {r.seg_name: tuple(r) for r in probes.probe_segment_inventory(samples, manifest, size=1).collect()}
    assert inv == {"a": ("a", 2, True, 1, 0), "b": ("b", 1, False, 0, None)}


def test_file_order_positions_of_a_manifest(spark, scratch):
    _write_probe_parquet(f"{scratch}/m", [[("x", 0), ("y", 0)], [("z", 0)]])
    df = with_file_order(read_in_file_order(spark, f"{scratch}/m"), "ordinal")
    assert [r.seg_name for r in df.orderBy("ordinal").collect()] == ["x", "y", "z"]


def test_single_csv_export_round_trip(spark, scratch):
    from slipcast.plans.training import export_predictions

    manifest = _manifest(spark, ["s2", "s0", "s1"])
    preds = spark.createDataFrame([("s0", 0.1), ("s1", 1 / 3), ("s2", 2e-17), ("other", 5.0)], "seg_name string, prediction double")
    path = f"{scratch}/out/submission.csv"
    back = export_predictions(preds, manifest, path, value_col="prediction")
    assert [tuple(r) for r in back.orderBy("line").collect()] == [(1, "s2", 2e-17), (2, "s0", 0.1), (3, "s1", 1 / 3)]
    assert sorted(os.listdir(f"{scratch}/out")) == ["submission.csv"]
    with open(path) as fh:
        assert fh.readline().strip() == "seg_name,time_to_failure"
    export_predictions(preds, manifest, path, value_col="prediction")  # replaces the earlier file
    assert sorted(os.listdir(f"{scratch}/out")) == ["submission.csv"]
    with pytest.raises(ValueError, match="s9"):
        export_predictions(preds, _manifest(spark, ["s0", "s9"]), path, value_col="prediction")
