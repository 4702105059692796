import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slipcast.plans import signal
from slipcast.sources import sample_store
from slipcast.streaming.segments import stream_segment_features

COLUMNS = ("run_id", "sample_no", "acoustic_data", "time_to_failure")
TYPES = (pa.int64(), pa.int64(), pa.float64(), pa.float64())


def _signal():
    # Made-up signal of three runs with missing, infinite and repeated samples and unlabelled ends.
    odd = {17: None, 40: float("inf"), 77: float("nan")}
    rows = [(run, i, odd.get(i, float((i * 7 + run) % 23 - 11)), None if i >= 190 else 2.0 - i / 100) for run in (1, 2) for i in range(200)]
    return rows + [(3, i, None, 1.0) for i in range(50)] + rows[30:60]


def _drop(folder, name, rows):
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], COLUMNS), f"{folder}/{name}.parquet")


def _same(got, want):
    columns = want.columns
    left, right = ({(r.run_id, r.seg): r for r in df.select(columns).collect()} for df in (got, want))
    assert left.keys() == right.keys()
    for key, row in left.items():
        assert all(a == b if a is None or b is None else a == pytest.approx(b, rel=1e-12) for a, b in zip(row, right[key], strict=True)), key


def test_streamed_segments_equal_the_batch_table_after_restarts(spark, scratch):
    rows = _signal()
    # Late samples complete the first segment of run 1 only in the last delivery; run 2 lacks a sample for good.
    late = [r for r in rows if r[0] == 1 and 10 <= r[1] < 20]
    rows = [r for r in rows if r not in late and r[:2] != (2, 120)]
    deliveries = [rows[:150], rows[100:260] + rows[:20], rows[260:], late + rows[:50] + late]
    source, seen = f"{scratch}/incoming", []
    os.makedirs(source)
    for i, delivery in enumerate(deliveries):
        _drop(source, f"part-{i}", delivery)
        seen += delivery
        table = stream_segment_features(spark, source, 50, f"{scratch}/work")
        full = signal.labelled_features(spark.createDataFrame(seen, "run_id long, sample_no long, acoustic_data double, time_to_failure double"), 50)
        _same(table, full)
        arrived = Counter((run, i // 50) for run, i in {r[:2] for r in seen} if run != 3)
        assert {(r.run_id, r.seg) for r in table.where("complete").collect()} == {k for k, n in arrived.items() if n == 50}
    assert arrived[1, 0] == 50 and arrived[2, 2] == 49


def test_stored_samples_give_features_without_a_shuffle(spark, scratch):
    samples = spark.createDataFrame(_signal(), "run_id long, sample_no long, acoustic_data double, time_to_failure double")
    sample_store.write_sample_store(samples, "stored_signal", f"{scratch}/store", 50, bucket_samples=100)
    got = sample_store.stored_features(spark, "stored_signal")
    assert "Exchange" not in got._jdf.queryExecution().toString()
    _same(got, signal.labelled_features(samples, 50))
    assert spark.table("stored_signal").where(F.col("run_id") == 3).count() == 0
    spark.sql("DROP TABLE stored_signal")
