import os

import pytest
from compare import duckdb_rows, mismatches

from slipcast.plans import signal, signal_sql, training

KEYS = {
    "segment_long_form": ["run_id", "sample_no"],
    "raw_sample_validation": ["run_id", "sample_no"],
    "label_cycle_summary": ["run_id", "cycle"],
    "duplicate_delivery_report": ["run_id"],
    "late_arrival_report": ["run_id"],
    "run_reference_check": ["run_id"],
    "run_segment_inventory": ["run_id"],
    "manifest_coverage_check": ["seg_name"],
    "baseline_prediction_file": ["seg_name"],
}
ANGLES = ("fft_1_angle", "fft_2_angle", "fft_3_angle")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(signal_sql.STATEMENTS))
def test_query_equals_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    job = getattr(signal, name, None) or getattr(training, name)
    df = job(spark, path)
    cols, want = duckdb_rows(path, signal_sql.STATEMENTS[name])
    assert df.columns == cols
    got = df.collect()
    assert len(got) == len(want)
    bad = mismatches(got, cols, want, KEYS.get(name, ["run_id", "seg"]), rel=1e-7, abs_tol=1e-6, skip=ANGLES)
    assert not bad, bad[:5]
