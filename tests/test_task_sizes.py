import re

import pytest
from pyspark.sql import functions as F
from slipcast.operators import quality, segments
from slipcast.sources import tables


@pytest.fixture()
def samples(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    monkeypatch.setattr(quality, "BLOCK", 50)
    return spark.range(3000).select(
        (F.col("id") % 3).alias("run_id"), F.expr("id div 3").alias("sample_no"), F.expr("cast(id % 17 as double)").alias("acoustic_data"),
        F.expr("cast(1000 - id div 3 as double)").alias("time_to_failure"), F.timestamp_seconds("id").alias("received_at"),
    )


def test_segments_are_dealt_to_more_tasks_as_the_table_grows(samples):
    assert segments.clean_segmented(samples, 50).rdd.getNumPartitions() == 30
    assert segments.clean_segmented(samples.where("sample_no < 100"), 50).rdd.getNumPartitions() <= 8


def test_tasks_keep_their_size_below_the_configured_number_of_partitions(samples):
    assert segments.clean_segmented(samples.where("sample_no < 200"), 50).rdd.getNumPartitions() == 6


def test_late_arrivals_are_found_in_more_tasks_as_the_table_grows(samples, capsys):
    report = quality.late_arrival_report(samples)
    report.explain()
    assert "hashpartitioning(run_id" in (plan := capsys.readouterr().out) and ", 30), REPARTITION_BY_NUM" in plan
    assert {tuple(r) for r in report.collect()} == {(i, 1000, 0, 0.0) for i in range(3)}


def test_cycles_are_found_in_more_tasks_as_the_table_grows(samples, capsys):
    report = quality.label_cycle_summary(samples)
    report.explain()
    assert ", 30), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {tuple(r) for r in report.collect()} == {(i, 0, 0, 999, 1000, 1000.0, 1.0) for i in range(3)}


def test_samples_meet_their_cycles_in_more_tasks_as_the_table_grows(samples, capsys):
    profile = quality.failure_precursor_profile(samples, 2)
    profile.explain()
    assert re.search(r"hashpartitioning\(run_id\S+, blk\S+, cycle\S+, 30\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert {(r.part, r.cycles, r.samples, r.max_abs) for r in profile.collect()} == {(0, 3, 1500, 16.0), (1, 3, 1500, 16.0)}
