import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slipcast.operators import quality, segments
from slipcast.streaming import jobs
from slipcast.streaming.jobs import stream_quarantine

SCHEMA = "run_id bigint, sample_no bigint, acoustic_data double, time_to_failure double, received_at timestamp"


def _deliveries(seed=11):
    # Made-up deliveries: two runs, late batches, re-sent blocks, NULL/NaN/inf samples,
    # several failure cycles and an unlabelled tail.
    rng = random.Random(seed)
    rows = []
    t0 = dt.datetime(2026, 3, 2)
    for run, n in ((1, 97), (2, 40)):
        for s in range(n):
            label = None if s > n - 8 else float((30 - s % 30) / 10)
            x = float(rng.randint(-9, 9))
            if s % 17 == 5:
                x = None
            elif s % 23 == 7:
                x = float("nan")
            elif s == 31:
                x = float("inf")
            arrival = t0 + dt.timedelta(seconds=s if s % 13 else s + 50)
            rows.append((run, s, x, label, arrival))
    rows += [r for r in rows if r[1] % 19 == 3]
    rng.shuffle(rows)
    return rows


def _late_brute(rows):
    out = {}
    distinct = {(r[0], r[1]): r for r in rows}
    for run in {r[0] for r in rows}:
        mine = sorted(v for k, v in distinct.items() if k[0] == run)
        late, delay = 0, 0.0
        for k, r in enumerate(mine):
            later = [o[4] for o in mine[k + 1 :]]
            if later and min(later) < r[4]:
                late += 1
                delay = max(delay, (r[4] - min(later)).total_seconds())
        out[run] = (len(mine), late, delay)
    return out


def _cycles_brute(rows):
    out = []
    distinct = {(r[0], r[1]): r for r in rows}
    for run in sorted({r[0] for r in rows}):
        mine = [v for k, v in sorted(distinct.items()) if k[0] == run and v[3] is not None and v[2] is not None and abs(v[2]) != float("inf") and v[2] == v[2]]
        cycle, prev, acc = -1, None, {}
        for r in mine:
            if prev is None or r[3] > prev:
                cycle += 1
            prev = r[3]
            acc.setdefault(cycle, []).append(r)
        for c, rs in acc.items():
            out.append((run, c, rs[0][1], rs[-1][1], len(rs), max(x[3] for x in rs), min(x[3] for x in rs)))
    return sorted(out)


@pytest.fixture(params=[4, 1 << 20])
def block(request, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK", request.param)
    return request.param


def test_late_arrivals_across_blocks(spark, block):
    rows = _deliveries()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.run_id: (r.samples, r.late_samples, r.max_delay_seconds) for r in quality.late_arrival_report(df).collect()}
    assert got == _late_brute(rows)


def test_label_cycles_across_blocks(spark, block):
    rows = _deliveries()
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in quality.label_cycle_summary(df).collect())
    assert got == _cycles_brute(rows)


def test_duplicates_validation_and_references(spark):
    rows = _deliveries()
    df = spark.createDataFrame(rows, SCHEMA)
    dup = {r.run_id: r for r in quality.duplicate_delivery_report(df).collect()}
    assert dup[1].raw_rows == sum(1 for r in rows if r[0] == 1)
    assert dup[1].extra_rows == dup[1].repeated_samples and dup[1].max_copies == 2
    bad = quality.raw_sample_validation(df)
    clean = segments.segment_long_form(df, 10)
    assert bad.count() + clean.count() == len({(r[0], r[1]) for r in rows})
    runs = spark.createDataFrame([(1,), (3,)], "run_id bigint")
    got = sorted(tuple(r) for r in quality.run_reference_check(runs, df).collect())
    assert got == [(2, "unknown_run", sum(1 for r in rows if r[0] == 2)), (3, "no_samples", 0)]
    with pytest.raises(quality.UnknownRunError, match="2"):
        quality.samples_with_known_runs(runs, df, "fail")
    assert quality.samples_with_known_runs(runs, df, "quarantine").where("run_id = 2").count() == 0


def test_stream_quarantine_matches_batch_and_resumes(spark, scratch):
    rows = _deliveries()
    src = f"{scratch}/incoming"
    os.makedirs(src)
    half = len(rows) // 2
    batch_schema = pa.schema([("run_id", pa.int64()), ("sample_no", pa.int64()), ("acoustic_data", pa.float64()), ("time_to_failure", pa.float64()), ("received_at", pa.timestamp("us"))])

    def drop(name, part):
        cols = list(zip(*part))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, batch_schema)], schema=batch_schema), f"{src}/{name}.parquet")

    drop("a", rows[:half])
    work = f"{scratch}/work"
    stream_quarantine(spark, src, work)
    drop("b", rows[half:] + rows[:5])  # a later file re-sends some earlier rows
    got = stream_quarantine(spark, src, work)
    want = quality.raw_sample_validation(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.run_id, r.sample_no, r.reason) for r in got.collect()) == sorted((r.run_id, r.sample_no, r.reason) for r in want.collect())


def test_small_files_share_a_batch(spark, scratch, monkeypatch):
    spark.createDataFrame(_deliveries(), SCHEMA).repartition(6).write.parquet(f"{scratch}/incoming")
    want = quality.raw_sample_validation(spark.read.parquet(f"{scratch}/incoming")).count()
    for limit, batches in ((jobs.BATCH_BYTES, 1), (1, 6)):
        monkeypatch.setattr(jobs, "BATCH_BYTES", limit)
        assert stream_quarantine(spark, f"{scratch}/incoming", f"{scratch}/work{batches}").count() == want
        assert len([name for name in os.listdir(f"{scratch}/work{batches}/checkpoint/commits") if name.isdigit()]) == batches
