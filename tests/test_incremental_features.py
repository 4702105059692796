from slipcast.operators import incremental
from slipcast.plans import signal

SAMPLES = "run_id long, sample_no long, acoustic_data double, time_to_failure double"


def test_updates_equal_a_full_run_and_leave_other_segments_alone(spark, scratch):
    # Made-up signal of two runs in segments of 50; deliveries have late, repeated, missing and changed parts.
    rows = [(run, i, float((i * 7 + run) % 23 - 11), None if i > 180 else 2.0 - i / 100) for run in (1, 2) for i in range(200)]
    frame = lambda some: spark.createDataFrame(some, SAMPLES).repartition(3)
    late = [r for r in rows if r[0] == 1 and 60 <= r[1] < 70]
    first = [r for r in rows if r not in late and not (r[0] == 2 and r[1] >= 100)]
    deliveries = [first, late + first[:20], first[20:40] + [(1, 3, None, 1.0)], [r for r in rows if r[0] == 2 and r[1] >= 120]]
    changed = [{(1, 0), (1, 1), (1, 2), (1, 3), (2, 0), (2, 1)}, {(1, 1)}, set(), {(2, 2), (2, 3)}]
    path, seen = f"{scratch}/features", []
    # An update that changes nothing leaves its number to the next one.
    for revision, delivery, segments in zip((0, 1, 2, 2), deliveries, changed, strict=True):
        seen += delivery
        incremental.update_features(frame(seen), frame(delivery), path, 50)
        table = incremental.read_features(spark, path)
        assert {(r.run_id, r.seg) for r in table.where(f"revision = {revision}").collect()} == segments
        full = signal.labelled_features(frame(seen), 50)
        assert sorted(map(str, table.drop("revision").collect())) == sorted(map(str, full.collect()))
