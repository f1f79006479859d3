"""Running per-sensor state: worked examples and a brute-force check of the
bucketed prefix scan against a plain sequential fold."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice import session
from sluice.operators import running as R
from tests.rows import readings

LEVELS = [5, 15, 26, 26, 3, 40, 5]


@pytest.fixture(scope="module")
def one_sensor(spark):
    rows = [(i + 1, "s9", 100 + i, v) for i, v in enumerate(LEVELS)]
    rows.append((4, "s9", 103, 26))  # a repeated copy of reading 4
    rows.append((50, "s9", 50, None))  # no level: left out
    return readings(spark, rows)


def test_running_total(one_sensor):
    got = [r.total for r in R.running_total(one_sensor, 3).orderBy("seq").collect()]
    assert got == [5, 20, 46, 72, 75, 115, 120]


def test_running_average(one_sensor):
    got = [round(r.mean, 4) for r in R.running_average(one_sensor, 3).orderBy("seq").collect()]
    assert got == [5.0, 10.0, 15.3333, 18.0, 15.0, 19.1667, 17.1429]


def test_jump_alerts_first_compared_with_zero(spark, one_sensor):
    got = [(r.seq, r.prev_vc) for r in R.jump_alerts(one_sensor, 10, 3).orderBy("seq").collect()]
    assert got == [(3, 15), (5, 26), (6, 3), (7, 40)]
    first = readings(spark, [(1, "x", 1, 11)])
    assert [r.prev_vc for r in R.jump_alerts(first).collect()] == [0]


def test_exact_jump_of_ten_does_not_alert(spark):
    df = readings(spark, [(1, "s1", 1, 1), (2, "s1", 11, 11), (3, "s2", 2, 2), (4, "s3", 3, 3)])
    assert R.jump_alerts(df).count() == 0


def test_running_top3(one_sensor):
    got = [r.top for r in R.running_top_k(one_sensor, 3, 3).orderBy("seq").collect()]
    assert got == [[5], [15, 5], [26, 15, 5], [26, 26, 15], [26, 26, 15], [40, 26, 26], [40, 26, 26]]


def test_histogram(one_sensor):
    assert [r.n for r in R.running_histogram(one_sensor, 3).orderBy("seq").collect()] == [1, 1, 1, 2, 1, 1, 2]
    snap = {r.vc: r.n for r in R.histogram_snapshot(one_sensor).collect()}
    assert snap == {3: 1, 5: 2, 15: 1, 26: 2, 40: 1}


def test_count_windows(one_sensor):
    sliding = [r.seqs for r in R.count_window_sliding(one_sensor, 5, 2, 3).orderBy("window_no").collect()]
    assert sliding == [[1, 2], [1, 2, 3, 4], [2, 3, 4, 5, 6]]
    tumbling = R.count_window_tumbling(one_sensor, 5, 3).collect()
    assert [(r.window_no, r.n, r.vcs) for r in tumbling] == [(0, 5, [5, 15, 26, 26, 3])]


def test_reduce_and_field_sum(spark):
    df = readings(spark, [(1, "s1", 1, 1), (2, "s1", 11, 11), (3, "s2", 2, 2), (4, "s3", 3, 3)])
    red = [(r.ts, r.vc_sum) for r in R.running_reduce(df).orderBy("seq").collect()]
    assert red == [(1, 1), (11, 12), (2, 2), (3, 3)]
    fs = [(r.ts, r.vc_sum) for r in R.running_field_sum(df).orderBy("seq").collect()]
    assert fs == [(1, 1), (1, 12), (2, 2), (3, 3)]


def _fold(rows, k=3, size=5, slide=2, limit=10):
    """Sequential fold: per sensor, in seq order, without copies or null levels."""
    seen, by_id = set(), {}
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] in seen or r[3] is None:
            continue
        seen.add(r[0])
        by_id.setdefault(r[1], []).append(r)
    total, top, jumps, hist, windows = {}, {}, set(), {}, set()
    for sid, rs in by_id.items():
        acc, best, prev, counts, tail = 0, [], 0, {}, []
        for i, (seq, _, _, vc) in enumerate(rs, start=1):
            acc += vc
            total[seq] = acc
            best = sorted(best + [vc], reverse=True)[:k]
            top[seq] = tuple(best)
            if abs(vc - prev) > limit:
                jumps.add((seq, prev))
            prev = vc
            counts[vc] = counts.get(vc, 0) + 1
            hist[seq] = counts[vc]
            tail = (tail + [seq])[-size:]
            if i % slide == 0:
                windows.add((sid, i // slide, tuple(tail)))
    return total, top, jumps, hist, windows


row = st.tuples(st.integers(1, 60), st.sampled_from(["s1", "s2", "S1", " s1"]),
                st.integers(0, 50), st.one_of(st.none(), st.integers(-5, 45), st.just(2147483647)))


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 12))
def test_bucketed_scans_match_sequential_fold(spark, rows, n_buckets):
    # Copies of a reading share every column, as in the input tables.
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r[0], r)
    rows = [by_seq[r[0]] for r in rows]
    random.shuffle(rows)
    df = readings(spark, rows)
    total, top, jumps, hist, windows = _fold(rows)
    assert {r.seq: r.total for r in R.running_total(df, n_buckets).collect()} == total
    assert {r.seq: tuple(r.top) for r in R.running_top_k(df, 3, n_buckets).collect()} == top
    assert {(r.seq, r.prev_vc) for r in R.jump_alerts(df, 10, n_buckets).collect()} == jumps
    assert {r.seq: r.n for r in R.running_histogram(df, n_buckets).collect()} == hist
    got = {(r.id, r.window_no, tuple(r.seqs)) for r in R.count_window_sliding(df, 5, 2, n_buckets).collect()}
    assert got == windows


def test_hot_sensor_is_split_across_buckets(spark):
    # one sensor holds a third of the rows
    rows = [(i, "s1" if i % 3 == 0 else f"s{i % 50 + 2}", i, i % 40) for i in range(1, 3001)]
    df = readings(spark, rows)
    r = R.levelled_readings(df, ["id"], n_buckets=16)
    sizes = [x["count"] for x in r.where("id = 's1'").groupBy("_bucket").count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 2 * 1000 / 16
    assert {x.seq: x.total for x in R.running_total(df, 16).where("id = 's1'").collect()}[2998 // 3 * 3] == sum(
        i % 40 for i in range(3, 3001, 3) if i <= 2998 // 3 * 3)


def test_many_rows_get_more_tasks_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    df = readings(spark, [(i, "s1" if i % 3 == 0 else f"s{i % 50 + 2}", i, i % 40) for i in range(1, 5001)])
    rows = R.levelled_readings(df, ["id"]).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in rows.groupBy("task").count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 400


def test_only_busy_sensors_are_cut_so_little_is_carried(spark):
    # one sensor holds half of the rows, the others have 3 each
    df = readings(spark, [(i, "busy" if i % 2 else f"s{i % 2000}", i, i % 40) for i in range(1, 6001)])
    parts = R.levelled_readings(df, ["id"], n_buckets=16).select("id", "_bucket").distinct().groupBy("id").count()
    assert {r.id: r["count"] for r in parts.where("count > 1").collect()} == {"busy": 16}
    plan = R.running_total(df, 16)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
