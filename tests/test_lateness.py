"""Watermarks in arrival order: the worked example of a 10 s window with a
3 s delay and 2 s of grace, plus the timer and idleness rules."""

import datetime as dt

from sluice.operators import lateness as L
from tests.rows import T0, readings

TS = [1, 12, 4, 13, 2, 15, 3]


def example(spark):
    return readings(spark, [(i + 1, "s1", ts, 1) for i, ts in enumerate(TS)] + [(3, "s1", 4, 1)])


def test_lateness_audit_cutoffs(spark):
    rows = L.lateness_audit(example(spark), 3, n_buckets=3).orderBy("seq").collect()
    assert [r.cutoff_ms for r in rows] == [None, -2001, 8999, 8999, 9999, 9999, 11999]
    assert [r.ts for r in rows if r.is_late] == [4, 2, 3]


def test_revisions_and_late_rows_account_for_every_reading(spark):
    df = example(spark)
    revs = L.window_revisions(df, 10, 3, 2, n_buckets=2).where("window_start = timestamp'1970-01-01 00:00:00'")
    assert [r.seqs for r in revs.orderBy("revision").collect()] == [[1, 3], [1, 3, 5]]
    late = L.late_rows(df, 10, 3, 2, n_buckets=2).collect()
    assert [r.ts for r in late] == [3]
    fired = {s for r in L.window_revisions(df, 10, 3, 2).collect() for s in r.seqs}
    assert fired | {r.seq for r in late} == set(range(1, 8))


def test_window_without_on_time_rows_starts_at_revision_zero(spark):
    # ts 13 moves the watermark to 10, so ts 5 and 6 reach [0, 10) late but within the grace.
    df = readings(spark, [(1, "s1", 13, 1), (2, "s1", 5, 1), (3, "s1", 6, 1)])
    revs = L.window_revisions(df, 10, 3, 2).where("window_start = timestamp'1970-01-01 00:00:00'")
    assert [(r.revision, r.seqs) for r in revs.orderBy("revision").collect()] == [(0, [2]), (1, [2, 3])]


def test_late_readings_without_an_id_revise_nothing(spark):
    df = readings(spark, [(1, None, 1, 1), (2, "s1", 13, 1), (3, None, 2, 1), (4, None, 3, 1)])
    revs = L.window_revisions(df, 10, 3, 2).where("id is null").collect()
    assert sorted((r.revision, r.n, r.seqs) for r in revs) == [(0, 1, [1]), (0, 1, [3]), (1, 2, [3, 4])]


def test_firings_read_the_readings_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    rows = L.classify_lateness(example(spark)).select("id", "_wstart", "seq", "lateness")
    fired = L.window_firings(rows.mapInPandas(counted, rows.schema)).collect()
    assert sorted(r.seqs for r in fired) == [[1, 3], [1, 3, 5], [2, 4, 6]]
    assert read.value == 7


def test_marks_move_the_readings_once(spark):
    df = example(spark)
    plan = L.arrival_marks(df, n_buckets=3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert {r.seq: r.prior_max_ts for r in L.arrival_marks(df, n_buckets=3).collect()} == {1: None, 2: 1, 3: 12, 4: 12, 5: 13, 6: 13, 7: 15}


def test_watermark_window_report_drops_late(spark):
    df = example(spark)
    bounded = {r.window_start.timestamp(): r.seqs for r in L.watermark_window_report(df, 10, 3).collect()}
    assert bounded[0] == [1, 3] and bounded[10] == [2, 4, 6]
    zero = {r.window_start.timestamp(): r.seqs for r in L.watermark_window_report(df, 10, 0).collect()}
    assert zero[0] == [1] and zero[10] == [2, 4, 6]


def test_event_deadline_fires_one_ms_late(spark):
    # deadline 5 (set by ts 0): ts 8 gives a watermark of 4999 ms, ts 9 gives 5999 ms.
    df = readings(spark, [(1, "a", 0, 1), (2, "b", 8, 1), (3, "b", 9, 1)])
    got = {(r.id, int(r.deadline.timestamp())): r.fired_after_seq for r in L.event_deadlines(df, 5, 3).collect()}
    assert got == {("a", 5): 3}


def test_late_setter_fires_at_once(spark):
    df = readings(spark, [(1, "a", 100, 1), (2, "b", 10, 1)])
    got = {r.id: r.fired_after_seq for r in L.event_deadlines(df, 5, 3).collect()}
    assert got == {"b": 2}


def test_idle_sources(spark):
    df = readings(spark, [(1, "a", 1, 1, 0, "feed-01"), (2, "a", 7, 1, 6, "feed-02"),
                          (3, "a", 9, 1, 9, "feed-02"), (4, "a", 3, 1, 10, None)])
    got = {r.source: (r.is_idle, int(r.max_event_time.timestamp())) for r in L.idle_sources(df, 5).collect()}
    assert got == {"feed-01": (True, 1), "feed-02": (False, 9)}


def test_ingest_deadlines_are_distinct_per_instant(spark):
    df = readings(spark, [(1, "a", 1, 1, 0), (2, "a", 2, 1, 0), (3, "b", 3, 1, 0)])
    got = sorted((r.id, r.fire_at) for r in L.ingest_deadlines(df, 5).collect())
    five = (T0 + dt.timedelta(seconds=5)).replace(tzinfo=None)
    assert got == [("a", five), ("b", five)]
