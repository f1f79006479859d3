"""Time windows, sessions, top levels and joins on small worked inputs."""

from sluice.operators import joins as J
from sluice.operators import ranking, sessions, windows
from tests.compare import spark_rows
from tests.rows import readings, ticks


def test_top_two_levels_per_sliding_window(spark):
    pts = [(1, 1), (2, 1), (3, 2), (6, 3), (7, 3), (8, 3), (11, 2)]
    df = readings(spark, [(i + 1, "s1", ts, vc) for i, (ts, vc) in enumerate(pts)])
    got = {}
    for r in ranking.window_top_n(df, 2).collect():
        got.setdefault(int(r.window_end.timestamp()), []).append((r.rank, r.vc, r.n))
    assert {k: sorted(v) for k, v in got.items()} == {
        5: [(1, 1, 2), (2, 2, 1)], 10: [(1, 3, 3), (2, 1, 2)], 15: [(1, 3, 3), (2, 2, 1)], 20: [(1, 2, 1)]}


def test_top_levels_break_ties_by_level(spark):
    df = readings(spark, [(1, "s1", 1, 9), (2, "s1", 2, 7), (3, "s1", 3, 8)])
    for end in (5, 10):
        ranked = [r.vc for r in ranking.window_top_n(df, 2).where(f"window_end = timestamp_seconds({end})")
                  .orderBy("rank").collect()]
        assert ranked == [7, 8]


def test_sessions_merge_at_exactly_one_gap(spark):
    df = readings(spark, [(1, "s1", 0, 1, 1), (2, "s1", 0, 1, 6), (3, "s1", 0, 1, 12)])
    got = sorted((r.session_start.second, r.session_end.second, r.n)
                 for r in sessions.ingest_session_report(df, 5, n_buckets=3).collect())
    assert got == [(1, 11, 2), (12, 17, 1)]


def test_dynamic_sessions(spark):
    df = readings(spark, [(1, "s1", 0, 1, 1), (2, "s1", 0, 2, 2), (3, "s1", 0, 5, 5), (4, "s1", 0, 20, 20),
                          (5, "s1", 0, 0, 3), (6, "s1", 0, None, 4)])
    got = sorted((r.session_start.second, r.session_end.second, r.n)
                 for r in sessions.dynamic_session_report(df, n_buckets=2).collect())
    assert got == [(1, 4, 2), (5, 10, 1), (20, 40, 1)]


def test_parity_windows_keep_sign(spark):
    nums = spark.createDataFrame([(1, -3), (2, 4), (3, 4), (4, 13), (5, -2)], "line_id long, n int")
    got = {(r.key, r.window_start): r.vals for r in windows.parity_window_report(nums).collect()}
    assert got == {(-1, -10): [-3], (0, 0): [4, 4], (1, 10): [13], (0, -10): [-2]}


def test_join_boundaries(spark):
    left, right = ticks(spark, [(1, "a", 4)], [(10 + t, "a", t, 1) for t in (1, 2, 5, 6, 7)])
    assert sorted(r.right_ts for r in J.window_join(left, right, 5).collect()) == [1, 2]
    assert sorted(r.right_ts for r in J.interval_join(left, right, -2, 2).collect()) == [2, 5, 6]


def test_history_join_multiplies_duplicates(spark):
    left, right = ticks(spark, [(1, "k", 0), (2, "k", 0), (3, "k", 0)], [(1, "k", 0, 1), (2, "k", 0, 2)])
    left = left.withColumn("ref", (left.seq > 2).cast("long"))
    right = right.withColumn("ref", (right.seq > 1).cast("long"))
    assert J.history_join(left, right).count() == 3


def test_interval_join_with_late(spark):
    # arrivals L10 R11 L7 R6 L9, one key
    left, right = ticks(spark, [(1, "a", 10, 1), (2, "a", 7, 3), (3, "a", 9, 5)],
                        [(1, "a", 11, 0, 2), (2, "a", 6, 0, 4)])
    got = sorted((r.kind, r.left_seq, r.right_seq) for r in J.interval_join_with_late(J.with_joint_lateness(left, right, n_buckets=2))
                 .collect())
    assert got == [("left_late", 2, None), ("pair", 1, 1), ("pair", 3, 1), ("right_late", None, 2)]


def test_salted_join_copies_partners_of_busy_keys_only(spark):
    left = spark.createDataFrame([("busy" if i % 3 else f"k{i}", i) for i in range(100)] + [(None, 7)], "key string, a long")
    right = spark.createDataFrame([("busy", 1), ("busy", 2), ("k3", 3), ("k3", 3), ("other", 4), (None, 5)], "key string, b long")
    for per_task in (10, 1000):
        got = J.salted_join(left, right, "key", per_task)
        assert got.columns == ["key", "a", "b"]
        assert spark_rows(got) == spark_rows(left.join(right, "key"))
