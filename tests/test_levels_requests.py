"""Episodes, unusual levels, late corrections and answered requests on small examples."""

from pyspark.sql import functions as F

from sluice.operators import joins, lateness, levels
from tests.rows import readings, ticks


def test_episodes_run_through_buckets(spark):
    rows = [(i + 1, "s1", i, vc) for i, vc in enumerate([5, 15, 26, 3, 40])] + [(9, "s2", 0, 10), (10, "s2", 1, None), (11, "s2", 1, 11)]
    for buckets in (1, 4):
        got = levels.high_level_episodes(readings(spark, rows + rows[:2]), 10, buckets).orderBy("first_seq")
        assert [tuple(r)[1:] for r in got.collect()] == [(2, 3, 1, 2, 2, 26), (5, 5, 4, 4, 1, 40), (11, 11, 1, 1, 1, 11)]


def test_unusual_levels_are_judged_by_the_lower_median(spark):
    rows = [(i, "s1", i, vc) for i, vc in enumerate([30, 31, 5, 45, 31, 30, 40])] + [(20, "s2", 0, None)]
    got = levels.level_anomalies(readings(spark, rows + rows[2:4])).collect()
    assert sorted((r.vc, r.usual) for r in got) == [(5, 31), (45, 31)]
    got = levels.level_anomalies(readings(spark, rows[:6])).collect()
    assert sorted((r.vc, r.usual) for r in got) == [(5, 30), (45, 30)]


def test_late_readings_correct_their_window(spark):
    rows = [(1, "a", 1, 5), (2, "a", 12, 1), (3, "a", 2, 7), (4, "b", 13, None), (5, "a", 3, 2), (6, "b", 4, 9)]
    got = lateness.window_corrections(readings(spark, rows + rows[4:])).where("n_late > 0").orderBy("id").collect()
    assert [(r.id, r.published, r.n_late, r.corrected) for r in got] == [("a", 12, 1, 14), ("b", None, 1, 9)]


def test_corrected_sums_replace_published_ones(spark, data_dir, scratch, monkeypatch):
    from sluice.plans import readings as jobs
    from sluice.streaming.jobs import latest_per_key
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, label: f"{scratch}/{label}")
    jobs.late_window_corrections(spark, f"{data_dir}/sf0.001")
    sums = latest_per_key(spark, f"{scratch}/window-corrections/sums", ["id", "window_start"])
    r = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet").where("vc is not null").dropDuplicates(["seq"])
    want = r.groupBy("id", F.timestamp_seconds(F.floor(F.col("ts") / 10) * 10).alias("window_start")).agg(F.sum("vc").alias("total"))
    got = sums.select("id", "window_start", "total")
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_first_answer_within_the_timeout(spark):
    left, right = ticks(spark, [(1, "k", 10)], [(2, "k", 9, 1), (3, "k", 13, 1), (4, "k", 12, 1), (5, "k", 12, 1)])
    same = F.lit(7).cast("long")
    got = joins.request_answers(left.withColumn("ref", same), right.withColumn("ref", same)).collect()
    assert [(r.right_seq, r.wait_s, r.answered) for r in got] == [(4, 2, True)]
    far = right.where("seq = 2").withColumn("ts", F.lit(16).cast("long"))
    assert [tuple(r)[3:] for r in joins.request_answers(left, far.withColumn("ref", same)).collect()] == [(None, None, False)]
