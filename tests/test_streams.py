"""Streams equal their batch forms however the input is cut into files and
micro-batches, and after a stop and restart from the checkpoint."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from sluice.operators import running, words
from sluice.sources.tables import read_table, stream_table
from sluice.streaming import jobs as J
from tests.compare import spark_rows
from tests.rows import readings


def _land(source_file, folder, name, parts):
    """Copy a table into several landing files, cut in arrival order."""
    table = pq.read_table(source_file)
    order = "seq" if "seq" in table.column_names else "line_id"
    table = table.sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    files = []
    for i in range(0, table.num_rows, step):
        path = os.path.join(folder, f"{name}-{i // step:04d}.parquet")
        pq.write_table(table.slice(i, step), path)
        files.append(path)
    return files


def test_traces_equal_batch_however_the_input_is_cut(spark, data_dir, scratch):
    from sluice.plans import streams
    src = read_table(spark, f"{data_dir}/sf0.001", "readings")
    files = _land(f"{data_dir}/sf0.001/readings.parquet", os.path.join(scratch, "all"), "readings", 4)
    # The second layout cuts the same rows by a hash, so that each file covers the whole span.
    mixed = os.path.join(scratch, "mixed")
    src.repartition(4, "ts").write.parquet(mixed)
    parts = [os.path.join(mixed, f) for f in sorted(os.listdir(mixed)) if f.endswith(".parquet")]
    cases = {
        "total": (streams.streaming_running_total, running.running_total(src)),
        "jumps": (streams.streaming_jump_alerts, running.jump_alerts(src).drop("ts")),
        "top": (streams.streaming_running_top3, running.running_top_k(src, 3)),
        "windows": (streams.streaming_count_window_sliding, running.count_window_sliding(src, 5, 2)),
    }
    for layout, sources in (("sorted", files), ("mixed", parts)):
        landing = os.path.join(scratch, f"{layout}-landing")
        os.makedirs(landing)
        for half in (sources[:2], sources[2:]):
            for f in half:
                os.link(f, os.path.join(landing, f"readings-{sources.index(f):04d}.parquet"))
            for label, (job, _) in cases.items():
                got = job(spark, landing, max_files_per_trigger=1, output=f"{scratch}/{layout}-{label}")
                if half[-1] == sources[-1]:
                    expected = cases[label][1]
                    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected), (layout, label)


def test_streams_read_tables_stored_as_folders_and_late_files(spark, data_dir, scratch):
    import datetime as dt

    from sluice.plans import streams
    landing = os.path.join(scratch, "folders")
    read_table(spark, f"{data_dir}/sf0.001", "readings").repartition(3).write.parquet(f"{landing}/readings.parquet")
    assert streams.readings_dedupe(spark, landing).count() == read_table(spark, landing, "readings").distinct().count()
    lines = read_table(spark, f"{data_dir}/sf0.001", "reading_lines")
    late = lines.limit(5).withColumns({"line_id": F.col("line_id") + 10 ** 9, "ingest_time": F.col("ingest_time") - dt.timedelta(days=2)})
    out = os.path.join(scratch, "late-out")
    for i, part in enumerate((lines, late)):
        os.makedirs(f"{landing}/lines", exist_ok=True)
        os.link(_write_one(spark, part, scratch, f"late-{i}"), f"{landing}/lines/reading_lines-{i}.parquet")
        good = streams.readings_ingest_with_quarantine(spark, f"{landing}/lines", output=out)
    assert good.count() + spark.read.parquet(f"{out}/quarantine").count() == lines.select("line_id").distinct().count() + 5


def test_word_count_stream_equals_batch(spark, data_dir, scratch):
    src = read_table(spark, f"{data_dir}/sf0.001", "text_lines")
    landing = os.path.join(scratch, "text")
    _land(f"{data_dir}/sf0.001/text_lines.parquet", landing, "text_lines", 4)
    counts = J.word_count_stream(stream_table(spark, landing, "text_lines", max_files_per_trigger=1))
    J.await_done(J.start_batches(counts, J.batch_folder_writer(f"{scratch}/wc"), f"{scratch}/wc-ckpt",
                                 output_mode="update"))
    got = J.latest_per_key(spark, f"{scratch}/wc", ["word"]).select("word", "n")
    assert spark_rows(got) == spark_rows(words.word_count(src))
    assert spark.read.parquet(f"{scratch}/wc").select("batch_id").distinct().count() >= 2


def test_history_join_stream_emits_each_pair_once(spark, data_dir):
    from sluice.operators.joins import history_join
    from sluice.plans import streams
    folder = f"{data_dir}/sf0.001"
    got = streams.streaming_history_join(spark, folder)
    expected = history_join(read_table(spark, folder, "left_ticks"), read_table(spark, folder, "right_ticks"))
    assert spark_rows(got) == spark_rows(expected)


def _write_one(spark, df, scratch, i):
    path = os.path.join(scratch, f"one-{i}")
    df.coalesce(1).write.parquet(path)
    return [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")][0]


def test_latest_reading_upsert_over_many_batches(spark, data_dir, scratch):
    from sluice.plans import streams
    landing = os.path.join(scratch, "upsert")
    _land(f"{data_dir}/sf0.001/readings.parquet", landing, "readings", 5)
    got = streams.latest_reading_upsert(spark, landing, max_files_per_trigger=1)
    src = read_table(spark, f"{data_dir}/sf0.001", "readings").where("vc IS NOT NULL")
    best = src.groupBy("id").agg(F.max(F.struct("ts", "seq", "vc")).alias("b"))
    expected = best.select("id", "b.seq", "b.ts", "b.vc")
    assert spark_rows(got) == spark_rows(expected)


def _land_rows(spark, rows_per_file, landing, scratch, build, name="readings"):
    os.makedirs(landing, exist_ok=True)
    for i, rows in enumerate(rows_per_file):
        if rows:
            os.link(_write_one(spark, build(rows), scratch, f"{name}-{i}"),
                    os.path.join(landing, f"{name}-{i:04d}.parquet"))


def test_window_top_n_stream_equals_batch_for_closed_windows(spark, scratch):
    from sluice.operators.ranking import window_top_n
    from tests.rows import readings
    pts = [(1, 1), (2, 1), (3, 2), (6, 3), (7, 3), (8, 3), (11, 2), (14, 5), (16, 5)]
    rows = [(i + 1, "s1", ts, vc) for i, (ts, vc) in enumerate(pts)]
    far = [(100, "s1", 1000, 9)]  # a far-future reading closes every earlier window
    landing = os.path.join(scratch, "topn")
    _land_rows(spark, [rows[:4], rows[4:], far], landing, scratch, lambda r: readings(spark, r))
    stream = J.window_top_n_stream(stream_table(spark, landing, "readings", max_files_per_trigger=1), 2)
    J.await_done(J.start_append(stream, f"{scratch}/topn-out", f"{scratch}/topn-ckpt"))
    got = spark.read.parquet(f"{scratch}/topn-out").where("window_end < timestamp_seconds(1000)")
    expected = window_top_n(readings(spark, rows), 2)
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_interval_join_stream_equals_batch_when_in_order(spark, scratch):
    from sluice.operators.joins import interval_join
    from tests.rows import ticks
    left = [(i, "k1" if i % 2 else "k2", 10 + 3 * i) for i in range(1, 9)]
    right = [(i, "k1" if i % 2 else "k2", 11 + 3 * i, i) for i in range(1, 9)]
    ldf, rdf = ticks(spark, left, right)
    ll, rl = os.path.join(scratch, "lt"), os.path.join(scratch, "rt")
    _land_rows(spark, [left[:4], left[4:]], ll, scratch, lambda r: ticks(spark, r, right[:1])[0], "left_ticks")
    _land_rows(spark, [right[:4], right[4:]], rl, scratch, lambda r: ticks(spark, left[:1], r)[1], "right_ticks")
    stream = J.interval_join_stream(stream_table(spark, ll, "left_ticks"), stream_table(spark, rl, "right_ticks"))
    J.await_done(J.start_append(stream, f"{scratch}/ij-out", f"{scratch}/ij-ckpt"))
    got = spark.read.parquet(f"{scratch}/ij-out")
    expected = interval_join(ldf, rdf)
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_producer_retries_dropped_across_micro_batches(spark, scratch):
    import datetime as dt

    from sluice.plans import streams
    from sluice.sources.tables import BROKER_RECORDS
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def recs(rows):
        return spark.createDataFrame([("sensor-readings", p, o, t + dt.timedelta(seconds=o), k, v)
                                      for p, o, k, v in rows], BROKER_RECORDS)

    first = [(0, 1, b"s1", b"s1,1,2"), (0, 2, None, b"s2,1,3"), (0, 3, None, b"s1,x,1"), (1, 1, b"s1", b"s1,1,2"),
             (2, 9, b"s1", b"s1,1,2")]
    later = [(0, 5, b"s1", b"s1,1,2"), (0, 6, None, b"s2,1,3"), (0, 7, None, None), (0, 3, None, b"s1,x,1"),
             (2, 2, b"s1", b"s1,1,2")]
    landing = os.path.join(scratch, "broker")
    _land_rows(spark, [first, later], landing, scratch, recs, "broker_records")
    got = sorted((r.partition, r.offset, r.key, r.id, r.ts, r.vc)
                 for r in streams.broker_readings_ingest(spark, landing, max_files_per_trigger=1).collect())
    assert got == [(0, 1, "s1", "s1", 1, 2), (0, 2, None, "s2", 1, 3), (1, 1, "s1", "s1", 1, 2), (2, 2, "s1", "s1", 1, 2)]


def test_ingest_accounts_for_every_line_once_across_restarts(spark, data_dir, scratch):
    from sluice.plans import streams
    staged = os.path.join(scratch, "lines-all")
    files = _land(f"{data_dir}/sf0.001/reading_lines.parquet", staged, "reading_lines", 4)
    landing = os.path.join(scratch, "lines")
    os.makedirs(landing)
    out = os.path.join(scratch, "ingest")
    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    streams.readings_ingest_with_quarantine(spark, landing, 1, out)
    for f in files[2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    good = streams.readings_ingest_with_quarantine(spark, landing, 1, out)
    bad = spark.read.parquet(f"{out}/quarantine")
    ids = [r.line_id for r in good.select("line_id").union(bad.select("line_id")).collect()]
    distinct = read_table(spark, f"{data_dir}/sf0.001", "reading_lines").select("line_id").distinct().count()
    assert len(ids) == len(set(ids)) == distinct
    assert bad.where("reason IS NULL").count() == 0


def test_lateness_tags_equal_batch_however_the_stream_is_cut(spark, data_dir, scratch):
    from sluice.operators.lateness import lateness_audit
    from sluice.plans import streams
    landing, out = os.path.join(scratch, "tags"), os.path.join(scratch, "tags-out")
    files = _land(f"{data_dir}/sf0.001/readings.parquet", os.path.join(scratch, "tags-all"), "readings", 4)
    os.makedirs(landing)
    for half in (files[:2], files[2:]):
        for f in half:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        got = streams.streaming_lateness_audit(spark, landing, 1, out)
    expected = lateness_audit(read_table(spark, f"{data_dir}/sf0.001", "readings"))
    assert spark_rows(got) == spark_rows(expected)
    assert spark.read.parquet(f"{out}/late").count() == expected.where("is_late").count() > 0


def test_hourly_files_are_named_rolled_and_committed_once(spark, data_dir, scratch):
    from sluice.plans import streams
    from sluice.sources.sinks import hourly_text_writer, read_hourly_text
    landing, out = os.path.join(scratch, "hours"), os.path.join(scratch, "hours-out")
    files = _land(f"{data_dir}/sf0.001/reading_lines.parquet", os.path.join(scratch, "hours-all"), "reading_lines", 2)
    os.makedirs(landing)
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))
        got = streams.reading_lines_to_hourly_files(spark, landing, 1, out, file_bytes=2000)
    lines = read_table(spark, f"{data_dir}/sf0.001", "reading_lines").dropDuplicates(["line_id"])
    expected = spark_rows(lines.select(F.date_format("ingest_time", "yyyy-MM-dd HH"), "value"))
    assert spark_rows(got) == expected
    hours = os.listdir(f"{out}/files")
    names = [n for h in hours for n in os.listdir(f"{out}/files/{h}") if not n.startswith(".")]
    assert set(hours) == {h for h, _ in expected} and len(names) > 2 * len(hours)
    assert all(n.startswith("lines-") and n.endswith(".log") for n in names)
    # A micro-batch that comes again after its files were moved adds nothing.
    hourly_text_writer(f"{out}/files", f"{out}/staging")(lines, 0)
    assert spark_rows(read_hourly_text(spark, f"{out}/files")) == expected


def test_streamed_totals_and_reports_by_their_rows(spark, scratch):
    from sluice.operators.windows import tumbling_report
    from sluice.plans import streams
    from tests.rows import readings
    rows = [(i + 1, "s1" if i % 3 else "s2", 5 + 3 * i, i) for i in range(12)]
    far = [(100, "s1", 1000, 9), (100, "s1", 1000, 9)]
    landing = os.path.join(scratch, "reports")
    _land_rows(spark, [rows[:5], rows[5:], far], landing, scratch, lambda r: readings(spark, r))
    totals = {r.id: r.total for r in streams.streaming_running_total_updates(spark, landing, 1).collect()}
    assert totals == {"s1": sum(v for _, s, _, v in rows if s == "s1") + 9, "s2": sum(v for _, s, _, v in rows if s == "s2")}
    expected = tumbling_report(readings(spark, rows))
    got = streams.streaming_tumbling_report(spark, landing, 1).where("window_end < timestamp_seconds(1000)")
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_random_word_counts_follow_the_lines_that_land(spark, data_dir):
    from sluice.plans import streams
    folder = f"{data_dir}/sf0.001"
    got = streams.random_word_stream_count(spark, folder)
    assert got.agg(F.sum("n")).first()[0] == 4 * read_table(spark, folder, "text_lines").count()
    assert got.where("not word rlike '^[a-z]{2}$'").isEmpty()


def test_a_repeated_batch_keeps_what_it_had_stored(spark, scratch):
    write = J.batch_folder_writer(f"{scratch}/out")
    write(spark.range(3), 0)
    write(spark.range(5), 0)
    write(spark.range(2), 1)
    assert spark.read.parquet(f"{scratch}/out").groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 3), (1, 2)]


def test_streams_start_with_partitions_for_all_that_landed(spark, scratch, monkeypatch):
    from sluice import session
    from sluice.plans import streams
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    readings(spark, [(i, f"s{i % 3}", i, i % 40) for i in range(1, 201)]).write.parquet(f"{scratch}/in/readings.parquet")
    totals = streams.streaming_running_total(spark, f"{scratch}/in", output=f"{scratch}/out")
    assert totals.count() == 200
    with open(f"{scratch}/out/checkpoint/offsets/0") as f:
        assert '"spark.sql.shuffle.partitions":"20"' in f.read()


def test_latest_values_of_many_rows_get_more_tasks_and_not_larger_ones(spark, scratch, monkeypatch):
    from sluice import session
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    for batch_id in (0, 1):
        rows = spark.range(2500 * batch_id, 5000).select(F.col("id").alias("key"), F.lit(batch_id).alias("value"))
        rows.write.parquet(f"{scratch}/out/batch_id={batch_id}")
    latest = J.latest_per_key(spark, f"{scratch}/out", ["key"]).withColumn("task", F.spark_partition_id())
    sizes = latest.groupBy("task", "value").count().collect()
    assert sum(r["count"] for r in sizes if r.value == 0) == sum(r["count"] for r in sizes if r.value == 1) == 2500
    assert max(r["count"] for r in sizes) <= 200


def test_values_of_a_single_batch_are_read_without_a_shuffle(spark, scratch):
    def latest():
        df = J.latest_per_key(spark, f"{scratch}/out", ["key"])
        return {tuple(r) for r in df.collect()}, "Exchange" in df._jdf.queryExecution().executedPlan().toString()

    spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "key string, value int").write.parquet(f"{scratch}/out/batch_id=0")
    assert latest() == ({("a", 1), ("b", 2), (None, 3)}, False)
    spark.createDataFrame([("a", 4), (None, 5)], "key string, value int").write.parquet(f"{scratch}/out/batch_id=1")
    assert latest() == ({("a", 4), ("b", 2), (None, 5)}, True)


def test_window_sums_drop_copies_without_moving_arrival_times(spark, monkeypatch):
    moved, drop = [], J.distinct_readings_stream
    monkeypatch.setattr(J, "distinct_readings_stream", lambda df: moved.extend(df.columns) or drop(df))
    rows = readings(spark, [(1, "s1", 0, 5, 3), (1, "s1", 0, 5, 3), (2, "s1", 0, 6, 9), (3, "s1", 0, 7, 10), (4, None, 0, 8, 12), (5, "s1", 0, None, 4)])
    sums = {(r.id, int((r.window_end - r.window_start).total_seconds()), r.window_start.second, r.total) for r in J.window_sum_stream(rows).collect()}
    assert sums == {("s1", 10, 0, 11), ("s1", 10, 10, 7), (None, 10, 10, 8)}
    assert sorted(moved) == ["id", "seq", "start", "vc"]


def test_state_stores_do_not_look_keys_up_to_count_them(spark, data_dir, scratch):
    from sluice.plans.streams import _stream
    q = J.start_append(J.distinct_readings_stream(_stream(spark, f"{data_dir}/sf0.001", "readings")), f"{scratch}/out", f"{scratch}/checkpoint")
    J.await_done(q)
    gets = [p["stateOperators"][0]["customMetrics"]["rocksdbGetCount"] for p in q.recentProgress if p["numInputRows"]]
    assert sum(gets) == sum(p["numInputRows"] for p in q.recentProgress)
