"""Streams that depend on arrival order give what SQL over the whole tables gives, however
the input is cut into files and micro-batches, and when it lands in two halves with a restart between."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.plans import arrivals, readings, ticks
from sluice.streaming import arrivals as A
from tests.compare import diff, duck
from tests.rows import readings as some_readings

JOBS = {
    "deadlines": (arrivals.streaming_event_deadlines, readings.EVENT_DEADLINES_SQL),
    "clock_timers": (arrivals.streaming_ingest_deadlines, readings.INGEST_DEADLINES_SQL),
    "window_revisions": (arrivals.streaming_window_revisions, arrivals.STREAMING_WINDOW_REVISIONS_SQL),
    "sessions": (arrivals.streaming_session_report, arrivals.STREAMING_SESSION_REPORT_SQL),
    "silence": (arrivals.feed_silence_alarms, arrivals.FEED_SILENCE_ALARMS_SQL),
    "requests": (arrivals.unanswered_request_alerts, arrivals.UNANSWERED_REQUEST_ALERTS_SQL),
    "late_join": (arrivals.streaming_interval_join_with_late, ticks.INTERVAL_JOIN_WITH_LATE_SQL),
}


def land(folder, landing, table, parts, which):
    """Some of the ``parts`` files that a table is cut into in arrival order."""
    rows = pq.read_table(f"{folder}/{table}.parquet").sort_by("seq")
    step = -(-rows.num_rows // parts)
    os.makedirs(landing, exist_ok=True)
    for i in which:
        path = f"{landing}/{table}-{i:04d}.parquet"
        pq.write_table(rows.slice(i * step, step), path)
        os.utime(path, (10 ** 9 + 10 ** 6 * i,) * 2)  # days apart: no file is too old to count


@pytest.mark.parametrize("name", JOBS)
def test_stream_equals_sql_in_one_piece_and_in_several(spark, data_dir, scratch, name):
    job, sql = JOBS[name]
    folder = f"{data_dir}/sf0.001"
    con = duck(folder)
    assert diff(job(spark, folder), con, sql) is None
    landing = f"{scratch}/landing"
    for half in (0, 1):
        for table, parts in (("readings", 4), ("left_ticks", 4), ("right_ticks", 6)):
            land(folder, landing, table, parts, range(half * parts // 2, (half + 1) * parts // 2))
        got = job(spark, landing, max_files_per_trigger=1, output=f"{scratch}/out")
    assert diff(got, con, sql) is None


def test_silence_of_all_feeds_is_noticed_by_the_clock(spark, data_dir, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(f"{data_dir}/sf0.001", landing, "readings", 1, [0])
    last = duck(f"{data_dir}/sf0.001").execute(
        "SELECT source, max(ingest_time) + INTERVAL 5 SECOND FROM readings WHERE source IS NOT NULL GROUP BY source").fetchall()
    arrivals.feed_silence_alarms(spark, landing, output=out, heartbeats=True).count()
    time.sleep(1)  # no reading arrives, but a second passes
    alarms = arrivals.feed_silence_alarms(spark, landing, output=out, heartbeats=True).where("event = 'silent'")
    newest = alarms.groupBy("source").agg({"at": "max"}).collect()
    assert {tuple(r) for r in newest} == {(source, at.replace(tzinfo=None)) for source, at in last}


@pytest.mark.parametrize("writer", [A.revisions_writer, lambda base: A.sessions_writer(base, F.lit(5)), A.silence_writer])
def test_a_micro_batch_is_read_once(spark, scratch, writer):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    rows = some_readings(spark, [(i, f"s{i % 3}", i, 5) for i in range(1, 41)])
    writer(scratch)(rows.mapInPandas(counted, rows.schema), 0)
    assert read.value == 40


def test_copies_of_readings_count_once_in_and_across_micro_batches(spark, scratch):
    write = A.sessions_writer(scratch, F.lit(5))
    first, second = [(1, "s1", 1, 5), (2, "s1", 2, 5), (2, "s1", 2, 5)], [(2, "s1", 2, 5), (3, "s1", 3, 5), (3, "s1", 3, 5), (90, "s2", 90, 5)]
    for batch_id, rows in enumerate((first, second)):
        write(some_readings(spark, rows), batch_id)
    assert [(r.id, r.n) for r in A.read_batches(spark, f"{scratch}/out", A.SESSION).collect()] == [("s1", 3)]


def test_window_revisions_store_arrivals_in_order_and_count_copies_once(spark, scratch):
    write = A.revisions_writer(scratch)
    first, second = [(i, "s1", i, 5) for i in (*range(1, 9), 8, 8)], [(8, "s1", 8, 5), (9, "s1", 9, 5), (9, "s1", 9, 5), (10, "s1", 13, 5)]
    for batch_id, rows in enumerate((first, second)):
        write(some_readings(spark, rows), batch_id)
    fired = A.read_batches(spark, f"{scratch}/out", A.FIRINGS).collect()
    assert [(r._wstart, r.revision, r.n, r.seqs) for r in fired] == [(0, 0, 9, [*range(1, 10)])]
    # Files with narrow stretches of seq let later micro-batches skip most of them when they look for copies.
    files = spark.read.parquet(f"{scratch}/arrived/batch_id=0").groupBy("_metadata.file_name").agg(F.min("seq"), F.max("seq")).collect()
    stretches = sorted((low, high) for _, low, high in files)
    assert len(stretches) > 1 and all(high <= low for (_, high), (low, _) in zip(stretches, stretches[1:]))
