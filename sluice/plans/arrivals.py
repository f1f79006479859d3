"""Streaming jobs whose results depend on arrival order, over the input folder as a landing folder.

Files must land in the order in which their rows arrived. Each job goes on from the ``output`` folder of an
earlier call, and ``max_files_per_trigger`` cuts the input into smaller micro-batches; neither changes the result."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.joins import merged_ticks
from sluice.plans.readings import WINDOW_REVISIONS_SQL
from sluice.session import configure, fresh_dir, tasks_for
from sluice.sources.tables import landed_rows, stream_table
from sluice.streaming import arrivals as A
from sluice.streaming import jobs as J


def _run(spark: SparkSession, folder: str, rows: DataFrame, handle: Callable[[DataFrame, int], None], base: str,
         names: tuple[str, ...] = ("readings",), **options) -> None:
    """Run a stream over the tables ``names`` with partitions for all that has landed, which its first micro-batch takes."""
    tasks = tasks_for(sum(landed_rows(spark, folder, name) for name in names))
    J.await_done(J.start_batches(rows, handle, f"{base}/checkpoint", partitions=tasks, **options))


def _readings(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    configure(spark)
    return stream_table(spark, folder, "readings", max_files_per_trigger)


def streaming_window_revisions(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                               output: str | None = None, size_s: int = 10, delay_s: int = 3, grace_s: int = 2) -> DataFrame:
    """Each sensor's window when the largest event time so far is ``delay_s`` past its end, and again for every late
    reading within ``grace_s`` more. Later readings are stored in ``<output>/too_late``."""
    base = output or fresh_dir(spark, "window-revisions")
    _run(spark, folder, _readings(spark, folder, max_files_per_trigger), A.revisions_writer(base, size_s, delay_s, grace_s), base)
    return A.read_batches(spark, f"{base}/out", A.FIRINGS).select(
        "id", F.timestamp_seconds("_wstart").alias("window_start"), F.timestamp_seconds(F.col("_wstart") + size_s).alias("window_end"), "revision", "n", "seqs")


def streaming_event_deadlines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                              output: str | None = None, after_s: int = 5, delay_s: int = 3) -> DataFrame:
    """Each sensor's timers ``after_s`` past its readings' times, with the reading after which they fired."""
    configure(spark)
    base = output or fresh_dir(spark, "deadlines")
    arrivals = A.first_arrivals(stream_table(spark, folder, "readings", max_files_per_trigger))
    _run(spark, folder, arrivals, A.deadlines_writer(base, after_s, delay_s), base, output_mode="update")
    return A.read_batches(spark, f"{base}/out", "id string, deadline long, fired_after_seq long").withColumn(
        "deadline", F.timestamp_seconds("deadline"))


def streaming_ingest_deadlines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                               output: str | None = None, after_s: int = 5) -> DataFrame:
    """Each sensor's timers ``after_s`` seconds of the clock past its readings' arrival.

    When all landed readings are read, the last timers are still to come. Heartbeats alone then drive the stream
    until they have fired. Timers of readings dated in the future are left to a later call."""
    configure(spark)
    base = output or fresh_dir(spark, "clock-timers")
    arrivals = stream_table(spark, folder, "readings", max_files_per_trigger).dropDuplicates(["id", "ingest_time"])
    for _ in range(after_s + 1):
        _run(spark, folder, A.with_heartbeats(arrivals), A.clock_timers_writer(base, after_s), base)
        if A.after_last(spark, base, "clock").last("waiting", A.CLOCK_TIMER).isEmpty():
            break
        time.sleep(1)
    return A.read_batches(spark, f"{base}/out", A.CLOCK_TIMER)


def streaming_session_report(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                             output: str | None = None, gap: Column | int = 5) -> DataFrame:
    """Each sensor's sessions by arrival, once it has been silent for ``gap`` seconds: a number, or a column with
    which each reading sets its own."""
    base = output or fresh_dir(spark, "sessions")
    gap = gap if isinstance(gap, Column) else F.lit(gap)
    _run(spark, folder, _readings(spark, folder, max_files_per_trigger), A.sessions_writer(base, gap), base)
    return A.read_batches(spark, f"{base}/out", A.SESSION)


def feed_silence_alarms(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                        output: str | None = None, timeout_s: int = 5, heartbeats: bool = False) -> DataFrame:
    """An alarm for each time that a feed was silent for over ``timeout_s`` seconds, and when it came back.

    Time is that of the latest reading of any feed. With ``heartbeats`` it is the clock's, so there is an alarm also
    when all feeds are silent. An ``output`` folder must keep to one of the two."""
    base = output or fresh_dir(spark, "silence")
    rows = _readings(spark, folder, max_files_per_trigger)
    _run(spark, folder, A.with_heartbeats(rows) if heartbeats else rows, A.silence_writer(base, timeout_s), base)
    return A.read_batches(spark, f"{base}/out", A.ALARMS)


TICKS = ("left_ticks", "right_ticks")


def _tick_job(spark: SparkSession, folder: str, max_files: int | None, output: str | None, job: A.TickJob, label: str) -> DataFrame:
    configure(spark)
    base = output or fresh_dir(spark, label)
    ticks = merged_ticks(*(stream_table(spark, folder, name, max_files) for name in TICKS))
    _run(spark, folder, ticks.dropDuplicates(["side", "seq"]), A.ticks_writer(job, base), base, TICKS)
    return A.read_ticks(spark, job, base)


def streaming_interval_join_with_late(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                                      output: str | None = None) -> DataFrame:
    """Ticks of one key at most 2 s apart, and per side those that came behind the joint watermark."""
    return _tick_job(spark, folder, max_files_per_trigger, output, A.late_interval_join(), "late-join")


def unanswered_request_alerts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                              output: str | None = None, timeout_s: int = 5) -> DataFrame:
    """Each request as answered, timed out after ``timeout_s`` seconds of event time, or late itself."""
    return _tick_job(spark, folder, max_files_per_trigger, output, A.request_outcomes(timeout_s), "requests")


# ---- DuckDB statements of the results ------------------------------------------------------

STREAMING_WINDOW_REVISIONS_SQL = f"""
SELECT * FROM ({WINDOW_REVISIONS_SQL}) WHERE epoch(window_end) <= (SELECT max(ts) - 3 FROM readings)"""

STREAMING_SESSION_REPORT_SQL = """
WITH r AS (SELECT DISTINCT id, seq, ingest_time AS t FROM readings),
o AS (SELECT *, COALESCE(t > LAG(t) OVER (PARTITION BY id ORDER BY t, seq) + INTERVAL 5 SECOND, true) AS opens FROM r),
s AS (SELECT *, SUM(opens::INT) OVER (PARTITION BY id ORDER BY t, seq) AS no FROM o)
SELECT id, min(t) AS session_start, max(t) + INTERVAL 5 SECOND AS session_end, COUNT(*) AS n FROM s GROUP BY id, no
HAVING max(t) + INTERVAL 5 SECOND < (SELECT max(ingest_time) FROM readings)"""

FEED_SILENCE_ALARMS_SQL = """
WITH r AS (SELECT source, ingest_time AS t, LEAD(ingest_time) OVER (PARTITION BY source ORDER BY ingest_time) AS next
           FROM readings WHERE source IS NOT NULL),
g AS (SELECT * FROM r WHERE COALESCE(next, (SELECT max(ingest_time) FROM readings)) > t + INTERVAL 5 SECOND)
SELECT source, t + INTERVAL 5 SECOND AS at, 'silent' AS event, t AS last_seen FROM g
UNION ALL SELECT source, next, 'resumed', t FROM g WHERE next IS NOT NULL"""

UNANSWERED_REQUEST_ALERTS_SQL = """
WITH b AS (SELECT DISTINCT 0 AS side, seq, ts, ref, ingest_time FROM left_ticks
           UNION ALL SELECT DISTINCT 1, seq, ts, ref, ingest_time FROM right_ticks),
m AS (SELECT *, max(ts) FILTER (side = 0) OVER w AS l, max(ts) FILTER (side = 1) OVER w AS r FROM b
      WINDOW w AS (ORDER BY ingest_time, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT *, CASE WHEN l IS NOT NULL AND r IS NOT NULL THEN least(l - 2, r - 3) END AS mark FROM m),
e AS (SELECT least(max(ts) FILTER (side = 0) - 2, max(ts) FILTER (side = 1) - 3) AS mark FROM b),
a AS (SELECT q.seq, min(x.seq) AS right_seq FROM k q JOIN k x ON q.side = 0 AND x.side = 1 AND q.ref = x.ref
      AND x.ts BETWEEN q.ts AND q.ts + 5 AND COALESCE(x.mark <= q.ts + 5, true) GROUP BY q.seq),
o AS (SELECT k.seq, k.ref, a.right_seq, CASE WHEN k.mark > k.ts + 5 THEN 'late' WHEN a.right_seq IS NOT NULL THEN 'answered'
      WHEN e.mark > k.ts + 5 THEN 'timed_out' END AS outcome FROM k LEFT JOIN a USING (seq) CROSS JOIN e WHERE k.side = 0)
SELECT seq AS left_seq, ref, outcome, CASE WHEN outcome = 'answered' THEN right_seq END AS right_seq FROM o WHERE outcome IS NOT NULL"""
