"""Batch jobs over the two tick streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import joins, lookups
from sluice.plans.common import table
from sluice.session import fresh_dir
from sluice.sources.sinks import read_labelled, write_labelled


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "left_ticks"), table(spark, folder, "right_ticks")


def merge_tick_streams(spark: SparkSession, folder: str) -> DataFrame:
    return joins.merge_tick_streams(*_sides(spark, folder))


MERGE_TICK_STREAMS_SQL = """
SELECT 'left' AS side, seq, key, ts, ref, name, NULL::INTEGER AS val FROM (SELECT DISTINCT * FROM left_ticks)
UNION ALL SELECT 'right', seq, key, ts, ref, name, val FROM (SELECT DISTINCT * FROM right_ticks)"""


def history_join(spark: SparkSession, folder: str) -> DataFrame:
    return joins.history_join(*_sides(spark, folder))


HISTORY_JOIN_SQL = """
SELECT l.ref, l.seq AS left_seq, r.seq AS right_seq, l.name AS left_name, r.name AS right_name, r.val
FROM (SELECT DISTINCT * FROM left_ticks) l JOIN (SELECT DISTINCT * FROM right_ticks) r ON l.ref = r.ref"""


def window_join(spark: SparkSession, folder: str) -> DataFrame:
    return joins.window_join(*_sides(spark, folder), 5)


WINDOW_JOIN_SQL = """
SELECT l.key, to_timestamp((l.ts // 5) * 5) AS window_start, l.seq AS left_seq, r.seq AS right_seq,
       l.ts AS left_ts, r.ts AS right_ts
FROM (SELECT DISTINCT * FROM left_ticks) l JOIN (SELECT DISTINCT * FROM right_ticks) r
  ON l.key = r.key AND l.ts // 5 = r.ts // 5"""


def interval_join(spark: SparkSession, folder: str) -> DataFrame:
    return joins.interval_join(*_sides(spark, folder), -2, 2)


INTERVAL_JOIN_SQL = """
SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.ts AS left_ts, r.ts AS right_ts
FROM (SELECT DISTINCT * FROM left_ticks) l JOIN (SELECT DISTINCT * FROM right_ticks) r
  ON l.key = r.key AND r.ts BETWEEN l.ts - 2 AND l.ts + 2"""


def request_answers(spark: SparkSession, folder: str, timeout_s: int = 5) -> DataFrame:
    return joins.request_answers(*_sides(spark, folder), timeout_s)


REQUEST_ANSWERS_SQL = """
SELECT l.seq AS left_seq, l.ref, l.key, arg_min(r.seq, (r.ts, r.seq)) AS right_seq, MIN(r.ts) - l.ts AS wait_s,
       COUNT(r.seq) > 0 AS answered
FROM (SELECT DISTINCT * FROM left_ticks) l LEFT JOIN (SELECT DISTINCT * FROM right_ticks) r
  ON l.ref = r.ref AND r.ts BETWEEN l.ts AND l.ts + 5
GROUP BY l.seq, l.ref, l.key, l.ts"""


def interval_join_with_late(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs and late rows, stored with late left and late right rows each
    under their own label, in one pass; returns what the outputs hold."""
    base = fresh_dir(spark, "interval-late")
    marked = joins.with_joint_lateness(*_sides(spark, folder))
    marked.write.parquet(f"{base}/marked")
    out = joins.interval_join_with_late(spark.read.schema(marked.schema).parquet(f"{base}/marked"))
    write_labelled(out, "kind", f"{base}/out")
    return read_labelled(spark, f"{base}/out", schema=out.schema).select("kind", "left_seq", "right_seq", "key")


INTERVAL_JOIN_WITH_LATE_SQL = """
WITH u AS (SELECT 0 AS side, seq, key, ts, ingest_time FROM (SELECT DISTINCT * FROM left_ticks)
           UNION ALL SELECT 1, seq, key, ts, ingest_time FROM (SELECT DISTINCT * FROM right_ticks)),
m AS (SELECT *, MAX(CASE WHEN side = 0 THEN ts END) OVER w AS lmax, MAX(CASE WHEN side = 1 THEN ts END) OVER w AS rmax
      FROM u WINDOW w AS (ORDER BY ingest_time, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
t AS (SELECT *, COALESCE(lmax IS NOT NULL AND rmax IS NOT NULL AND ts < least(lmax - 2, rmax - 3), false) AS late
      FROM m)
SELECT 'pair' AS kind, a.seq AS left_seq, b.seq AS right_seq, a.key
FROM t a JOIN t b ON a.key = b.key AND a.side = 0 AND b.side = 1 AND NOT a.late AND NOT b.late
 AND b.ts BETWEEN a.ts - 2 AND a.ts + 2
UNION ALL
SELECT CASE WHEN side = 0 THEN 'left_late' ELSE 'right_late' END, CASE WHEN side = 0 THEN seq END,
       CASE WHEN side = 1 THEN seq END, key FROM t WHERE late"""


def latest_value_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each left tick with the value last known for its key at its time."""
    return lookups.latest_value_lookup(*_sides(spark, folder))


LATEST_VALUE_LOOKUP_SQL = """
SELECT l.seq AS left_seq, l.key, r.seq AS right_seq, r.val, l.ts - r.ts AS age_s
FROM (SELECT DISTINCT seq, key, ts FROM left_ticks) l LEFT JOIN LATERAL (
  SELECT seq, val, ts FROM right_ticks r WHERE r.key = l.key AND r.ts <= l.ts AND val IS NOT NULL
  ORDER BY ts DESC, seq DESC LIMIT 1) r ON true"""
