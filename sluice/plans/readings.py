"""Batch jobs over the sensor readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import folds, lateness, levels, lookups, ranking, routing, running, sessions, windows
from sluice.operators.layout import partition_by_key as _partition_by_key
from sluice.operators.layout import partition_even as _partition_even
from sluice.operators.layout import partition_random as _partition_random
from sluice.plans.common import DISTINCT_READINGS, table
from sluice.session import fresh_dir
from sluice.sources.sinks import read_labelled, write_labelled
from sluice.streaming.jobs import batch_folder_writer


def _r(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "readings")


# ---- running state per sensor -------------------------------------------------

def running_total(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_total(_r(spark, folder))


RUNNING_TOTAL_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT id, seq, SUM(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS total
FROM r WHERE vc IS NOT NULL"""


def running_average(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_average(_r(spark, folder))


RUNNING_AVERAGE_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT id, seq, AVG(vc::DOUBLE) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS mean
FROM r WHERE vc IS NOT NULL"""


def running_field_sum(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_field_sum(_r(spark, folder))


RUNNING_FIELD_SUM_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT seq, id, FIRST_VALUE(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       SUM(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS vc_sum
FROM r WHERE vc IS NOT NULL"""


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_reduce(_r(spark, folder))


RUNNING_REDUCE_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT seq, id, ts,
       SUM(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS vc_sum
FROM r WHERE vc IS NOT NULL"""


def running_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_histogram(_r(spark, folder))


RUNNING_HISTOGRAM_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT id, seq, vc, COUNT(*) OVER (PARTITION BY id, vc ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
FROM r WHERE vc IS NOT NULL"""


def histogram_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return running.histogram_snapshot(_r(spark, folder))


HISTOGRAM_SNAPSHOT_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT id, vc, COUNT(*) AS n FROM r WHERE vc IS NOT NULL GROUP BY id, vc"""


def jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return running.jump_alerts(_r(spark, folder)).drop("ts")


JUMP_ALERTS_SQL = f"""
WITH {DISTINCT_READINGS},
p AS (SELECT id, seq, vc, COALESCE(LAG(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc
      FROM r WHERE vc IS NOT NULL)
SELECT id, seq, vc, prev_vc FROM p WHERE abs(vc::BIGINT - prev_vc::BIGINT) > 10"""


def running_top3(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_top_k(_r(spark, folder), 3)


RUNNING_TOP3_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT id, seq,
       list_slice(list_sort(list(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING), 'DESC'), 1, 3) AS top
FROM r WHERE vc IS NOT NULL"""


def count_window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    return running.count_window_tumbling(_r(spark, folder), 5)


COUNT_WINDOW_TUMBLING_SQL = f"""
WITH {DISTINCT_READINGS},
k AS (SELECT id, seq, vc, ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) AS k FROM r WHERE vc IS NOT NULL)
SELECT id, ((k - 1) // 5)::BIGINT AS window_no, COUNT(*)::INT AS n,
       list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS vcs
FROM k GROUP BY id, (k - 1) // 5 HAVING COUNT(*) = 5"""


def count_window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return running.count_window_sliding(_r(spark, folder), 5, 2)


COUNT_WINDOW_SLIDING_SQL = f"""
WITH {DISTINCT_READINGS},
k AS (SELECT id, seq, ROW_NUMBER() OVER w AS k,
             list(seq) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS seqs,
             list(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS vcs
      FROM r WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, (k // 2)::BIGINT AS window_no, least(k, 5)::INT AS n, seqs, vcs FROM k WHERE k % 2 = 0"""


# ---- event-time and arrival-time windows ------------------------------------

def tumbling_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.tumbling_report(_r(spark, folder), 10)


TUMBLING_REPORT_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT id, to_timestamp((ts // 10) * 10) AS window_start, to_timestamp((ts // 10) * 10 + 10) AS window_end,
       COUNT(*) AS n, list(seq ORDER BY seq) AS seqs
FROM r GROUP BY id, ts // 10"""


def sliding_level_count(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sliding_level_count(_r(spark, folder), 10, 5)


_SLIDING_EVENT = """s AS (SELECT *, unnest([(ts // 5) * 5, (ts // 5) * 5 - 5]) AS ws FROM r)"""

SLIDING_LEVEL_COUNT_SQL = f"""
WITH {DISTINCT_READINGS}, {_SLIDING_EVENT}
SELECT vc, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, COUNT(*) AS n
FROM s WHERE vc IS NOT NULL GROUP BY vc, ws"""


def unkeyed_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    return windows.unkeyed_window_stats(_r(spark, folder), 10, 5)


UNKEYED_WINDOW_STATS_SQL = f"""
WITH {DISTINCT_READINGS}, {_SLIDING_EVENT}
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, COUNT(*) AS n,
       SUM(vc::BIGINT)::BIGINT AS vc_sum
FROM s GROUP BY ws"""


def window_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.window_top_n(_r(spark, folder), 2)


def window_top_two_levels(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.window_top_n(_r(spark, folder), 2)


WINDOW_TOP_TWO_LEVELS_SQL = f"""
WITH {DISTINCT_READINGS}, {_SLIDING_EVENT},
c AS (SELECT vc, ws + 10 AS we, COUNT(*) AS n FROM s WHERE vc IS NOT NULL GROUP BY vc, ws),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY we ORDER BY n DESC, vc ASC) AS rank FROM c)
SELECT to_timestamp(we) AS window_end, rank::INT AS rank, vc, n FROM k WHERE rank <= 2"""

_INGEST_US = "epoch_us(ingest_time)"


def ingest_tumbling_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.ingest_tumbling_report(_r(spark, folder), 10)


INGEST_TUMBLING_REPORT_SQL = f"""
WITH {DISTINCT_READINGS},
w AS (SELECT *, ({_INGEST_US} // 10000000) * 10 AS ws FROM r)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       COUNT(*) AS n, list(seq ORDER BY seq) AS seqs
FROM w GROUP BY id, ws"""


def ingest_sliding_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.ingest_sliding_report(_r(spark, folder), 10, 5)


INGEST_SLIDING_REPORT_SQL = f"""
WITH {DISTINCT_READINGS},
w AS (SELECT *, unnest([({_INGEST_US} // 5000000) * 5, ({_INGEST_US} // 5000000) * 5 - 5]) AS ws FROM r)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, COUNT(*) AS n
FROM w GROUP BY id, ws"""


def window_sum(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_sum(_r(spark, folder), 10)


_INGEST_SUMS = f"""w AS (SELECT id, ({_INGEST_US} // 10000000) * 10 AS ws, SUM(vc::BIGINT)::BIGINT AS total,
       arg_max(ts, seq) AS ts FROM r WHERE vc IS NOT NULL GROUP BY id, ws)"""

WINDOW_SUM_SQL = f"""
WITH {DISTINCT_READINGS}, {_INGEST_SUMS}
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, total FROM w"""


def window_sum_with_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_sum_with_bounds(_r(spark, folder), 10)


WINDOW_SUM_WITH_BOUNDS_SQL = f"""
WITH {DISTINCT_READINGS}, {_INGEST_SUMS}
SELECT id, strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
       strftime(make_timestamp((ws + 10) * 1000000), '%Y-%m-%d %H:%M:%S.%g') AS window_end, total FROM w"""


def window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_reduce(_r(spark, folder), 10)


WINDOW_REDUCE_SQL = f"""
WITH {DISTINCT_READINGS}, {_INGEST_SUMS}
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, ts, total AS vc_sum FROM w"""


def ingest_session_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.ingest_session_report(_r(spark, folder), 5)


INGEST_SESSION_REPORT_SQL = f"""
WITH {DISTINCT_READINGS},
x AS (SELECT id, seq, ingest_time,
             CASE WHEN LAG(ingest_time) OVER w IS NULL
                    OR ingest_time - LAG(ingest_time) OVER w > INTERVAL 5 SECOND THEN 1 ELSE 0 END AS opens
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ingest_time, seq)),
y AS (SELECT *, SUM(opens) OVER (PARTITION BY id ORDER BY ingest_time, seq ROWS UNBOUNDED PRECEDING) AS sid FROM x)
SELECT id, MIN(ingest_time) AS session_start, MAX(ingest_time) + INTERVAL 5 SECOND AS session_end, COUNT(*) AS n
FROM y GROUP BY id, sid"""


def dynamic_session_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.dynamic_session_report(_r(spark, folder))


DYNAMIC_SESSION_REPORT_SQL = f"""
WITH {DISTINCT_READINGS},
i AS (SELECT id, seq, {_INGEST_US} AS s, {_INGEST_US} + vc::BIGINT * 1000000 AS e FROM r WHERE vc > 0),
x AS (SELECT *, MAX(e) OVER (PARTITION BY id ORDER BY s, e, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM i),
y AS (SELECT *, SUM(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY s, e, seq ROWS UNBOUNDED PRECEDING) AS sid FROM x)
SELECT id, make_timestamp(MIN(s)) AS session_start, make_timestamp(MAX(e)) AS session_end, COUNT(*) AS n
FROM y GROUP BY id, sid"""


# ---- high and unusual levels ---------------------------------------------------

def high_level_episodes(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return levels.high_level_episodes(_r(spark, folder), limit)


HIGH_LEVEL_EPISODES_SQL = f"""
WITH {DISTINCT_READINGS},
e AS (SELECT *, SUM((vc <= 10)::INT) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS lows
      FROM r WHERE vc IS NOT NULL)
SELECT id, arg_min(seq, (ts, seq)) AS first_seq, arg_max(seq, (ts, seq)) AS last_seq, MIN(ts) AS start_ts,
       MAX(ts) AS end_ts, COUNT(*) AS n, MAX(vc) AS peak
FROM e WHERE vc > 10 GROUP BY id, lows"""


def level_anomalies(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return levels.level_anomalies(_r(spark, folder), limit)


LEVEL_ANOMALIES_SQL = f"""
WITH {DISTINCT_READINGS},
u AS (SELECT id, quantile_disc(vc, 0.5) AS usual FROM r WHERE vc IS NOT NULL GROUP BY id)
SELECT seq, id, ts, vc, usual FROM r JOIN u USING (id) WHERE abs(vc::BIGINT - usual::BIGINT) > 10"""


# ---- arrival-order watermarks -----------------------------------------------

_MARKS = """m AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
       (ts // 10) * 10 AS ws FROM r)"""


def zero_delay_window_report(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.watermark_window_report(_r(spark, folder), 10, 0)


def bounded_delay_window_report(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.watermark_window_report(_r(spark, folder), 10, 3)


def _watermark_report_sql(delay: int) -> str:
    return f"""
WITH {DISTINCT_READINGS}, {_MARKS}
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, COUNT(*) AS n,
       list(seq ORDER BY seq) AS seqs
FROM m WHERE prior IS NULL OR prior - {delay} < ws + 10 GROUP BY id, ws"""


ZERO_DELAY_WINDOW_REPORT_SQL = _watermark_report_sql(0)
BOUNDED_DELAY_WINDOW_REPORT_SQL = _watermark_report_sql(3)


def lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.lateness_audit(_r(spark, folder), 3)


LATENESS_AUDIT_SQL = f"""
WITH {DISTINCT_READINGS}, {_MARKS}
SELECT seq, id, ts, prior * 1000 - 3001 AS cutoff_ms, COALESCE(ts * 1000 <= prior * 1000 - 3001, false) AS is_late
FROM m"""


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Too-late readings, stored under their own label and read back."""
    out = lateness.late_rows(_r(spark, folder), 10, 3, 2)
    path = fresh_dir(spark, "late-rows")
    out = out.withColumn("label", F.lit("too_late"))
    write_labelled(out, "label", path)
    return read_labelled(spark, path, "too_late", schema=out.schema).select("seq", "id", "ts", "vc", "window_end")


LATE_ROWS_SQL = f"""
WITH {DISTINCT_READINGS}, {_MARKS}
SELECT seq, id, ts, vc, to_timestamp(ws + 10) AS window_end FROM m WHERE prior - 3 >= ws + 12"""


def window_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.window_revisions(_r(spark, folder), 10, 3, 2)


WINDOW_REVISIONS_SQL = f"""
WITH {DISTINCT_READINGS}, {_MARKS},
c AS (SELECT *, CASE WHEN prior IS NULL OR prior - 3 < ws + 10 THEN 0
                     WHEN prior - 3 < ws + 12 THEN 1 ELSE 2 END AS cls FROM m),
o AS (SELECT id, ws, COUNT(*) AS n0, list(seq ORDER BY seq) AS s0 FROM c WHERE cls = 0 GROUP BY id, ws),
l AS (SELECT id, ws, seq, ROW_NUMBER() OVER (PARTITION BY id, ws ORDER BY seq) AS k,
             list(seq) OVER (PARTITION BY id, ws ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cum
      FROM c WHERE cls = 1)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, 0 AS revision, n0 AS n, s0 AS seqs
FROM o
UNION ALL
SELECT l.id, to_timestamp(l.ws), to_timestamp(l.ws + 10),
       (k - 1 + CASE WHEN o.n0 IS NULL THEN 0 ELSE 1 END)::INT, COALESCE(o.n0, 0) + k,
       list_sort(list_concat(COALESCE(o.s0, []::BIGINT[]), cum))
FROM l LEFT JOIN o ON l.id = o.id AND l.ws = o.ws"""


def late_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose published sum misses late readings, with the corrected sum.

    The sums of all windows are published as batch 0 of a table, the corrected ones as
    batch 1. ``streaming.jobs.latest_per_key`` reads the table: a correction replaces its
    window's sum or adds it, leaves the others, and changes nothing when repeated."""
    base = fresh_dir(spark, "window-corrections")
    judged = lateness.window_corrections(_r(spark, folder))
    judged.write.parquet(f"{base}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{base}/judged")
    late, window, store = judged.where("n_late > 0"), ["id", "window_start", "window_end"], batch_folder_writer(f"{base}/sums")
    store(judged.where("published is not null").select(*window, F.col("published").alias("total")), 0)
    store(late.select(*window, F.col("corrected").alias("total")), 1)
    return late


LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH {DISTINCT_READINGS}, {_MARKS},
c AS (SELECT *, COALESCE(prior - 3 >= ws + 10, false) AS late FROM m WHERE vc IS NOT NULL)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       (SUM(vc::BIGINT) FILTER (NOT late))::BIGINT AS published, COUNT(*) FILTER (late) AS n_late,
       SUM(vc::BIGINT)::BIGINT AS corrected
FROM c GROUP BY id, ws HAVING COUNT(*) FILTER (late) > 0"""


def event_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.event_deadlines(_r(spark, folder), 5, 3)


EVENT_DEADLINES_SQL = f"""
WITH {DISTINCT_READINGS},
m AS (SELECT seq, MAX(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS runmax FROM r),
rec AS (SELECT runmax, MIN(seq) AS rseq FROM m GROUP BY runmax),
t AS (SELECT id, ts + 5 AS d, MIN(seq) AS setter FROM r GROUP BY id, ts + 5),
f AS (SELECT t.id, t.d, t.setter, MIN(rec.rseq) AS first
      FROM t LEFT JOIN rec ON rec.runmax * 1000 - 3001 >= t.d * 1000 GROUP BY t.id, t.d, t.setter)
SELECT id, to_timestamp(d) AS deadline, greatest(setter, first) AS fired_after_seq FROM f WHERE first IS NOT NULL"""


def ingest_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.ingest_deadlines(_r(spark, folder), 5)


INGEST_DEADLINES_SQL = """
SELECT DISTINCT id, ingest_time + INTERVAL 5 SECOND AS fire_at FROM readings"""


def idle_sources(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.idle_sources(_r(spark, folder), 5)


IDLE_SOURCES_SQL = """
WITH g AS (SELECT source, MAX(ingest_time) AS last_seen, MAX(ts) AS mts FROM readings GROUP BY source),
n AS (SELECT MAX(ingest_time) AS now FROM readings)
SELECT source, last_seen, to_timestamp(mts) AS max_event_time,
       epoch_us(now) - epoch_us(last_seen) > 5000000 AS is_idle
FROM g, n WHERE source IS NOT NULL"""


# ---- projections, filters and routing ---------------------------------------

def readings_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return _r(spark, folder).dropDuplicates(["seq"])


READINGS_DEDUPE_SQL = "SELECT DISTINCT * FROM readings"


def project_sensor_ids(spark: SparkSession, folder: str) -> DataFrame:
    return routing.project_sensor_ids(_r(spark, folder))


PROJECT_SENSOR_IDS_SQL = "SELECT DISTINCT seq, id FROM readings"


def filter_sensor(spark: SparkSession, folder: str, sensor: str = "s1") -> DataFrame:
    return routing.filter_sensor(_r(spark, folder), sensor)


FILTER_SENSOR_SQL = "SELECT DISTINCT * FROM readings WHERE id = 's1'"


def conditional_expand(spark: SparkSession, folder: str) -> DataFrame:
    return routing.conditional_expand(_r(spark, folder))


CONDITIONAL_EXPAND_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT seq, 0 AS pos, vc::VARCHAR AS value FROM r WHERE id = 's1'
UNION ALL SELECT seq, 0, ts::VARCHAR FROM r WHERE id = 's2'
UNION ALL SELECT seq, 1, vc::VARCHAR FROM r WHERE id = 's2'"""


def threshold_alerts(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Every reading with its alert flag; alert rows are also stored as a side
    output, written in the same pass as the main output."""
    flagged = routing.threshold_alerts(_r(spark, folder), limit)
    labelled = (flagged.withColumn("label", F.explode(
        F.when(F.col("alert"), F.array(F.lit("main"), F.lit("alert"))).otherwise(F.array(F.lit("main"))))))
    path = fresh_dir(spark, "threshold-alerts")
    write_labelled(labelled, "label", path)
    return read_labelled(spark, path, "main", schema=labelled.schema).select("seq", "id", "ts", "vc", "alert")


THRESHOLD_ALERTS_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT seq, id, ts, vc, COALESCE(vc > 10, false) AS alert FROM r"""


def routed_sensor_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Route each reading once and store the three outputs under their labels;
    the result is what the stored outputs hold."""
    routed = routing.route_sensors(_r(spark, folder))
    path = fresh_dir(spark, "routed")
    write_labelled(routed, "route", path)
    return read_labelled(spark, path, schema=routed.schema).select("route", "seq", "id", "ts", "vc", "ingest_time", "source")


ROUTED_SENSOR_OUTPUTS_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route, * FROM r"""


# ---- partitioning -------------------------------------------------------------

def partition_by_key(spark: SparkSession, folder: str, p: int = 8) -> DataFrame:
    return _partition_by_key(_r(spark, folder), "id", p)


def partition_random(spark: SparkSession, folder: str, p: int = 8, seed: int = 42) -> DataFrame:
    return _partition_random(_r(spark, folder), p, seed)


def partition_even(spark: SparkSession, folder: str, p: int = 8) -> DataFrame:
    return _partition_even(_r(spark, folder), p)


def slow_rise_alerts(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """How far each sensor's level has climbed without falling, and whether that is more than ``limit``.

    ``operators.folds`` has the running fold behind it, which takes any reducer, key, order and value."""
    r = _r(spark, folder).where(F.col("vc").isNotNull()).select("seq", "id", "vc")
    rise = F.col("climb.last") - F.col("climb.base")
    return folds.running_fold(r, ["id"], "seq", folds.climb("vc"), "climb").select(
        "seq", "id", "vc", rise.alias("rise"), (rise > limit).alias("alert"))


SLOW_RISE_ALERTS_SQL = f"""
WITH {DISTINCT_READINGS},
f AS (SELECT seq, id, vc, vc < LAG(vc) OVER (PARTITION BY id ORDER BY seq) AS fell FROM r WHERE vc IS NOT NULL),
c AS (SELECT *, COUNT(*) FILTER (fell) OVER (PARTITION BY id ORDER BY seq) AS no FROM f),
s AS (SELECT seq, id, vc, vc::BIGINT - FIRST_VALUE(vc) OVER (PARTITION BY id, no ORDER BY seq)::BIGINT AS rise FROM c)
SELECT *, rise > 10 AS alert FROM s"""


def hourly_mean_level(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's mean level per hour, weighted by how long each level held."""
    return lookups.time_weighted_means(_r(spark, folder), 3600)


HOURLY_MEAN_LEVEL_SQL = f"""
WITH {DISTINCT_READINGS},
l AS (SELECT id, ts, vc, ts // 3600 AS h, LEAD(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS next FROM r WHERE vc IS NOT NULL),
p AS (SELECT id, h, 1 AS n, CASE WHEN next IS NULL THEN 0 ELSE least(next, (h + 1) * 3600) - ts END AS s, vc FROM l
      UNION ALL SELECT id, next // 3600, 0, next % 3600, vc FROM l WHERE next // 3600 > h)
SELECT id, to_timestamp(h * 3600) AS hour_start, SUM(n)::BIGINT AS n, SUM(s)::BIGINT AS covered_s,
       CASE WHEN SUM(s) > 0 THEN SUM(s::HUGEINT * vc)::DOUBLE / SUM(s) END AS mean_level
FROM p GROUP BY id, h"""
