"""Arrival-order watermarks: lateness, watermark-bounded windows and timers.

The watermark a reading meets is the largest event time among all readings
that arrived before it, of every sensor, minus the allowed delay. That is a
running maximum over the whole table in arrival order; it is computed with the
unkeyed two-level prefix scan (buckets of arrival order, a broadcast carry per
bucket), so no step sorts the whole table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.prefix import BUCKET, add_order_buckets, attach_carry, clustered, earlier_buckets


def with_prior_max(df: DataFrame, values: dict[str, Column], bucket_by: Column, order: list,
                   dedupe_on: list[str] | None = None, n_buckets: int | None = None,
                   inclusive: bool = False) -> DataFrame:
    """Add, for each ``name -> value``, the maximum of ``value`` over all rows
    earlier in ``order`` (or up to and including the row when ``inclusive``).

    ``bucket_by`` is a numeric column that never decreases along ``order``;
    rows are cut into equal ranges of it. ``dedupe_on`` names columns that
    identify copies of one row, which are removed first."""
    rows = add_order_buckets(df, bucket_by, n_buckets)
    b = clustered(rows, [])
    if dedupe_on:
        b = b.dropDuplicates([BUCKET, *dedupe_on])
    frame = (Window.partitionBy(BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    local = b
    for name, value in values.items():
        local = local.withColumn(f"_v_{name}", value).withColumn(f"_l_{name}", F.max(f"_v_{name}").over(frame))
    # Copies don't change a maximum, so each task sums up the rows that it reads and none of them moves.
    summary = rows.groupBy(BUCKET).agg(*[F.max(value).alias(f"_b_{name}") for name, value in values.items()])
    carry = summary.select(BUCKET, *[F.max(f"_b_{n}").over(earlier_buckets([])).alias(f"_c_{n}")
                                     for n in values])
    out = attach_carry(local, carry, [])
    for name in values:
        out = out.withColumn(name, F.greatest(F.col(f"_l_{name}"), F.col(f"_c_{name}")))
    return out.drop(BUCKET, *[f"_{p}_{n}" for p in "vlc" for n in values])


def arrival_marks(readings: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Distinct readings with ``prior_max_ts``: the largest ``ts`` of all
    readings that arrived earlier (null for the first reading)."""
    return with_prior_max(readings, {"prior_max_ts": F.col("ts")}, F.col("seq"), ["seq"],
                          dedupe_on=["seq"], n_buckets=n_buckets)


def lateness_audit(readings: DataFrame, delay_s: int = 3, n_buckets: int | None = None,
                   earlier: int | None = None) -> DataFrame:
    """``seq, id, ts, cutoff_ms, is_late`` for every reading: the watermark in
    milliseconds it met on arrival and whether its own time was behind it.
    ``earlier`` is the largest event time that arrived before all of them, if any."""
    m = arrival_marks(readings, n_buckets)
    cutoff = F.greatest(F.col("prior_max_ts"), F.lit(earlier).cast("long")) * 1000 - F.lit(delay_s * 1000) - 1
    return m.select("seq", "id", "ts", cutoff.alias("cutoff_ms"),
                    F.coalesce(F.col("ts") * 1000 <= cutoff, F.lit(False)).alias("is_late"))


def _windowed(m: DataFrame, size_s: int, delay_s: int) -> DataFrame:
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size_s))
    return (m.withColumn("_wstart", start)
             .withColumn("_wend", start + size_s)
             .withColumn("_mark", F.col("prior_max_ts") - F.lit(delay_s)))


def watermark_window_report(readings: DataFrame, size_s: int = 10, delay_s: int = 0,
                            n_buckets: int | None = None) -> DataFrame:
    """``id, window_start, window_end, n, seqs`` per sensor and event-time
    window, counting only readings whose window was still open when they
    arrived (watermark below the window end); late ones are dropped."""
    m = _windowed(arrival_marks(readings, n_buckets), size_s, delay_s)
    kept = m.where(F.col("_mark").isNull() | (F.col("_mark") < F.col("_wend")))
    g = kept.groupBy("id", "_wstart").agg(F.count(F.lit(1)).alias("n"),
                                          F.sort_array(F.collect_list("seq")).alias("seqs"))
    return g.select("id", F.timestamp_seconds("_wstart").alias("window_start"),
                    F.timestamp_seconds(F.col("_wstart") + size_s).alias("window_end"), "n", "seqs")


def classify_lateness(readings: DataFrame, size_s: int = 10, delay_s: int = 3, grace_s: int = 2,
                      n_buckets: int | None = None, earlier: int | None = None) -> DataFrame:
    """Distinct readings tagged ``on_time``, ``late`` (accepted within the
    grace period) or ``too_late``, with their window bounds in seconds.
    ``earlier`` is the largest event time that arrived before all of them, if any."""
    m = arrival_marks(readings, n_buckets)
    m = _windowed(m.withColumn("prior_max_ts", F.greatest("prior_max_ts", F.lit(earlier).cast("long"))), size_s, delay_s)
    mark = F.col("_mark")
    cls = (F.when(mark.isNull() | (mark < F.col("_wend")), F.lit("on_time"))
            .when(mark < F.col("_wend") + grace_s, F.lit("late"))
            .otherwise(F.lit("too_late")))
    return m.withColumn("lateness", cls)


def late_rows(readings: DataFrame, size_s: int = 10, delay_s: int = 3, grace_s: int = 2,
              n_buckets: int | None = None) -> DataFrame:
    """``seq, id, ts, vc, window_end`` of readings that arrived after their
    window closed, grace included: the side output of the windowed report."""
    c = classify_lateness(readings, size_s, delay_s, grace_s, n_buckets)
    return (c.where(F.col("lateness") == "too_late")
             .select("seq", "id", "ts", "vc", F.timestamp_seconds("_wend").alias("window_end")))


def window_revisions(readings: DataFrame, size_s: int = 10, delay_s: int = 3, grace_s: int = 2,
                     n_buckets: int | None = None) -> DataFrame:
    """``id, window_start, window_end, revision, n, seqs``: one row per firing
    of a sensor's window.

    A window first fires with its on-time readings, then again, in full, after
    each late reading accepted within the grace period. All on-time readings of
    a window arrive before its first late one, because the watermark never
    goes back."""
    fired = window_firings(classify_lateness(readings, size_s, delay_s, grace_s, n_buckets))
    return fired.select("id", F.timestamp_seconds("_wstart").alias("window_start"),
                        F.timestamp_seconds(F.col("_wstart") + size_s).alias("window_end"), "revision", "n", "seqs")


def window_firings(classified: DataFrame, cause: str = "seq") -> DataFrame:
    """``id, _wstart, revision, n, seqs, cause`` for each firing of the windows in the result of
    :func:`classify_lateness`. ``cause`` is that column of the late reading that caused it, null for a first firing."""
    on_time, late = F.col("lateness") == "on_time", F.col("lateness") == "late"
    windows = classified.where(on_time | late).groupBy("id", "_wstart").agg(
        F.count_if(on_time).alias("_n0"), F.sort_array(F.collect_list(F.when(on_time, F.col("seq")))).alias("_seqs0"),
        F.sort_array(F.collect_list(F.when(late, F.struct("seq", F.col(cause).alias("cause"))))).alias("_late"))
    # Firing 0 has the on-time readings, if there are any, and firing k also the first k late ones.
    k, n_late = F.col("_k"), F.size("_late")
    fired = windows.withColumn("_k", F.explode(F.sequence(F.when(F.col("_n0") > 0, 0).otherwise(1), n_late)))
    # Readings without an id have no sensor in common, so late ones don't revise what came on time.
    revises = F.col("id").isNotNull() | (k == 0)
    before = F.when(revises, F.col("_n0")).otherwise(0)
    every = F.concat(F.when(revises, F.col("_seqs0")).otherwise(F.array().cast("array<bigint>")),
                     F.array_compact(F.slice("_late.seq", F.lit(1), k)))
    return fired.select("id", "_wstart", (k - (before == 0).cast("int")).alias("revision"), (before + k).alias("n"),
                        F.when(k == 0, F.col("_seqs0")).otherwise(F.sort_array(every)).alias("seqs"), F.get("_late.cause", k - 1).alias("cause"))


def window_corrections(readings: DataFrame, size_s: int = 10, delay_s: int = 3,
                       n_buckets: int | None = None) -> DataFrame:
    """``id, window_start, window_end, published, n_late, corrected`` per sensor and
    event-time window: the sum of levels that had arrived when the watermark closed
    the window (null: none had), the number of readings that came later, and the sum
    over all of them."""
    m = _windowed(arrival_marks(readings, n_buckets), size_s, delay_s).where(F.col("vc").isNotNull())
    level = F.col("vc").cast("long")
    late = F.coalesce(F.col("_mark") >= F.col("_wend"), F.lit(False))
    g = m.groupBy("id", "_wstart").agg(F.sum(F.when(~late, level)).alias("published"),
                                       F.count_if(late).alias("n_late"), F.sum(level).alias("corrected"))
    return g.select("id", F.timestamp_seconds("_wstart").alias("window_start"),
                    F.timestamp_seconds(F.col("_wstart") + size_s).alias("window_end"),
                    "published", "n_late", "corrected")


def event_deadlines(readings: DataFrame, after_s: int = 5, delay_s: int = 3,
                    n_buckets: int | None = None) -> DataFrame:
    """``id, deadline, fired_after_seq``: event-time timers set ``after_s``
    past each reading's time, fired by the first reading (from the one that set
    the timer on) after which the watermark reaches the deadline.

    The watermark after a reading is its running maximum event time minus the
    delay and 1 ms. It only rises where a new maximum arrives, so each timer
    looks up the first such record at or above its threshold: an as-of search
    over value ranges, with the first record of every later range carried in
    from a bounded per-range summary."""
    m = with_prior_max(readings, {"_runmax": F.col("ts")}, F.col("seq"), ["seq"],
                       dedupe_on=["seq"], n_buckets=n_buckets, inclusive=True)
    timers = m.groupBy("id", (F.col("ts") + after_s).alias("deadline")).agg(F.min("seq").alias("setter"))
    records = m.where(F.col("_runmax") == F.col("ts")).groupBy("ts").agg(F.min("seq").alias("seq"))
    return fired_timers(timers, records, delay_s, n_buckets).where("fired_after_seq is not null").select(
        "id", F.timestamp_seconds("deadline").alias("deadline"), "fired_after_seq")


def fired_timers(timers: DataFrame, records: DataFrame, delay_s: int = 3, n_buckets: int | None = None) -> DataFrame:
    """``id, deadline, setter, fired_after_seq``: each timer (a ``deadline`` in seconds, set by reading ``setter``) with the
    reading after which it fires, null if it hasn't yet. ``records`` (``ts, seq``) are readings, of which those
    behind an earlier one may be left out."""
    timers = timers.select("id", "deadline", "setter", (F.col("deadline") * 1000 + delay_s * 1000 + 1).alias("_v"),
                           F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_rseq"))
    records = records.select(F.lit(None).cast("string").alias("id"), F.lit(None).cast("long").alias("deadline"),
                             F.lit(None).cast("long").alias("setter"), (F.col("ts") * 1000).alias("_v"),
                             F.lit(1).alias("_kind"), F.col("seq").alias("_rseq"))
    both = clustered(add_order_buckets(timers.unionByName(records), F.col("_v"), n_buckets), [])
    # Scanning values downwards, the first record at or above a timer's
    # threshold is the smallest record seq seen so far; a running frame keeps
    # this linear (a frame to the end of the partition would be quadratic).
    downwards = (Window.partitionBy(BUCKET).orderBy(F.desc("_v"), F.desc("_kind"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = both.withColumn("_local", F.min("_rseq").over(downwards))
    summary = both.groupBy(BUCKET).agg(F.min("_rseq").alias("_bmin"))
    later = Window.orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(BUCKET, F.min("_bmin").over(later).alias("_later"))
    first = F.least("_local", "_later")
    return attach_carry(local.where(F.col("_kind") == 0), carry, []).select(
        "id", "deadline", "setter", F.when(first.isNotNull(), F.greatest("setter", first)).alias("fired_after_seq"))


def ingest_deadlines(readings: DataFrame, after_s: int = 5) -> DataFrame:
    """``id, fire_at``: one processing-time timer per sensor and instant,
    ``after_s`` past each reading's arrival. Every timer fires, because the
    processing clock always advances."""
    fire_at = F.col("ingest_time") + F.make_dt_interval(secs=F.lit(after_s))
    return readings.select("id", fire_at.alias("fire_at")).distinct()


def idle_sources(readings: DataFrame, timeout_s: int = 5) -> DataFrame:
    """``source, last_seen, max_event_time, is_idle`` per feed, as of the
    latest arrival in the whole table: a feed is idle when it has sent nothing
    for more than ``timeout_s``."""
    per = readings.groupBy("source").agg(F.max("ingest_time").alias("last_seen"),
                                         F.max("ts").alias("_max_ts"))
    now = F.max("last_seen").over(Window.partitionBy(F.lit(0)))
    idle = (F.unix_micros(F.col("_now")) - F.unix_micros(F.col("last_seen"))) > F.lit(timeout_s * 1_000_000)
    return (per.withColumn("_now", now)
               .where(F.col("source").isNotNull())
               .select("source", "last_seen", F.timestamp_seconds("_max_ts").alias("max_event_time"),
                       idle.alias("is_idle")))
