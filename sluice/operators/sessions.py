"""Sessions: a key's time intervals merged where they overlap or touch.

Each row covers ``[start, end]``; rows of a key sorted by start open a new
session when they start after every earlier row of the key has ended. The
"latest end so far" and "current session start" are running values per key,
so they use the two-level prefix scan over buckets of start time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.prefix import (BUCKET, add_order_buckets, attach_carry, clustered,
                                     earlier_buckets, summarised)


def merge_intervals(df: DataFrame, key: str, start: Column, end: Column,
                    dedupe_on: str | None = "seq", n_buckets: int | None = None, count: Column | None = None) -> DataFrame:
    """``<key>, session_start, session_end, n`` for the merged intervals of each key. ``n`` is
    the sum of ``count``, the number of rows that one stands for (default: 1)."""
    r = df.select(key, *( [dedupe_on] if dedupe_on else []), (F.lit(1) if count is None else count).cast("long").alias("_n"),
                  F.unix_micros(start).alias("_s"), F.unix_micros(end).alias("_e"))
    b = clustered(add_order_buckets(r, F.col("_s"), n_buckets, [key]), [key])
    if dedupe_on:
        b = b.dropDuplicates([key, BUCKET, dedupe_on])
    keys = [key]
    order = ["_s", "_e"] + ([dedupe_on] if dedupe_on else [])
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    through = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = b.withColumn("_lend", F.max("_e").over(before))
    ends = summarised(b, keys).agg(F.max("_e").alias("_bend"))
    end_carry = ends.select(key, BUCKET, F.max("_bend").over(earlier_buckets(keys)).alias("_cend"))
    x = attach_carry(local, end_carry, keys)
    prev_end = F.greatest(F.col("_lend"), F.col("_cend"))
    x = x.withColumn("_opens", prev_end.isNull() | (F.col("_s") > prev_end))
    x = x.withColumn("_lstart", F.max(F.when(F.col("_opens"), F.col("_s"))).over(through))
    starts = summarised(x, keys).agg(F.max(F.when(F.col("_opens"), F.col("_s"))).alias("_bstart"))
    start_carry = starts.select(key, BUCKET, F.max("_bstart").over(earlier_buckets(keys)).alias("_cstart"))
    y = attach_carry(x.drop("_cend"), start_carry, keys)
    y = y.withColumn("_session", F.coalesce(F.col("_lstart"), F.col("_cstart")))
    g = y.groupBy(key, "_session").agg(F.max("_e").alias("_end"), F.sum("_n").alias("n"))
    return g.select(key, F.timestamp_micros("_session").alias("session_start"),
                    F.timestamp_micros("_end").alias("session_end"), "n")


def ingest_session_report(readings: DataFrame, gap_s: int = 5, n_buckets: int | None = None) -> DataFrame:
    """Per sensor, arrival-time sessions that end after ``gap_s`` without a
    reading; readings exactly ``gap_s`` apart stay in one session."""
    gap = F.make_dt_interval(secs=F.lit(gap_s))
    return merge_intervals(readings, "id", F.col("ingest_time"), F.col("ingest_time") + gap,
                           n_buckets=n_buckets)


def dynamic_session_report(readings: DataFrame, gap: Column | None = None,
                           n_buckets: int | None = None) -> DataFrame:
    """Per sensor, arrival-time sessions where each reading sets its own
    inactivity gap in seconds (default: its level); readings with a missing or
    non-positive gap are left out."""
    g = F.col("vc") if gap is None else gap
    r = readings.withColumn("_gap", g.cast("long")).where(F.col("_gap") > 0)
    end = F.col("ingest_time") + F.make_dt_interval(secs=F.col("_gap").cast("decimal(18,6)"))
    return merge_intervals(r, "id", F.col("ingest_time"), end, n_buckets=n_buckets)
