"""Time windows over event time (``ts`` seconds) or arrival time (``ingest_time``).

Windows are half-open ``[start, end)``, start at multiples of their slide from
the Unix epoch, and exist only once they hold a row. Copies of a reading
(same ``seq``) count once: reports that list their readings collect a set of
``seq`` values, so the count needs no extra shuffle; counts over sliding
windows and sums first drop copies with an even shuffle on ``seq`` (before a
reading is copied into its windows) and then aggregate with map-side
combining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _secs(n: int) -> str:
    return f"{int(n)} seconds"


def keyed_window_report(df: DataFrame, key: str, time_col: Column, size_s: int = 10) -> DataFrame:
    """``<key>, window_start, window_end, n, seqs``: per key and tumbling
    window, how many distinct readings fell in it and which ones."""
    g = (df.groupBy(key, F.window(time_col, _secs(size_s)).alias("w"))
           .agg(F.array_sort(F.collect_set("seq")).alias("seqs")))
    return g.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.size("seqs").cast("long").alias("n"), "seqs")


def tumbling_report(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """Per sensor and event-time window: count and ``seq`` list, however late
    each reading arrived."""
    return keyed_window_report(readings, "id", F.timestamp_seconds("ts"), size_s)


def ingest_tumbling_report(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """Per sensor and arrival-time window: count and ``seq`` list."""
    return keyed_window_report(readings, "id", F.col("ingest_time"), size_s)


def ingest_sliding_report(readings: DataFrame, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """``id, window_start, window_end, n`` over sliding arrival-time windows."""
    r = readings.select("seq", "id", "ingest_time").dropDuplicates(["seq"])
    g = (r.groupBy("id", F.window("ingest_time", _secs(size_s), _secs(slide_s)).alias("w"))
          .agg(F.count(F.lit(1)).alias("n")))
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")


def sliding_level_count(readings: DataFrame, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """``vc, window_start, window_end, n``: how often each level occurs, over
    all sensors, per sliding event-time window."""
    r = readings.where(F.col("vc").isNotNull()).select("seq", "ts", "vc").dropDuplicates(["seq"])
    g = (r.groupBy("vc", F.window(F.timestamp_seconds("ts"), _secs(size_s), _secs(slide_s)).alias("w"))
          .agg(F.count(F.lit(1)).alias("n")))
    return g.select("vc", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")


def unkeyed_window(df: DataFrame, time_col: Column, *aggs: Column, size_s: int = 10,
                   slide_s: int | None = None) -> DataFrame:
    """``window_start, window_end, <aggs>``: one window over all keys, with
    the caller's aggregates (combined map-side)."""
    w = F.window(time_col, _secs(size_s), _secs(slide_s or size_s)).alias("w")
    g = df.groupBy(w).agg(*aggs)
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *[c for c in g.columns if c != "w"])


def unkeyed_window_stats(readings: DataFrame, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """``window_start, window_end, n, vc_sum`` over all sensors together per
    sliding event-time window."""
    r = readings.dropDuplicates(["seq"])
    return unkeyed_window(r, F.timestamp_seconds("ts"), F.count(F.lit(1)).alias("n"),
                          F.sum(F.col("vc").cast("long")).alias("vc_sum"), size_s=size_s, slide_s=slide_s)


def _window_sums(readings: DataFrame, size_s: int) -> DataFrame:
    r = readings.where(F.col("vc").isNotNull()).dropDuplicates(["seq"])
    return (r.groupBy("id", F.window("ingest_time", _secs(size_s)).alias("w"))
             .agg(F.sum(F.col("vc").cast("long")).alias("total"),
                  F.max_by("ts", "seq").alias("ts")))


def window_sum(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """``id, window_start, window_end, total``: levels summed per sensor per
    arrival-time window."""
    g = _window_sums(readings, size_s)
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")


TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def window_sum_with_bounds(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """As :func:`window_sum`, with the bounds formatted as text for labels."""
    g = _window_sums(readings, size_s)
    return g.select("id", F.date_format("w.start", TIME_TEXT).alias("window_start"),
                    F.date_format("w.end", TIME_TEXT).alias("window_end"), "total")


def window_reduce(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """``id, window_start, window_end, ts, vc_sum``: each sensor's readings of
    an arrival-time window folded into one, keeping the latest arrived ``ts``."""
    g = _window_sums(readings, size_s)
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "ts", F.col("total").alias("vc_sum"))


def parity_window_report(numbers: DataFrame, size: int = 10) -> DataFrame:
    """``key, window_start, window_end, cnt, vals`` for integers read as their
    own times in seconds, keyed by ``n % 2`` (sign kept, so -1 occurs)."""
    n = F.col("n").cast("long")
    start = n - F.pmod(n, F.lit(size))
    g = (numbers.groupBy((F.col("n") % 2).alias("key"), start.alias("window_start"))
                .agg(F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_list("n")).alias("vals")))
    return g.select(F.col("key").cast("int").alias("key"), "window_start",
                    (F.col("window_start") + size).alias("window_end"), "cnt", "vals")
