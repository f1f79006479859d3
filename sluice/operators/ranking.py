"""Most frequent levels per sliding event-time window.

Copies are dropped first, with one shuffle of the unexpanded rows; counting
then runs in parallel per (level, window) with map-side combining; ranking
then partitions by window end, so each window is ranked in its own group and
Spark applies the rank limit inside each partition before sorting it fully."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def window_top_n(readings: DataFrame, n_top: int = 2, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """``window_end, rank, vc, n``: the ``n_top`` most frequent levels of each
    window, by count descending and then level ascending."""
    distinct = readings.where(F.col("vc").isNotNull()).select("seq", "ts", "vc").dropDuplicates(["seq"])
    counts = (distinct.groupBy("vc", F.window(F.timestamp_seconds("ts"), f"{size_s} seconds",
                                              f"{slide_s} seconds").alias("w"))
                      .agg(F.count(F.lit(1)).alias("n"))
                      .select("vc", F.col("w.end").alias("window_end"), "n"))
    rank = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("n"), F.asc("vc")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= n_top)
                  .select("window_end", F.col("rank").cast("int").alias("rank"), "vc", "n"))
