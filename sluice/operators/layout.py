"""Placing rows in partitions: by key, at random, round-robin, by modulo, and
replicated to every bucket. Each returns the rows unchanged plus ``part``, the
index of the partition that now holds the row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _placed(df: DataFrame, p: int, part: Column) -> DataFrame:
    """Move each row into partition ``part`` (already in ``0..p-1``)."""
    return df.withColumn("part", part.cast("int")).repartitionById(p, F.col("part"))


def partition_by_key(df: DataFrame, key: str, p: int) -> DataFrame:
    """Hash-partition on ``key``: equal keys share a partition."""
    out = df.repartition(p, F.col(key)).withColumn("part", F.spark_partition_id())
    return out.select("part", *df.columns)


def partition_random(df: DataFrame, p: int, seed: int, by: list[str] | None = None) -> DataFrame:
    """Spread rows evenly at random. The partition is a seeded hash of the row
    itself (or of the ``by`` columns), so it is the same on every run and on
    every retry of a task, whatever the key skew."""
    cols = [F.col(c) for c in (by or df.columns)]
    part = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(p))
    return _placed(df, p, part).select("part", *df.columns)


def partition_even(df: DataFrame, p: int) -> DataFrame:
    """Round-robin over one global row numbering, so partition sizes differ by
    at most one row.

    Each input partition counts its rows; a running sum over those counts
    (one row per input partition, so its size is bounded) gives each partition
    its first number, and rows are numbered from there in scan order."""
    tagged = df.select("*", F.spark_partition_id().alias("_pid"),
                       F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    part = F.pmod(F.col("_off") + F.col("_local"), F.lit(p))
    return _placed(numbered, p, part).select("part", *df.columns)


def partition_by_modulo(numbers: DataFrame, p: int) -> DataFrame:
    """``line_id, n, part``: row placed in partition ``n mod p``, negatives wrapped into range."""
    return _placed(numbers.select("line_id", "n"), p, F.pmod(F.col("n"), F.lit(p))).select("line_id", "n", "part")


def replicate_to_buckets(df: DataFrame, b: int = 4) -> DataFrame:
    """One copy of each row per bucket ``0..b-1``, as for the small side of a
    salted join."""
    return df.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(b - 1))))
