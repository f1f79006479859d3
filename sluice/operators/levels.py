"""High and unusual water levels per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.prefix import BUCKET, add_order_buckets, attach_carry, clustered, earlier_buckets, running, summarised


def high_level_episodes(readings: DataFrame, limit: int = 10, n_buckets: int | None = None) -> DataFrame:
    """``id, first_seq, last_seq, start_ts, end_ts, n, peak``: the longest unbroken runs of a
    sensor's readings above ``limit``, in event-time order.

    The readings of an episode have the same number of low readings before them. That
    number is a prefix scan over buckets of event time, so a busy sensor is spread over
    many tasks, and an episode may run through any number of buckets."""
    keys = ["id"]
    r = readings.where(F.col("vc").isNotNull()).select("id", "seq", "ts", "vc")
    r = clustered(add_order_buckets(r, F.col("ts"), n_buckets, keys), keys).dropDuplicates([*keys, BUCKET, "seq"])
    low = F.count_if(F.col("vc") <= limit)
    local = r.withColumn("_low", low.over(running(keys, ["ts", "seq"])))
    carry = (summarised(r, keys).agg(low.alias("_blow"))
              .select(*keys, BUCKET, F.sum("_blow").over(earlier_buckets(keys)).alias("_clow")))
    high = attach_carry(local.where(F.col("vc") > limit), carry, keys)
    at = F.struct("ts", "seq")
    return (high.groupBy("id", (F.col("_low") + F.coalesce("_clow", F.lit(0))).alias("_episode"))
                .agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("n"), F.max("vc").alias("peak"))
                .select("id", F.col("_first.seq").alias("first_seq"), F.col("_last.seq").alias("last_seq"),
                        F.col("_first.ts").alias("start_ts"), F.col("_last.ts").alias("end_ts"), "n", "peak"))


def level_anomalies(readings: DataFrame, limit: int = 10) -> DataFrame:
    """``seq, id, ts, vc, usual``: readings more than ``limit`` off their sensor's usual
    level, the lower median of all its levels.

    The median comes from the sensor's histogram, one row per level that occurs. Readings
    are joined by sensor and level with the unusual levels only."""
    r = readings.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc").dropDuplicates(["seq"])
    levels = r.groupBy("id", "vc").agg(F.count(F.lit(1)).alias("n"))
    sensor = Window.partitionBy("id")
    through = F.sum("n").over(sensor.orderBy("vc").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    half = levels.withColumn("_half", 2 * through >= F.sum("n").over(sensor))
    usual = half.withColumn("usual", F.min(F.when(F.col("_half"), F.col("vc"))).over(sensor))
    unusual = usual.where(F.abs(F.col("vc").cast("long") - F.col("usual")) > limit).select("id", "vc", "usual")
    return r.join(unusual, ["id", "vc"]).select("seq", "id", "ts", "vc", "usual")
