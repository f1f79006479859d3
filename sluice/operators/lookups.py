"""What held at a time: the last known value of a key, and means weighted by how long levels held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.prefix import with_last


def latest_value_lookup(left: DataFrame, right: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """``left_seq, key, right_seq, val, age_s``: each left tick with the right one of its key that has a ``val`` and
    the largest ``ts`` not after its own (ties: largest ``seq``), however old; nulls if there is none.

    Both sides are sorted together and each value is carried on to what follows, so ticks are never paired."""
    known = right.where(F.col("val").isNotNull()).select(
        F.lit(0).alias("side"), "key", "ts", "seq", F.struct("ts", "seq", "val").alias("known"))
    asked = left.select(F.lit(1).alias("side"), "key", "ts", "seq", F.lit(None).cast(known.schema["known"].dataType).alias("known"))
    found = with_last(asked.unionByName(known), ["key"], F.col("known"), F.col("ts"), ["ts", "side", "seq"], "last",
                      inclusive=True, dedupe_on=["side", "seq"], n_buckets=n_buckets)
    return found.where("side = 1").select(
        F.col("seq").alias("left_seq"), "key", F.col("last.seq").alias("right_seq"), F.col("last.val").alias("val"),
        (F.col("ts") - F.col("last.ts")).alias("age_s"))


def time_weighted_means(readings: DataFrame, size_s: int = 3600, n_buckets: int | None = None) -> DataFrame:
    """``id, hour_start, n, covered_s, mean_level`` per sensor and period of ``size_s`` seconds with a reading: the mean
    level, weighted by the time for which each one held.

    A level holds until the sensor's next reading. In between lie only periods without a reading, which
    have no row, so each level counts in its own period and in that of the next reading."""
    levels = readings.where(F.col("vc").isNotNull()).select("id", "ts", "seq", F.col("vc").cast("long").alias("vc"))
    r = with_last(levels, ["id"], F.struct("ts", "vc"), F.col("ts"), ["ts", "seq"], "before", dedupe_on=["seq"], n_buckets=n_buckets)
    start, last = F.col("ts") - F.pmod("ts", F.lit(size_s)), F.col("before.ts")
    last_start = last - F.pmod(last, F.lit(size_s))

    def part(period, n, seconds):
        return F.struct(period.alias("period"), F.lit(n).alias("n"), seconds.alias("seconds"), F.col("before.vc").alias("level"))

    held = F.when(last.isNull(), F.array(part(start, 1, F.lit(0).cast("long")))).when(
        last_start == start, F.array(part(start, 1, F.col("ts") - last))).otherwise(
        F.array(part(start, 1, F.col("ts") - start), part(last_start, 0, last_start + size_s - last)))
    parts = r.select("id", F.explode(held).alias("part")).select("id", "part.*")
    weight = F.col("level").cast("decimal(20,0)") * F.col("seconds")
    sums = parts.groupBy("id", "period").agg(F.sum("n").cast("long").alias("n"), F.sum("seconds").alias("covered_s"), F.sum(weight).alias("total"))
    mean = F.when(F.col("covered_s") > 0, F.col("total").cast("double") / F.col("covered_s"))
    return sums.select("id", F.timestamp_seconds("period").alias("hour_start"), "n", "covered_s", mean.alias("mean_level"))
