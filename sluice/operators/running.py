"""Per-sensor running state in arrival order, as batch jobs.

Every operator here emits one row per reading (or per window of readings) with
the state the sensor has after that reading: totals, means, counts, the
previous level, the top levels so far, and count windows. Readings are taken in
``seq`` order, which is arrival order; copies of a reading (same ``seq``) count
once and readings with no level are left out.

All of them run on the two-level prefix scan of :mod:`sluice.operators.prefix`,
so a sensor holding a large share of the rows is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.folds import largest_values, running_fold
from sluice.operators.prefix import (BUCKET, add_order_buckets, attach_carry, clustered,
                                     earlier_buckets, keyed_window, running, summarised)

ORDER = ["seq"]


def levelled_readings(readings: DataFrame, keys: list[str], n_buckets: int | None = None) -> DataFrame:
    """Readings with a level, bucketed by arrival and clustered by key and bucket,
    with copies of one reading removed."""
    r = readings.where(F.col("vc").isNotNull())
    r = add_order_buckets(r, F.col("seq"), n_buckets, keys)
    r = clustered(r, keys)
    return r.dropDuplicates([*keys, BUCKET, "seq"])


def with_running_count_and_sum(r: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_n``, ``_sum`` and ``_first_ts``: the key's reading count and level sum through
    this reading, and the event time of its first one."""
    frame = running(keys, ORDER)
    local = (r.withColumn("_ln", F.count(F.lit(1)).over(frame))
              .withColumn("_lsum", F.sum(F.col("vc").cast("long")).over(frame))
              .withColumn("_lts", F.first("ts").over(frame)))
    summary = summarised(r, keys).agg(F.count(F.lit(1)).alias("_bn"),
                                           F.sum(F.col("vc").cast("long")).alias("_bsum"),
                                           F.min_by("ts", "seq").alias("_bts"))
    carry = summary.select(*keys, BUCKET,
                           F.sum("_bn").over(earlier_buckets(keys)).alias("_cn"),
                           F.sum("_bsum").over(earlier_buckets(keys)).alias("_csum"),
                           F.first("_bts").over(earlier_buckets(keys)).alias("_cts"))
    out = attach_carry(local, carry, keys)
    return (out.withColumn("_n", F.coalesce(F.col("_cn"), F.lit(0)) + F.col("_ln"))
               .withColumn("_sum", F.coalesce(F.col("_csum"), F.lit(0)) + F.col("_lsum"))
               .withColumn("_first_ts", F.coalesce("_cts", "_lts")))


def running_total(readings: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """``id, seq, total``: the sensor's sum of levels through each reading, as BIGINT."""
    r = with_running_count_and_sum(levelled_readings(readings, ["id"], n_buckets), ["id"])
    return r.select("id", "seq", F.col("_sum").alias("total"))


def running_average(readings: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """``id, seq, mean``: the sensor's mean level through each reading."""
    r = with_running_count_and_sum(levelled_readings(readings, ["id"], n_buckets), ["id"])
    return r.select("id", "seq", (F.col("_sum").cast("double") / F.col("_n").cast("double")).alias("mean"))


def running_reduce(readings: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """``seq, id, ts, vc_sum``: the running fold keeping the latest arrived ``ts``
    and summing levels; a sensor's first reading passes through."""
    r = with_running_count_and_sum(levelled_readings(readings, ["id"], n_buckets), ["id"])
    return r.select("seq", "id", "ts", F.col("_sum").alias("vc_sum"))


def running_field_sum(readings: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """``seq, id, ts, vc_sum``: the running level sum, with ``ts`` kept from the
    sensor's first reading."""
    r = with_running_count_and_sum(levelled_readings(readings, ["id"], n_buckets), ["id"])
    return r.select("seq", "id", F.col("_first_ts").alias("ts"), F.col("_sum").alias("vc_sum"))


def running_histogram(readings: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """``id, seq, vc, n``: how often the sensor has now seen this exact level."""
    keys = ["id", "vc"]
    r = with_running_count_and_sum(levelled_readings(readings, keys, n_buckets), keys)
    return r.select("id", "seq", "vc", F.col("_n").alias("n"))


def histogram_snapshot(readings: DataFrame) -> DataFrame:
    """``id, vc, n``: final count of each level per sensor.

    Copies are removed by ``seq`` first (an even shuffle), so the count itself
    combines map-side and a hot sensor never lands in one task."""
    r = readings.where(F.col("vc").isNotNull()).dropDuplicates(["seq"])
    return r.groupBy("id", "vc").agg(F.count(F.lit(1)).alias("n"))


def jump_alerts(readings: DataFrame, limit: int = 10, n_buckets: int | None = None) -> DataFrame:
    """``id, seq, vc, prev_vc`` for readings whose level moved by more than
    ``limit`` from the sensor's previous reading (0 before the first one)."""
    keys = ["id"]
    r = levelled_readings(readings, keys, n_buckets)
    local = r.withColumn("_lag", F.lag("vc").over(keyed_window(keys, ORDER)))
    last = summarised(r, keys).agg(F.max_by("vc", "seq").alias("_blast"))
    carry = last.select(*keys, BUCKET,
                        F.last("_blast", ignorenulls=True).over(earlier_buckets(keys)).alias("_carry"))
    out = attach_carry(local, carry, keys)
    prev = F.coalesce(F.col("_lag"), F.col("_carry"), F.lit(0))
    jump = F.abs(F.col("vc").cast("long") - prev.cast("long"))
    return out.where(jump > F.lit(limit)).select("id", "seq", "vc", prev.cast("int").alias("prev_vc"), "ts")


def _strict_least(a: Column, b: Column) -> Column:
    """least(a, b), but null when either side is missing."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


# Each rank costs a window of its own, and merging them costs the square of their number.
MOST_RANKS = 5


def running_top_k(readings: DataFrame, k: int = 3, n_buckets: int | None = None) -> DataFrame:
    """``id, seq, top``: the sensor's ``k`` largest levels so far, descending,
    duplicates kept.

    Above ``MOST_RANKS`` they are folded as one bounded list per row. Up to there no list is kept:
    the j-th largest of a prefix is ``max over m of least(v_m, (j-1)-th largest
    before m)``, so each rank is one more running ``max`` window over the
    previous rank. Buckets are merged the same way:
    the j-th largest of two multisets A and B is ``max over i of
    least(A_i, B_(j-i))``."""
    keys = ["id"]
    if k > MOST_RANKS:
        levels = readings.where(F.col("vc").isNotNull()).select("id", "seq", "vc")
        return running_fold(levels, keys, "seq", largest_values("vc", k), "top", n_buckets).select("id", "seq", "top")
    r = levelled_readings(readings, keys, n_buckets)
    frame = running(keys, ORDER)
    w = keyed_window(keys, ORDER)
    local = r.withColumn("_l1", F.max("vc").over(frame))
    for j in range(2, k + 1):
        before = F.lag(f"_l{j - 1}").over(w)
        local = local.withColumn(f"_l{j}", F.max(_strict_least(F.col("vc"), before)).over(frame))

    summary = summarised(local, keys).agg(*[F.max(f"_l{j}").alias(f"_b{j}") for j in range(1, k + 1)])
    carry = summary.withColumn("_p1", F.max("_b1").over(earlier_buckets(keys)))
    for j in range(2, k + 1):
        terms = [F.col(f"_b{j}")] + [_strict_least(F.col(f"_b{j - i}"), F.col(f"_p{i}")) for i in range(1, j)]
        carry = carry.withColumn(f"_q{j}", F.greatest(*terms) if len(terms) > 1 else terms[0])
        carry = carry.withColumn(f"_p{j}", F.max(f"_q{j}").over(earlier_buckets(keys)))
    carry = carry.select(*keys, BUCKET, *[f"_p{j}" for j in range(1, k + 1)])

    out = attach_carry(local, carry, keys)
    ranks = []
    for j in range(1, k + 1):
        terms = [F.col(f"_p{j}"), F.col(f"_l{j}")]
        terms += [_strict_least(F.col(f"_p{i}"), F.col(f"_l{j - i}")) for i in range(1, j)]
        ranks.append(F.greatest(*terms))
    top = F.filter(F.array(*ranks), lambda x: x.isNotNull())
    return out.select("id", "seq", top.alias("top"))


def count_window_tumbling(readings: DataFrame, size: int = 5, n_buckets: int | None = None) -> DataFrame:
    """``id, window_no, n, seqs, vcs`` for each complete group of ``size``
    consecutive readings of a sensor, numbered from 0; an incomplete last group never fires."""
    full = count_window_sliding(readings, size, size, n_buckets)
    return full.withColumn("window_no", F.col("window_no") - 1)


def count_window_sliding(readings: DataFrame, size: int = 5, slide: int = 2,
                         n_buckets: int | None = None) -> DataFrame:
    """``id, window_no, n, seqs, vcs``: at every ``slide``-th reading of a
    sensor, its last ``size`` readings or fewer.

    Each bucket carries its last readings over to the next ones. Every bucket of a sensor
    has a reading, so the ``size`` buckets before one hold all that its windows reach."""
    keys = ["id"]
    r = levelled_readings(readings, keys, n_buckets)
    last = F.collect_list(F.struct("seq", "vc")).over(keyed_window(keys, ORDER).rowsBetween(1 - size, 0))
    local = r.withColumn("_ln", F.count(F.lit(1)).over(running(keys, ORDER))).withColumn("_last", last)
    summary = summarised(local, keys).agg(F.max("_ln").alias("_bn"), F.max_by("_last", "seq").alias("_blast"))
    before = F.flatten(F.collect_list("_blast").over(earlier_buckets(keys).rowsBetween(-size, -1)))
    carry = summary.select(*keys, BUCKET, F.sum("_bn").over(earlier_buckets(keys)).alias("_cn"),
                           F.reverse(F.slice(F.reverse(before), 1, size)).alias("_clast"))
    k = F.coalesce("_cn", F.lit(0)) + F.col("_ln")
    out = attach_carry(local, carry, keys).withColumn("_k", k).where(F.col("_k") % slide == 0)
    n, reached = F.least(F.col("_k"), F.lit(size)).cast("int"), F.coalesce(F.concat("_clast", "_last"), "_last")
    out = out.select("id", (F.col("_k") / slide).cast("long").alias("window_no"), n.alias("n"),
                     F.slice(reached, F.size(reached) - n + 1, n).alias("_rows"))
    return out.select("id", "window_no", "n", F.col("_rows.seq").alias("seqs"), F.col("_rows.vc").alias("vcs"))
