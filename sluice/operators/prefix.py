"""Two-level prefix scans in arrival order that do not put a key in one task.

A running value per key (a total, a count, the previous reading) is
sequential by nature. Sorting each key's rows in one task would let a hot key,
which may hold a third of a table, decide the job's run time. Instead rows are
cut into buckets by ranges of their order value and partitioned by
``(key, bucket)``:

1. within a bucket, a window gives the running value over the bucket's rows;
2. one summary row per ``(key, bucket)`` is aggregated;
3. a window over the small summary gives what all earlier buckets carry in;
4. the carry is joined back on ``(key, bucket)`` and combined with step 1.

Only busy keys are cut, of which there can't be many. All rows of another key are in
one bucket, ``WHOLE``, into which nothing is carried. So the summary's size depends on the
number of buckets and not on the number of keys, and it is broadcast back."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import shuffle_partitions, tasks_for

BUCKET = "_bucket"
#: The bucket of keys that aren't cut.
WHOLE = -1


def random_values(df: DataFrame, value: Column, key: Column, size: int) -> DataFrame:
    """``value, key`` of at most ``size`` random rows whose value isn't null, however many rows there are. ``rows``
    says for how many rows each of them stands.

    Each row draws one of ``size`` lots, and of each lot one row stays. Tasks settle this among their own rows
    first, and lots are spread over tasks, so no task sees more than a share of what the others found."""
    drawn = df.select(value.alias("value"), key.alias("key"), (F.rand(7) * size).alias("draw")).where(F.col("value").isNotNull())
    return drawn.groupBy(F.floor("draw").alias("lot")).agg(
        F.min_by("value", "draw").alias("value"), F.min_by("key", "draw").alias("key"), F.count(F.lit(1)).alias("rows")).drop("lot")


def add_order_buckets(df: DataFrame, order: Column, n_buckets: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """Add a bucket number that is monotone in ``order`` (a numeric column).

    There are ``n_buckets`` of them, 0 and on (default: the shuffle partition
    count, or more where there are many rows). They are cut at quantiles of a random sample of ``order``, so that a stray
    value or a burst doesn't put most rows in one; only the sample comes back to the driver.

    With ``keys``, only keys that have over half a bucket's rows by that sample are cut, at most two for each bucket.
    The rows of others get ``WHOLE``. The order is kept within each key, and the sample only steers the balance.

    The column's metadata says how many tasks the rows need, for :func:`clustered`."""
    n = int(n_buckets or shuffle_partitions(df.sparkSession))
    key = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
    found = random_values(df, order.cast("double"), key, max(10_000, 40 * n)).agg(
        F.sort_array(F.collect_list("value")), F.collect_list("key"), F.sum("rows")).first()
    sample, tasks = found[0], tasks_for(found[2] or 0)
    n = n if n_buckets else max(n, tasks)
    cuts = sorted({sample[i * len(sample) // n] for i in range(1, n)}) if sample else []
    bucket = F.lit(0)
    if cuts:
        place = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_at", outputCol="_in", handleInvalid="keep")
        df, bucket = place.transform(df.withColumn("_at", order.cast("double"))), F.col("_in").cast("int")
    if keys:
        busy = [k for k, rows in Counter(found[1]).items() if 2 * n * rows > len(sample)]
        bucket = F.when(key.isin(busy), bucket).otherwise(WHOLE)
    return df.withColumn(BUCKET, bucket.alias(BUCKET, metadata={"tasks": tasks})).drop("_at", "_in")


def summarised(df: DataFrame, keys: list[str]):
    """The rows of keys that are cut, grouped by key and bucket."""
    return df.where(F.col(BUCKET) != WHOLE).groupBy(*keys, BUCKET)


def keyed_window(keys: list[str], order: list) -> Window:
    """Rows of one key and bucket, in arrival order."""
    return Window.partitionBy(*keys, BUCKET).orderBy(*order)


def running(keys: list[str], order: list, inclusive: bool = True):
    """Frame from the bucket's first row to the current row (or the one before)."""
    return keyed_window(keys, order).rowsBetween(Window.unboundedPreceding,
                                                 Window.currentRow if inclusive else -1)


def earlier_buckets(keys: list[str]):
    """Frame over the summary: every earlier bucket of the same key."""
    w = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    return w.rowsBetween(Window.unboundedPreceding, -1)


def attach_carry(df: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row to what earlier buckets of its key carry in, null if there are none.

    The carry is small, see :func:`summarised`, and is broadcast, so the rows stay where they
    are. The keys match null-safely, so a null key keeps its carry."""
    on = [*keys, BUCKET]
    renamed = F.broadcast(carry.select(*[F.col(c).alias(f"_k_{c}") if c in on else F.col(c) for c in carry.columns]))
    cond = [df[c].eqNullSafe(renamed[f"_k_{c}"]) for c in on]
    return df.join(renamed, cond, "left").drop(*[f"_k_{c}" for c in on])


def clustered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition by key and bucket once; the windows, the summary
    aggregate and the copy removal all reuse this partitioning. Without a key
    each bucket gets a partition of its own, where hashing would put several
    in one and leave others empty.

    The adaptive planner merges partitions until each core has one. Many rows therefore get
    a fixed number of partitions, so that tasks become more and not larger."""
    tasks = df.schema[BUCKET].metadata.get("tasks", 0)
    if not keys:
        return df.repartitionById(max(tasks, shuffle_partitions(df.sparkSession)), F.col(BUCKET))
    by = [*[F.col(k) for k in keys], F.col(BUCKET)]
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*by)
    return df.repartition(max(tasks, shuffle_partitions(df.sparkSession)), *by)


def with_last(df: DataFrame, keys: list[str], value: Column, bucket_by: Column, order: list[str], name: str,
              inclusive: bool = False, dedupe_on: list[str] | None = None, n_buckets: int | None = None) -> DataFrame:
    """Add, as column ``name``, the last ``value`` that isn't null among the key's rows before each row in
    ``order`` (or up to and including it). ``bucket_by`` never decreases along ``order``, and
    ``dedupe_on`` names columns that identify copies of a row, which are removed."""
    rows = clustered(add_order_buckets(df, bucket_by, n_buckets, keys), keys)
    if dedupe_on:
        rows = rows.dropDuplicates([*keys, BUCKET, *dedupe_on])
    rows = rows.withColumn("_value", value)
    local = rows.withColumn("_near", F.last("_value", ignorenulls=True).over(running(keys, order, inclusive)))
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    carry = summarised(rows, keys).agg(F.max_by("_value", place).alias("_bucket_last")).select(
        *keys, BUCKET, F.last("_bucket_last", ignorenulls=True).over(earlier_buckets(keys)).alias("_far"))
    out = attach_carry(local, carry, keys)
    return out.withColumn(name, F.coalesce("_near", "_far")).drop("_value", "_near", "_far", BUCKET)
