"""Running folds of the caller's own: any associative way to reduce a key's rows, in order.

A fold says what one row gives and how two neighbouring stretches of rows become one, both as
Column expressions. The prefix of every row is then found by doubling: after the first pass a row
knows the fold of the last 2 rows, then of 4, of 8 and so on, with one lag each. As in
:mod:`sluice.operators.prefix`, keys are cut into buckets by order, and what earlier buckets carry in
is folded over one row per bucket. So a busy key is spread over many tasks, without Python."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.prefix import BUCKET, add_order_buckets, attach_carry, clustered, keyed_window, summarised


class Fold(NamedTuple):
    """``one``: what a single row gives, never null. ``merge(a, b)``: what a stretch of rows that gave ``a`` and
    the next one that gave ``b`` give together. It must be associative; it needn't be commutative."""

    one: Column
    merge: Callable[[Column, Column], Column]


def latest_and_total(latest: str, total: str) -> Fold:
    """The last row's ``latest`` and the sum of ``total`` as BIGINT, under these names."""
    return Fold(F.struct(F.col(latest).alias(latest), F.col(total).cast("long").alias(total)),
                lambda a, b: F.struct(b[latest].alias(latest), (a[total] + b[total]).alias(total)))


def largest_values(value: str, k: int) -> Fold:
    """The ``k`` largest values, descending, duplicates kept."""
    return Fold(F.array(value), lambda a, b: F.slice(F.sort_array(F.concat(a, b), asc=False), 1, k))


def climb(value: str) -> Fold:
    """``base``: the first value of the current climb, an unbroken run of rows of which none is lower than the
    one before. The rest is what merging takes: the first and last value, and whether there was a fall."""
    v = F.col(value).cast("long")

    def merge(a: Column, b: Column) -> Column:
        restarts = b["fell"] | (b["first"] < a["last"])
        return F.struct(a["first"].alias("first"), b["last"].alias("last"),
                        F.when(restarts, b["base"]).otherwise(a["base"]).alias("base"), (a["fell"] | restarts).alias("fell"))

    return Fold(F.struct(v.alias("first"), v.alias("last"), v.alias("base"), F.lit(False).alias("fell")), merge)


def _joined(fold: Fold, before: Column, state: Column) -> Column:
    return F.when(before.isNull(), state).otherwise(fold.merge(before, state))


def _scan(df: DataFrame, state: str, fold: Fold, window: Window, longest: int) -> DataFrame:
    """Fold ``state`` over the rows of each part of ``window``, of which none has more than ``longest``."""
    reach = 1
    while reach < longest:
        df = df.withColumn("_before", F.lag(state, reach).over(window))
        df = df.withColumn(state, _joined(fold, F.col("_before"), F.col(state))).drop("_before")
        reach *= 2
    return df


def running_fold(df: DataFrame, keys: list[str], order: str, fold: Fold, name: str = "state",
                 n_buckets: int | None = None) -> DataFrame:
    """Each row with the fold of its key's rows up to and including itself, in column ``name``.

    ``order`` is a numeric column; rows of a key that are equal in it are copies and count once."""
    rows = add_order_buckets(df, F.col(order), n_buckets, keys)
    sizes = rows.groupBy(*keys, BUCKET).count().groupBy(BUCKET).agg(F.max("count").alias("n"))
    longest, buckets = sizes.agg(F.max("n"), F.count(F.lit(1))).first()
    rows = clustered(rows, keys).dropDuplicates([*keys, BUCKET, order]).withColumn(name, fold.one)
    rows = _scan(rows, name, fold, keyed_window(keys, [order]), longest or 0)
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = _scan(summarised(rows, keys).agg(F.max_by(name, order).alias("_carry")), "_carry", fold, by_bucket, buckets)
    carry = carry.withColumn("_carry", F.lag("_carry").over(by_bucket))
    out = attach_carry(rows, carry, keys)
    return out.withColumn(name, _joined(fold, F.col("_carry"), F.col(name))).drop("_carry", BUCKET)


def window_fold(df: DataFrame, keys: list[str], order: str, fold: Fold, time: Column, size_s: int = 10,
                name: str = "state", n_buckets: int | None = None) -> DataFrame:
    """``<keys>, window_start, window_end, <name>``: the fold of a key's rows in each tumbling window of ``time``."""
    rows = df.withColumn("_w", F.window(time, f"{int(size_s)} seconds"))
    folded = running_fold(rows, [*keys, "_w"], order, fold, name, n_buckets)
    return folded.groupBy(*keys, "_w").agg(F.max_by(name, order).alias(name)).select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), name)
