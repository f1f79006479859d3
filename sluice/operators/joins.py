"""Inner joins of two keyed tick streams: by reference, by shared window, by
time interval, and by interval in arrival order with late rows set aside.

Copies of a tick (same ``seq``) count once on each side. Duplicated keys
multiply, as inner joins do; the adaptive planner splits a skewed join
partition across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.lateness import with_prior_max


def history_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """``ref, left_seq, right_seq, left_name, right_name, val``: every left tick
    paired with every right tick of the same reference."""
    l = left.dropDuplicates(["seq"]).select("ref", F.col("seq").alias("left_seq"), F.col("name").alias("left_name"))
    r = right.dropDuplicates(["seq"]).select("ref", F.col("seq").alias("right_seq"),
                                             F.col("name").alias("right_name"), "val")
    return l.join(r, "ref", "inner").select("ref", "left_seq", "right_seq", "left_name", "right_name", "val")


def salted_join(left: DataFrame, right: DataFrame, key: str, per_task: int = 1_000_000) -> DataFrame:
    """The inner join on ``key`` for a ``left`` side in which a few keys may hold most rows.

    Keys with more than ``per_task`` rows are found first; there are at most the number of rows divided by it.
    Their rows are spread over as many buckets as they need, and only their partners on the right are copied
    to each of these. Other rows aren't copied. A row's bucket follows from its values, so that a repeated task
    gives the same; rows that are equal in all columns stay together."""
    busy = left.groupBy(F.col(key).alias("_busy")).count().where(F.col("count") > per_task).select(
        "_busy", F.ceil(F.col("count") / per_task).cast("int").alias("_buckets"))

    def with_buckets(df: DataFrame) -> DataFrame:
        return df.join(busy, F.col(key) == F.col("_busy"), "left").withColumn("_buckets", F.coalesce("_buckets", F.lit(1))).drop("_busy")

    spread = with_buckets(left).withColumn("_bucket", F.pmod(F.xxhash64(*left.columns), F.col("_buckets")).cast("int")).drop("_buckets")
    copied = with_buckets(right).withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))).drop("_buckets")
    return spread.join(copied, [key, "_bucket"]).drop("_bucket")


def window_join(left: DataFrame, right: DataFrame, size_s: int = 5) -> DataFrame:
    """``key, window_start, left_seq, right_seq, left_ts, right_ts``: ticks of
    one key that fall in the same tumbling event-time window. The window is
    part of the join key, so a hot key spreads over its windows."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.dropDuplicates(["seq"]).select(
            "key", (F.col("ts") - F.pmod(F.col("ts"), F.lit(size_s))).alias("_w"),
            F.col("seq").alias(f"{name}_seq"), F.col("ts").alias(f"{name}_ts"))
    j = side(left, "left").join(side(right, "right"), ["key", "_w"], "inner")
    return j.select("key", F.timestamp_seconds("_w").alias("window_start"),
                    "left_seq", "right_seq", "left_ts", "right_ts")


def interval_pairs(left: DataFrame, right: DataFrame, lower_s: int = -2, upper_s: int = 2,
                   carried: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of one key with ``left.ts + lower <= right.ts <= left.ts + upper``.

    Both inputs carry ``key, seq, ts``; ``carried`` names more columns of the right one. Time is cut into buckets as wide as the
    interval; a left row is copied to the (at most two) buckets its interval
    touches and each right row sits in one, so every pair meets exactly once
    in an equi-join on (key, bucket) and a hot key spreads over its buckets."""
    width = max(1, upper_s - lower_s)
    first = F.floor((F.col("ts") + lower_s) / width).cast("long")
    last = F.floor((F.col("ts") + upper_s) / width).cast("long")
    l = left.select("key", F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"),
                    F.explode(F.sequence(first, last)).alias("_b"))
    r = right.select("key", F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"),
                     F.floor(F.col("ts") / width).cast("long").alias("_b"), *carried)
    j = l.join(r, ["key", "_b"], "inner").where(
        (F.col("right_ts") >= F.col("left_ts") + lower_s) & (F.col("right_ts") <= F.col("left_ts") + upper_s))
    return j.select("key", "left_seq", "right_seq", "left_ts", "right_ts", *carried)


def interval_join(left: DataFrame, right: DataFrame, lower_s: int = -2, upper_s: int = 2) -> DataFrame:
    """``key, left_seq, right_seq, left_ts, right_ts`` for ticks of one key at
    most the given bounds apart (both bounds inclusive), however late."""
    return interval_pairs(left.dropDuplicates(["seq"]), right.dropDuplicates(["seq"]), lower_s, upper_s)


def request_answers(requests: DataFrame, answers: DataFrame, timeout_s: int = 5) -> DataFrame:
    """``left_seq, ref, key, right_seq, wait_s, answered``: each request with the first
    answer of its reference that came at most ``timeout_s`` after it.

    Requests of one reference and second share their answer, and only the first answer of
    a second can be it. So the join meets one row per reference and second on each side,
    however often a reference is used."""
    r = requests.dropDuplicates(["seq"]).select("seq", "ref", "key", "ts")
    asked = r.select(F.col("ref").alias("key"), "ts", F.col("ts").alias("seq")).distinct()
    first = answers.groupBy(F.col("ref").alias("key"), "ts").agg(F.min("seq").alias("seq"))
    best = (interval_pairs(asked, first, 0, timeout_s).groupBy("key", "left_ts")
            .agg(F.min(F.struct("right_ts", "right_seq")).alias("_best"))
            .select(F.col("key").alias("_ref"), F.col("left_ts").alias("_ts"), "_best"))
    return r.join(best, (F.col("ref") == F.col("_ref")) & (F.col("ts") == F.col("_ts")), "left").select(
        F.col("seq").alias("left_seq"), "ref", "key", F.col("_best.right_seq").alias("right_seq"),
        (F.col("_best.right_ts") - F.col("ts")).alias("wait_s"), F.col("_best").isNotNull().alias("answered"))


def merged_ticks(left: DataFrame, right: DataFrame) -> DataFrame:
    """``side, seq, key, ts, ref, ingest_time`` of both sides (0: left, 1: right)."""
    cols = ["seq", "key", "ts", "ref", "ingest_time"]
    return left.select(F.lit(0).alias("side"), *cols).unionByName(right.select(F.lit(1).alias("side"), *cols))


def with_joint_mark(both: DataFrame, left_delay_s: int = 2, right_delay_s: int = 3, n_buckets: int | None = None,
                    earlier: tuple[int | None, int | None] = (None, None)) -> DataFrame:
    """The distinct rows of :func:`merged_ticks` with the joint watermark ``mark`` that each met.

    Both sides are merged by ``ingest_time``, left before right, then ``seq``. Each side's
    watermark is its largest ``ts`` so far minus its delay; the joint one is the smaller, and null
    until both sides have a row. ``earlier``: the largest ``ts`` of each side before all of these rows."""
    largest = [F.when(F.col("side") == side, F.col("ts")) for side in (0, 1)]
    marked = with_prior_max(both, {"_lmax": largest[0], "_rmax": largest[1]}, F.unix_micros("ingest_time"),
                            ["ingest_time", "side", "seq"], dedupe_on=["side", "seq"], n_buckets=n_buckets)
    lmax, rmax = (F.greatest(c, F.lit(e).cast("long")) for c, e in zip(("_lmax", "_rmax"), earlier))
    mark = F.when(lmax.isNotNull() & rmax.isNotNull(), F.least(lmax - left_delay_s, rmax - right_delay_s))
    return marked.withColumn("mark", mark).drop("_lmax", "_rmax")


def with_joint_lateness(left: DataFrame, right: DataFrame, left_delay_s: int = 2, right_delay_s: int = 3,
                        n_buckets: int | None = None) -> DataFrame:
    """``side, seq, key, ts, late``: the distinct rows of both sides, and whether each is older
    than the joint watermark that it met."""
    marked = with_joint_mark(merged_ticks(left, right), left_delay_s, right_delay_s, n_buckets)
    return marked.select("side", "seq", "key", "ts", F.coalesce(F.col("ts") < F.col("mark"), F.lit(False)).alias("late"))


def interval_join_with_late(marked: DataFrame, lower_s: int = -2, upper_s: int = 2) -> DataFrame:
    """``kind, left_seq, right_seq, key``: the interval join in arrival order, from the rows
    of :func:`with_joint_lateness`.

    Late rows (kind ``left_late`` or ``right_late``) join nothing; the others pair as in
    :func:`interval_join` (kind ``pair``). ``marked`` is read three times, so it is best
    stored first."""
    on_time = marked.where("not late")
    pairs = interval_pairs(on_time.where("side = 0"), on_time.where("side = 1"), lower_s, upper_s)
    late_rows = marked.where("late").select(
        F.when(F.col("side") == 0, "left_late").otherwise("right_late").alias("kind"),
        F.when(F.col("side") == 0, F.col("seq")).alias("left_seq"),
        F.when(F.col("side") == 1, F.col("seq")).alias("right_seq"), "key")
    return pairs.select(F.lit("pair").alias("kind"), "left_seq", "right_seq", "key").unionByName(late_rows)


def merge_tick_streams(left: DataFrame, right: DataFrame) -> DataFrame:
    """``side, seq, key, ts, ref, name, val``: both tick streams in one common
    shape, each through its own projection; nothing is joined."""
    cols = ["seq", "key", "ts", "ref", "name"]
    l = left.dropDuplicates(["seq"]).select(F.lit("left").alias("side"), *cols, F.lit(None).cast("int").alias("val"))
    r = right.dropDuplicates(["seq"]).select(F.lit("right").alias("side"), *cols, "val")
    return l.unionByName(r)
