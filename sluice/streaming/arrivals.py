"""Streams judged in arrival order: window revisions, timers, sessions, silent feeds, late ticks, unanswered requests.

What such a job says about a row depends on all rows before it: on the largest event time so
far, or on the clock. Each micro-batch runs the batch operator over its own rows and over what
earlier ones left open, and leaves in its turn what later rows can still change, and the largest times.
The rest is forgotten. So results don't depend on where the stream is cut, as long as micro-batches come in
arrival order. A micro-batch repeated after a failure finds what it had stored and goes on from there."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.joins import interval_pairs, with_joint_mark
from sluice.operators.lateness import classify_lateness, fired_timers, ingest_deadlines, window_firings
from sluice.operators.sessions import merge_intervals
from sluice.sources.sinks import store_batch


class Tables:
    """Tables under ``base`` with a folder per micro-batch. ``batch_id`` is the current one."""

    def __init__(self, spark: SparkSession, base: str, batch_id: int):
        self.spark, self.base, self.batch_id = spark, base, batch_id

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store what this micro-batch gives, unless it is there already, and read it back."""
        store_batch(df, f"{self.base}/{name}", self.batch_id)
        return self.spark.read.schema(df.schema).parquet(f"{self.base}/{name}/batch_id={self.batch_id}")

    def arrived(self, batch: DataFrame) -> DataFrame:
        """The micro-batch's rows, stored. Every job on the micro-batch itself would go through the stream's state
        again to drop copies, which costs more than the rest."""
        return self.keep(batch, "arrived")

    def first_arrived(self, batch: DataFrame, by: tuple[str, ...] = ("seq",)) -> DataFrame:
        """The micro-batch's rows, stored without copies, which are equal in ``by``. Copies of what earlier ones had
        (same ``seq``) are left out too, however late they come. Only the
        stretch of ``seq`` that the micro-batch covers is looked up, all at once. Streaming state would look up row by row.

        If ``by`` is empty, the micro-batch is stored as it came, for a job that drops the copies in it anyway."""
        rows = self.arrived(batch.dropDuplicates([*by]) if by else batch)
        bounds = rows.agg(F.min("seq"), F.max("seq")).first() if self.batch_id else (None, None)
        if bounds[0] is None:
            return rows
        earlier = self.spark.read.schema("seq long, batch_id long").parquet(f"{self.base}/arrived")
        known = earlier.where((F.col("batch_id") < self.batch_id) & F.col("seq").between(*bounds)).select("seq")
        return rows if known.isEmpty() else self.keep(rows.join(known, "seq", "left_anti"), "new")

    def last(self, name: str, schema: str) -> DataFrame:
        """What the micro-batch before this one kept. Its folder is read by its path, so that the
        number of earlier ones doesn't matter."""
        if self.batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.base}/{name}/batch_id={self.batch_id - 1}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that all micro-batches stored under ``path``; none if there was no micro-batch."""
    try:
        return spark.read.schema(f"{schema}, batch_id long").parquet(path).drop("batch_id")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def after_last(spark: SparkSession, base: str, name: str) -> Tables:
    """The tables as the next micro-batch will find them. ``name``: one that every micro-batch keeps."""
    reached = spark.read.schema("batch_id long").parquet(f"{base}/{name}").agg(F.max("batch_id")).first()[0]
    return Tables(spark, base, 0 if reached is None else reached + 1)


def with_heartbeats(readings: DataFrame) -> DataFrame:
    """A readings stream and, for every second, a row with nothing but the time in ``ingest_time``. So there are
    micro-batches, and time passes, also while no reading arrives."""
    beats = readings.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return readings.unionByName(beats.select(F.col("timestamp").alias("ingest_time")), allowMissingColumns=True)


# ---- windows that fire again for late readings ------------------------------------------

FIRINGS = "id string, _wstart long, revision int, n long, seqs array<long>"
TOO_LATE = "seq long, id string, ts long, vc int, window_end timestamp"


def revisions_writer(base: str, size_s: int = 10, delay_s: int = 3, grace_s: int = 2) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler for readings: each firing of a sensor's window goes to
    ``<base>/out``, readings that come after the grace period to ``<base>/too_late``.

    A window is kept until the largest event time less ``delay_s`` reaches its end and grace."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(batch.sparkSession, base, batch_id)
        before = tables.last("marks", "ts long").agg(F.max("ts")).first()[0]
        arrived = tables.first_arrived(batch.select("id", "seq", "ts", "vc"), by=())
        judged = classify_lateness(arrived, size_s, delay_s, grace_s, earlier=before)
        new = tables.keep(judged.select("id", "seq", "ts", "vc", "_wstart", "lateness"), "judged")
        latest = tables.keep(new.select("ts").unionByName(tables.last("marks", "ts long")).agg(F.max("ts").alias("ts")), "marks").first()[0]
        end = F.col("_wstart") + size_s
        tables.keep(new.where("lateness = 'too_late'").select("seq", "id", "ts", "vc", F.timestamp_seconds(end).alias("window_end")), "too_late")

        still_open = tables.last("open", "id string, _wstart long, seq long, lateness string")
        known = still_open.withColumn("fresh", F.lit(False)).unionByName(
            new.where("lateness <> 'too_late'").select("id", "_wstart", "seq", "lateness", F.lit(True).alias("fresh")))
        mark = F.lit(latest).cast("long") - delay_s
        first = F.col("cause").isNull() & (end <= mark) & F.coalesce(end > F.lit(before).cast("long") - delay_s, F.lit(True))
        fired = window_firings(known, "fresh").where(first | F.col("cause"))
        tables.keep(fired.select("id", "_wstart", F.col("revision").cast("int").alias("revision"), "n", "seqs"), "out")
        tables.keep(known.drop("fresh").where(F.coalesce(end + grace_s > mark, F.lit(True))), "open")
    return handle


# ---- timers -----------------------------------------------------------------------------------

TIMER = "id string, deadline long, setter long"


def first_arrivals(readings: DataFrame) -> DataFrame:
    """``id, ts, seq`` of each sensor's first reading of a second. In update mode a repeated second comes again,
    with its old ``seq``."""
    return readings.groupBy("id", "ts").agg(F.min("seq").alias("seq"))


def deadlines_writer(base: str, after_s: int = 5, delay_s: int = 3) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler for :func:`first_arrivals`: each sensor's timers, ``after_s`` past its readings' times, go to
    ``<base>/out`` when the largest event time so far is more than ``delay_s`` past them. Only timers
    that haven't fired are kept."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(batch.sparkSession, base, batch_id)
        latest, seen = tables.last("marks", "ts long, seq long").first() or (None, None)
        new = tables.arrived(batch.where(F.coalesce(F.col("seq") > F.lit(seen).cast("long"), F.lit(True))))
        marks = new.select("ts", "seq").unionByName(tables.last("marks", "ts long, seq long"))
        tables.keep(marks.agg(F.max("ts").alias("ts"), F.max("seq").alias("seq")), "marks")
        # What was reached before lets a timer fire at once, which is after the reading that sets it.
        before = tables.spark.createDataFrame([(latest, -1)] if latest is not None else [], "ts long, seq long")
        timers = tables.last("timers", TIMER).unionByName(
            new.select("id", (F.col("ts") + after_s).alias("deadline"), F.col("seq").alias("setter")))
        judged = tables.keep(fired_timers(timers, new.select("ts", "seq").unionByName(before), delay_s), "judged")
        tables.keep(judged.where("fired_after_seq is not null").select("id", "deadline", "fired_after_seq"), "out")
        tables.keep(judged.where("fired_after_seq is null").select("id", "deadline", "setter"), "timers")
    return handle


CLOCK_TIMER = "id string, fire_at timestamp"


def clock_timers_writer(base: str, after_s: int = 5) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler for readings with heartbeats, of which a sensor has one per instant: its timers, ``after_s``
    past each arrival, go to ``<base>/out`` once the clock has reached them. The clock is the latest arrival or
    heartbeat. Only timers that haven't fired are kept."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(batch.sparkSession, base, batch_id)
        batch = tables.arrived(batch.select("id", "seq", "ingest_time"))
        times = batch.select(F.col("ingest_time").alias("at")).unionByName(tables.last("clock", "at timestamp"))
        now = tables.keep(times.agg(F.max("at").alias("at")), "clock").first()[0]
        new = ingest_deadlines(batch.where("seq is not null"), after_s)
        timers = tables.keep(tables.last("waiting", CLOCK_TIMER).unionByName(new), "timers")
        due = F.coalesce(F.col("fire_at") <= F.lit(now).cast("timestamp"), F.lit(False))
        tables.keep(timers.where(due), "out")
        tables.keep(timers.where(~due), "waiting")
    return handle


# ---- sessions and silent feeds -------------------------------------------------------------

SESSION = "id string, session_start timestamp, session_end timestamp, n long"


def _merged_sessions(tables: Tables, batch: DataFrame, key: str, gap: Column) -> tuple[DataFrame, Column, Column]:
    """The sessions that ``batch`` and what was kept of earlier ones make, and the latest arrival
    before and after it. Each row lasts ``gap`` seconds; without a key or a positive gap it only moves the clock."""
    # Heartbeats have no seq and differ in their time.
    batch = tables.first_arrived(batch.select("seq", F.col(key).alias("id"), "ingest_time", gap.alias("gap")), ("seq", "ingest_time"))
    clocks = tables.last("clock", "at timestamp")
    before = F.lit(clocks.agg(F.max("at")).first()[0]).cast("timestamp")
    now = tables.keep(batch.select(F.col("ingest_time").alias("at")).unionByName(clocks).agg(F.max("at").alias("at")), "clock").first()[0]
    length = F.make_dt_interval(secs=F.col("gap").cast("decimal(18,6)"))
    rows = batch.where("id is not null and gap > 0").select(
        "id", F.col("ingest_time").alias("session_start"), (F.col("ingest_time") + length).alias("session_end"), F.lit(1).cast("long").alias("n"))
    every = tables.last("open", SESSION).unionByName(rows)
    merged = merge_intervals(every, "id", F.col("session_start"), F.col("session_end"), dedupe_on=None, count=F.col("n"))
    return tables.keep(merged, "sessions"), before, F.lit(now).cast("timestamp")


def sessions_writer(base: str, gap: Column) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler for readings: each sensor's sessions by arrival go to
    ``<base>/out`` once any reading has arrived after their end. ``gap``: seconds that a reading keeps its
    session open, a number or a column of the reading."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(batch.sparkSession, base, batch_id)
        sessions, _, now = _merged_sessions(tables, batch, "id", gap)
        over = F.coalesce(F.col("session_end") < now, F.lit(False))
        tables.keep(sessions.where(over), "out")
        tables.keep(sessions.where(~over), "open")
    return handle


ALARMS = "source string, at timestamp, event string, last_seen timestamp"


def silence_writer(base: str, timeout_s: int = 5) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler for readings: an alarm goes to ``<base>/out`` when a feed has sent
    nothing for over ``timeout_s``, and a note when it is back.

    A feed's readings form sessions that last as long as it isn't silent. Of each feed only the last is kept."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(batch.sparkSession, base, batch_id)
        sessions, before, now = _merged_sessions(tables, batch, "source", F.lit(timeout_s))
        ended = F.lag("session_end").over(Window.partitionBy("id").orderBy("session_start"))
        sessions = sessions.withColumn("ended", ended)
        timeout = F.make_dt_interval(secs=F.lit(timeout_s))
        silent = sessions.where((F.col("session_end") < now) & F.coalesce(F.col("session_end") >= before, F.lit(True))).select(
            F.col("id").alias("source"), F.col("session_end").alias("at"), F.lit("silent").alias("event"), (F.col("session_end") - timeout).alias("last_seen"))
        resumed = sessions.where("ended is not null").select(
            F.col("id").alias("source"), F.col("session_start").alias("at"), F.lit("resumed").alias("event"), (F.col("ended") - timeout).alias("last_seen"))
        tables.keep(silent.unionByName(resumed), "out")
        last = F.max(F.struct("session_start", "session_end", "n")).alias("last")
        tables.keep(sessions.groupBy("id").agg(last).select("id", "last.*"), "open")
    return handle


# ---- two streams in one order of arrival ----------------------------------------------------

TICK = "side int, seq long, key string, ts long, ref long, ingest_time timestamp"


class TickJob(NamedTuple):
    """``step(rows, waiting, latest)`` judges ``rows``, which have the joint watermark ``mark`` that they met. ``waiting``
    are earlier rows that it chose to keep, and ``latest`` is the watermark after all of them. It returns
    its results, with the columns ``out``, and which rows to keep, with their ``mark``."""

    step: Callable[[DataFrame, DataFrame, Column], tuple[DataFrame, DataFrame]]
    out: str
    left_delay_s: int = 2
    right_delay_s: int = 3


def _judge(job: TickJob, rows: DataFrame, waiting: DataFrame, earlier: tuple[int | None, int | None]) -> tuple:
    marked = with_joint_mark(rows, job.left_delay_s, job.right_delay_s, earlier=earlier)
    found = rows.agg(*[F.max(F.when(F.col("side") == side, F.col("ts"))) for side in (0, 1)]).first()
    largest = tuple(max((t for t in pair if t is not None), default=None) for pair in zip(found, earlier))
    latest = None if None in largest else min(largest[0] - job.left_delay_s, largest[1] - job.right_delay_s)
    return marked, lambda judged: job.step(judged, waiting, F.lit(latest).cast("long")), largest


def ticks_writer(job: TickJob, base: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler for both tick streams in one (see ``operators.joins.merged_ticks``), without copies.

    The two may be cut at different times. Rows therefore wait until both streams have got past their
    arrival; what still waits when the input ends is judged by :func:`read_ticks`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(batch.sparkSession, base, batch_id)
        batch = tables.arrived(batch)
        reached = batch.groupBy("side").agg(F.max("ingest_time").alias("at")).unionByName(tables.last("reached", "side int, at timestamp"))
        reached = tables.keep(reached.groupBy("side").agg(F.max("at").alias("at")), "reached")
        sides, at = reached.agg(F.count(F.lit(1)), F.min("at")).first()
        ready = F.col("ingest_time") < F.lit(at if sides == 2 else None).cast("timestamp")
        arrived = tables.last("early", TICK).unionByName(batch)
        tables.keep(arrived.where(~F.coalesce(ready, F.lit(False))), "early")

        earlier = tuple(tables.last("largest", "lmax long, rmax long").first() or (None, None))
        waiting = tables.last("waiting", f"{TICK}, mark long")
        marked, step, largest = _judge(job, arrived.where(ready), waiting, earlier)
        tables.keep(tables.spark.createDataFrame([largest], "lmax long, rmax long"), "largest")
        out, kept = step(tables.keep(marked, "judged"))
        tables.keep(out, "out")
        tables.keep(kept.select(*waiting.columns), "waiting")
    return handle


def read_ticks(spark: SparkSession, job: TickJob, base: str) -> DataFrame:
    """All results so far, also those of rows that wait for the other stream, as if the input ended
    here. The latter aren't stored, so the stream can go on."""
    tables = after_last(spark, base, "reached")
    earlier = tuple(tables.last("largest", "lmax long, rmax long").first() or (None, None))
    marked, step, _ = _judge(job, tables.last("early", TICK), tables.last("waiting", f"{TICK}, mark long"), earlier)
    return read_batches(spark, f"{base}/out", job.out).unionByName(step(marked)[0])


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where("side = 0"), rows.where("side = 1")


def late_interval_join(lower_s: int = -2, upper_s: int = 2) -> TickJob:
    """The interval join in arrival order; rows older than the joint watermark join nothing and go to a late output per side."""
    def step(rows: DataFrame, waiting: DataFrame, latest: Column) -> tuple[DataFrame, DataFrame]:
        late = F.coalesce(F.col("ts") < F.col("mark"), F.lit(False))
        on_time = rows.where(~late)
        (new_left, new_right), (old_left, old_right) = _sides(on_time), _sides(waiting)
        pairs = interval_pairs(new_left, new_right.unionByName(old_right.select(*new_right.columns)), lower_s, upper_s).unionByName(
            interval_pairs(old_left, new_right, lower_s, upper_s))
        out = pairs.select(F.lit("pair").alias("kind"), "left_seq", "right_seq", "key").unionByName(rows.where(late).select(
            F.when(F.col("side") == 0, "left_late").otherwise("right_late").alias("kind"), F.when(F.col("side") == 0, F.col("seq")).alias("left_seq"),
            F.when(F.col("side") == 1, F.col("seq")).alias("right_seq"), "key"))
        reach = F.col("ts") + F.when(F.col("side") == 0, upper_s).otherwise(-lower_s)
        return out, on_time.unionByName(waiting.select(*on_time.columns)).where(F.coalesce(reach >= latest, F.lit(True)))

    return TickJob(step, "kind string, left_seq long, right_seq long, key string")


def request_outcomes(timeout_s: int = 5) -> TickJob:
    """Each request (left) as ``answered`` by a right row of its reference, ``timed_out`` once the joint watermark is past its
    deadline, or ``late`` if it was so on arrival."""
    def step(rows: DataFrame, waiting: DataFrame, latest: Column) -> tuple[DataFrame, DataFrame]:
        deadline = F.col("ts") + timeout_s
        late = F.coalesce(F.col("mark") > deadline, F.lit(False))
        requests, answers = _sides(rows.unionByName(waiting.select(*rows.columns)))
        asked = requests.where(~late)
        found = interval_pairs(asked.withColumn("key", F.col("ref").cast("string")), answers.withColumn("key", F.col("ref").cast("string")), 0, timeout_s, ("mark",))
        in_time = F.coalesce(F.col("mark") <= F.col("left_ts") + timeout_s, F.lit(True))
        best = found.where(in_time).groupBy(F.col("left_seq").alias("seq")).agg(F.min("right_seq").alias("right_seq"))
        judged = asked.join(best, "seq", "left")
        over = F.coalesce(latest > deadline, F.lit(False))
        outcome = F.when(F.col("right_seq").isNotNull(), "answered").when(over, "timed_out")
        decided = judged.withColumn("outcome", outcome).where("outcome is not null").select(F.col("seq").alias("left_seq"), "ref", "outcome", "right_seq")
        decided = decided.unionByName(requests.where(late).select(F.col("seq").alias("left_seq"), "ref", F.lit("late").alias("outcome"), F.lit(None).cast("long").alias("right_seq")))
        still_open = judged.where(outcome.isNull()).select(*rows.columns)
        return decided, still_open.unionByName(answers.where(~over))

    return TickJob(step, "left_seq long, ref long, outcome string, right_seq long")
