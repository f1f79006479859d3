"""Streaming jobs: each builds a streaming DataFrame and starts it against a
sink and a checkpoint folder given by the caller.

Sinks are idempotent per micro-batch: append-mode results go to Spark's file
sink, whose manifest commits each batch exactly once; update-mode and
multi-output results go through ``foreachBatch`` into a folder per batch id,
so a batch replayed after a restart keeps what it had stored instead of
adding copies."""

from __future__ import annotations

import logging
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.parsing import parse_reading_fields
from sluice.functions.text import line_tokens
from sluice.session import shuffle_partitions, tasks_for
from sluice.sources.sinks import store_batch


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start streams with ``n`` shuffle (and state store) partitions, at least and by
    default one per core of the cluster. A stream keeps the count it started
    with in its checkpoint, so this only matters for a fresh checkpoint."""
    n = max(int(n or 1), spark.sparkContext.defaultParallelism)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 every: str = "10 seconds", fmt: str = "parquet", partitions: int | None = None,
                 **options) -> StreamingQuery:
    """Append a stream to files, committed exactly once through the file sink's manifest."""
    w = (df.writeStream.format(fmt).outputMode("append").option("path", path)
           .option("checkpointLocation", checkpoint))
    for k, v in options.items():
        w = w.option(k, v)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    with state_partitions(df.sparkSession, partitions):
        return w.start()


def start_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", available_now: bool = True,
                  every: str = "10 seconds", partitions: int | None = None) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on every micro-batch."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    with state_partitions(df.sparkSession, partitions):
        return w.start()


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that stores each batch under ``<path>/batch_id=<id>``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, path, batch_id)
    return handle


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Each key's value from the last batch that emitted it. A batch has each key once.

    Many rows get a fixed number of partitions, so that tasks become more and not larger."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    rows, first, last = df.agg(F.count(F.lit(1)), F.min("batch_id"), F.max("batch_id")).first()
    if first == last:
        return df.select(*keys, *cols)
    tasks = tasks_for(rows)
    if tasks > spark.sparkContext.defaultParallelism:
        df = df.repartition(max(tasks, shuffle_partitions(spark)), *keys)
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_last"))
    return g.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def await_done(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---- readings without copies ----------------------------------------------------------

def running_total_updates(readings: DataFrame) -> DataFrame:
    """The cheaper form: each sensor's latest total per micro-batch, from a
    built-in streaming aggregate."""
    r = distinct_readings_stream(readings.where(F.col("vc").isNotNull()))
    return r.groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("total"))


def distinct_readings_stream(readings: DataFrame) -> DataFrame:
    """Copies of a reading (same ``seq``) dropped, however late they come. Every
    ``seq`` stays in the state store, on the executors' disks: forgetting old ones
    by a watermark would also drop late readings that are no copies."""
    return readings.dropDuplicates(["seq"])


def histogram_stream(readings: DataFrame) -> DataFrame:
    """Counts per sensor and level, updated every micro-batch."""
    r = distinct_readings_stream(readings.where(F.col("vc").isNotNull()))
    return r.groupBy("id", "vc").agg(F.count(F.lit(1)).alias("n"))


# ---- windows -------------------------------------------------------------------------

def window_sum_stream(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """Sums per sensor and arrival-time window, updated every micro-batch.
    ``ingest_time`` is stamped once at arrival, so a rerun gives the same sums.
    Windows stay open, so no reading is too late for its window."""
    # Readings that arrive together share the start of their window, so it takes much less room in a shuffle than their times.
    start = F.window("ingest_time", f"{size_s} seconds").getField("start").alias("start")
    r = distinct_readings_stream(readings.where(F.col("vc").isNotNull()).select("seq", "id", "vc", start))
    end = (F.col("start") + F.make_dt_interval(secs=F.lit(size_s))).alias("end")
    g = r.groupBy("id", F.struct("start", end).alias("w")).agg(
        F.sum(F.col("vc").cast("long")).alias("total"))
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")


def tumbling_report_stream(readings: DataFrame, size_s: int = 10, delay_s: int = 3) -> DataFrame:
    """Per sensor and event-time window, released once the watermark (largest
    event time minus ``delay_s``) passes its end; later readings are dropped."""
    r = readings.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", f"{delay_s} seconds")
    g = r.groupBy("id", F.window("event_time", f"{size_s} seconds").alias("w")).agg(
        F.array_sort(F.collect_set("seq")).alias("seqs"))
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.size("seqs").cast("long").alias("n"), "seqs")


def window_top_n_stream(readings: DataFrame, n_top: int = 2, size_s: int = 10, slide_s: int = 5,
                        delay_s: int = 3) -> DataFrame:
    """Top levels per sliding window in two chained aggregations: counts per
    (level, window), then the ``n_top`` best per window, each window released
    once complete."""
    r = (readings.where(F.col("vc").isNotNull())
                 .withColumn("event_time", F.timestamp_seconds("ts"))
                 .withWatermark("event_time", f"{delay_s} seconds").dropDuplicates(["seq", "event_time"]))
    counts = r.groupBy(F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds").alias("w"), "vc").agg(
        F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("w").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("vc")))), 1, n_top)
        .alias("best"))
    return best.select(F.col("w.end").alias("window_end"), F.posexplode("best").alias("pos", "b")).select(
        "window_end", (F.col("pos") + 1).cast("int").alias("rank"), F.col("b.vc").alias("vc"),
        (-F.col("b.neg_n")).alias("n"))


# ---- joins -----------------------------------------------------------------------------

def history_join_stream(left: DataFrame, right: DataFrame) -> DataFrame:
    """Stream-stream join on ``ref`` with no time bound: both sides stay in
    state for ever, so state grows without bound with the input."""
    logging.getLogger("sluice").warning(
        "history join on a stream keeps every row of both sides in state; state grows without bound")
    l = left.dropDuplicates(["seq"]).select("ref", F.col("seq").alias("left_seq"), F.col("name").alias("left_name"))
    r = right.dropDuplicates(["seq"]).select(F.col("ref").alias("_rref"), F.col("seq").alias("right_seq"),
                                             F.col("name").alias("right_name"), "val")
    j = l.join(r, F.col("ref") == F.col("_rref"), "inner")
    return j.select("ref", "left_seq", "right_seq", "left_name", "right_name", "val")


def interval_join_stream(left: DataFrame, right: DataFrame, lower_s: int = -2, upper_s: int = 2,
                         left_delay_s: int = 2, right_delay_s: int = 3) -> DataFrame:
    """Interval join with a watermark per side; Spark drops join state once no
    future row can match it, so state is bounded by time."""
    l = (left.withColumn("lt", F.timestamp_seconds("ts")).withWatermark("lt", f"{left_delay_s} seconds").dropDuplicates(["seq", "lt"])
             .select(F.col("key").alias("lkey"), F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"), "lt"))
    r = (right.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", f"{right_delay_s} seconds").dropDuplicates(["seq", "rt"])
              .select(F.col("key").alias("rkey"), F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"), "rt"))
    # The bucket of time parts a busy key; a left row is copied into each bucket it can match in.
    width = max(1, upper_s - lower_s)
    bucket = F.explode(F.sequence(F.floor((F.col("left_ts") + lower_s) / width), F.floor((F.col("left_ts") + upper_s) / width)))
    l, r = l.withColumn("lbucket", bucket), r.withColumn("rbucket", F.floor(F.col("right_ts") / width))
    cond = ((F.col("lkey") == F.col("rkey")) & (F.col("lbucket") == F.col("rbucket"))
            & (F.col("rt") >= F.col("lt") + F.make_dt_interval(secs=F.lit(lower_s)))
            & (F.col("rt") <= F.col("lt") + F.make_dt_interval(secs=F.lit(upper_s))))
    return l.join(r, cond, "inner").select(F.col("lkey").alias("key"), "left_seq", "right_seq", "left_ts", "right_ts")


# ---- text -----------------------------------------------------------------------------

def word_count_stream(lines: DataFrame) -> DataFrame:
    """Word totals over a stream of lines, updated every micro-batch."""
    return (lines.select(F.explode(line_tokens(F.col("value"))).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


# ---- ingest -------------------------------------------------------------------------------

def quarantine_writer(valid_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: parse landing lines (without copies), store valid readings
    and quarantined lines (with a reason) in folders per batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        f = parse_reading_fields(F.col("value"))
        parsed = batch.select(
            "line_id", "ingest_time", "value", *[f[c].alias(c) for c in ("valid", "reason", "id", "ts", "vc")])
        parsed.persist()
        try:
            store_batch(parsed.where("valid").select("line_id", "id", "ts", "vc", "ingest_time"), valid_path, batch_id)
            store_batch(parsed.where(~F.col("valid")).select("line_id", "value", "reason"), quarantine_path, batch_id)
        finally:
            parsed.unpersist()
    return handle


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Copies of a landing line (same ``line_id``) dropped, however late they come."""
    return lines.dropDuplicates(["line_id"])


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, copies of a (partition, offset) dropped."""
    return records.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])


def first_sent(records: DataFrame, valid: Column) -> DataFrame:
    """``partition, key, value, offset, timestamp``: of ``valid`` records with the same partition, key and value
    the one with the smallest offset, and every other record once. A record is sent on again when one with
    a smaller offset comes later."""
    own = F.when(valid, F.lit(None)).otherwise(F.col("offset"))
    first = records.groupBy("partition", "key", "value", own.alias("own")).agg(F.min(F.struct("offset", "timestamp")).alias("first"))
    return first.select("partition", "key", "value", "first.*")


def random_word_count_stream(spark: SparkSession, rows_per_second: int = 100, seed: int = 7) -> DataFrame:
    """Running word totals over generated lines of four two-letter words."""
    from sluice.sources.generators import random_word_stream
    return word_count_stream(random_word_stream(spark, rows_per_second, seed))
