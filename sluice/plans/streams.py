"""Streaming jobs run over the input folder as a landing folder.

Each job reads its table as a stream with an explicit schema, runs until the
available input is processed, commits to a sink and a checkpoint in a fresh
folder under ``spark.checkpoint.dir``, and returns what the sink holds. Given an
``output`` folder, a job goes on from the checkpoint that an earlier call left
there; ``max_files_per_trigger`` cuts the input into smaller micro-batches.
Started with ``available_now=False`` instead, the same streams run for ever."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import parse_reading_fields
from sluice.operators.lateness import lateness_audit
from sluice.plans.lines import PARSED_LINES
from sluice.session import configure, fresh_dir, tasks_for
from sluice.sources.broker import is_text, keyed_records, text_of, topic_batch_writer, topic_stream, unkeyed_records
from sluice.sources.generators import random_word_line
from sluice.sources.sinks import hourly_text_writer, jdbc_append, make_folder, read_hourly_text, store_batch, write_once
from sluice.sources.tables import landed_rows, stream_table
from sluice.streaming import jobs as J
from sluice.streaming import traces


def _stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    configure(spark)
    return stream_table(spark, folder, name, max_files_per_trigger)


def _tasks(spark: SparkSession, folder: str, name: str = "readings") -> int:
    """Partitions for a stream that starts with what has landed. A stream keeps their number, and its first
    micro-batch is the largest."""
    return tasks_for(landed_rows(spark, folder, name))


def _records(spark: SparkSession, folder: str, topic: str, servers: str | None, max_files: int | None) -> DataFrame:
    """One topic's records, from a broker or, without ``servers``, from its stored copy."""
    if not servers:
        return _stream(spark, folder, "broker_records", max_files).where(F.col("topic") == topic)
    configure(spark)
    return topic_stream(spark, servers, topic)


def _append(spark: SparkSession, output: str | None, df: DataFrame, label: str, **options) -> DataFrame:
    base = output or fresh_dir(spark, label)
    J.await_done(J.start_append(df, f"{base}/out", f"{base}/checkpoint", **options))
    return spark.read.schema(df.schema).parquet(f"{base}/out")


def _updates(spark: SparkSession, output: str | None, df: DataFrame, label: str, keys: list[str],
             partitions: int | None = None) -> DataFrame:
    base = output or fresh_dir(spark, label)
    J.await_done(J.start_batches(df, J.batch_folder_writer(f"{base}/out"), f"{base}/checkpoint",
                                 output_mode="update", partitions=partitions))
    return J.latest_per_key(spark, f"{base}/out", keys)


# ---- per-sensor traces kept in streaming state ------------------------------------

def _trace(spark: SparkSession, output: str | None, folder: str, max_files: int | None, trace: traces.Trace,
           label: str) -> DataFrame:
    base = output or fresh_dir(spark, label)
    readings = _stream(spark, folder, "readings", max_files)
    J.await_done(J.start_batches(readings, traces.trace_writer(trace, base), f"{base}/checkpoint", partitions=_tasks(spark, folder)))
    return traces.read_trace(spark, trace, base)


def streaming_running_total(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _trace(spark, output, folder, max_files_per_trigger, traces.running_total(), "running-total")


def streaming_jump_alerts(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _trace(spark, output, folder, max_files_per_trigger, traces.jump_alerts(), "jump-alerts").drop("ts")


def streaming_running_top3(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _trace(spark, output, folder, max_files_per_trigger, traces.running_top_k(3), "running-top3")


def streaming_count_window_sliding(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _trace(spark, output, folder, max_files_per_trigger, traces.count_windows(5, 2), "count-window-sliding")


def sensor_alert_stream_to_broker(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None, servers: str | None = None,
                                  topic: str = "sensor-alerts") -> DataFrame:
    """Jump alerts published as records keyed by sensor id, valued ``id,ts,vc``,
    with ``seq`` carried for consumers to drop copies. Without ``servers`` the
    records are stored in a folder standing for the topic and read back."""
    base = output or fresh_dir(spark, "alerts-to-broker")
    trace, send = traces.jump_alerts(), topic_batch_writer(topic, servers, f"{base}/topic")
    extend = traces.trace_writer(trace, base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        extend(batch, batch_id)
        alerts = traces.read_trace(spark, trace, base, batch_id)
        value = F.concat_ws(",", "id", F.col("ts").cast("string"), F.col("vc").cast("string"))
        send(alerts.select("seq", F.encode("id", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value")), batch_id)

    J.await_done(J.start_batches(_stream(spark, folder, "readings", max_files_per_trigger), handle, f"{base}/checkpoint",
                               partitions=_tasks(spark, folder)))
    return spark.read.parquet(f"{base}/topic").select("seq", "key", "value")


def readings_dedupe(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    """The readings feed without copies, written to a table by a checkpointed
    stream, so a restart never repeats a row."""
    return _append(spark, output, J.distinct_readings_stream(_stream(spark, folder, "readings", max_files_per_trigger)), "dedupe")


def streaming_histogram_snapshot(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    """Final count per sensor and level, kept by a streaming aggregate."""
    return _updates(spark, output, J.histogram_stream(_stream(spark, folder, "readings", max_files_per_trigger)), "histogram", ["id", "vc"], _tasks(spark, folder))


# ---- windows and aggregates -------------------------------------------------------

def streaming_window_sum(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _updates(spark, output, J.window_sum_stream(_stream(spark, folder, "readings", max_files_per_trigger)), "window-sum",
                    ["id", "window_start"], _tasks(spark, folder)).select("id", "window_start", "window_end", "total")


def streaming_running_total_updates(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    """Latest total per sensor from the built-in streaming aggregate."""
    return _updates(spark, output, J.running_total_updates(_stream(spark, folder, "readings", max_files_per_trigger)), "total-updates", ["id"], _tasks(spark, folder))


def streaming_tumbling_report(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _append(spark, output, J.tumbling_report_stream(_stream(spark, folder, "readings", max_files_per_trigger), 10, 3), "tumbling-stream")


def streaming_window_top_n(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _append(spark, output, J.window_top_n_stream(_stream(spark, folder, "readings", max_files_per_trigger), 2), "top-n-stream")


def streaming_lateness_audit(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None, delay_s: int = 3) -> DataFrame:
    """Every reading tagged with the watermark it met and whether it was behind it; late
    readings are also stored on their own, in ``<output>/late``.

    Readings arrive by micro-batch and, within one, in ``seq`` order. Each micro-batch
    leaves its largest event time behind for the next ones, so the tags don't depend on
    where the stream is cut."""
    base = output or fresh_dir(spark, "lateness-stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        def store(df: DataFrame, name: str) -> None:
            store_batch(df, f"{base}/{name}", batch_id)

        earlier = None
        if batch_id:
            marks = spark.read.schema("ts long, batch_id long").parquet(f"{base}/marks")
            earlier = marks.where(F.col("batch_id") < batch_id).agg(F.max("ts")).first()[0]
        # Each job on the micro-batch itself would go through the stream's state again.
        store(batch.select("seq", "id", "ts"), "arrived")
        arrived = spark.read.schema("seq long, id string, ts long").parquet(f"{base}/arrived/batch_id={batch_id}")
        store(lateness_audit(arrived, delay_s, earlier=earlier), "out")
        tagged = spark.read.schema(LATENESS_TAGS).parquet(f"{base}/out/batch_id={batch_id}")
        store(tagged.where("is_late"), "late")
        store(tagged.agg(F.max("ts").alias("ts")), "marks")

    readings = J.distinct_readings_stream(_stream(spark, folder, "readings", max_files_per_trigger))
    J.await_done(J.start_batches(readings, handle, f"{base}/checkpoint", partitions=_tasks(spark, folder)))
    return spark.read.schema(f"{LATENESS_TAGS}, batch_id long").parquet(f"{base}/out").drop("batch_id")


LATENESS_TAGS = "seq long, id string, ts long, cutoff_ms long, is_late boolean"


# ---- joins -----------------------------------------------------------------------------

def streaming_history_join(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _append(spark, output, J.history_join_stream(_stream(spark, folder, "left_ticks", max_files_per_trigger),
                                                _stream(spark, folder, "right_ticks", max_files_per_trigger)), "history-join")


def streaming_interval_join(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _append(spark, output, J.interval_join_stream(_stream(spark, folder, "left_ticks", max_files_per_trigger),
                                                 _stream(spark, folder, "right_ticks", max_files_per_trigger)), "interval-join")


# ---- text ------------------------------------------------------------------------------

def streaming_word_count(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    return _updates(spark, output, J.word_count_stream(_stream(spark, folder, "text_lines", max_files_per_trigger)), "word-count", ["word"])


def broker_word_count(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      output: str | None = None, servers: str | None = None, topic: str = "word-lines") -> DataFrame:
    records = J.topic_records(_records(spark, folder, topic, servers, max_files_per_trigger), topic)
    lines = records.where(F.col("value").isNotNull()).select(text_of(F.col("value")).alias("value"))
    return _updates(spark, output, J.word_count_stream(lines), "broker-words", ["word"])


def random_word_stream_count(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                             output: str | None = None, seed: int = 7) -> DataFrame:
    """Word totals over a stream of random lines, one for each text line that lands, so the
    load follows the input. ``streaming.jobs.random_word_count_stream`` makes its lines at a
    fixed rate instead and never ends."""
    ids = _stream(spark, folder, "text_lines", max_files_per_trigger).select("line_id")
    lines = ids.select(random_word_line(F.col("line_id"), seed).alias("value"))
    return _updates(spark, output, J.word_count_stream(lines), "random-words", ["word"])


# ---- ingest ---------------------------------------------------------------------------

def readings_ingest_with_quarantine(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    """Landing lines parsed into readings; invalid lines go to the quarantine
    (``<output>/quarantine``) with a reason. Returns the readings table."""
    base = output or fresh_dir(spark, "ingest")
    lines = J.distinct_lines(_stream(spark, folder, "reading_lines", max_files_per_trigger))
    J.await_done(J.start_batches(lines, J.quarantine_writer(f"{base}/readings", f"{base}/quarantine"),
                                 f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/readings").select("line_id", "id", "ts", "vc", "ingest_time")


def _reading_fields() -> dict[str, Column]:
    """What a record's value says, or why it says nothing."""
    f = parse_reading_fields(text_of(F.col("value")))
    reason = F.when(F.col("value").isNull(), F.lit("null value")).when(~is_text(F.col("value")), F.lit("not UTF-8"))
    return {"id": f["id"], "ts": f["ts"], "vc": f["vc"], "reason": reason.otherwise(f["reason"])}


BROKER_READINGS = "partition int, key binary, value binary, offset long, timestamp timestamp, id string, ts long, vc int"


def broker_readings_ingest(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                           output: str | None = None, servers: str | None = None,
                           topic: str = "sensor-readings") -> DataFrame:
    """Sensor records parsed into readings, producer retries dropped, bad
    values quarantined with their partition, offset and reason.

    Of records with the same partition, key and value the smallest offset stays, however
    late it comes. Streaming state remembers it, so no micro-batch reads earlier ones."""
    base = output or fresh_dir(spark, "broker-ingest")
    records = _records(spark, folder, topic, servers, max_files_per_trigger)
    first = J.first_sent(records, _reading_fields()["reason"].isNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("*", *[c.alias(name) for name, c in _reading_fields().items()])
        parsed.persist()
        try:
            store_batch(parsed.where("reason is null").drop("reason"), f"{base}/readings", batch_id)
            store_batch(parsed.where("reason is not null").select("partition", "offset", "reason"), f"{base}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    J.await_done(J.start_batches(first, handle, f"{base}/checkpoint", output_mode="update"))
    stored = spark.read.schema(BROKER_READINGS).parquet(f"{base}/readings")
    rest = F.min(F.struct("offset", "timestamp", "id", "ts", "vc")).alias("r")
    return stored.groupBy("partition", "key", "value").agg(rest).select(
        "partition", "r.offset", "r.timestamp", text_of(F.col("key")).alias("key"), "r.id", "r.ts", "r.vc")


def broker_source_decode(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                         output: str | None = None, servers: str | None = None,
                         topic: str = "sensor-readings") -> DataFrame:
    records = J.topic_records(_records(spark, folder, topic, servers, max_files_per_trigger), topic)
    decoded = records.select("partition", "offset", "timestamp", text_of(F.col("value")).alias("value_text"))
    return _append(spark, output, decoded, "broker-decode")


def latest_reading_upsert(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None) -> DataFrame:
    """Each sensor's latest reading (greatest ``ts``, then ``seq``), merged
    batch by batch into a keyed table.

    Batch ``n`` writes version ``n`` of the table as its own partition: the
    newest earlier version merged with the batch, keeping per id the greater
    reading. The merge is order-free and idempotent, and a replayed batch
    keeps the version it had stored, so a failure at any point leaves every
    committed version whole."""
    base = output or fresh_dir(spark, "latest-upsert")
    table = f"{base}/table"
    readings = _stream(spark, folder, "readings", max_files_per_trigger).where(F.col("vc").isNotNull())

    def latest(df: DataFrame) -> DataFrame:
        g = df.groupBy("id").agg(F.max(F.struct("ts", "seq", "vc")).alias("_l"))
        return g.select("id", F.col("_l.seq").alias("seq"), F.col("_l.ts").alias("ts"), F.col("_l.vc").alias("vc"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = latest(batch.select("id", "seq", "ts", "vc"))
        previous = _newest_version(spark, table, below=batch_id)
        merged = incoming if previous is None else latest(previous.unionByName(incoming))
        write_once(spark, f"{table}/version={batch_id}", merged.write.parquet)

    J.await_done(J.start_batches(readings, handle, f"{base}/checkpoint"))
    return _newest_version(spark, table).select("id", "seq", "ts", "vc")


def _newest_version(spark: SparkSession, table: str, below: int | None = None) -> DataFrame | None:
    """Rows of the newest committed version of a versioned table (below ``below``)."""
    try:
        versions = spark.read.parquet(table)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if below is not None:
        versions = versions.where(F.col("version") < below)
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None and below is not None:
        return None
    return versions.where(F.col("version") == newest).drop("version")


def reading_lines_to_hourly_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                                  output: str | None = None, file_bytes: int = 1 << 20) -> DataFrame:
    """Landing lines written unchanged as UTF-8 text to ``<output>/files``, one folder per
    hour of arrival (UTC), in files of about ``file_bytes``. Returns what the folders hold."""
    base = output or fresh_dir(spark, "hourly-files")
    lines = J.distinct_lines(_stream(spark, folder, "reading_lines", max_files_per_trigger))
    make_folder(spark, f"{base}/files")
    J.await_done(J.start_batches(lines, hourly_text_writer(f"{base}/files", f"{base}/staging", file_bytes), f"{base}/checkpoint"))
    return read_hourly_text(spark, f"{base}/files")


def _sink_lines(spark: SparkSession, folder: str, label: str, keyed: bool, servers: str | None,
                topic: str, max_files_per_trigger: int | None, output: str | None) -> DataFrame:
    lines = J.distinct_lines(_stream(spark, folder, "reading_lines", max_files_per_trigger))
    base = output or fresh_dir(spark, label)
    send = topic_batch_writer(topic, servers, f"{base}/topic")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if keyed:
            batch.persist()
            records, rejects = keyed_records(batch)
            store_batch(rejects, f"{base}/rejects", batch_id)
        else:
            records = unkeyed_records(batch)
        send(records, batch_id)
        batch.unpersist()

    J.await_done(J.start_batches(lines, handle, f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/topic").select("line_id", "key", "value")


def unkeyed_broker_sink(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None, servers: str | None = None,
                        topic: str = "reading-lines") -> DataFrame:
    """Landing lines sent as unkeyed records with ``line_id`` carried along."""
    return _sink_lines(spark, folder, "unkeyed-sink", False, servers, topic, max_files_per_trigger, output)


def keyed_broker_sink(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None, servers: str | None = None,
                      topic: str = "reading-lines") -> DataFrame:
    """Landing lines sent keyed by the text before the first comma."""
    return _sink_lines(spark, folder, "keyed-sink", True, servers, topic, max_files_per_trigger, output)


def readings_database_append(spark: SparkSession, folder: str,
        max_files_per_trigger: int | None = None, output: str | None = None, url: str | None = None,
                             table_name: str = "READINGS", available_now: bool = True) -> DataFrame:
    """Valid landing lines appended by position to a three-column table in
    batches of 100 rows; invalid lines go to a reject folder. Without ``url``
    an in-memory database private to this process is used. Delivery is at
    least once: a retried task may write its batch again. With
    ``available_now=False`` the job goes on for ever and appends every 3 s."""
    db = url or f"jdbc:derby:memory:sluice{uuid.uuid4().hex[:8]};create=true"
    base = output or fresh_dir(spark, "db-append")
    lines = J.distinct_lines(_stream(spark, folder, "reading_lines", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        f = parse_reading_fields(F.col("value"))
        parsed = batch.select("line_id", "value", *[f[c].alias(c) for c in ("valid", "reason", "id", "ts", "vc")])
        parsed.persist()
        try:
            jdbc_append(parsed.where("valid").select("id", "ts", "vc"), db, table_name, 100)
            store_batch(parsed.where(~F.col("valid")).select("line_id", "value", "reason"), f"{base}/rejects", batch_id)
        finally:
            parsed.unpersist()

    J.await_done(J.start_batches(lines, handle, f"{base}/checkpoint", available_now=available_now, every="3 seconds"))
    return spark.read.jdbc(db, table_name).select(
        F.col("ID").cast("string").alias("id"), F.col("TS").cast("long").alias("ts"), F.col("VC").cast("int").alias("vc"))


# ---- DuckDB statements of what the sinks hold --------------------------------------

READINGS_INGEST_WITH_QUARANTINE_SQL = f"""
WITH {PARSED_LINES}
SELECT line_id, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc, ingest_time
FROM pv WHERE valid"""

READINGS_DATABASE_APPEND_SQL = f"""
WITH {PARSED_LINES}
SELECT f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc FROM pv WHERE valid"""

BROKER_READINGS_INGEST_SQL = """
WITH b AS (SELECT DISTINCT partition, "offset", timestamp, key, value FROM broker_records
           WHERE topic = 'sensor-readings' AND value IS NOT NULL),
p AS (SELECT *, string_split(decode(value), ',') AS f FROM b),
v AS (SELECT * FROM p WHERE len(f) >= 3
        AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY partition, key, value ORDER BY "offset") AS rn FROM v)
SELECT partition, "offset", timestamp, decode(key) AS key, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts,
       TRY_CAST(f[3] AS INTEGER) AS vc
FROM k WHERE rn = 1"""

LATEST_READING_UPSERT_SQL = """
SELECT id, arg_max(seq, (ts, seq)) AS seq, max(ts) AS ts, arg_max(vc, (ts, seq)) AS vc
FROM (SELECT DISTINCT * FROM readings) WHERE vc IS NOT NULL GROUP BY id"""

READING_LINES_TO_HOURLY_FILES_SQL = """
SELECT strftime(ingest_time, '%Y-%m-%d %H') AS bucket, value
FROM (SELECT DISTINCT line_id, ingest_time, value FROM reading_lines)"""

UNKEYED_BROKER_SINK_SQL = """
SELECT line_id, NULL::BLOB AS key, encode(value) AS value FROM (SELECT DISTINCT line_id, value FROM reading_lines)"""

KEYED_BROKER_SINK_SQL = """
SELECT line_id, encode(split_part(value, ',', 1)) AS key, encode(value) AS value
FROM (SELECT DISTINCT line_id, value FROM reading_lines) WHERE NOT regexp_full_match(value, ',+')"""

SENSOR_ALERT_STREAM_TO_BROKER_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings),
p AS (SELECT id, seq, ts, vc, COALESCE(LAG(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc
      FROM r WHERE vc IS NOT NULL)
SELECT seq, encode(id) AS key, encode(id || ',' || ts::VARCHAR || ',' || vc::VARCHAR) AS value
FROM p WHERE abs(vc::BIGINT - prev_vc::BIGINT) > 10"""

STREAMING_HISTOGRAM_SNAPSHOT_SQL = """
SELECT id, vc, COUNT(*) AS n FROM (SELECT DISTINCT * FROM readings) WHERE vc IS NOT NULL GROUP BY id, vc"""

READINGS_DEDUPE_SQL = "SELECT DISTINCT * FROM readings"
