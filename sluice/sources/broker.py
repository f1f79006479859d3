"""Broker (Kafka-style) records: decoding values, building keyed records,
reading a topic as a stream and writing one.

Records of one topic are identified by ``(partition, offset)``. The reading
and writing helpers use Spark's ``kafka`` source and sink, which need the
Kafka connector on the classpath; the record-shaping functions work on any
DataFrame with the broker columns, such as a stored copy of a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.sinks import store_batch


def text_of(value: Column) -> Column:
    """A record's bytes as text. Bytes that are not UTF-8 become replacement
    characters, so one bad record can't stop a stream."""
    return F.make_valid_utf8(value.cast("string"))


def is_text(value: Column) -> Column:
    """Whether a record's bytes are valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def decode_values(records: DataFrame, topic: str | None = "sensor-readings") -> DataFrame:
    """``partition, offset, timestamp, value_text``: one row per record of the
    topic, its value decoded as UTF-8 (null stays null); the key is not read."""
    r = records if topic is None else records.where(F.col("topic") == topic)
    r = r.dropDuplicates(["topic", "partition", "offset"])
    return r.select("partition", "offset", "timestamp", text_of(F.col("value")).alias("value_text"))


def topic_stream(spark: SparkSession, servers: str, topic: str, group_prefix: str = "sluice",
                 starting_offsets: str = "earliest") -> DataFrame:
    """A topic read as a stream with a consumer group prefix; the query's
    checkpoint holds the offsets to resume from."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("groupIdPrefix", group_prefix)
            .option("startingOffsets", starting_offsets)
            .load())


def unkeyed_records(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """``line_id, key, value``: each line as a record value with no key, with a
    stable row id that consumers deduplicate on. ``lines`` has no copies."""
    return lines.select(
        id_col, F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))


def keyed_records(lines: DataFrame, id_col: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)``: records keyed by the text before the first
    comma (the whole line when it has none), valued by the whole line. Lines
    made only of commas have no key and go to the rejects. ``lines`` has no copies."""
    commas_only = F.col("value").rlike(r"\A,+\z")
    records = lines.where(~commas_only).select(
        id_col, F.encode(F.substring_index("value", ",", 1), "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"))
    rejects = lines.where(commas_only).select(id_col, "value")
    return records, rejects


def write_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Send ``key`` and ``value`` to a topic (at least once; consumers drop
    copies by the carried row id, which travels in a record header)."""
    row_id = F.encode(F.col(records.columns[0]).cast("string"), "UTF-8")
    header = F.struct(F.lit("row_id").alias("key"), row_id.alias("value"))
    out = records.select("key", "value", F.array(header).alias("headers"))
    (out.write.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("topic", topic).option("includeHeaders", "true").save())


def topic_batch_writer(topic: str, servers: str | None = None, path: str | None = None):
    """foreachBatch handler that sends each micro-batch of records to a topic,
    or, with no servers, stores it under ``<path>/batch_id=<id>`` as a
    readable copy of what the topic would hold."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if servers:
            write_topic(batch, servers, topic)
        else:
            store_batch(batch, path, batch_id)
    return handle
