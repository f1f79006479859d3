"""Explicit schemas of the input tables, and batch and streaming readers.

Nothing is inferred from the data: each reader names its schema, so a stream
and a batch read of the same folder agree column for column."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

READING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("file", T.StringType()),
    T.StructField("value", T.StringType()),
])

BROKER_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("value", T.StringType()),
])

NUMBER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

LEFT_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("ref", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
])

RIGHT_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("ref", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("val", T.IntegerType()),
    T.StructField("ingest_time", T.TimestampType()),
])

SCHEMAS = {
    "readings": READINGS,
    "reading_lines": READING_LINES,
    "broker_records": BROKER_RECORDS,
    "text_lines": TEXT_LINES,
    "number_lines": NUMBER_LINES,
    "left_ticks": LEFT_TICKS,
    "right_ticks": RIGHT_TICKS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


# Sources skip files this much older than the newest one; landing files count whatever their date.
ANY_AGE = {"maxFileAge": "100000d"}


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the files of one table in a landing folder.

    The table is ``<name>.parquet``, a file or a folder of part files, or any
    number of files ``<name>-<number>.parquet``. Files that land later join the
    stream, whatever their modification time."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder}/{name}{{.parquet,-[0-9]*.parquet}}")


def landed_rows(spark: SparkSession, folder: str, name: str) -> int:
    """How many rows of a table have landed so far. Only the files' footers are read."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}{{.parquet,-[0-9]*.parquet}}").count()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


LINE_ONLY = T.StructType([T.StructField("value", T.StringType())])


def read_lines_only(spark: SparkSession, folder: str, name: str = "text_lines") -> DataFrame:
    """Just the ``value`` column of a table of lines, read with a one-column schema."""
    return spark.read.schema(LINE_ONLY).parquet(f"{folder}/{name}.parquet")


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing in a folder, one row per line, as a stream."""
    reader = spark.readStream.schema(LINE_ONLY).option("lineSep", "\n").options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files, one row per line, in a one-column ``value`` schema."""
    schema = T.StructType([T.StructField("value", T.StringType())])
    return spark.read.schema(schema).option("lineSep", "\n").text(path)
