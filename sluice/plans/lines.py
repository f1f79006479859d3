"""Batch jobs over raw landing lines and broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.parsing import landing_file_audit as _landing_file_audit
from sluice.operators.parsing import parse_reading_lines
from sluice.operators.words import word_count
from sluice.plans.common import table
from sluice.sources.broker import decode_values


def parse_readings(spark: SparkSession, folder: str, on_error: str = "mark") -> DataFrame:
    """Landing lines as readings, each marked valid or not. With ``on_error="fail"`` the job
    fails on an invalid line instead."""
    return parse_reading_lines(table(spark, folder, "reading_lines"), on_error).select("line_id", "valid", "id", "ts", "vc")


# DuckDB: the reading-line rule over distinct lines.
PARSED_LINES = """pl AS (SELECT line_id, ingest_time, value, string_split(value, ',') AS f FROM
      (SELECT DISTINCT line_id, ingest_time, value FROM reading_lines)),
pv AS (SELECT line_id, ingest_time, value,
              len(f) >= 3
              AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
              AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS valid,
              f FROM pl)"""

PARSE_READINGS_SQL = f"""
WITH {PARSED_LINES}
SELECT line_id, valid, CASE WHEN valid THEN f[1] END AS id, CASE WHEN valid THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
       CASE WHEN valid THEN TRY_CAST(f[3] AS INTEGER) END AS vc FROM pv"""


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_file_audit(table(spark, folder, "reading_lines"))


LANDING_FILE_AUDIT_SQL = f"""
WITH {PARSED_LINES},
a AS (SELECT file, COUNT(*) AS n_rows, MIN(ingest_time) AS first_arrival, MAX(ingest_time) AS last_arrival
      FROM reading_lines GROUP BY file),
l AS (SELECT file, COUNT(*) AS n_lines, COUNT(*) FILTER (valid) AS n_valid
      FROM (SELECT DISTINCT file, line_id FROM reading_lines) JOIN pv USING (line_id) GROUP BY file)
SELECT file, n_lines, n_valid, n_lines - n_valid AS n_rejected, n_rows - n_lines AS n_copies, first_arrival, last_arrival
FROM l JOIN a USING (file)"""


def broker_source_decode(spark: SparkSession, folder: str, topic: str = "sensor-readings") -> DataFrame:
    return decode_values(table(spark, folder, "broker_records"), topic)


BROKER_SOURCE_DECODE_SQL = """
SELECT DISTINCT partition, "offset", timestamp, decode(value) AS value_text
FROM broker_records WHERE topic = 'sensor-readings'"""


def broker_word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the word-lines topic, read at rest."""
    lines = decode_values(table(spark, folder, "broker_records"), "word-lines")
    return word_count(lines.where(F.col("value_text").isNotNull()).select(F.col("value_text").alias("value")))


BROKER_WORD_COUNT_SQL = """
WITH b AS (SELECT DISTINCT partition, "offset", decode(value) AS value FROM broker_records
           WHERE topic = 'word-lines' AND value IS NOT NULL),
tok AS (SELECT CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM b)
SELECT word, COUNT(*) AS n FROM (SELECT unnest(toks) AS word FROM tok) GROUP BY word"""
