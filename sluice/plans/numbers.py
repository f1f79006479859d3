"""Batch jobs over the number lines and the integer feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import layout, routing, windows
from sluice.operators.parsing import parse_number_lines
from sluice.plans.common import VALID_NUMBERS, numbers, table
from sluice.session import fresh_dir
from sluice.sources.sinks import read_labelled, write_labelled


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return parse_number_lines(table(spark, folder, "number_lines"))


PARSE_NUMBERS_SQL = """
WITH nl AS (SELECT DISTINCT line_id, value FROM number_lines),
p AS (SELECT line_id, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n
      FROM nl)
SELECT line_id, n IS NOT NULL AS valid, n FROM p"""


def increment_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return routing.increment(numbers(spark, folder))


INCREMENT_NUMBERS_SQL = f"""
WITH {VALID_NUMBERS}
SELECT line_id, n::BIGINT + 1 AS m FROM nums"""


def parity_split_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Split into even and odd branches, store each branch under its label,
    and return what the stored branches hold."""
    split = routing.parity_split(numbers(spark, folder))
    path = fresh_dir(spark, "parity-split")
    write_labelled(split, "branch", path)
    return read_labelled(spark, path, schema=split.schema).select("line_id", "n", "branch")


PARITY_SPLIT_NUMBERS_SQL = f"""
WITH {VALID_NUMBERS}
SELECT line_id, n, 'even' AS branch FROM nums WHERE n % 2 = 0
UNION ALL SELECT line_id, n, 'odd' FROM nums WHERE n % 2 = 1"""


def number_union(spark: SparkSession, folder: str) -> DataFrame:
    return routing.number_union(table(spark, folder, "readings"), table(spark, folder, "right_ticks"),
                                numbers(spark, folder))


NUMBER_UNION_SQL = f"""
WITH {VALID_NUMBERS}
SELECT vc AS n FROM (SELECT DISTINCT * FROM readings)
UNION ALL SELECT val FROM (SELECT DISTINCT * FROM right_ticks)
UNION ALL SELECT n FROM nums"""


def partition_by_modulo(spark: SparkSession, folder: str, p: int = 4) -> DataFrame:
    return layout.partition_by_modulo(numbers(spark, folder), p)


PARTITION_BY_MODULO_SQL = f"""
WITH {VALID_NUMBERS}
SELECT line_id, n, ((n % 4) + 4) % 4 AS part FROM nums"""


def replicate_to_buckets(spark: SparkSession, folder: str, b: int = 4) -> DataFrame:
    lines = table(spark, folder, "number_lines").dropDuplicates(["line_id"]).select("line_id", "source", "value")
    return layout.replicate_to_buckets(lines, b).select("line_id", "source", "value",
                                                        F.col("bucket").cast("int").alias("bucket"))


REPLICATE_TO_BUCKETS_SQL = """
SELECT line_id, source, value, unnest([0, 1, 2, 3]) AS bucket
FROM (SELECT DISTINCT line_id, source, value FROM number_lines)"""


def parity_window_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.parity_window_report(numbers(spark, folder), 10)


PARITY_WINDOW_REPORT_SQL = f"""
WITH {VALID_NUMBERS}
SELECT (n % 2)::INT AS key, (floor(n / 10) * 10)::BIGINT AS window_start, (floor(n / 10) * 10 + 10)::BIGINT AS window_end,
       COUNT(*) AS cnt, list(n ORDER BY n) AS vals
FROM nums GROUP BY n % 2, floor(n / 10)"""
