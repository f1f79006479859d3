"""Loading inputs for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.parsing import valid_numbers
from sluice.session import configure
from sluice.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


def numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The number lines that hold a plain integer, as ``line_id, n``."""
    return valid_numbers(table(spark, folder, "number_lines"))


# DuckDB: distinct copies of each input and the strict integer rule.
DISTINCT_READINGS = "r AS (SELECT DISTINCT * FROM readings)"
VALID_NUMBERS = (
    "nl AS (SELECT DISTINCT line_id, value FROM number_lines), "
    "nums AS (SELECT line_id, TRY_CAST(value AS INTEGER) AS n FROM nl "
    "WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL)")
