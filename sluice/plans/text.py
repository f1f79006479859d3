"""Batch jobs over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import words
from sluice.plans.common import table
from sluice.session import configure
from sluice.sources.tables import read_lines_only, read_text


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the lines, read with an explicit one-column schema."""
    configure(spark)
    return words.word_count(read_lines_only(spark, folder))


def text_file_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Word counts over plain text files, read with a one-column schema."""
    return words.word_count(read_text(spark, path))


# DuckDB: tokens of a line, by the single-space rule.
TOKENS = """tok AS (SELECT line_id, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines),
pos AS (SELECT line_id, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS word FROM tok)"""

BATCH_WORD_COUNT_SQL = f"""
WITH {TOKENS}
SELECT word, COUNT(*) AS n FROM pos GROUP BY word"""


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokenize(table(spark, folder, "text_lines"))


TOKENIZE_LINES_SQL = f"""
WITH {TOKENS}
SELECT line_id, pos::INT AS pos, word FROM pos"""


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.running_word_count(table(spark, folder, "text_lines"))


RUNNING_WORD_COUNT_SQL = f"""
WITH {TOKENS}
SELECT line_id, pos::INT AS pos, word, ROW_NUMBER() OVER (PARTITION BY word ORDER BY line_id, pos) AS n FROM pos"""
