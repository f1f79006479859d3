"""Typed rows from raw lines, with each line marked valid or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from sluice.functions.parsing import parse_reading_fields, strict_int


def parse_reading_lines(lines: DataFrame, on_error: str = "mark") -> DataFrame:
    """``line_id, valid, id, ts, vc, reason, ingest_time`` per distinct line.

    With ``on_error="fail"`` the job stops at the first invalid line instead
    of marking it."""
    f = parse_reading_fields(F.col("value"))
    out = lines.dropDuplicates(["line_id"]).select(
        "line_id", f["valid"].alias("valid"), f["id"].alias("id"), f["ts"].alias("ts"), f["vc"].alias("vc"),
        f["reason"].alias("reason"), "ingest_time", "value")
    if on_error == "fail":
        failed = F.raise_error(F.concat(F.lit("invalid reading line "), F.col("line_id").cast("string")))
        # A filter runs whatever columns the caller selects.
        out = out.where(F.when(F.col("valid"), F.lit(True)).otherwise(failed))
    return out


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """``file, n_lines, n_valid, n_rejected, n_copies, first_arrival, last_arrival``: what
    each landing file delivered. Only flags and counts are shuffled, never the lines."""
    each = (lines.select("file", "line_id", "ingest_time", parse_reading_fields(F.col("value"))["valid"].alias("valid"))
                 .groupBy("file", "line_id")
                 .agg(F.any_value("valid").alias("valid"), F.count(F.lit(1)).alias("rows"),
                      F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last")))
    return each.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("valid").alias("n_valid"), F.count_if(~F.col("valid")).alias("n_rejected"),
        F.sum(F.col("rows") - 1).alias("n_copies"), F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))


def parse_number_lines(numbers: DataFrame) -> DataFrame:
    """``line_id, valid, n`` per distinct line: an optional sign and ASCII
    digits fitting INT, else invalid with ``n`` null."""
    n = strict_int(F.col("value"), "int")
    return numbers.dropDuplicates(["line_id"]).select("line_id", n.isNotNull().alias("valid"), n.alias("n"))


def valid_numbers(numbers: DataFrame) -> DataFrame:
    """``line_id, n`` of the lines that hold a plain integer."""
    return parse_number_lines(numbers).where("valid").select("line_id", "n")


def parse_records(lines: DataFrame, schema: T.StructType, value_col: str = "value",
                  keep: list[str] | None = None) -> DataFrame:
    """Typed rows from comma-separated lines, one field per schema column.

    String fields are kept exactly; integer fields must be an optional sign
    and ASCII digits that fit the type. Extra fields are ignored. Adds
    ``valid``; typed columns are null on invalid lines. ``keep`` names input
    columns to carry along (such as a line id)."""
    parts = F.split(F.col(value_col), ",", -1)
    typed, checks = [], [F.size(parts) >= len(schema.fields)]
    for i, field in enumerate(schema.fields):
        text = F.get(parts, i)
        if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            value = strict_int(text, field.dataType.simpleString())
            checks.append(value.isNotNull())
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
            checks.append(value.isNotNull())
        typed.append((field.name, value))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(*(keep or []), valid.alias("valid"),
                        *[F.when(valid, v).alias(n) for n, v in typed])
