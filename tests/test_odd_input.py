"""Valid but unusual input: nothing late, extreme numbers, bytes that are no text,
a stray time. The corrupted values are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.parsing import parse_reading_lines
from sluice.operators.prefix import BUCKET, add_order_buckets, clustered
from sluice.operators.windows import parity_window_report
from sluice.plans import readings as reading_jobs
from sluice.plans import streams
from sluice.sources.tables import BROKER_RECORDS
from tests.rows import readings

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_late_rows_may_be_none(spark, scratch):
    readings(spark, [(1, "a", 1, 1), (2, "a", 2, 1)]).write.parquet(f"{scratch}/readings.parquet")
    assert reading_jobs.late_rows(spark, scratch).count() == 0


def test_parity_windows_reach_below_the_smallest_int(spark):
    rows = parity_window_report(spark.createDataFrame([(-2147483648,), (2147483647,)], "n int")).collect()
    assert {(r.key, r.window_start) for r in rows} == {(0, -2147483650), (1, 2147483640)}


def test_parsing_fails_on_request_whatever_is_selected(spark):
    lines = spark.createDataFrame([(1, "a,1,2", T0), (2, "a,x,2", T0)], "line_id long, value string, ingest_time timestamp")
    assert parse_reading_lines(lines).count() == 2
    with pytest.raises(Exception, match="invalid reading line 2"):
        parse_reading_lines(lines, on_error="fail").select("id").collect()


def test_bytes_that_are_no_text_do_not_stop_a_stream(spark, scratch):
    rows = [("sensor-readings", 0, 1, T0, b"s1", b"s1,1,2"), ("sensor-readings", 0, 2, T0, b"s1", b"s\xff1,1,2"),
            ("sensor-readings", 0, 3, T0, None, None), ("word-lines", 0, 1, T0, None, b"ab \xfe"), ("word-lines", 0, 2, T0, None, b"ab")]
    spark.createDataFrame(rows, BROKER_RECORDS).write.parquet(f"{scratch}/broker_records.parquet")
    out = os.path.join(scratch, "out")
    assert [r.id for r in streams.broker_readings_ingest(spark, scratch, output=out).collect()] == ["s1"]
    bad = spark.read.parquet(f"{out}/quarantine")
    assert {(r.offset, r.reason) for r in bad.collect()} == {(2, "not UTF-8"), (3, "null value")}
    assert streams.broker_source_decode(spark, scratch).count() == 3
    assert streams.broker_word_count(spark, scratch).where("word = 'ab'").first().n == 2


def test_a_stray_time_leaves_buckets_even(spark):
    rows = spark.range(8000).withColumn("ts", F.when(F.col("id") == 5, F.lit(2 ** 60)).otherwise(F.col("id")))
    rows = clustered(add_order_buckets(rows, F.col("ts"), 8), [])
    sizes = rows.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n"), F.countDistinct(BUCKET).alias("b")).collect()
    assert len(sizes) == 8 and max(r.n for r in sizes) <= 2000 and {r.b for r in sizes} == {1}
