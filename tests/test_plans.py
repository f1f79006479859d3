"""Physical plans of the batch jobs: no Python in the plan, column pruning at
the scan, and no single-partition step over anything but an aggregated
summary (per-bucket or per-source rows, whose number is bounded)."""

import re

import pytest

from sluice.plans import lines, numbers, readings, text, ticks

BATCH_JOBS = [
    readings.running_total, readings.running_average, readings.running_field_sum, readings.running_reduce,
    readings.running_histogram, readings.histogram_snapshot, readings.jump_alerts, readings.running_top3,
    readings.count_window_tumbling, readings.count_window_sliding, readings.tumbling_report,
    readings.sliding_level_count, readings.unkeyed_window_stats, readings.window_top_n,
    readings.ingest_tumbling_report, readings.ingest_sliding_report, readings.window_sum,
    readings.window_sum_with_bounds, readings.window_reduce, readings.ingest_session_report,
    readings.dynamic_session_report, readings.zero_delay_window_report, readings.bounded_delay_window_report,
    readings.lateness_audit, readings.window_revisions, readings.event_deadlines, readings.ingest_deadlines,
    readings.idle_sources, readings.conditional_expand, readings.partition_even,
    numbers.parse_numbers, numbers.parity_window_report, numbers.partition_by_modulo,
    ticks.history_join, ticks.window_join, ticks.interval_join, ticks.merge_tick_streams,
    text.batch_word_count, text.running_word_count, text.tokenize_lines, lines.parse_readings,
]

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plan(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    lines_ = plan.splitlines()
    for i, line in enumerate(lines_):
        if "Exchange SinglePartition" in line:
            below = next(x for x in lines_[i + 1:] if x.strip())
            assert "HashAggregate" in below or "ObjectHashAggregate" in below, (job.__name__, below)
    for scan in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert scan.count(":") <= 6


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = readings.filter_sensor(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,s1)]" in plan
    df = readings.project_sensor_ids(spark, f"{data_dir}/sf0.001")
    df.collect()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString())
    assert schemas and all(s == "seq:bigint,id:string" for s in schemas)
