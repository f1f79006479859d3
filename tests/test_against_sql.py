"""Every job that has a SQL statement beside it gives the same rows as DuckDB
running that SQL over the same tables, on a small folder and on the copy
with nulls, repeated rows and repeated keys."""

import os

import pytest

from sluice.plans import lines, numbers, readings, streams, text, ticks
from tests.compare import diff, duck

BATCH_MODULES = [readings, numbers, ticks, text, lines]


def _pairs():
    out = []
    for mod in BATCH_MODULES + [streams]:
        for const in dir(mod):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                fn = getattr(mod, name, None) or getattr(mod, f"{name}_batch", None)
                if fn is not None:
                    out.append((f"{mod.__name__.rsplit('.', 1)[1]}.{name}", fn, getattr(mod, const)))
    out += [
        ("streams.streaming_running_total", streams.streaming_running_total, readings.RUNNING_TOTAL_SQL),
        ("streams.streaming_jump_alerts", streams.streaming_jump_alerts, readings.JUMP_ALERTS_SQL),
        ("streams.streaming_running_top3", streams.streaming_running_top3, readings.RUNNING_TOP3_SQL),
        ("streams.streaming_count_window_sliding", streams.streaming_count_window_sliding,
         readings.COUNT_WINDOW_SLIDING_SQL),
        ("streams.streaming_window_sum", streams.streaming_window_sum, readings.WINDOW_SUM_SQL),
        ("streams.streaming_word_count", streams.streaming_word_count, text.BATCH_WORD_COUNT_SQL),
        ("streams.broker_word_count", streams.broker_word_count, lines.BROKER_WORD_COUNT_SQL),
        ("streams.broker_source_decode", streams.broker_source_decode, lines.BROKER_SOURCE_DECODE_SQL),
        ("streams.streaming_lateness_audit", streams.streaming_lateness_audit, readings.LATENESS_AUDIT_SQL),
        ("readings.window_top_n", readings.window_top_n, readings.WINDOW_TOP_TWO_LEVELS_SQL),
    ]
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def folders(data_dir):
    out = {"sf0.001": f"{data_dir}/sf0.001"}
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(f"{data_dir}/odd"):
        odd = f"{data_dir}/odd"
    if os.path.isdir(odd):
        out["odd"] = odd
    return {k: (v, duck(v)) for k, v in out.items()}


@pytest.mark.parametrize("label,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folders, label, job, sql):
    for which, (folder, con) in folders.items():
        problem = diff(job(spark, folder), con, sql)
        assert problem is None, f"{which}: {problem}"
