"""Running folds against plain reductions, for any cut into buckets."""

import functools
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators import folds
from sluice.operators.running import running_reduce, running_top_k
from tests.compare import spark_rows
from tests.rows import readings

ROWS = [(i, random.Random(i).choice(["s1", "s1", "s2", None]), 1000 + i * 7 % 40, random.Random(-i).randint(-5, 30)) for i in range(120)]


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_fold_of_the_callers_own_over_any_columns(spark, buckets):
    """Joining texts is associative but not commutative, so any slip in the order shows."""
    rows = [(k or "none", at, w) for at, k, _, w in ROWS]
    df = spark.createDataFrame(rows + rows[:9], "sensor string, at long, word string").repartition(3)
    joined = folds.Fold(F.col("word"), lambda a, b: F.concat(a, F.lit(" "), b))
    got = {r["at"]: r["text"] for r in folds.running_fold(df, ["sensor"], "at", joined, "text", buckets).collect()}
    so_far = {}
    for key, at, word in rows:
        so_far[key] = f"{so_far[key]} {word}" if key in so_far else str(word)
        assert got.pop(at) == so_far[key]
    assert not got
    everything = folds.running_fold(df, [], "at", joined, "text", buckets).orderBy(F.desc("at")).first()["text"]
    assert everything == " ".join(str(w) for _, _, w in rows)


def test_folds_equal_the_built_in_reducers(spark):
    r = readings(spark, ROWS)
    total = folds.running_fold(r, ["id"], "seq", folds.latest_and_total("ts", "vc")).select(
        "seq", "id", F.col("state.ts").alias("ts"), F.col("state.vc").alias("vc_sum"))
    assert spark_rows(total) == spark_rows(running_reduce(r))
    for k in (3, 25):
        top = folds.running_fold(r, ["id"], "seq", folds.largest_values("vc", k), "top", 4).select("id", "seq", "top")
        assert spark_rows(top) == spark_rows(running_top_k(r, k))
        for row in top.collect():
            assert row.top == sorted((v for s, i, _, v in ROWS if i == row.id and s <= row.seq), reverse=True)[:k]


def test_fold_per_window(spark):
    got = folds.window_fold(readings(spark, ROWS), ["id"], "seq", folds.latest_and_total("ts", "vc"), F.timestamp_seconds("ts"), 10)
    expected = {}
    for _, key, ts, level in ROWS:
        group = expected.setdefault((key, ts - ts % 10), [])
        group.append((ts, level))
    assert {(r.id, int(r.s)): tuple(r.state) for r in got.withColumn("s", F.unix_seconds("window_start")).collect()} == {
        k: functools.reduce(lambda a, b: (b[0], a[1] + b[1]), g) for k, g in expected.items()}


def test_no_rows(spark):
    assert folds.running_fold(readings(spark, []), ["id"], "seq", folds.climb("vc")).count() == 0
