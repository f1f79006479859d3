"""Row-by-row projections, filters and routing. None of these keeps state or
shuffles, except for dropping copies of one reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_sensor(readings: DataFrame, sensor: str = "s1") -> DataFrame:
    """Readings of one sensor, matched exactly (case and spaces count)."""
    return readings.where(F.col("id") == F.lit(sensor)).dropDuplicates(["seq"])


def project_sensor_ids(readings: DataFrame) -> DataFrame:
    """``seq, id``: one row per reading."""
    return readings.dropDuplicates(["seq"]).select("seq", "id")


def conditional_expand(readings: DataFrame) -> DataFrame:
    """``seq, pos, value``: zero, one or two strings per reading. ``s1`` gives
    its level; ``s2`` gives its time, then its level; other sensors nothing."""
    vc_text = F.col("vc").cast("string")
    items = (F.when(F.col("id") == "s1", F.array(vc_text))
              .when(F.col("id") == "s2", F.array(F.col("ts").cast("string"), vc_text)))
    r = readings.where(F.col("id").isin("s1", "s2")).dropDuplicates(["seq"])
    return r.select("seq", F.posexplode(items).alias("pos", "value")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "value")


def route_first_match(df: DataFrame, rules: list[tuple[str, Column]], default: str = "main",
                      name: str = "route") -> DataFrame:
    """Tag each row with the label of the first rule it matches, else ``default``."""
    label = None
    for lab, cond in rules:
        label = F.when(cond, F.lit(lab)) if label is None else label.when(cond, F.lit(lab))
    label = F.lit(default) if label is None else label.otherwise(F.lit(default))
    return df.withColumn(name, label)


def route_sensors(readings: DataFrame) -> DataFrame:
    """``route, <reading columns>``: ``s1``, ``s2`` or ``main`` by exact sensor id."""
    r = route_first_match(readings.dropDuplicates(["seq"]),
                          [("s1", F.col("id") == "s1"), ("s2", F.col("id") == "s2")])
    return r.select("route", *readings.columns)


def split_by_predicates(df: DataFrame, branches: dict[str, Column], name: str = "branch") -> DataFrame:
    """One row per (row, branch) whose predicate holds; the tests are
    independent, so a row may match several branches or none."""
    arr = F.filter(F.array(*[F.when(c, F.lit(b)) for b, c in branches.items()]), lambda x: x.isNotNull())
    return df.withColumn(name, F.explode(arr))


def parity_split(numbers: DataFrame) -> DataFrame:
    """``line_id, n, branch``: ``even`` when ``n % 2 == 0``, ``odd`` when
    ``n % 2 == 1``; the remainder keeps the dividend's sign, so negative odd
    numbers match neither branch."""
    return split_by_predicates(numbers, {"even": F.col("n") % 2 == 0, "odd": F.col("n") % 2 == 1}).select(
        "line_id", "n", "branch")


def threshold_alerts(readings: DataFrame, limit: int = 10) -> DataFrame:
    """``seq, id, ts, vc, alert``: every reading, flagged when its level
    exceeds ``limit`` (a missing level never alerts)."""
    r = readings.dropDuplicates(["seq"])
    return r.select("seq", "id", "ts", "vc", F.coalesce(F.col("vc") > limit, F.lit(False)).alias("alert"))


def increment(numbers: DataFrame) -> DataFrame:
    """``line_id, m``: each number plus one, widened so the largest INT does not wrap."""
    return numbers.select("line_id", (F.col("n").cast("long") + 1).alias("m"))


def number_union(readings: DataFrame, right_ticks: DataFrame, numbers: DataFrame) -> DataFrame:
    """``n``: a bag of the readings' levels, the right ticks' values and the
    parsed numbers; missing levels and values stay as null rows."""
    a = readings.dropDuplicates(["seq"]).select(F.col("vc").alias("n"))
    b = right_ticks.dropDuplicates(["seq"]).select(F.col("val").alias("n"))
    c = numbers.select(F.col("n"))
    return a.unionByName(b).unionByName(c)
