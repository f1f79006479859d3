"""Per-sensor traces of a readings stream, one batch job per micro-batch.

A trace gives a row for each reading, or for some, that depends on the sensor's
earlier readings: its running total, its previous level, its top levels, its last
few readings. Between micro-batches only a few readings per sensor are kept, which
stand for all earlier ones. Each micro-batch runs the batch operator over them and
the new readings, so a busy sensor is spread over many tasks as in a batch job.

Readings should arrive in ``seq`` order. Where some come behind their sensor's last
one, the sensor's stored readings are traced again and replace what was written
before. The result is therefore the same however the input is cut into files and
micro-batches. Every micro-batch writes folders of its own and reads only earlier
ones, so one that is repeated after a failure goes on from what it had stored."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import running
from sluice.sources.sinks import store_batch

READING = "id string, seq long, ts long, vc long"
STATE = f"{READING}, last_seq long, earlier long"


class Trace(NamedTuple):
    """``compute`` takes readings. ``order`` and ``keep`` say which of them stand for
    the earlier ones between micro-batches: the first ``keep(n)``, at most ``most``, of a sensor with ``n``. With ``fold`` it is one with the sum of levels.
    ``emitted`` is the ``seq`` whose arrival emits a row."""

    compute: Callable[[DataFrame], DataFrame]
    schema: str
    order: tuple[Column, ...] = ()
    keep: Callable[[Column], Column] = lambda n: F.lit(1)
    most: int = 1
    fold: bool = False
    emitted: str = "seq"
    slide: int = 1


def running_total() -> Trace:
    return Trace(lambda r: running.running_total(r), "id string, seq long, total long", fold=True)


def jump_alerts(limit: int = 10) -> Trace:
    return Trace(lambda r: running.jump_alerts(r, limit),
                 "id string, seq long, vc int, prev_vc int, ts long", (F.desc("seq"),))


def running_top_k(k: int = 3) -> Trace:
    return Trace(lambda r: running.running_top_k(r, k), "id string, seq long, top array<int>",
                 (F.desc("vc"), F.desc("seq")), lambda n: F.lit(k), k)


def count_windows(size: int = 5, slide: int = 2) -> Trace:
    """Windows keep their numbers if what stands for the earlier readings leaves out a
    multiple of ``slide`` of them."""
    return Trace(lambda r: running.count_window_sliding(r, size, slide),
                 "id string, window_no long, n int, seqs array<long>, vcs array<int>", (F.desc("seq"),),
                 lambda n: size + F.pmod(n - size, F.lit(slide)), size + slide - 1, emitted="seqs[size(seqs) - 1]", slide=slide)


def _read(spark: SparkSession, path: str, schema: str, below: int | None = None) -> DataFrame:
    """What batches ``below`` the given one have stored; no rows if there is nothing."""
    try:
        rows = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], f"{schema}, batch_id long")
    return rows if below is None else rows.where(F.col("batch_id") < below)


def trace_writer(trace: Trace, base: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that adds a micro-batch to the trace under ``base``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def store(df: DataFrame, name: str) -> None:
            store_batch(df, f"{base}/{name}", batch_id)

        rows = batch.where("vc is not null").select("id", "seq", "ts", F.col("vc").cast("long").alias("vc"))
        bounds = rows.agg(F.min("seq"), F.max("seq")).first()
        seen = _read(spark, f"{base}/readings", READING, batch_id)
        if bounds[0] is not None:
            rows = rows.join(seen.where(F.col("seq").between(*bounds)).select("seq"), "seq", "left_anti").select("id", "seq", "ts", "vc")
        store(rows.dropDuplicates(["seq"]), "readings")
        new = spark.read.schema(READING).parquet(f"{base}/readings/batch_id={batch_id}")
        if new.isEmpty():
            return

        states = _read(spark, f"{base}/state", STATE, batch_id)
        newest = states.agg(F.max("batch_id")).first()[0]
        state = states.where(F.col("batch_id") == (-1 if newest is None else newest)).drop("batch_id")
        first = new.groupBy("id").agg(F.min("seq").alias("first"))
        store(first.join(state.groupBy("id").agg(F.max("last_seq").alias("last")), "id")
              .where("first <= last").select("id"), "redone")
        behind = spark.read.schema("id string").parquet(f"{base}/redone/batch_id={batch_id}")

        again = new.unionByName(seen.drop("batch_id").join(behind, "id", "left_semi"))
        standing = state.join(behind, "id", "left_anti")
        everything = standing.unionByName(again.withColumns({"last_seq": F.col("seq"), "earlier": F.lit(0).cast("long")}))
        out = trace.compute(everything.select("id", "seq", "ts", "vc")).withColumn("_at", F.expr(trace.emitted))
        out = out.join(again.select(F.col("seq").alias("_at")), "_at", "left_semi")
        if trace.slide > 1:
            before = standing.groupBy("id").agg((F.max("earlier") / trace.slide).cast("long").alias("_before"))
            out = out.join(before, "id", "left").withColumn("window_no", F.col("window_no") + F.coalesce("_before", F.lit(0)))
        wanted = spark.createDataFrame([], trace.schema).schema
        store(out.select(*[F.col(f.name).cast(f.dataType) for f in wanted]), "out")

        sums = everything.groupBy("id").agg(F.max("last_seq").alias("last_seq"),
                                            (F.count(F.lit(1)) + F.max("earlier")).alias("_n"))
        if trace.fold:
            kept = everything.groupBy("id").agg(F.max("seq").alias("seq"), F.max_by("ts", "seq").alias("ts"), F.sum("vc").alias("vc"))
            kept = kept.withColumn("_rank", F.lit(1))
        else:
            rank = F.row_number().over(Window.partitionBy("id").orderBy(*trace.order))
            kept = everything.select("id", "seq", "ts", "vc").withColumn("_rank", rank).where(F.col("_rank") <= trace.most)
        kept = kept.join(sums, "id").withColumn("_keep", trace.keep(F.col("_n"))).where("_rank <= _keep")
        store(kept.select("id", "seq", "ts", "vc", "last_seq", F.greatest(F.lit(0), F.col("_n") - F.col("_keep")).cast("long").alias("earlier")), "state")
    return handle


def read_trace(spark: SparkSession, trace: Trace, base: str, batch_id: int | None = None) -> DataFrame:
    """The trace so far, or what one micro-batch added. Of sensors that were traced again, only the last time counts."""
    redone = _read(spark, f"{base}/redone", "id string").groupBy("id").agg(F.max("batch_id").alias("_from"))
    out = _read(spark, f"{base}/out", trace.schema)
    if batch_id is not None:
        return out.where(F.col("batch_id") == batch_id).drop("batch_id")
    out = out.join(redone, "id", "left")
    return out.where("_from is null or batch_id >= _from").drop("batch_id", "_from")
