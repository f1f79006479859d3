"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order. A document's
virtual finish time is the number of its source's words up to its end, divided
by the source's target. Sources that must give more words than they have queue
their documents again, up to ``repeats`` times. All queues are merged by finish
time and cut where the budget of words is spent, which leaves every source
within about one document of its target.

Within a source finish times rise with the document order. The cut is therefore
one row per source: how many full rounds are taken, and the last place of the
round that is cut. Documents are taken or left by comparing with that row, so
texts are never shuffled or sorted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import stored, word_count

ROWS_BEFORE = (Window.unboundedPreceding, -1)
ROWS_THROUGH = (Window.unboundedPreceding, Window.currentRow)


def place(seed: int = 0) -> Column:
    """A document's place in its source's queue: the same for every run, and for
    equal rows, which are therefore taken or left together."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source, place, size`` of each document, stored; size counts words."""
    return stored(docs.select("doc_id", "source", place(seed).alias("place"), word_count(F.col("text")).alias("size")),
                  "mix-sizes")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, weight``: the sources by code point, null last, take the weights in
    turn. One row per source passes through one task."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sizes.select("source").distinct().select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, repeats: int = 3, share: float = 1.0) -> DataFrame:
    """``source, source_size, target``: the words each source should give.

    ``share`` of all words is divided by weight. No target exceeds ``repeats``
    times its source; what is cut off there goes to the other sources by weight.
    That is one common level of words per unit of weight, under which the full
    sources fall: trying the sources from the first to fill up, the level is the
    largest that the words left and the weights left give. Sources without a
    weight get no words."""
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("_source"), "weight")
    sums = sums.join(w, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"])
    everyone = Window.partitionBy()
    by_fill = Window.orderBy(F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).asc_nulls_first(),
                             F.col("source").asc_nulls_last())
    weight_left = F.sum("weight").over(everyone) - F.coalesce(
        F.sum("weight").over(by_fill.rowsBetween(*ROWS_BEFORE)), F.lit(0.0))
    words_left = F.lit(share) * F.sum("source_size").over(everyone) - F.coalesce(
        F.sum(F.when(F.col("weight") > 0, F.col("limit"))).over(by_fill.rowsBetween(*ROWS_BEFORE)), F.lit(0))
    return (sums.withColumn("limit", F.col("source_size") * repeats)
            .withColumn("level", F.when(F.col("weight") > 0, words_left / weight_left))
            .withColumn("level", F.max("level").over(everyone))
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")),
                               F.lit(0.0)).alias("target")))


def mixing_plan(sizes: DataFrame, weights: DataFrame, repeats: int = 3, share: float = 1.0) -> DataFrame:
    """One row per source: ``source, source_size, target, rounds, last``.

    ``rounds`` full rounds of the source are taken, and of the next one the
    documents up to place ``last`` (null: none)."""
    goal = stored(targets(sizes, weights, repeats, share), "mix-targets")
    budget = goal.agg(F.round(F.sum("target"))).first()[0] or 0
    g = goal.select(F.col("source").alias("_source"), "source_size", "target")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    # Running words of each queue: within slices of the place, then over the slices.
    queue = (sizes.groupBy("source", "place").agg(F.sum("size").alias("size"))
             .withColumn("slice", F.shiftright("place", 54)))
    slices = queue.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice").rowsBetween(*ROWS_BEFORE))
    slices = slices.select(F.col("source").alias("_of"), F.col("slice").alias("_slice"),
                           F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("place").rowsBetween(*ROWS_THROUGH))
    queue = (queue.withColumn("inside", inside)
             .join(slices, F.col("source").eqNullSafe(F.col("_of")) & (F.col("slice") == F.col("_slice")))
             .join(g, same_source).where("source_size > 0 and target > 0"))
    last_round = F.least(F.lit(repeats - 1), F.floor(F.col("target") / F.col("source_size"))).cast("int")
    queue = (queue.withColumn("round", F.explode(F.sequence(F.lit(0), last_round)))
             .withColumn("finish", (F.col("round") * F.col("source_size") + F.col("before") + F.col("inside"))
                         / F.col("target")))

    # One order over all queues, cut where the budget is spent.
    merged = ["finish", "round", "place", "source"]
    ranges = stored(queue.select(*merged, "size").repartitionByRange(*merged)
                    .withColumn("part", F.spark_partition_id()), "mix-queue")
    parts = ranges.groupBy("part").agg(F.sum("size").alias("words"))
    end = F.sum("words").over(Window.orderBy("part").rowsBetween(*ROWS_THROUGH))
    full = parts.withColumn("end", end).where(F.col("end") <= budget).agg(F.max("part"), F.max("end")).first()
    done, spent = (-1, 0) if full[0] is None else full
    cut = parts.where(F.col("part") > done).agg(F.min("part")).first()[0]
    through = F.sum("size").over(Window.partitionBy("part").orderBy(*merged).rowsBetween(*ROWS_THROUGH))
    taken = ranges.where(F.col("part") <= done).select("source", "round", "place")
    if cut is not None:
        taken = taken.unionByName(ranges.where(F.col("part") == cut).withColumn("through", through)
                                  .where(F.col("through") + spent <= budget).select("source", "round", "place"))
    ends = taken.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("round", "place")).alias("cut"))
    return stored(goal.join(ends, same_source, "left").select(
        "source", "source_size", "target", F.coalesce("cut.round", F.lit(0)).alias("rounds"),
        F.col("cut.place").alias("last")), "mix-plan")


def copies() -> Column:
    """How often a row with its source's plan beside it is taken."""
    return F.col("rounds") + F.coalesce((F.col("place") <= F.col("last")).cast("int"), F.lit(0))


def beside_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``source, place`` joined to their source's plan."""
    named = plan.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def words_taken(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each measured document."""
    return beside_plan(sizes, plan).select("doc_id", "size", "source_size", "target",
                                           (copies() * F.col("size")).cast("long").alias("taken"))


def mix(docs: DataFrame, weights: tuple[float, ...], repeats: int = 3, share: float = 1.0,
        seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns.

    Null sources form a source of their own. Null and empty texts have no words:
    they add nothing and go with their place in the queue. An empty table gives
    an empty mix."""
    sizes = measured(docs, seed)
    plan = mixing_plan(sizes, cycled_weights(sizes, weights), repeats, share)
    rows = docs.select(F.struct("*").alias("doc"), "source", place(seed).alias("place"))
    times = F.explode(F.array_repeat(F.lit(0), copies().cast("int")))
    return beside_plan(rows, plan).select("doc", times.alias("_copy")).select("doc.*")
