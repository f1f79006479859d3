"""How document filters interact when they run one after another, in every order.

Each document gets the set of filters that it fails, from a sparse matrix of its words and from its
text. Documents are then only counted by part and set, so that the filters' orders are worked
out on a small table: a filter removes those that fail it and none before it."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import stored
from sluice.llm.term_matrix import TermMatrix

FILTERS = "ABCDE"


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, source, fails``: the filters that each document fails, bit 0 for the first.

    A: fewer than 50 words. B: fewer than 65 different words per 100. C: over 5 capitals A to Z per
    100 characters. D: any of ``#$%&*|``. E: the same text as a document with a smaller ``doc_id``;
    a null id is larger than all others. A null text counts as empty. Every row counts, also a repeated one."""
    text = F.coalesce("text", F.lit(""))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text)
    symbols = text.rlike("[#$%&*|]")
    labelled = docs.select("doc_id", "source", F.unhex(F.sha2(text, 256)).alias("digest"), capitals.alias("c"),
                           symbols.alias("d"), text.alias("text"))
    words, distinct = F.col("n_words"), F.col("n_distinct")
    rows = stored(TermMatrix(labelled).row_sums().select(
        "doc_id", "source", "digest", _bits(words < 50, 100 * distinct < 65 * words, F.col("c"), F.col("d")).alias("fails")), "filter-flags")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = stored(first, "filter-copies")  # Lets the planner split a text with very many copies.
    copy = F.coalesce((F.col("doc_id") > F.col("first")) | (F.col("doc_id").isNull() & F.col("first").isNotNull()), F.lit(False))
    return rows.join(first, "digest", "left").select("doc_id", "source", (F.col("fails") + 16 * copy.cast("int")).alias("fails"))


def _bits(*conditions: Column) -> Column:
    return sum((c.cast("int") * 2 ** i for i, c in enumerate(conditions)), F.lit(0))


def audit_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (a source; null is the empty string), ``filter_order`` and ``step``, from
    the ``doc_id, source, fails`` of documents and the ``doc_id, quality, toxic`` of some.

    ``kept``: documents left after the step. ``removed``: those it removes. ``redundant``: those that fail
    its filter, but went before. ``unique_fails``: those that fail only its filter. ``good_lost`` and
    ``toxic_lost``: the removed ones labelled so. ``shapley``: what the filter removes, summed over all orders;
    divided by their number it is the filter's Shapley value."""
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    sets = failed.join(labels, "doc_id", "left").groupBy(F.coalesce("source", F.lit("")).alias("part"), "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    # A step depends on its filter and on which ones came before, not on their order.
    orders = ["".join(order) for order in permutations(FILTERS)]
    bit = {f: 2 ** i for i, f in enumerate(FILTERS)}
    steps = [(order, i + 1, bit[f], sum(bit[b] for b in order[:i]))
             for order in orders for i, f in enumerate(order)]
    cases = F.explode(F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(before).alias("before"))
                                for f, before in sorted({step[2:] for step in steps})]))
    rows = sets.withColumn("case", cases).select("*", "case.*")
    fails, earlier = (F.col("fails").bitwiseAND(F.col(bits)) != 0 for bits in ("filter", "before"))
    here = fails & ~earlier

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    # Of the filters that a document fails, each is the first one in equally many orders.
    shapley = F.sum(F.when(fails, F.col("n") * (F.lit(len(orders)) / F.bit_count("fails")).cast("long")).otherwise(0))
    counts = rows.groupBy("part", "filter", "before").agg(
        total(~fails & ~earlier).alias("kept"), total(here).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"), total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"), shapley.alias("shapley"))
    table = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return counts.join(F.broadcast(table), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
