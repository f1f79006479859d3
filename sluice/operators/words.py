"""Word tokens and counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import line_tokens
from sluice.operators.prefix import BUCKET, add_order_buckets, attach_carry, clustered, earlier_buckets, summarised


def tokenize(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """``line_id, pos, word``: one row per token, positions from 0 counting empty tokens."""
    return lines.select(id_col, F.posexplode(line_tokens(F.col("value"))).alias("pos", "word")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "word")


def word_count(lines: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each word; the count combines map-side, so a
    very common word does not load one task."""
    words = lines.select(F.explode(line_tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(lines: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """``line_id, pos, word, n``: for every occurrence in line order, how many
    times the word has occurred so far. Common words are bucketed by ``line_id`` and
    the count is a two-level prefix scan per word, so a very common word is
    spread over many tasks."""
    toks = clustered(add_order_buckets(tokenize(lines), F.col("line_id"), n_buckets, ["word"]), ["word"])
    w = F.row_number().over(Window.partitionBy("word", BUCKET).orderBy("line_id", "pos"))
    local = toks.withColumn("_ln", w)
    summary = summarised(toks, ["word"]).agg(F.count(F.lit(1)).alias("_bn"))
    carry = summary.select("word", BUCKET, F.sum("_bn").over(earlier_buckets(["word"])).alias("_cn"))
    out = attach_carry(local, carry, ["word"])
    return out.select("line_id", "pos", "word",
                      (F.coalesce(F.col("_cn"), F.lit(0)) + F.col("_ln")).alias("n"))
