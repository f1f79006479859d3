"""Quality rules for texts, and lines that repeat across a source's documents.

Navigation, licence and template lines recur in many documents of a source. Lines
are compared by the hash of their normalized form, counted once per distinct text,
removed where they exceed a fixed limit, and a document that has too little
left is rejected. Exact copies count once because a clean text that was copied
often would otherwise be rejected with all its copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import BLANKS, WORD, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def with_value(value: Column, body) -> Column:
    """``body(value)``, where ``value`` is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def line_hash(line: Column) -> Column:
    """The same for lines that differ only in case and white space; null without a word."""
    bare = F.translate(F.lower(line), BLANKS, "")
    return F.when(bare != "", F.xxhash64(bare))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more."""
    def in_hashes(h):
        windows = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
                              lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
        return with_value(windows, in_windows)

    def in_windows(w):
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            with_value(F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), in_sorted))

    def in_sorted(s):
        def repeats(x, i):
            return ((F.get(s, i + 1)["hash"] == x["hash"]) |
                    (F.when(i > 0, F.get(s, i - 1)["hash"] == x["hash"]).otherwise(False)))
        starts = F.transform(F.filter(s, repeats), lambda x: x["at"])
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(F.sort_array(starts), start, lambda a, at: F.struct(
            (a["words"] + F.least(F.lit(WINDOW), at - a["last"])).alias("words"), at.alias("last")))["words"]

    return with_value(F.transform(words, lambda w: F.xxhash64(w)), in_hashes)


def measures(text: Column) -> dict[str, Column]:
    """The counts that the base rule and its reports use, by name."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    return {
        "word_chars": F.length(F.translate(text, BLANKS, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    } | {"n_words": F.regexp_count(text, F.lit(WORD)),
         "n_repeat_words": repeated_words(F.regexp_extract_all(text, F.lit(f"({WORD})")))}


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def frequent_lines(rows: DataFrame, most: int) -> DataFrame:
    """``source, line`` of the lines that are in more than ``most`` distinct texts of the
    source, however large it is. ``rows``: ``source, text_hash, lines``."""
    texts = rows.groupBy("source", "text_hash").agg(F.any_value("lines").alias("lines"))
    lines = texts.select("source", F.explode(F.array_distinct("lines.hash")).alias("line"))
    return lines.groupBy("source", "line").count().where(F.col("count") > most).select("source", "line")


def judge_documents(docs: DataFrame, most: int = 10, words_left: int = 20, share_left: float = 0.2) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed``, ``removed`` (hashes of
    its lines above the limit), ``words_left`` and ``kept``.

    A document is kept if it passes the base rule and, without the removed lines, has at
    least ``words_left`` words and ``share_left`` of its words. Null texts have no words and
    fail. Null sources count as one source."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x: F.struct(
        line_hash(x).alias("hash"), F.regexp_count(x, F.lit(WORD)).alias("words"))), lambda x: x["hash"].isNotNull())
    rows = stored(docs.select(
        "doc_id", "source", F.monotonically_increasing_id().alias("row"), F.xxhash64(text).alias("text_hash"),
        lines.alias("lines"), *[value.cast("long").alias(name) for name, value in measures(text).items()]), "line-rows")
    often = stored(frequent_lines(rows, most), "frequent-lines").withColumnRenamed("source", "_source")
    each = rows.select("row", "source", F.explode("lines").alias("line")).select("row", "source", "line.*")
    removed = (each.join(often, F.col("source").eqNullSafe(F.col("_source")) & (F.col("hash") == F.col("line")))
               .groupBy("row").agg(F.collect_set("hash").alias("removed"), F.sum("words").alias("removed_words")))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (rows.drop("lines", "text_hash", "source").join(removed, "row", "left")
            .withColumn("base_failed", base_failed()).withColumn("words_left", left)
            .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= words_left)
                        & (F.col("words_left") >= share_left * F.col("n_words")))
            .drop("row", "removed_words"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose hash is in ``removed`` (null: none)."""
    keep = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains(removed, line_hash(x)), F.lit(False)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(keep, "\n"))
