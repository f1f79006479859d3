"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per known text, bucketed and sorted by digest.
New documents are compared with it by a sort-merge anti-join that reads the
index bucket by bucket without shuffling it, and the digests of new texts are
appended."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import BLANKS, stored
from sluice.session import shuffle_partitions
from sluice.sources.sinks import write_once


def normalized(text: Column) -> Column:
    """The text without its ASCII white space; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def digest(text: Column) -> Column:
    """SHA-256 of the normalized text, 32 bytes."""
    return F.unhex(F.sha2(normalized(text), 256))


def preference() -> list[Column]:
    """Of equal texts the longest original stays, then the smallest ``doc_id``; null ids come last."""
    length = F.length(F.coalesce("text", F.lit("")))
    return [(-length).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id")]


class DigestIndex:
    """The index in folder ``path``, made when the folder has none.

    A new index gets ``buckets`` buckets, by default the session's shuffle partitions. The number is
    stored beside the folder, in ``<path>.buckets``, and an index keeps it for life. Each batch has a name. A batch that is given
    again after a failure under the same name gets the same answer, because its
    own digests don't count as known."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        count = spark.range(1).select(F.lit(buckets or shuffle_partitions(spark)).alias("buckets"))
        write_once(spark, f"{path}.buckets", count.write.parquet)
        self.buckets = spark.read.schema("buckets int").parquet(f"{path}.buckets").first()[0]
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def known(self, batch: str) -> DataFrame:
        """Digests and kept ids of the texts that other batches brought."""
        return self.spark.table(self.table).where(F.col("batch") != batch).select("digest", "keep_id")

    def append(self, groups: DataFrame, batch: str) -> None:
        """Add the texts of ``groups`` (one row per digest) that the index lacks."""
        new = groups.select("digest", "keep_id").join(
            self.spark.table(self.table).select("digest").hint("merge"), "digest", "left_anti")
        (new.withColumn("batch", F.lit(batch)).repartition(self.buckets, "digest")
         .write.insertInto(self.table))

    def judge(self, docs: DataFrame, batch: str) -> DataFrame:
        """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

        ``keep_id`` is the document that stays for this text, which may be one of
        an earlier batch; ``group_size`` counts the equal texts of this batch.
        Exactly one row of each new text is kept, also among repeated rows. Null
        texts equal empty ones."""
        rows = stored(docs.select(digest(F.col("text")).alias("digest"), F.struct(
            *preference(), F.monotonically_increasing_id().alias("row")).alias("rank")), "digests")
        groups = rows.groupBy("digest").agg(F.min("rank").alias("best"), F.count(F.lit(1)).alias("group_size"))
        old = self.known(batch).withColumnRenamed("keep_id", "old_id").withColumn("old", F.lit(True))
        groups = stored(groups.join(old.hint("merge"), "digest", "left").select(
            "digest", "group_size", F.when(F.col("old"), F.col("old_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
            F.when(F.col("old").isNull(), F.col("best.row")).alias("row")), "digest-groups")
        self.append(groups, batch)
        return rows.join(groups, "digest").select(
            F.col("rank.doc_id").alias("doc_id"), "keep_id", "group_size",
            F.coalesce(F.col("rank.row") == F.col("row"), F.lit(False)).alias("kept"), "digest")

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """The documents whose text is new, one per text, with all their columns.

        Copies meet by digest after each task has reduced its own to one, so a
        text that fills a third of the table costs no more than any other."""
        best = (docs.select(digest(F.col("text")).alias("digest"), F.struct("*").alias("doc"),
                            F.struct(*preference()).alias("rank"))
                .groupBy("digest").agg(F.min_by("doc", "rank").alias("doc")))
        keys = docs.select(digest(F.col("text")).alias("digest"), F.struct(*preference()).alias("rank"))
        groups = stored(keys.groupBy("digest").agg(F.min("rank").alias("rank")), "digest-groups")
        self.append(groups.select("digest", F.col("rank.doc_id").alias("keep_id")), batch)
        # A condition on the aggregate keeps the planner from joining before copies are reduced.
        known = self.known(batch).select(F.col("digest").alias("known")).hint("merge")
        return best.join(known, (F.col("digest") == F.col("known")) & F.col("doc").isNotNull(), "left_anti").select("doc.*")
