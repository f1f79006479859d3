"""Stable shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone. When shards
are appended, only the rows that move into the new ones change their shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import numbered

USUAL_JUMPS = 64


def _jumped(key: Column, shards: int, jumps: int) -> Column:
    """The state after ``jumps`` jumps: the last shard below ``shards`` and where the next jump goes."""
    def jump(state, i):
        draw = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + 1) / F.lit(float(2 ** 53))
        ahead = F.struct(state["next"].alias("at"), F.floor((state["next"] + 1) / draw).cast("double").alias("next"))
        return F.when(state["next"] < shards, ahead).otherwise(state)

    start = F.struct(F.lit(0.0).alias("at"), F.lit(0.0).alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(jumps - 1)), start, jump)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, 0 to ``shards`` - 1. A null key has a shard too.

    Each jump goes at least one shard on, so ``shards`` jumps always suffice;
    about ln(``shards``) are usual, and the long form runs for the rare rest."""
    quick = _jumped(key, shards, min(shards, USUAL_JUMPS))
    at = quick["at"]
    if shards > USUAL_JUMPS:
        at = F.when(quick["next"] >= shards, at).otherwise(_jumped(key, shards, shards)["at"])
    return at.cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Rows with the same key share a shard, however many they are; their slots are
    still counted in many tasks. Columns that had these two names are replaced."""
    placed = numbered(rows.select(F.struct("*").alias("row"), shard_of(F.col(key), shards).alias("shard")), "shard", "slot")
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name.lower() not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")


def write_shards(docs: DataFrame, path: str, key: str, shards: int, files_per_shard: int = 8) -> None:
    """Write one folder of Parquet files per shard, ``shard=0`` and on."""
    spread = F.pmod(F.xxhash64(*docs.columns), F.lit(files_per_shard))
    (docs.withColumn("shard", shard_of(F.col(key), shards))
     .repartition(shards * files_per_shard, "shard", spread)
     .write.partitionBy("shard").parquet(path))
