"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Fingerprints within the radius agree in at least one of ``radius + 1`` fields of
their bits, so only fingerprints with an equal field are compared. Fields use as
many bits as it takes to keep such groups at about ``BLOCK`` fingerprints at any
size of the corpus. Larger groups are cut into chunks, and every pair of chunks
is compared as a block of its own, so nothing is left out.

A block keeps its fingerprints as vertical bit planes: one machine word holds one
bit of 64 fingerprints. A fingerprint is compared with all 64 at once by adding
the planes' differences into carry-save counters, and words in which all 64
distances exceed the radius are abandoned early."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import stored
from sluice.llm.links import components
from sluice.session import shuffle_partitions

SEED = 42
BLOCK = 2048
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text: bit i is set if it is set in over half of
    the hashes of its shingles, repeats counted. ASCII letters are lower-cased. A
    text of fewer words than a shingle is one shingle; without words it is 0."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [words] if len(words) < shingle else zip(*(words[i:] for i in range(shingle)))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(g), SEED) for g in grams), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        octets = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(batch, "long")(text)


def near(prints: np.ndarray, queries: slice, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j), i from ``queries``, whose fingerprints differ in at most
    ``radius`` bits. ``prints``: uint64."""
    size = len(prints)
    lanes = -(-size // 64)
    bits = np.zeros((64, lanes * 64), np.uint8)
    bits[:, :size] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    flips = bits[:, :size][:, queries].astype(np.uint64) * ALL
    unused = np.packbits(np.arange(lanes * 64) >= size, bitorder="little").view(np.uint64)
    row, lane = np.divmod(np.arange(flips.shape[1] * lanes), lanes)
    # Counters start so high that they overflow exactly when a distance exceeds the radius.
    width = radius.bit_length()
    start = 2 ** width - 1 - radius
    counters = [np.full(len(row), ALL if start >> i & 1 else np.uint64(0)) for i in range(width)]
    over = unused[lane]
    varying = np.flatnonzero(bits[:, :size].min(axis=1) != bits[:, :size].max(axis=1))
    for step, bit in enumerate(varying):
        carry = planes[bit, lane] ^ flips[bit, row]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if step % 4 == 3:
            alive = over != ALL
            if not alive.all():
                row, lane, over = row[alive], lane[alive], over[alive]
                counters = [c[alive] for c in counters]
    word, bit = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[word] + (queries.start or 0), lane[word] * 64 + bit


def block_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within the radius in a block, one for each fingerprint
    but the smallest of its group: groups stay whole without listing all pairs."""
    prints = np.sort(prints)
    label = np.arange(len(prints))
    rows = max(1, (1 << 16) // -(-len(prints) // 64))
    for i in range(0, len(prints), rows):
        a, b = near(prints.view(np.uint64), slice(i, i + rows), radius)
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (label[label] != label).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``print``) within
    the radius of each other. ``prints`` is a stored table."""
    count = prints.count()
    width = 64 // (radius + 1)
    used = min(width, max(0, math.ceil(math.log2(max(1, count / (BLOCK / 2))))))
    fields = F.explode(F.array(*[
        F.struct(F.lit(i).alias("field"), F.shiftrightunsigned("print", i * width).bitwiseAND(2 ** used - 1).alias("value"))
        for i in range(radius + 1)]))
    keyed = prints.select("print", fields.alias("key")).select("print", "key.*")
    chunks = keyed.groupBy("field", "value").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    other = F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("chunk"))))
    blocks = (keyed.join(chunks, ["field", "value"]).withColumn("chunk", chunk).withColumn("other", other)
              .select("print", "field", "value", F.least("chunk", "other").alias("low"),
                      F.greatest("chunk", "other").alias("high"))
              .repartition(shuffle_partitions(prints.sparkSession), "field", "value", "low", "high")
              .groupBy("field", "value", "low", "high").agg(F.collect_list("print").alias("prints"))
              .where(F.size("prints") > 1).select("prints"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["prints"]:
                a, b = block_links(np.asarray(block, np.int64), radius)
                if len(a):
                    yield pd.DataFrame({"a": a, "b": b})

    return blocks.mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id, first, text_hash``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``radius``
    differing bits reach. ``first`` is true for exactly one row of a component:
    that of the smallest id, null ids last, and among repeated rows one of them.
    Null and empty texts have fingerprint 0, which links like any other."""
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"),
                    F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.select(fingerprint(F.col("text"), shingle).alias("print"), rank.alias("rank"),
                              F.xxhash64("text").alias("text_hash")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("rank").alias("best")), "distinct-fingerprints")
    roots = stored(components(near_links(prints, radius)), "near-components")
    group = F.coalesce("root", "print").alias("group")
    grouped = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select("print", "best", group)
    best = grouped.groupBy("group").agg(F.min("best").alias("best"))
    heads = stored(grouped.drop("best").join(best, "group").select("print", "best"), "near-heads")
    return rows.join(heads, "print").select(
        F.col("rank.doc_id").alias("doc_id"), F.col("print").alias("fingerprint"),
        F.col("best.doc_id").alias("component_id"), (F.col("rank.row") == F.col("best.row")).alias("first"), "text_hash")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without near copies: one of each component stays, with its columns.

    Rows that repeat id and text are told apart only if there are any, since that
    takes a shuffle of the texts."""
    found = near_duplicates(docs, shingle, radius)
    keys = stored(found.groupBy(F.struct("doc_id", "text_hash").alias("key"))
                  .agg(F.max("first").alias("stays"), F.count(F.lit(1)).alias("rows")), "near-keys")
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    rows = rows.join(keys.where("not stays").select("key"), "key", "left_anti")
    if not keys.where("stays and rows > 1").isEmpty():
        rows = rows.dropDuplicates(["key"])
    return rows.select("doc.*")
