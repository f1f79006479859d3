"""Exact top-k search by inner product, over all vectors and term at a time.

A term is a component's place in the vectors. Vectors lie in blocks of rows. For a
block, each term has a posting list: the vectors with a weight there, and their
weights. A query goes through its own terms, scatters its weight times each
posting into one array of scores, and takes the best of them. Every block of
queries meets every block of vectors, so nothing is approximated; the best
of each task are merged by query.

The blocks of vectors stay in one place each, in one of a number of stripes. Blocks of
queries are copied to every stripe, which costs little as long as queries are few beside
the vectors. The number of stripes follows the cluster's cores and not the input, so these
copies grow no faster than the queries. No task holds more than two blocks at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import shuffle_partitions

BLOCK = 4096
BLOCKS = "ids binary, width int, weights binary"
HITS = "query_id long, id long, score double"


def stripe_count(spark: SparkSession) -> int:
    """Stripes enough to keep every core busy."""
    return min(shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism)


def packed(vectors: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK`` rows of ``id, vector``, ordered by id. Vectors shorter than
    the longest of their block are filled up with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                ids = batch["id"][at:at + BLOCK].to_numpy()
                vectors = batch["vector"][at:at + BLOCK]
                sizes = vectors.value_lengths().to_numpy()
                weights = np.zeros((len(ids), sizes.max()))
                weights[np.arange(weights.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_pydict({
                    "ids": [ids[order].tobytes()], "width": pa.array([weights.shape[1]], pa.int32()),
                    "weights": [weights[order].tobytes()]})

    return vectors.select("id", "vector").mapInArrow(pack, BLOCKS)


def best_of_block(query: np.ndarray, own: int, ids: np.ndarray, postings: list, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best vectors of a block for one query, without those
    of its ``own`` id. Of equal scores the smaller id comes first (``ids`` ascend)."""
    scores = np.zeros(len(ids))
    for term in np.flatnonzero(query[:len(postings)]):
        rows, weights = postings[term]
        scores[rows] += query[term] * weights
    scores[np.searchsorted(ids, own):np.searchsorted(ids, own, side="right")] = -np.inf
    least = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
    places = np.flatnonzero((scores >= least) & (scores > -np.inf))
    places = places[np.argsort(-scores[places], kind="stable")[:k]]
    return places, scores[places]


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 5, stripes: int | None = None) -> DataFrame:
    """``query_id, rank, id, score``: for each row of ``queries`` the ``k`` rows of ``vectors``
    with the highest inner product, ranked from 1, or all if there are fewer.

    Both have ``id`` (long) and ``vector`` (array of double); other columns are ignored. A row
    is never a match of its own id, and of equal scores the smaller id comes first. Rows
    with a null id or vector, or with null, NaN or infinite components, take no part. A
    vector without some of the other's components has zeros there. Repeated rows count
    as often as they occur, but a query's id is asked once, with its greatest vector. Scores of whole numbers are exact up to 2^53."""
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).where(
            F.col("id").isNotNull() & finite)

    n = stripes or stripe_count(vectors.sparkSession)
    asked = packed(usable(queries).groupBy("id").agg(F.max("vector").alias("vector")).coalesce(n)).select(
        F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("weights").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("stripe"))
    pairs = packed(usable(vectors)).withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")).join(asked, "stripe")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, width, weights, query_ids, query_width, rows = (column[i].as_py() for column in batch.columns)
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                postings = []
                for column in np.frombuffer(weights).reshape(len(ids), width).T:
                    held = np.flatnonzero(column)
                    # Adding up a whole column is faster than picking out most of it; its zeros change nothing.
                    postings.append((held, column[held]) if 4 * len(held) < len(ids) else (slice(None), column.copy()))
                found = [(own, *best_of_block(query, own, ids, postings, k))
                         for own, query in zip(query_ids, np.frombuffer(rows).reshape(len(query_ids), query_width))]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(query_ids, [len(places) for _, places, _ in found]),
                    "id": np.concatenate([ids[places] for _, places, _ in found]),
                    "score": np.concatenate([scores for *_, scores in found])})

    hits = pairs.select("ids", "width", "weights", "query_ids", "query_width", "queries").mapInArrow(search, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
