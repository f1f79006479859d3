"""A sparse matrix of documents by words, in compressed sparse rows, over a corpus of any size.

Each word of the corpus has one column number. Words are numbered in two steps. First
each shard of documents numbers its own words, where the texts lie. Then the shards' word
lists, each word once a shard, are parted by hash, ranked within their part, and each shard's
numbers are exchanged for global ones. So no single word, however frequent, makes a hot group,
no dictionary has to fit in memory, and texts never move."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.common import stored
from sluice.session import shuffle_partitions

SHARD_ENTRIES = 8_000_000


def local_shards(docs: DataFrame, text: str) -> DataFrame:
    """``rows, starts, terms, counts, words``: shards of documents in compressed sparse rows,
    with the shard's own word numbers, which are places in ``words``."""
    labels = [c for c in docs.columns if c != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, starts, terms, counts, words = [], [0], [], [], {}

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays([0, len(starts) - 1], pa.concat_arrays(rows)), pa.array([starts], pa.list_(pa.int64())),
                pa.array([np.concatenate(terms).tobytes()]), pa.array([np.concatenate(counts).tobytes()]),
                pa.array([[w.decode() for w in words]], pa.list_(pa.string()))],
                ["rows", "starts", "terms", "counts", "words"])

        for batch in batches:
            held, first = pa.StructArray.from_arrays([batch[c] for c in labels], labels), 0
            for i, value in enumerate(batch[text].cast(pa.binary()), 1):
                found = Counter((value.as_py() or b"").split())
                terms.append(np.fromiter((words.setdefault(w, len(words)) for w in found), np.uint32, len(found)))
                counts.append(np.fromiter(found.values(), np.uint32, len(found)))
                starts.append(starts[-1] + len(found))
                if starts[-1] >= SHARD_ENTRIES:
                    rows.append(held[first:i])
                    yield shard()
                    first, rows, starts, terms, counts, words = i, [], [0], [], [], {}
            rows.append(held[first:])
        if len(starts) > 1:
            yield shard()

    schema = T.StructType([
        T.StructField("rows", T.ArrayType(docs.select(*labels).schema)), T.StructField("starts", T.ArrayType(T.LongType())),
        T.StructField("terms", T.BinaryType()), T.StructField("counts", T.BinaryType()),
        T.StructField("words", T.ArrayType(T.StringType()))])
    return docs.select(*labels, text).mapInArrow(encode, schema)


class TermMatrix:
    """The matrix of ``docs``, whose column ``text`` has the texts and whose other columns label
    the rows. Words are what ASCII white space parts; a null text has none.

    ``shards`` is a stored table of ``shard``, ``rows`` (labels), ``starts`` (row i's entries go from ``starts[i]`` up
    to ``starts[i + 1]``), ``terms`` and ``counts`` (little-endian unsigned 32-bit), and ``words``. A term is a
    place in the shard's ``words``, and in its ``columns`` in the stored table ``columns``, which has the global
    numbers. These are unique; as parts of the dictionary differ in size, a few stay unused."""

    def __init__(self, docs: DataFrame, text: str = "text"):
        parts = shuffle_partitions(docs.sparkSession)
        self.shards = stored(local_shards(docs, text).withColumn("shard", F.monotonically_increasing_id()), "term-shards")
        uses = self.shards.select("shard", F.posexplode("words").alias("term", "word"))
        uses = uses.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(parts)))
        rank = F.dense_rank().over(Window.partitionBy("part").orderBy("word"))
        uses = uses.withColumn("column", (rank.cast("long") - 1) * parts + F.col("part"))
        pairs = F.array_sort(F.collect_list(F.struct("term", "column")))
        self.columns = stored(uses.groupBy("shard").agg(pairs.alias("pairs")).select("shard", F.col("pairs.column").alias("columns")), "term-columns")

    def dictionary(self) -> DataFrame:
        """``word, column`` for each word of the corpus."""
        pairs = F.explode(F.arrays_zip("words", "columns")).alias("pair")
        return self.shards.select("shard", "words").join(self.columns, "shard").select(pairs).select(
            F.col("pair.words").alias("word"), F.col("pair.columns").alias("column")).distinct()

    def encoded(self) -> DataFrame:
        """``rows, starts, columns, counts``: the shards with global numbers (unsigned 64-bit) in place of their own."""
        def exchange(terms: pd.Series, columns: pd.Series) -> pd.Series:
            return pd.Series([b"" if c is None else c[np.frombuffer(t, np.uint32)].astype(np.uint64).tobytes()
                              for t, c in zip(terms, columns)])

        return self.shards.drop("words").join(self.columns, "shard", "left").select(
            "rows", "starts", F.pandas_udf(exchange, "binary")("terms", "columns").alias("columns"), "counts")

    def row_sums(self) -> DataFrame:
        """The rows' labels with ``n_words``, a row's sum, and ``n_distinct``, its number of nonzero entries."""
        def sums(starts: pd.Series, counts: pd.Series) -> pd.Series:
            totals = (np.concatenate([[0], np.cumsum(np.frombuffer(c, np.uint32), dtype=np.int64)]) for c in counts)
            return pd.Series([np.diff(total[bounds]) for bounds, total in zip(starts, totals)], dtype=object)

        held = F.zip_with(F.slice("starts", 2, F.size("rows")), F.slice("starts", 1, F.size("rows")), lambda end, start: end - start)
        rows = F.arrays_zip("rows", F.pandas_udf(sums, "array<long>")("starts", "counts").alias("n_words"), held.alias("n_distinct"))
        return self.shards.select(F.explode(rows).alias("row")).select("row.rows.*", "row.n_words", "row.n_distinct")
