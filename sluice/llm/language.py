"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts hashed pairs and triples of characters in a bounded sample of each
language. The model is one matrix of log-probabilities, a row per hash value and a
column per language, which travels with the scoring function. Texts are scored in
batches: their n-grams form a sparse matrix, whose product with the model is a
gather and a segmented sum. Long texts span several rows, so whole texts count."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
HASHES = 1 << 16
STRETCH = 1 << 18


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse rows of n-gram hashes: ``owner`` (the row's text), ``start`` and the hashes.

    Each part holds about ``STRETCH`` characters; a longer text goes on in the next."""
    rows = [(i, t[k:k + STRETCH + 2]) for i, t in enumerate(texts) for k in range(0, max(1, len(t)), STRETCH)]
    while rows:
        size = np.cumsum([len(t) for _, t in rows])
        n = max(1, int(np.searchsorted(size, STRETCH)))
        part, rows = rows[:n], rows[n:]
        codes = np.frombuffer("".join(f" {t.lower()}\n" for _, t in part).encode("utf-32-le", "replace"), np.uint32)
        lengths = np.array([len(t.lower()) + 2 for _, t in part])
        start = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        codes = np.concatenate([codes, np.array([10, 10], np.uint32)])
        pair = codes[:-2] * np.uint32(2654435761) + codes[1:-1] * np.uint32(40503)
        triple = (pair ^ (pair >> np.uint32(15))) * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
        hashes = np.stack([pair >> np.uint32(16), triple >> np.uint32(16)], axis=1).ravel()
        yield np.array([i for i, _ in part]), 2 * start, hashes


def training_sample(docs: DataFrame, usable: Column, per_language: int) -> DataFrame:
    """``text, lang`` of up to about ``per_language`` usable documents of each language,
    chosen by the hash of their id."""
    usable = usable & F.col("lang").isNotNull() & F.col("text").isNotNull()
    found = docs.where(usable).groupBy("lang").count().collect()
    if not found:
        return docs.select("text", "lang").limit(0)
    part = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], int(1e6 * min(1.0, per_language / r["count"])))])
    return docs.where(usable & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part[F.col("lang")])).select("text", "lang")


class LanguageModel:
    """``languages`` and their log-probabilities by n-gram hash."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages, self.logs = languages, logs

    @classmethod
    def train(cls, docs: DataFrame, usable: Column, per_language: int = 2_000, smoothing: float = 0.5) -> LanguageModel:
        """Learn from the ``text`` and ``lang`` of the documents where ``usable`` holds. What
        reaches the driver is ``HASHES`` counts per language and task, for eight tasks."""
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts: dict[str, np.ndarray] = {}
            for batch in batches:
                for lang, texts in batch.groupby("lang")["text"]:
                    total = counts.setdefault(lang, np.zeros(HASHES, np.int64))
                    for _, _, hashes in ngrams(list(texts)):
                        total += np.bincount(hashes, minlength=HASHES)
            yield pd.DataFrame({"lang": list(counts), "counts": [c.tobytes() for c in counts.values()]})

        sums: dict[str, np.ndarray] = {}
        sample = training_sample(docs, usable, per_language).repartition(8)
        for row in sample.mapInPandas(count, "lang string, counts binary").toLocalIterator():
            counts = np.frombuffer(row["counts"], np.int64)
            sums[row["lang"]] = sums.get(row["lang"], 0) + counts
        languages = sorted(sums)
        counts = np.array([sums[name] for name in languages]).reshape(-1, HASHES) + smoothing
        return cls(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32))

    def predict(self, text: Column) -> Column:
        """``lang`` and ``score``, its probability among the learned languages. A text that is
        null or has no letter is ``und`` with score 0, and so is any text if no language
        was learned."""
        if not self.languages:
            return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        names, logs = np.array(self.languages, object), self.logs

        def batch(texts: pd.Series) -> pd.DataFrame:
            totals = np.zeros((len(texts), len(names)))
            for owner, start, hashes in ngrams([t or "" for t in texts]):
                np.add.at(totals, owner, np.add.reduceat(logs[hashes], start, axis=0, dtype=np.float64))
            best = totals.argmax(axis=1)
            chance = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            return pd.DataFrame({"lang": names[best], "score": chance})

        found = F.pandas_udf(batch, "lang string, score double")(text)
        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(text.rlike(r"\p{L}"), found).otherwise(nothing)
