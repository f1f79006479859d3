"""Severity of toxic language by cumulative-link ordinal regression.

Documents are bags of distinct words. One weight per word moves a document along a
line on which ordered thresholds part the severity grades, so rare high grades
share what is learned from all. Training reads a bounded sample of the labelled
documents; scoring reads every word of every document."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import stored

#: A document is toxic when a grade above 0 is at least this likely. Few documents are
#: toxic, so a single telling word should decide before it outweighs the prior.
TOXIC_FROM = 0.3
LETTERS = re.compile(r"[^\W\d_]+")


def labelled_words(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``doc, word, toxic`` for each distinct word of up to about ``sample`` labelled
    documents, chosen by the hash of their id."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("doc"), "toxic", F.explode(words).alias("word")), "severity-words")


def telling_words(words: DataFrame, size: int, least: int = 2) -> DataFrame:
    """The ``size`` words whose share of toxic documents differs most from that of all,
    in standard errors: ``word, excess``."""
    n, toxic = words.groupBy("doc").agg(F.max("toxic").alias("t")).agg(F.count(F.lit(1)), F.sum("t")).first()
    base = min(max((toxic or 0) / max(1, n), 1e-6), 1 - 1e-6)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
    excess = (F.col("toxic") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    return (counts.where(F.col("n") >= least).withColumn("excess", excess)
            .orderBy(F.abs("excess").desc(), "word").limit(size).select("word", "excess", (F.col("toxic") / F.col("n")).alias("share")))


def graded(words: DataFrame, vocabulary: DataFrame, grades: int) -> pd.DataFrame:
    """``grade, words`` of each sampled document, as vocabulary numbers.

    Labels only tell toxic from clean. Toxic documents are graded from 1 on by the
    number of words they hold that toxic documents alone use, in equal parts. The
    sample's size bounds what reaches the driver: numbers only, no texts."""
    marked = F.count(F.when(F.col("share") > 0.9, 1))
    docs = words.join(F.broadcast(vocabulary), "word", "left").groupBy("doc", "toxic").agg(
        marked.alias("marked"), F.collect_list("number").alias("words"))
    found = docs.toPandas()
    toxic = found["toxic"] > 0
    found["grade"] = 0
    found.loc[toxic, "grade"] = 1 + ((found["marked"][toxic].rank(method="min") - 1) / toxic.sum() * (grades - 1)).astype(int)
    return found[["grade", "words"]]


def fit(grade: np.ndarray, rows: np.ndarray, columns: np.ndarray, size: int, grades: int,
        steps: int = 400, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and rising thresholds that maximise the likelihood of the grades.

    ``rows, columns`` list the ones of the document-word matrix. The chance of at most
    grade k is logistic(threshold k - sum of the document's weights)."""
    n = max(1, len(grade))
    start = np.array([np.log((np.sum(grade <= k) + 0.5) / (np.sum(grade > k) + 0.5)) for k in range(grades - 1)])
    # Thresholds are the first one and the logarithms of the gaps to the next ones.
    gaps = np.log(np.maximum(np.diff(start), 0.1))
    theta = np.concatenate([np.zeros(size), start[:1], gaps])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        cuts = np.cumsum(np.concatenate([theta[size:size + 1], np.exp(theta[size + 1:])]))
        line = np.bincount(rows, theta[columns], minlength=len(grade))
        bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper, lower = (1 / (1 + np.exp(-np.clip(bounds[grade + i] - line, -500, 500))) for i in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        by_line = upper + lower - 1
        slope = np.zeros(grades + 1)
        np.add.at(slope, grade + 1, upper * (1 - upper) / chance)
        np.add.at(slope, grade, -lower * (1 - lower) / chance)
        by_cut = slope[1:grades][::-1].cumsum()[::-1]
        by_theta = np.concatenate([np.bincount(columns, by_line[rows], minlength=size), by_cut[:1],
                                   by_cut[1:] * np.exp(theta[size + 1:])]) / n
        by_theta[:size] -= ridge * theta[:size]
        mean, square = 0.9 * mean + 0.1 * by_theta, 0.99 * square + 0.01 * by_theta ** 2
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return theta[:size], np.cumsum(np.concatenate([theta[size:size + 1], np.exp(theta[size + 1:])]))


class SeverityModel:
    """Word weights and grade thresholds."""

    def __init__(self, weights: dict[str, float], thresholds: list[float]):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def train(cls, docs: DataFrame, labels: DataFrame, sample: int = 20_000, vocabulary: int = 4_000,
              grades: int = 3) -> SeverityModel:
        """Learn from ``labels`` (``doc_id, toxic`` 0 or 1) of ``docs``. At most about
        ``sample`` documents are read and ``vocabulary`` words weighted. Without toxic
        labels every document is clean."""
        words = labelled_words(docs, labels, sample)
        chosen = telling_words(words, vocabulary).toPandas()
        if chosen.empty or not (chosen["excess"] > 0).any():
            return cls({}, [30.0] * (grades - 1))
        table = words.sparkSession.createDataFrame(
            [(w, float(s), i) for i, (w, s) in enumerate(zip(chosen["word"], chosen["share"]))],
            "word string, share double, number int")
        found = graded(words, table, grades)
        counts = found["words"].map(len).to_numpy()
        columns = np.concatenate([np.asarray(w, np.int64) for w in found["words"]])
        weights, cuts = fit(found["grade"].to_numpy(), np.repeat(np.arange(len(found)), counts), columns,
                            len(chosen), grades)
        return cls(dict(zip(chosen["word"], weights.tolist())), cuts.tolist())

    def score(self, text: Column) -> Column:
        """``severity`` (expected grade, 0 to the number of thresholds) and ``toxic`` (a
        grade above 0 has a chance of ``TOXIC_FROM`` or more). Null texts and texts without known words
        score by the thresholds alone, as a clean document does."""
        weights, cuts = self.weights, np.array(self.thresholds)

        def batch(texts: pd.Series) -> pd.DataFrame:
            known = weights.keys()
            line = np.array([sum(map(weights.get, known & set(LETTERS.findall((t or "").lower())))) for t in texts], float)
            above = 1 / (1 + np.exp(np.clip(cuts[None, :] - line[:, None], -500, 500)))
            return pd.DataFrame({"severity": above.sum(axis=1), "toxic": above[:, 0] >= TOXIC_FROM})

        return F.pandas_udf(batch, "severity double, toxic boolean")(text)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model learned from ``labels`` doesn't call toxic."""
    model = SeverityModel.train(docs, labels)
    return (docs.select(F.struct("*").alias("doc"), model.score(F.col("text")).alias("score"))
            .where("not score.toxic").select("doc.*"))
