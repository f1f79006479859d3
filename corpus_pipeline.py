"""From raw documents to packed training sequences.

``run`` applies the stages in turn. Each stage takes the documents that its
predecessor kept and returns those it keeps, with their columns; the last one
returns the pieces of the training sequences. Every stage's result is written
and read again, so a later failure repeats one stage only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import mixing, packing, severity, simhash
from sluice.llm.common import read, stored
from sluice.llm.digest_index import DigestIndex
from sluice.llm.queries import SEQUENCE_LENGTH, SOURCE_WEIGHTS, tokenizer_file
from sluice.session import fresh_dir, ship_package


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a severity model learned from the labels calls toxic."""
    return severity.without_toxic(docs, read(spark, folder, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document per text, by a digest index of this run."""
    return DigestIndex(spark, fresh_dir(spark, "digest-index")).add(docs, "corpus")


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at 2 bits or fewer."""
    return simhash.without_near_duplicates(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their weights; documents of small ones may repeat."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and place every piece of the documents, token ids included."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file(), SEQUENCE_LENGTH), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    ship_package(spark)
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
