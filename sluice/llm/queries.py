"""Named jobs over a folder of input tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import filter_audit, line_quality, mixing, packing, shards, simhash, surrogates, url_rules, vector_search
from sluice.llm.common import read
from sluice.llm.digest_index import DigestIndex
from sluice.llm.language import LanguageModel
from sluice.llm.periodic_runs import periodic_runs
from sluice.llm.severity import SeverityModel
from sluice.session import fresh_dir

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTH = 2048
SHARDS = 24
#: Surrogates stay the same as long as this key does. Set it to a secret in production.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "surrogates")
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    sizes = mixing.measured(read(spark, folder, "documents"))
    plan = mixing.mixing_plan(sizes, mixing.cycled_weights(sizes, SOURCE_WEIGHTS))
    return mixing.words_taken(sizes, plan)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, by a digest index that starts empty."""
    index = DigestIndex(spark, fresh_dir(spark, "digest-index"))
    judged = index.judge(read(spark, folder, "documents"), "documents")
    return judged.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot, and its shard once one more is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        shards.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), tokenizer_file(), SEQUENCE_LENGTH)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, SEQUENCE_LENGTH)


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document, and whether it is toxic."""
    docs = read(spark, folder, "documents")
    model = SeverityModel.train(docs, read(spark, folder, "labels"))
    return docs.select("doc_id", model.score(F.col("text")).alias("score")).select("doc_id", "score.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = LanguageModel.train(docs, ~held_out)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       model.predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the listed rule that decided.

    Labels of the documents with the pages' ids tell which pages to block: those of low
    quality or with toxic text."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    labels = read(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    mined = url_rules.mine_rules(pages.join(labels, "page_id"))
    return url_rules.judge_urls(pages, URL_RULES, mined)


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, and whether it is kept without the lines that
    recur across its source."""
    return line_quality.judge_documents(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left")


def private_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with personal data and secrets replaced, and where they stood."""
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", surrogates.replaced(F.col("text"), SURROGATE_KEY).alias("found")).select("doc_id", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of word-for-word repetitions, its longest one, and digests of
    all of them and of the text without them."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), -r.start, -r.period)))
    longest = longest.alias("longest")
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    out = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest,
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, start, period = (F.col("longest").getField(name) for name in ("length", "col2", "col3"))
    return out.select("doc_id", "n_runs", (-start).alias("start"), length.alias("length"), (-period).alias("period"),
                      F.floor(1000 * length / -period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes at each place in each order, by source."""
    failed = filter_audit.failed_filters(read(spark, folder, "documents"))
    return filter_audit.audit_orders(failed, read(spark, folder, "labels"))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = read(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return vector_search.top_matches(vectors.where("id % 50 = 0"), vectors, 5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
