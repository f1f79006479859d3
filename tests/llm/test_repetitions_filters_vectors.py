"""Repetitions, the filter audit and vector search, against plain versions of each.

All texts and vectors here are made up for the tests."""

import collections
import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm import filter_audit, vector_search
from sluice.llm.periodic_runs import periodic_runs, runs_of
from sluice.llm.queries import run_digests
from sluice.llm.term_matrix import TermMatrix

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_runs(words, exponent, shortest):
    found = {}
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(shortest, exponent * q):
                found.setdefault((start, i - start + q), q)
            i += i == start or i + q < len(words)
    return sorted((start, length, q) for (start, length), q in found.items())


pieces = st.lists(st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 7)), max_size=8)


@settings(max_examples=300, deadline=None)
@given(pieces, st.sampled_from([(2, 2), (3, 5), (4, 6)]))
def test_runs_are_those_of_a_search_by_period(parts, limits):
    words = [c.encode() for text, times in parts for c in text * times]
    assert runs_of(words, *limits) == plain_runs(words, *limits)


def repetitive_texts():
    rnd = random.Random(5)
    texts = [None, "", " \t\n ", "one", "a a a a a", "a a a a a a", "x " + "a b c " * 4 + "a y", "é é " * 9]
    for _ in range(60):
        parts = [" ".join(rnd.choices("stone river light paper".split(), k=rnd.randint(1, 6))) for _ in range(6)]
        texts.append("\n ".join(" ".join([p] * rnd.randint(1, 7)) for p in parts))
    return texts + ["word " * 30_000, " ".join(str(i) for i in range(30_000))]


def test_texts_collapse_to_first_periods(spark):
    texts = repetitive_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string").repartition(3)
    rows = docs.select("doc_id", "text", periodic_runs(F.col("text")).alias("r")).collect()
    assert len(rows) == len(texts)
    for doc_id, text, result in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words, 4, 6) if len(words) < 1000 else [(0, 30_000, 1)] if doc_id == len(texts) - 2 else []
        assert [tuple(r) for r in result.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert result.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(digests[6])[1:6] == (1, 1, 13, 3, 4333)
    assert tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert run_digests(docs.limit(0)).collect() == []


def filter_rows():
    rnd = random.Random(9)
    texts = [" ".join(rnd.choices("stone river light paper A$ LOUD quiet".split() + [str(i) for i in range(60)],
                                  k=rnd.randint(0, 90))) for _ in range(60)]
    texts += [None, "", " ", "long " * 20_000, *texts[:20], texts[3], texts[3]]
    return [(i * 7 % 101, t, rnd.choice(["a", "b", None, ""]), None) for i, t in enumerate(texts)]


def test_filter_audit_equals_running_every_order(spark):
    rows = filter_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string").repartition(4)
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 80, 2)]
    failed = filter_audit.failed_filters(docs)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_orders(
        failed, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    fails = []
    for doc_id, text, source, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  re.search("[#$%&*|]", text), any((t or "") == text and i < doc_id for i, t, *_ in rows))
        fails.append((source or "", doc_id, {f for f, failed in zip("ABCDE", checks) if failed}))
    expected, totals = {}, collections.Counter()
    for part in {f[0] for f in fails}:
        for order in itertools.permutations("ABCDE"):
            left = gone = [f for f in fails if f[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [x for x in left if f in x[2]]
                redundant = sum(f in x[2] for x in gone)
                left, gone = [x for x in left if f not in x[2]], gone + removed
                totals[part, f] += len(removed)
                expected[part, "".join(order), step] = (
                    len(left), len(removed), redundant, sum(x[0] == part and x[2] == {f} for x in fails),
                    sum(x[1] in good for x in removed), sum(x[1] in toxic for x in removed))
    assert got == {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    none = filter_audit.failed_filters(docs.limit(0))
    assert filter_audit.audit_orders(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_rows_without_ids_and_repeated_rows_are_all_counted(spark):
    docs = spark.createDataFrame([(None, "same", "a"), (4, "same", "a"), (4, "same", "a"), (None, "other", "a")],
                                 "doc_id long, text string, source string")
    fails = collections.Counter((r.doc_id, r.fails & 16) for r in filter_audit.failed_filters(docs).collect())
    assert fails == {(None, 16): 1, (4, 0): 2, (None, 0): 1}


def test_term_matrix_holds_every_word_count(spark):
    rows = filter_rows()
    matrix = TermMatrix(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(5))
    words = {r.column: r.word for r in matrix.dictionary().collect()}
    assert len(words) == len({w for r in rows for w in WORD.findall(r[1] or "")}) == len(set(words.values()))
    held = collections.Counter()
    for shard in matrix.encoded().collect():
        columns, counts = memoryview(shard.columns).cast("Q"), memoryview(shard.counts).cast("I")
        for row, start, stop in zip(shard.rows, shard.starts, shard.starts[1:]):
            held[row.doc_id, tuple(sorted((words[columns[i]], counts[i]) for i in range(start, stop)))] += 1
    assert held == collections.Counter((r[0], tuple(sorted(collections.Counter(WORD.findall(r[1] or "")).items()))) for r in rows)


@pytest.mark.parametrize("block", [4096, 7])
def test_vector_search_equals_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rnd = random.Random(2)
    rows = [(i, [float(rnd.randint(-3, 3)) for _ in range(4)], "x") for i in range(150)]
    rows += [(150 + i, [1.0, 2.0, 0.0, -1.0], "x") for i in range(30)]  # a very common vector: ties
    rows += [(200, [], "x"), (201, [5.0], "x"), (202, [1.0, 1.0, 1.0, 1.0, 9.0], "x")]
    odd = [(None, [9.0] * 4, "x"), (204, None, "x"), (205, [9.0, None], "x"), (206, [9.0, float("nan")], "x"), (207, [float("inf")], "x")]
    vectors = spark.createDataFrame(rows + odd + [rows[3]], "id long, vector array<double>, score string").repartition(3)
    got = collections.defaultdict(list)
    for r in vector_search.top_matches(vectors.where("id % 10 = 0"), vectors, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.score))
    for own, query, _ in rows:
        if own % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v, _ in rows + [rows[3]] if i != own]
            assert got.pop(own) == [(i, -s) for s, i in sorted(scores)[:5]]
    assert not got
    few = vectors.where("id < 3")
    assert vector_search.top_matches(few, few, 5).count() == 6
    assert vector_search.top_matches(few.limit(0), vectors).count() == 0 == vector_search.top_matches(few, vectors.limit(0)).count()


def test_queries_are_copied_once_per_stripe_however_many_partitions(spark):
    """More shuffle partitions, as large inputs have, must not mean more copies of each query."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "id long, vector array<double>")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5000")
        assert vector_search.stripe_count(spark) == 4 * spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", before)
        found = vector_search.top_matches(vectors.where("id = 0"), vectors, 1, vector_search.stripe_count(spark)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.query_id, r.id, r.score) for r in found] == [(0, 1, 1.0)]
