"""URL rule mining against counting every combination, an index that is opened again, and surrogates
for unusual entities. URLs, names and addresses are made up for the tests."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from sluice.llm import url_rules
from sluice.llm.digest_index import DigestIndex
from sluice.llm.surrogates import replace_entities
from sluice.session import fresh_dir

KEY = b"k" * 32


def test_url_tokens_say_where_they_stand(spark):
    url = spark.createDataFrame([("https://Shop.com/a/b-a?x=Com&a#a",)], "url string")
    assert url.select(url_rules.url_tokens(F.col("url"))).first()[0] == ["h:shop", "h:com", "p:a", "p:b", "q:x", "q:com", "q:a"]


def test_mined_rules_are_all_that_reach_support_and_confidence(spark):
    rnd = random.Random(4)
    rows = []
    for _ in range(300):
        words = rnd.sample("abcdef", 3)
        rows.append((f"s://{words[0]}/{words[1]}?{words[2]}", {"a", "b"} <= set(words) or rnd.random() < 0.2))
    found = url_rules.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"), 10, 0, 0.7).collect()
    got = {tuple(sorted(r.tokens)): round(r.confidence, 6) for r in found}
    pages = [({f"{m}:{w}" for m, w in zip("hpq", url[4:].replace("?", "/").split("/"))}, bad) for url, bad in rows]
    expected = {}
    for size in (1, 2, 3):
        for combination in {c for tokens, _ in pages for c in itertools.combinations(sorted(tokens), size)}:
            hits = [bad for tokens, bad in pages if tokens >= set(combination)]
            if sum(hits) >= 10 and sum(hits) / len(hits) >= 0.7:
                expected[combination] = round(sum(hits) / len(hits), 6)
    assert got == expected and expected


@pytest.mark.parametrize("missing", [0, 1])
def test_long_urls_with_shared_parameters_are_mined(spark, missing):
    """Forty pages share twenty parameters, of which each page may lack one."""
    urls = [("s://shop.com/?" + "&".join(f"p{k}=" for k in range(20) if not missing or k != i % 20), True) for i in range(40)]
    urls += [(f"s://news.org/{i}", False) for i in range(40)]
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "url string, blocked boolean"))
    assert 0 < rules.count() < 2 ** 11
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, {}, rules).collect()}
    assert verdicts == {i: "block" if bad else "allow" for i, (_, bad) in enumerate(urls)}


def test_long_urls_are_mined_by_all_their_tokens(spark):
    """Pages have up to eight tokens, of which ``a`` and ``b`` tell only together that a page is blocked."""
    rnd = random.Random(5)
    pages = []
    for _ in range(400):
        words = {w for w in "abcdefgh" if rnd.random() < 0.6}
        pages.append((words, {"a", "b"} <= words or len(words & set("cdefgh")) > 4))
    urls = [("s:///" + "/".join(sorted(words)), bad) for words, bad in pages]
    found = url_rules.mine_rules(spark.createDataFrame(urls, "url string, blocked boolean"), 20, 0, 0.9, longest=3).collect()
    got = {frozenset(t[2:] for t in r.tokens): round(r.confidence, 6) for r in found}
    expected = {}
    for combination in (frozenset(c) for size in range(1, 9) for c in itertools.combinations("abcdefgh", size)):
        hits = [bad for words, bad in pages if words >= combination]
        if sum(hits) >= 20 and sum(hits) / len(hits) >= 0.9:
            expected[combination] = round(sum(hits) / len(hits), 6)
    shortest = {c for c in expected if not any(other < c for other in expected)}
    assert frozenset("ab") in shortest and shortest <= set(got) and got.items() <= expected.items()


def test_index_keeps_its_buckets_when_opened_again(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string")
    path = fresh_dir(spark, "digest-index")
    index = DigestIndex(spark, path, 8)
    assert index.add(docs, "first").count() == 200
    spark.sql(f"DROP TABLE {index.table}")
    again = DigestIndex(spark, path, 12)
    assert again.buckets == 8
    assert again.add(docs.union(docs), "second").count() == 0


def test_addresses_with_leading_zeros_stop_nothing():
    text, found = replace_entities("from 10.0.0.1 and 10.0.0.01 to 10.0.0.1", KEY)
    assert [f[0] for f in found] == ["ip", "ip"] and found[0][3] == found[1][3] != "10.0.0.1"


@pytest.mark.parametrize("value", ["Mr 王伟", "王伟@例子.com", "Mrs Żółęć", "Dr Ễmu", "Mr שלום", "Mr محمد", "Ms हिमा"])
def test_letters_of_every_script_are_replaced_by_others_of_it(value):
    new, _ = replace_entities(value, KEY)
    assert new == replace_entities(value, KEY)[0] and len(new) == len(value)
    old_name, new_name = value.split()[-1], new.split()[-1]
    assert old_name != new_name and sum(a == b for a, b in zip(old_name, new_name)) <= 1 + old_name.count("@") + 4 * old_name.count(".com") + len(old_name) // 2
    assert [c.isupper() for c in new] == [c.isupper() for c in value]
