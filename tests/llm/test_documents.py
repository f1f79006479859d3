"""Operators on small documents, against plain versions of what they promise.

All texts here are made up for the tests, and so are the personal data in them."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import line_quality, mixing, packing, severity, shards, simhash, surrogates, url_rules
from sluice.llm.digest_index import DigestIndex
from sluice.llm.language import LanguageModel
from sluice.llm.links import components
from sluice.session import fresh_dir

SCHEMA = "doc_id long, text string, source string, kept string"
WORDS = "river stone light paper garden window morning signal market engine harbor winter".split()


def made_up_rows():
    """Texts with copies, near copies, odd white space, nulls and repeated rows."""
    rnd = random.Random(3)
    rows = [(i, " ".join(rnd.choices(WORDS, k=rnd.randint(0, 60))), rnd.choice(["a", "b", "c", None]), "x")
            for i in range(120)]
    long = " ".join(rnd.choices(WORDS, k=3000))
    rows += [(200, long, "a", "x"), (201, long + " end", "b", None), (202, "  " + long.replace(" ", "\n"), "c", "x")]
    rows += [(203, None, "a", "x"), (204, "", None, None), (205, " \t\n", "b", "x"), (None, None, None, None)]
    rows += [(None, rows[5][1], "a", "x"), (300, rows[6][1], "a", "x"), (300, rows[6][1], "a", "x"), rows[7]]
    return rows


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_mix_comes_within_one_document_of_its_targets(docs, no_docs):
    sizes = mixing.measured(docs)
    plan = mixing.mixing_plan(sizes, mixing.cycled_weights(sizes, (5, 2, 1)))
    rows = mixing.words_taken(sizes, plan).collect()
    assert len(rows) == len(ROWS)
    words = collections.Counter()
    for _, text, source, _ in ROWS:
        words[source] += len((text or "").split())
    # Share by weight, stop at three times the source, share the rest again.
    weights = {s: w for s, w in zip(sorted(filter(None, words)) + [None], (5, 2, 1, 5))}
    goal, free, left = {}, dict(weights), sum(words.values())
    while free:
        level = left / sum(free.values())
        full = [s for s, w in free.items() if level * w > 3 * words[s]]
        for s in full or list(free):
            goal[s] = 3 * words[s] if full else level * free[s]
            free.pop(s)
        left = sum(words.values()) - sum(goal.values())
    by_target = {(r.source_size, round(r.target, 3)) for r in rows}
    assert by_target == {(words[s], round(goal[s], 3)) for s in words}
    taken = collections.Counter()
    for r in rows:
        taken[r.source_size] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"])
    assert sum(taken.values()) <= sum(words.values())
    mixed = mixing.mix(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.size(F.filter(F.split("text", r"\s+"), lambda w: w != "")))).first()[0] == sum(taken.values())
    assert mixing.mix(no_docs, (5, 2, 1)).count() == 0


def test_index_keeps_one_document_per_text_and_knows_it_later(spark, docs, no_docs):
    index = DigestIndex(spark, fresh_dir(spark, "test-index"), buckets=4)
    rows = index.judge(docs, "first").collect()
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    want = collections.Counter((i, min(g)[2] if len({x[:2] for x in g}) > 0 else None, len(g), hashlib.sha256(t.encode()).digest())
                               for t, g in groups.items() for _, _, i in g)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    assert index.judge(docs, "second").where("kept").count() == 0
    again = index.add(docs, "first")
    assert again.columns == docs.columns and again.count() == len(groups)
    assert index.add(docs, "third").count() == 0 and index.add(no_docs, "none").count() == 0


def test_fingerprints_link_like_all_pairs(docs, no_docs):
    prints = {}
    for doc_id, text, *_ in ROWS:
        prints[text] = simhash.text_fingerprint(text, 3) & (2 ** 64 - 1)
    parent = {p: p for p in prints.values()}

    def root(p):
        return p if parent[p] == p else root(parent[p])

    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    ids = collections.defaultdict(set)
    for doc_id, text, *_ in ROWS:
        ids[root(prints[text])].add(doc_id)
    want = collections.Counter((i, min((x for x in ids[root(prints[t])] if x is not None), default=None)) for i, t, *_ in ROWS)
    assert counted(simhash.near_duplicates(docs), "doc_id", "component_id") == want
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(ids)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_bit_sliced_distances_are_exact(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 2 ** 63, 150, dtype=np.uint64)
    for _ in range(3):
        prints = np.concatenate([prints, prints[:70] ^ (np.uint64(1) << rng.integers(0, 64, 70, dtype=np.uint64))])
    a, b = simhash.near(prints, slice(0, len(prints)), radius)
    want = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius)
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(map(tuple, want.tolist()))


def test_large_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rows = [(i * 7,) for i in range(200)]
    links = simhash.near_links(spark.createDataFrame(rows, "print long"), 2)
    parent = {p: p for p, in rows}
    for a, b in links.collect():
        assert (a ^ b).bit_count() >= 1
    found = {r.node: r.root for r in components(links).collect()}
    while True:
        new = {a: min(parent[b] for b in parent if (a ^ b).bit_count() <= 2) for a in parent}
        if new == parent:
            break
        parent = new
    assert {a: found.get(a, a) for a in parent} == parent


def test_shards_grow_only_into_the_new_one(spark, docs):
    ids = spark.range(3000).select("id", *[shards.shard_of(F.col("id"), n).alias(f"s{n}") for n in (1, 24, 25, 90, 91)])
    rows = ids.collect()
    for few, more in ((24, 25), (90, 91)):
        moved = [r for r in rows if r[f"s{few}"] != r[f"s{more}"]]
        assert {r[f"s{more}"] for r in moved} == {more - 1} and len(moved) < 3 * 3000 / more
    counts = collections.Counter(r.s24 for r in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) < 2 * 3000 / 24 and {r.s1 for r in rows} == {0}
    slots = collections.defaultdict(list)
    for r in shards.assign_shards(docs, "doc_id", 5).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(ROWS)


def test_extra_columns_may_have_any_name(spark, docs):
    names = "shard slot row doc key digest rank place weight rounds last _source _part _at _start _n".split()
    wide = docs.select("*", *[F.lit(name).alias(name) for name in names])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int")
    index = DigestIndex(spark, fresh_dir(spark, "test-index"), buckets=4)
    for kept in (mixing.mix(wide, (5, 2, 1)), index.add(wide, "wide"), simhash.without_near_duplicates(wide),
                 severity.without_toxic(wide, labels)):
        assert kept.columns == wide.columns and kept.where("_at = '_at' and doc = 'doc' and shard = 'shard'").count() == kept.count() > 0
    placed = shards.assign_shards(wide, "doc_id", 5)
    assert counted(placed, "doc_id", "shard") == counted(shards.assign_shards(docs, "doc_id", 5), "doc_id", "shard")
    assert placed.where("_at = '_at' and row = 'row' and _start = '_start'").count() == len(ROWS)
    path = fresh_dir(spark, "test-shards")
    shards.write_shards(wide, path, "doc_id", 5)
    assert counted(spark.read.parquet(path), "doc_id", "shard") == counted(placed, "doc_id", "shard")


def test_packed_pieces_restore_every_document(docs, no_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(file)
    rows = packing.pack(packing.token_pieces(docs, file, 256), 256).orderBy("sequence_id", "offset").collect()
    end = collections.Counter()
    for r in rows:
        assert r.offset == end[r.sequence_id] and len(r.ids) == 4 * r.length
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 256 and len(end) <= -(-sum(end.values()) // 256) + 1
    want = collections.Counter()
    for doc_id, text, *_ in ROWS:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        want.update((doc_id, k // 256, k, tuple(ids[k:k + 256])) for k in range(0, len(ids), 256))
    assert collections.Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    assert packing.pack(packing.token_pieces(no_docs, file, 256), 256).count() == 0


def test_words_are_encoded_as_in_their_text():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = packing.WordEncoder(file)
    for text in ("It's HERE, isn't it?! (yes)", "Ünïcode straße ΣΊΣΥΦΟΣ 東京 x́ İ", "a1b2 don't<|endoftext|>x ==> ''s", "x\x1cy z"):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder(text) == np.array(ids, "<u4").tobytes()


def test_repeated_words_and_frequent_lines(spark, no_docs):
    rnd = random.Random(5)
    footer = "all rights of this page are reserved by the people who wrote it"
    rows = [(i, " ".join(rnd.choices(WORDS, k=30)) + f"\n{footer.upper() if i % 2 else footer}", "a", "x") for i in range(30)]
    rows += [(100, "\n".join([footer] * 3), "a", "x"), (101, footer + "\nriver stone garden light paper morning signal", "a", "x"),
             (102, None, None, "x"), (103, " ".join(WORDS * 4), "b", "x")]
    found = {r.doc_id: r for r in line_quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        grams = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert (found[doc_id].n_words, found[doc_id].n_repeat_words) == (len(words), len(covered))
    assert all(found[i].kept and found[i].words_left == 30 for i in range(30))
    assert not any(found[i].kept for i in (100, 101, 102, 103)) and not found[101].base_failed
    cleaned = spark.createDataFrame(rows[:1], SCHEMA).select(
        line_quality.without_lines(F.col("text"), F.array(line_quality.line_hash(F.lit(footer))))).first()[0]
    assert cleaned == rows[0][1].split("\n")[0]
    assert line_quality.judge_documents(no_docs).count() == 0


def test_frequent_lines_stay_so_as_their_source_grows(spark):
    footer = "all rights of this page are reserved by the people who wrote it"
    rows = [(i, f"{' '.join(WORDS[i % 5:])} {i}\n{footer}", "a", "x") for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA)
    others = spark.range(100, 15100).select("id", F.concat(F.lit("number "), "id"), F.lit("a"), F.lit("x"))
    for judged in (docs, docs.union(others)):
        found = line_quality.judge_documents(judged).where("doc_id < 100").collect()
        assert len(found) == 12 and all(len(r.removed or []) == 1 and r.words_left == r.n_words - 13 for r in found)


def test_copies_of_a_clean_text_are_kept(spark):
    rows = [(i, " ".join(f"{a} {b}" for a, b in zip(WORDS, WORDS[1:])), "a", "x") for i in range(30)]
    assert all(r.kept and r.removed is None for r in line_quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect())


def test_language_of_held_out_texts(spark, no_docs):
    rnd = random.Random(7)
    words = {"aa": "lumi talvi kylmä järvi metsä yö".split(), "bb": "snow winter cold lake forest night".split()}
    rows = [(i, " ".join(rnd.choices(words[lang], k=20)), lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34 !", "bb")], "doc_id long, text string, lang string")
    model = LanguageModel.train(docs, F.col("doc_id") % 3 != 0)
    found = docs.select("text", "lang", model.predict(F.col("text")).alias("p")).select("text", "lang", "p.lang", "p.score").collect()
    for text, lang, predicted, score in found:
        assert predicted == (lang if text and text[0].isalpha() else "und") and 0 <= score <= 1
    nothing = LanguageModel.train(no_docs.withColumn("lang", F.col("source")), F.lit(True))
    assert docs.select(nothing.predict(F.col("text"))["lang"]).distinct().collect()[0][0] == "und"


def test_toxic_documents_are_found_and_clean_ones_left(spark, no_docs):
    rnd = random.Random(9)
    bad = ["vile", "rotten", "dreadful"]
    rows = [(i, " ".join(rnd.choices(WORDS, k=30) + (rnd.choices(bad, k=1 + i % 4) if i % 5 == 0 else [])), "a", "x") for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(250)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = severity.SeverityModel.train(docs, labels)
    found = {r.doc_id: r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert {i for i, s in found.items() if s.toxic} == set(range(0, 400, 5))
    assert model.thresholds == sorted(model.thresholds) and 0 <= min(s.severity for s in found.values())
    left = severity.without_toxic(docs, labels)
    assert left.columns == docs.columns and left.count() == 321
    assert severity.without_toxic(docs, labels.limit(0)).count() == 401 and severity.without_toxic(no_docs, labels).count() == 0


def test_urls_by_listed_and_mined_rules(spark):
    listed = {"com/": "allow", "shop.com/a/": "block"}
    urls = ["http://x.com/a", "http://SHOP.com/a/1?q", "http://m.shop.com/a/", "http://shop.com", "shop.com/a/", None, "http://myshop.com/a/"]
    urls += [f"http://site{i}.org/{'win/bets' if i % 4 == 0 else 'news'}/{i}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = pages.where("page_id % 2 = 1 and page_id > 6").withColumn("blocked", F.col("url").contains("/win/bets/"))
    found = {r.page_id: r for r in url_rules.judge_urls(pages, listed, url_rules.mine_rules(labelled, least_pages=10)).collect()}
    assert [found[i].rule for i in range(7)] == ["com/", "shop.com/a/", "shop.com/a/", None, None, None, "com/"]
    assert [found[i].host for i in range(6)] == ["x.com", "shop.com", "m.shop.com", "shop.com", "", ""]
    assert {i for i in range(7, 207) if found[i].verdict == "block"} == {i for i in range(7, 207) if "/win/" in urls[i]}


def test_surrogates_keep_format_and_identity(spark):
    rnd = random.Random(11)
    entities = [f"{a}.{b:02}@mail{b % 3}.example.com" for a in WORDS for b in range(4)]
    entities += [f"+1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}" for _ in range(60)] + ["10.0.0.1", "10.0.0.2", "4111 1111 1111 1111"]
    texts = [f"Write to {e}, or ask Mrs Anna Berg. {e.upper()}" for e in entities] + ["No data here, 12 times.", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "original string").select(
        "original", surrogates.replaced(F.col("original"), "a key").alias("f")).select("original", "f.*")
    found = rows.collect()
    assert [r.text for r in found[-3:]] == texts[-3:]
    for e, r in zip(entities, found):
        first, name, second = [x.surrogate for x in r.entities]
        assert e not in r.text and first.upper() == second.upper() and re.sub(r"\w", "x", first) == re.sub(r"\w", "x", e) or e[0] == "1"
        assert name.endswith("g") and name.split()[0].endswith("a") and "Anna" not in r.text
    assert surrogates.collisions(rows).count() == 0
    assert len({r.entities[0].surrogate for r in found[:-3]}) == len(set(entities))
    card = re.sub(r"\D", "", found[len(entities) - 1].entities[0].surrogate)
    assert surrogates.check_digit(card[:-1]) == int(card[-1])
    values = [surrogates.shuffled(i, 1000, b"k") for i in range(1000)]
    assert sorted(values) == list(range(1000)) and surrogates.shuffled(values[7], 1000, b"k", back=True) == 7


def test_surrogates_of_long_and_mixed_case_secrets():
    key = b"k" * 32
    text, found = surrogates.replace_entities("token=aBCDef1234567890 token=abcdef1234567890", key)
    assert found[0][3] == found[1][3] and "1234567890" not in text
    for value in ("0123456789abcdef" * 5000, "Zq7-" * 20000):
        new = surrogates.replace_entities(f"secret={value}", key)[1][0][3]
        assert len(new) == len(value) and not any(new[i:i + 16] == value[i:i + 16] for i in range(0, len(value), 16))


def test_different_entities_get_different_surrogates():
    key, rnd = b"k" * 32, random.Random(13)
    values = {
        "secret": {"".join(rnd.choices(alphabet, k=8)) for alphabet in ("abcdf", "0123456789", "ab12", "abg1", "Ab-ç٣") for _ in range(400)},
        "card": {"".join(rnd.choices(digits, k=13)) for digits in ("0123456789", "٠١٢٣٤٥٦٧٨٩") for _ in range(300)},
        "phone": {f"+7 {a}{b} {c}-1234" for a in "12٣" for b in "4٥6" for c in range(100, 200)},
    }
    for kind, originals in values.items():
        found = {v: surrogates.surrogate(v, kind, key) for v in originals}
        assert len({s.casefold() for s in found.values()}) == len({v.casefold() for v in originals})
        for value, new in found.items():
            assert new != value and len(new) == len(value) and new.isdecimal() == value.isdecimal()


def test_phone_numbers_in_any_grouping():
    key = b"k" * 32
    groups = [
        ["+14155550123", "+1 (415) 555-0123", "(+1) 415 555 0123", "(415) 5550123", "415-555-0123", "4155550123"],
        ["+49 170 1234567", "+491701234567", "0049 170 1234567", "+49 (0)170 1234567", "0170/1234567", "(0170) 1234567"],
        ["+33 6 12 34 56 78", "+33612345678", "06 12 34 56 78", "06.12.34.56.78", "0612345678"],
    ]
    for numbers in groups:
        ends = set()
        for number in numbers:
            text, found = surrogates.replace_entities(f"Call {number} 12 times.", key)
            assert [e[0] for e in found] == ["phone"] and text.startswith("Call ") and text.endswith(" 12 times.")
            assert re.sub(r"\d", "9", text) == re.sub(r"\d", "9", f"Call {number} 12 times.")
            ends.add(re.sub(r"\D", "", found[0][3])[-9:])
        assert len(ends) == 1 and ends != {re.sub(r"\D", "", numbers[0])[-9:]}
    for text in ("01.02.2024 10:30", "01.02.24 10.30", "1700000000", "3.1415926535", "1,000,000,000", "2019-2020"):
        assert surrogates.replace_entities(text, key) == (text, [])


def test_names_are_replaced_wherever_they_stand():
    def replaced(text):
        return surrogates.replace_entities(text, b"k" * 32)[0]

    anna, maria, berg = replaced("Mrs Anna Maria Berg").split()[1:]
    assert not {"Anna", "Maria", "Berg"} & {anna, maria, berg}
    assert replaced("Berg came. Mrs Anna Maria Berg called. Berg said: Maria, BERG's iceberg in Bergen") == (
        f"{berg} came. Mrs {anna} {maria} {berg} called. {berg} said: {maria}, {berg.upper()}'s iceberg in Bergen")
    assert replaced("Herr Dr. Berg. Er las. Bergs Haus") == f"Herr Dr. {berg}. Er las. {berg}s Haus"
    assert replaced("Anna Berg has no title here") == "Anna Berg has no title here"
    for text, gone in (("Herr Ludwig van Beethoven. Beethoven", "Beethoven"), ("Mr J. K. O'Brien. O'Brien", "Brien")):
        assert gone not in replaced(text)
