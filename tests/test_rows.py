"""Parsing, tokens, routing and partition placement on small inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import layout, routing, words
from sluice.operators.parsing import parse_number_lines, parse_reading_lines, parse_records
from tests.rows import T0, readings


def test_reading_line_rule(spark):
    # made-up landing lines, valid and malformed
    lines = ["s1,1,2,9", ",1,2", "s1,1", "s1, 1,2", "s1,1,1.5", "s1,1,2147483648", "s1,+5,-7", "s1,1,2\r",
             "", "id,ts,vc", "s1,007,2", "s1,1,2,"]
    df = spark.createDataFrame([(i, T0, "f", v) for i, v in enumerate(lines)],
                               "line_id long, ingest_time timestamp, file string, value string")
    got = {r.line_id: (r.valid, r.id, r.ts, r.vc) for r in parse_reading_lines(df).collect()}
    assert got[0] == (True, "s1", 1, 2) and got[1] == (True, "", 1, 2)
    assert [got[i][0] for i in (2, 3, 4, 5, 7, 8, 9)] == [False] * 7
    assert got[6] == (True, "s1", 5, -7) and got[10] == (True, "s1", 7, 2) and got[11][0]


def test_number_rule(spark):
    # made-up number lines, plain and not
    vals = ["0", "-3", "+4", "007", " 1", "1.0", "0x1f", "", "2147483648", "٣", "-2147483648"]
    df = spark.createDataFrame([(i, "gen-a", T0, v) for i, v in enumerate(vals)],
                               "line_id long, source string, ingest_time timestamp, value string")
    got = {r.line_id: r.n for r in parse_number_lines(df).collect()}
    assert [got[i] for i in range(len(vals))] == [0, -3, 4, 7, None, None, None, None, None, None, -2147483648]


def test_tokens(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, " a"), (3, ""), (4, "  "), (5, "Ka\tka ka ")],
                               "line_id long, value string")
    got = {}
    for r in words.tokenize(df).orderBy("line_id", "pos").collect():
        got.setdefault(r.line_id, []).append(r.word)
    assert got == {1: ["a", "", "b"], 2: ["", "a"], 3: [""], 5: ["Ka\tka", "ka "]}
    counts = {r.word: r.n for r in words.word_count(df).collect()}
    assert counts[""] == 3 and sum(counts.values()) == 8


def test_parity_split_skips_negative_odd(spark):
    nums = spark.createDataFrame([(1, -3), (2, -2), (3, 1), (4, 2)], "line_id long, n int")
    got = sorted((r.n, r.branch) for r in routing.parity_split(nums).collect())
    assert got == [(-2, "even"), (1, "odd"), (2, "even")]


def test_routes_and_expansion(spark):
    df = readings(spark, [(1, "s1", 1, 1), (2, "s1", 11, 11), (3, "s2", 2, 2), (4, "s3", 3, 3), (5, " s1", 4, 4)])
    routes = {r.seq: r.route for r in routing.route_sensors(df).collect()}
    assert routes == {1: "s1", 2: "s1", 3: "s2", 4: "main", 5: "main"}
    exp = sorted((r.seq, r.pos, r.value) for r in routing.conditional_expand(df).collect())
    assert exp == [(1, 0, "1"), (2, 0, "11"), (3, 0, "2"), (3, 1, "2")]
    alerts = {r.seq: r.alert for r in routing.threshold_alerts(df).collect()}
    assert alerts == {1: False, 2: True, 3: False, 4: False, 5: False}


def test_partition_laws(spark):
    rows = [(i, "s1" if i % 3 else f"s{i}", i, i) for i in range(300)]
    df = readings(spark, rows)
    by_key = layout.partition_by_key(df, "id", 4)
    assert by_key.groupBy("id").agg(F.countDistinct("part").alias("k")).where("k > 1").count() == 0
    assert by_key.where(F.col("part") != F.spark_partition_id()).count() == 0
    even = layout.partition_even(df.repartition(3), 7).groupBy("part").count().collect()
    sizes = [r["count"] for r in even]
    assert sum(sizes) == 300 and max(sizes) - min(sizes) <= 1
    a = {r.seq: r.part for r in layout.partition_random(df, 4, 11).collect()}
    b = {r.seq: r.part for r in layout.partition_random(df, 4, 11).collect()}
    assert a == b and set(a.values()) == {0, 1, 2, 3}
    nums = spark.createDataFrame([(1, 6), (2, -3)], "line_id long, n int")
    placed = {r.n: r.part for r in layout.partition_by_modulo(nums, 4).collect()}
    assert placed == {6: 2, -3: 1}
    assert layout.partition_by_modulo(nums, 4).where(F.col("part") != F.spark_partition_id()).count() == 0


def test_generated_lines_are_repeatable(spark):
    from sluice.sources.generators import random_word_line, sequence_lines
    idx = spark.range(0, 200).select(F.col("id").alias("i"))
    a = [r.v for r in idx.select(random_word_line(F.col("i"), 3).alias("v")).orderBy("i").collect()]
    b = [r.v for r in idx.select(random_word_line(F.col("i"), 3).alias("v")).orderBy("i").collect()]
    assert a == b and len(set(a)) > 150
    assert all(len(w) == 2 and w.islower() for line in a for w in line.split(" ")) and all(
        len(line.split(" ")) == 4 for line in a)
    assert [r.value for r in sequence_lines(spark, 3).orderBy("index").collect()] == [
        "Number: 0", "Number: 1", "Number: 2"]


def test_random_word_stream_runs(spark, scratch):
    from sluice.streaming import jobs as J
    counts = J.random_word_count_stream(spark, 200, 5)
    q = J.start_batches(counts, J.batch_folder_writer(f"{scratch}/rw"), f"{scratch}/rw-ckpt",
                        output_mode="update", available_now=False, every="1 second")
    import time
    try:
        deadline = time.time() + 60
        while time.time() < deadline and q.lastProgress is None:
            time.sleep(0.5)
        time.sleep(2)
    finally:
        q.stop()
    got = J.latest_per_key(spark, f"{scratch}/rw", ["word"])
    assert got.count() > 0 and got.where("length(word) <> 2").count() == 0


def test_parse_records_by_schema(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("ts", T.LongType()),
                           T.StructField("val", T.IntegerType())])
    df = spark.createDataFrame([(1, "a,1,2"), (2, "a,1"), (3, "b,x,2"), (4, ",5,6,7")], "line_id long, value string")
    got = {r.line_id: (r.valid, r.key, r.ts, r.val) for r in parse_records(df, schema, keep=["line_id"]).collect()}
    assert got == {1: (True, "a", 1, 2), 2: (False, None, None, None), 3: (False, None, None, None),
                   4: (True, "", 5, 6)}


def test_write_outputs_by_label(spark, scratch):
    from sluice.sources.sinks import read_labelled, write_outputs
    a = spark.createDataFrame([(1, "x")], "seq long, id string")
    b = spark.createDataFrame([(2, 5)], "seq long, vc int")
    write_outputs({"main": a, "side": b}, f"{scratch}/out")
    got = {r.label: r.seq for r in read_labelled(spark, f"{scratch}/out").collect()}
    assert got == {"main": 1, "side": 2}


def _python_tokens(line):
    stripped = line.rstrip(" ")
    if stripped == "" and line != "":
        return []
    return stripped.split(" ")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", "\u00a0", ",", "\u00e9", "\u0301", "\r"]),
                        max_size=12), min_size=1, max_size=8))
def test_tokens_match_single_space_rule(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = {}
    for r in words.tokenize(df).collect():
        got.setdefault(r.line_id, {})[r.pos] = r.word
    for i, line in enumerate(lines):
        expected = _python_tokens(line)
        assert [got.get(i, {})[p] for p in range(len(got.get(i, {})))] == expected


def _python_reading(line):
    import re
    parts = line.split(",")
    if len(parts) < 3:
        return (False, None, None, None)
    plain = re.compile(r"[+-]?[0-9]+")
    if not (plain.fullmatch(parts[1]) and plain.fullmatch(parts[2])):
        return (False, None, None, None)
    ts, vc = int(parts[1]), int(parts[2])
    if not (-2 ** 63 <= ts < 2 ** 63 and -2 ** 31 <= vc < 2 ** 31):
        return (False, None, None, None)
    return (True, parts[0], ts, vc)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["s", "1", "0", "9", "-", "+", ",", " ", "x", "\r", "٣"]),
                        max_size=14), min_size=1, max_size=10),
       st.lists(st.sampled_from(["s1,2147483647,2147483647", "s1,9223372036854775808,1", "s1,-2147483648,-2147483649"]),
                max_size=2))
def test_reading_rule_matches_plain_statement(spark, lines, edges):
    lines = lines + edges
    df = spark.createDataFrame([(i, T0, "f", v) for i, v in enumerate(lines)],
                               "line_id long, ingest_time timestamp, file string, value string")
    got = {r.line_id: (r.valid, r.id, r.ts, r.vc) for r in parse_reading_lines(df).collect()}
    assert got == {i: _python_reading(v) for i, v in enumerate(lines)}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "b", "A", " ", "\t"]), max_size=10), min_size=1, max_size=12))
def test_running_word_count_matches_python(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    seen, expected = {}, {}
    for i, line in enumerate(lines):
        for pos, word in enumerate(_python_tokens(line)):
            seen[word] = seen.get(word, 0) + 1
            expected[(i, pos)] = (word, seen[word])
    got = {(r.line_id, r.pos): (r.word, r.n) for r in words.running_word_count(df, n_buckets=3).collect()}
    assert got == expected
