"""URL filtering by listed rules and by mined association rules.

Listed rules name a host and a path; the longest that fits decides. For other URLs,
FP-growth mines the combinations of URL tokens that go with blocked pages in
labelled data. Rules with enough support and confidence are kept, and an inverted
index finds them: each rule is listed under its rarest token, so a URL is compared
only with rules that share one of its tokens."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import stored

BLOCKED = "is blocked"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """``rule, verdict`` of the longest rule that fits, else null. ``rules`` maps host and
    path, like ``example.com/en/``, to a verdict. A rule fits its host and all subdomains
    where the path starts with the rule's."""
    fits = []
    for rule, verdict in sorted(rules.items(), key=lambda r: (-len(r[0]), r[0])):
        name, _, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}"),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: Column) -> Column:
    """The distinct words of host, path and query, marked by where they stand: ``h:com``."""
    def words(mark: str, part: Column) -> Column:
        found = F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        return F.transform(found, lambda w: F.concat(F.lit(mark), w))

    query = F.coalesce(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(words("h:", host_of(url)), words("p:", path_of(url)), words("q:", query)))


def mine_rules(labelled: DataFrame, least_pages: int = 20, support: float = 0.001,
               confidence: float = 0.8, longest: int = 10) -> DataFrame:
    """Rules ``tokens, confidence`` from ``labelled`` URLs (``url``, ``blocked`` boolean): the
    token combinations that occur blocked on at least ``support`` of the pages, and on
    ``least_pages``, and are blocked with at least ``confidence``.

    A long URL has very many combinations. Tokens that always occur together therefore count as one,
    and a token that is a rule by itself isn't combined further, because longer rules with it fit no other URL.
    Where pages still have more than ``longest`` tokens, the search is split by the first token of a combination:
    the pages that have it are mined on their own by the tokens that follow. So no combination is left out."""
    rows = stored(labelled.where("url is not null and blocked is not null").select(
        F.monotonically_increasing_id().alias("row"), url_tokens(F.col("url")).alias("tokens"), "blocked"), "url-baskets")
    least = max(support * rows.count(), least_pages, 1)
    mark, share = F.xxhash64("row"), F.col("bad") / F.col("n")
    part = rows.withColumn("given", F.array().cast("array<string>"))
    rules, names, baskets = [], [], []
    while not baskets or not part.isEmpty():
        each = part.select("given", "row", "blocked", F.explode("tokens").alias("token"))
        counts = each.groupBy("given", "token").agg(F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("bad"), F.bit_xor(mark).alias("rows"),
                                                    F.sum(F.shiftright(mark, 20)).alias("sum")).where(F.col("bad") >= least)
        groups = counts.groupBy("given", "n", "bad", "rows", "sum").agg(F.min("token").alias("token"), F.collect_list("token").alias("members"))
        groups = stored(groups.withColumn("item", F.concat_ws(" ", "given", "token")), "url-tokens")
        rules.append(groups.where(share >= confidence).select(F.concat("given", "members").alias("tokens"), share.alias("confidence")))
        names.append(groups.select("item", F.concat("given", "members").alias("members")))
        rank = F.struct((-share).alias("safe"), (-F.col("n")).alias("rare"), "token", "item", "members")
        kept = stored(each.join(groups.where(share < confidence), ["given", "token"]).groupBy("given", "row", "blocked").agg(
            F.array_sort(F.collect_list(rank)).alias("kept")), "url-baskets")
        long = kept.groupBy("given").agg(F.max(F.size("kept")).alias("most")).where(F.col("most") > longest).select("given")
        baskets.append(kept.join(long, "given", "left_anti").select("kept.item", "blocked"))
        first = kept.join(long, "given").select("*", F.posexplode("kept").alias("at", "first"))
        part = stored(first.select(F.concat("given", "first.members").alias("given"), "row", "blocked", F.flatten(
            F.slice("kept.members", F.col("at") + 2, F.size("kept"))).alias("tokens")), "url-baskets")

    blocked = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    mined = stored(reduce(DataFrame.unionByName, baskets).select(F.concat("item", blocked).alias("items")), "url-baskets")
    enough = (math.ceil(least) - 0.5) / max(1, mined.count())
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, enough), minConfidence=confidence).fit(mined).associationRules
    found = found.where(F.array_contains("consequent", BLOCKED)).select(F.monotonically_increasing_id().alias("rule"), "antecedent", "confidence")
    found = stored(found, "url-rules").select("rule", "confidence", F.explode("antecedent").alias("item"))
    combined = found.join(reduce(DataFrame.unionByName, names), "item").groupBy("rule", "confidence").agg(
        F.array_distinct(F.flatten(F.collect_list("members"))).alias("tokens"))
    return reduce(DataFrame.unionByName, rules).unionByName(combined.select("tokens", "confidence"))


def rule_index(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """``token, tokens``: each rule under the one of its tokens that the fewest pages have."""
    counts = pages.select(F.explode("tokens").alias("token")).groupBy("token").count()
    each = rules.select("tokens", F.explode("tokens").alias("token")).join(counts, "token", "left")
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token"))
    return each.groupBy("tokens").agg(rarest.alias("token"))


def judge_urls(pages: DataFrame, listed: dict[str, str], mined: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    A listed rule decides where one fits. Other pages are blocked if a mined rule's
    tokens all occur in their URL and allowed if not; a null URL has no tokens."""
    rows = stored(pages.select("page_id", F.monotonically_increasing_id().alias("row"), host_of(F.col("url")).alias("host"),
                               path_of(F.col("url")).alias("path"),
                               F.coalesce(url_tokens(F.col("url")), F.array().cast("array<string>")).alias("tokens")), "urls")
    index = stored(rule_index(mined, rows), "url-rules").withColumnRenamed("tokens", "needed")
    hits = (rows.select("row", "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0).select("row", F.lit(True).alias("hit")).distinct())
    rule = listed_rule(F.col("host"), F.col("path"), listed)
    return (rows.drop("tokens").join(hits, "row", "left").withColumn("listed", rule)
            .select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                    F.coalesce("listed.verdict", F.when(F.col("hit"), "block").otherwise("allow")).alias("verdict")))
