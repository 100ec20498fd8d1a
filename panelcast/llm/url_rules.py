"""URL filter: a fixed list of host and path rules, then rules mined from labelled pages.

Frequent combinations of URL tokens (host labels, path words, query keys) are mined with
FP-growth from pages whose documents are labelled.  A combination becomes a blocking rule if
nearly all labelled pages that hold it are bad.  Rules match through an inverted index from
tokens to rules, so a URL is compared only with rules that share a token with it.

A null URL or one without ``://`` has an empty host and path, matches no rule and is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_table

BAD = "label=bad"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"


class UrlRule(NamedTuple):
    """Blocks or allows a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Struct of the longest rule that fits: rule text and verdict.  Null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels, path words without digits, and query keys."""
    host = F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(F.lit("host="), x))
    path = F.transform(F.split(F.lower(path_of(url)), r"[/._\-]+"), lambda x: F.concat(F.lit("path="), x))
    query = F.transform(F.regexp_extract_all(F.regexp_extract(url, _PARTS, 3), F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("query="), x))
    return F.array_distinct(F.filter(F.concat(host, path, query), lambda x: ~x.rlike(r"=.*[0-9]|=$")))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.9, min_pages: int = 10) -> DataFrame:
    """Blocking rules (rule, token, size) from columns url and bad (boolean).

    A rule is a set of ``size`` tokens.  It must hold ``min_support`` of the labelled pages and
    at least ``min_pages`` bad ones, and be bad in ``min_confidence`` of its pages.
    """
    baskets = labelled.where("url IS NOT NULL AND bad IS NOT NULL").select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items")
    )
    total = baskets.count()
    empty = labelled.sparkSession.createDataFrame([], "rule long, token string, size int")
    if not total:
        return empty
    support = min(1.0, max(min_support, min_pages / total))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence, itemsCol="items").fit(baskets)
    rules = model.associationRules.where((F.size("consequent") == 1) & (F.col("consequent")[0] == BAD))
    return rules.select(F.sort_array("antecedent").alias("tokens")).select(
        F.xxhash64("tokens").alias("rule"), F.explode("tokens").alias("token"), F.size("tokens").alias("size")
    )


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct urls that hold all tokens of some rule, found through the index on tokens."""
    return (
        urls.select("url").distinct()
        .select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
        .join(rules, "token")
        .groupBy("url", "rule")
        .agg(F.count("*").alias("found"), F.max("size").alias("size"))
        .where("found = size")
        .select("url").distinct()
    )


def judge_urls(pages: DataFrame, mined: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """Columns page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url)."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    split = split.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = matched_urls(split.where("fit IS NULL AND url IS NOT NULL"), mined).withColumn("mined", F.lit("block"))
    return split.join(blocked, "url", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "mined", F.lit("allow")).alias("verdict")
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL.

    The last number in a page's path is the document made from it.  A page is bad if that
    document is labelled as toxic or of low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    document = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/0-9]*/?([?#].*)?$', 1) AS bigint)")
    labelled = pages.withColumn("doc_id", document).join(labels, "doc_id").select("url", "bad")
    return judge_urls(pages, mine_rules(labelled))
