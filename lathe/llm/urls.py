"""URL filters that follow redirects and canonical links, in DataFrame operations alone.

Rules name a host, which covers its subdomains, and the start of a path; the longest rule
that fits decides. Addresses that no rule fits take over the decision for their aliases:
addresses joined by redirects, canonical links and refresh tags, however long the chain. An
alias allowed by a rule outweighs aliases that are blocked; with neither, an address is
allowed. Scheme, fragment and a closing slash make no difference between aliases.

Defined cases: a null address or one without "://" has an empty host and path, fits no
rule, has no aliases and is allowed; repeated addresses are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.components import connected_components
from lathe.llm.store import stored
from lathe.runtime import table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://"
_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_EITHER = r"(?i)<(?:link|meta)\b[^>]*(?:canonical|http-equiv)"

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def address_parts(url: Column) -> tuple[Column, Column, Column]:
    """Lower-case host, path, and the query with its question mark; empty without "://"."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, _AFTER_SCHEME, "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    after = F.substring(rest, F.char_length(host) + 1, F.char_length(rest))
    path = F.regexp_extract(after, r"(?s)^[^?#]*", 0)
    query = F.regexp_extract(F.substring(after, F.char_length(path) + 1, F.char_length(after)), r"(?s)^\?[^#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path, query


def alias_key(url: Column) -> Column:
    """What aliases by spelling share; null for an address without a host."""
    host, path, query = address_parts(url)
    # Without a branch around them, Spark evaluates the parts that the three share only once.
    return F.concat(F.nullif(host, F.lit("")), F.regexp_replace(path, "/$", ""), query)


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` for the canonical link and the refresh tag of each page."""
    tags = F.array(
        F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"""(?is)\burl\s*=\s*["']?([^"'\s>;]+)""", 1),
    )
    # One search for the start of either tag, in the text as it is, spares other pages the expressions.
    tagged = pages.where("url is not null").where(F.col("html").rlike(_EITHER))
    found = tagged.select("url", F.explode(tags).alias("to")).where("to <> ''")
    host, path, _ = address_parts(F.col("url"))
    target = (
        F.when(F.contains("to", F.lit("://")), F.col("to"))
        .when(F.startswith("to", F.lit("//")), F.concat(F.lit("http:"), "to"))
        .when(F.startswith("to", F.lit("/")), F.concat(F.lit("http://"), host, "to"))
        .otherwise(F.concat(F.lit("http://"), host, F.regexp_replace(path, "[^/]*$", ""), "to"))
    )
    return found.select("url", target.alias("target"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of the longest rule that fits each distinct url.

    ``rules`` has host, path and verdict. An address meets the rules of its host and of
    every parent domain through an equi-join, so long rule lists cost no more per address.
    """
    host, path, _ = address_parts(F.col("url"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(
        F.col("host").alias("parent"), F.col("path").alias("start"), F.concat("host", "path").alias("rule"), "verdict"
    )
    rank = F.struct(F.char_length("parent"), F.char_length("start"), F.col("verdict") == "allow")
    return (
        urls.select("url", host.alias("host"), path.alias("path")).where("host <> ''")
        .select("url", "path", F.explode(parents).alias("parent"))
        .join(named, "parent").where(F.startswith("path", F.col("start")))
        .groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("fit")).select("url", "fit.rule", "fit.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``pages`` (url, html and others) with host, path, rule and verdict for each row.

    ``redirects`` (url, target) adds links seen by a crawler. Columns of ``pages`` called
    like a result are replaced.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = stored(links.distinct(), "url-links")
    urls = pages.select("url").union(links.select("target")).where("url is not null").distinct()
    judged = stored(
        urls.join(fitting_rules(urls, rules).withColumnRenamed("url", "fit_url"), F.col("url") == F.col("fit_url"), "left")
        .select("url", alias_key(F.col("url")).alias("alias"), "rule", F.col("verdict").alias("by_rule")),
        "url-rules",
    )
    groups = connected_components(links.select(alias_key(F.col("url")).alias("a"), alias_key(F.col("target")).alias("b")))
    grouped = judged.where("alias is not null").join(groups, F.col("alias") == F.col("node"), "left").select(
        "url", "rule", "by_rule", F.coalesce("component", "alias").alias("group")
    )
    decided = (
        grouped.where("by_rule is not null").groupBy(F.col("group").alias("of"))
        .agg(F.when(F.max(F.col("by_rule") == "allow"), "allow").otherwise("block").alias("by_alias"))
    )
    verdicts = grouped.join(decided, F.col("group") == F.col("of"), "left").select(
        F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.coalesce("by_rule", "by_alias").alias("_verdict")
    )
    host, path, _ = address_parts(F.coalesce("url", F.lit("")))
    results = {"host": host, "path": path, "rule": F.col("_rule"), "verdict": F.coalesce("_verdict", F.lit("allow"))}
    rest = [c for c in pages.columns if c not in results]
    return pages.select(*rest).join(verdicts, F.col("url") == F.col("_url"), "left").select(*rest, *(c.alias(n) for n, c in results.items()))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision for the address of every page, with the rule behind it."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
