"""Host and path rules for urls, carried over to aliases through redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.common import Scratch
from gridmarket.llm.components import connected_components


class UrlRule(NamedTuple):
    """``pattern`` is a host, a slash and the start of a path, such as ``example.com/en/``."""

    verdict: str
    pattern: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Struct of the longest rule's pattern and verdict, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Between rules of equal length the first one given wins.
    """
    chosen = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        rule_host, _, rest = rule.pattern.partition("/")
        fits = (((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest))
        chosen = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def resolve_url(page: Column, target: Column) -> Column:
    """The full address that a link on ``page`` means by ``target``."""
    origin, path = F.regexp_extract(page, r"^[^/?#]*://[^/?#]*", 0), url_path(page)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, r"[^/]*$", ""))
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"^[^/?#]*:", 0), target))
            .when(target.startswith("/"), F.concat(origin, target))
            .when(target.startswith("#"), page)
            .when(target.startswith("?"), F.concat(origin, path, target))
            .otherwise(F.concat(origin, folder, target)))
    # Single dots stay in their folder, double dots leave it.
    parts = F.split(url_path(full), "/")
    walked = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done)
                         .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                         .otherwise(F.concat(done, F.array(part))))
    plain = F.concat(F.regexp_extract(full, r"^[^/?#]*://[^/?#]*", 0), F.array_join(walked, "/"),
                     F.regexp_extract(full, r"(?s)[?#].*$", 0))
    return F.when(url_path(full).rlike(r"/\.\.?(/|$)"), plain).otherwise(full)


def canonical_url(url: Column) -> Column:
    """The address without scheme, fragment, tracking parameters and closing slash, its host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    untracked = F.regexp_replace(bare, r"(?<=[?&])(utm_[a-z]+|gclid|fbclid|ref)=[^&]*(&|$)", "")
    return F.concat(F.lower(F.regexp_extract(untracked, r"^[^/?#]*", 0)),
                    F.regexp_replace(F.regexp_extract(untracked, r"(?s)^[^/?#]*(.*)$", 1), r"[?&/]+$", ""))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(source, target) urls of each page's canonical link and immediate redirect.

    A page names its canonical address in a ``link`` element and redirects with
    a ``meta`` refresh. Relative targets are resolved against the page's url;
    pages whose url has no ``://`` have no links.
    """
    tag = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    refresh = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
    html = F.col(html_column)
    targets = F.array(*[F.when(F.contains(F.lower(html), F.lit(word)), F.regexp_extract(html, pattern, 1))
                        for word, pattern in (("canonical", tag), ("refresh", refresh))])
    written = F.regexp_replace("target", r"(?i)&(amp|#38|#x26);", "&")
    return (pages.where(F.contains(F.col(url_column), F.lit("://")))
            .select(F.col(url_column).alias("source"), F.explode(targets).alias("target"))
            .where("target != ''").select("source", written.alias("target"))
            .select("source", resolve_url(F.col("source"), F.col("target")).alias("target")))


def judge_urls(urls: DataFrame, links: DataFrame, rules: Sequence[UrlRule], id_column: str = "page_id",
               url_column: str = "url", default: str = "allow") -> DataFrame:
    """(id_column, host, path, rule, verdict, inherited), one row per input row.

    ``links`` has ``source`` and ``target`` urls of redirects and canonical
    links. A rule that fits a url decides it. Other urls take the decision of
    their aliases: all urls in the same connected component over the links,
    where addresses that differ only in scheme, fragment, tracking parameters
    or a closing slash are one node. An explicit allow of any alias comes
    before every block; without a decided alias the verdict is ``default`` and
    ``inherited`` is false. A null url, or one without ``://``, has an empty
    host and path and the default verdict. Link targets that are no row of
    ``urls`` count as aliases too. Empty tables are fine.
    """
    scratch = Scratch(urls.sparkSession, "url-rules")

    def judged(rows: DataFrame) -> DataFrame:
        decision = matching_rule(F.col("host"), F.col("path"), rules)
        return (rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")),
                                  "node": F.coalesce(canonical_url(F.col("url")), F.lit(""))})
                .withColumn("decision", decision))

    rows = scratch.keep(
        judged(urls.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")))
        .select("id", "host", "path", "node", F.col("decision.pattern").alias("rule"),
                F.col("decision.verdict").alias("own")), "rows")
    links = scratch.keep(links.select("source", "target").distinct(), "links")
    aliases = connected_components(
        links.select(canonical_url(F.col("source")).alias("source"), canonical_url(F.col("target")).alias("target")),
        scratch, "source", "target")
    ends = judged(links.select(F.explode(F.array("source", "target")).alias("url")))
    # Decisions first shrink to one row per address, so a component's hub gathers few rows.
    decided = (rows.select("node", "host", "own")
               .unionByName(ends.select("node", "host", F.col("decision.verdict").alias("own")))
               .where("own is not null and host != ''")
               .groupBy("node").agg(F.max(F.col("own") == "allow").alias("allowed")))
    names = decided.join(aliases, "node", "left").groupBy(F.coalesce("component", "node").alias("root")).agg(
        F.max("allowed").alias("allowed"))
    passed_on = scratch.keep(
        names.join(aliases, names.root == aliases.component, "left")
        .select(F.coalesce("node", "root").alias("node"), "allowed"), "passed-on")
    inherits = F.col("own").isNull() & F.col("allowed").isNotNull() & (F.col("host") != "")
    return rows.join(passed_on, "node", "left").select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.when(inherits, F.when(F.col("allowed"), "allow").otherwise("block"))
        .otherwise(F.coalesce("own", F.lit(default))).alias("verdict"), inherits.alias("inherited"))
