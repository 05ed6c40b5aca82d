"""URL rules whose decisions follow redirects and canonical links.

A rule names a host and the start of a path (``example.net/en/``) and holds for the host
and all its subdomains; of several rules that fit, the longest decides.  Pages that
redirect to each other or declare the same canonical address are aliases: connected
components over those links carry decisions to pages that no rule names.  A page's own
rule comes first; otherwise an allowed alias allows it, then a blocked alias blocks it,
and a page without either is allowed.

Links are read from the page: ``<link rel="canonical">`` and ``<meta http-equiv=refresh>``.
An address is compared without its scheme and fragment.  Pages with a NULL or malformed
URL have an empty host and path, fit no rule and have no aliases.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import checkpointed, connected_components

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_part(url: Column, part: int) -> Column:
    """Host (1, A-Z lower-cased), path (2) or query (3) of a URL; empty where it has none."""
    found = F.coalesce(F.regexp_extract(url, _PARTS, part), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase) if part == 1 else found


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict, or NULL."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _link_target(html: Column, tag: str, address: str) -> Column:
    found = F.regexp_extract(F.regexp_extract(html, tag, 0), address, 1)
    return F.when(found != "", F.replace(found, F.lit("&amp;"), F.lit("&")))


def declared_aliases(html: Column) -> Column:
    """Addresses that a page names as its canonical form or redirects to."""
    canonical = _link_target(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)")
    redirect = _link_target(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)")
    return F.array_compact(F.array(canonical, redirect))


def resolve(address: Column, host: Column, path: Column) -> Column:
    """An address found on a page, made absolute."""
    folder = F.regexp_replace(path, r"[^/]*$", "")
    return (
        F.when(address.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), address)
        .when(address.startswith("//"), F.concat(F.lit("http:"), address))
        .when(address.startswith("/"), F.concat(F.lit("http://"), host, address))
        .when(address.rlike("^[?#]"), F.concat(F.lit("http://"), host, path, address))
        .otherwise(F.concat(F.lit("http://"), host, F.when(folder == "", F.lit("/")).otherwise(folder), address))
    )


def _address_id(host: Column, path: Column, query: Column) -> Column:
    return F.when(host != "", F.xxhash64(host, F.when(path == "", F.lit("/")).otherwise(path), query))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", html: str = "html", key: str = "page_id") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page."""

    def described(df: DataFrame, address: str) -> DataFrame:
        df = df.withColumns({"host": url_part(F.col(address), 1), "path": url_part(F.col(address), 2), "query": url_part(F.col(address), 3)})
        own = fitting_rule(F.col("host"), F.col("path"), rules)
        return df.withColumns({"address": _address_id(F.col("host"), F.col("path"), F.col("query")), "own": own})

    page = described(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html")), "url")
    linked = page.select("address", "own", "host", "path", F.explode(declared_aliases(F.col("html"))).alias("to"))
    linked = linked.select(F.col("address").alias("a"), F.col("own").alias("own_a"), resolve(F.col("to"), F.col("host"), F.col("path")).alias("to"))
    linked = described(linked, "to").where("a is not null and address is not null and a != address")
    linked = checkpointed(linked.select("a", "own_a", F.col("address").alias("b"), F.col("own").alias("own_b")).distinct())

    parts = connected_components(linked)
    ruled = linked.select(F.col("a").alias("node"), F.col("own_a.verdict").alias("verdict"))
    ruled = ruled.unionByName(linked.select(F.col("b").alias("node"), F.col("own_b.verdict").alias("verdict"))).distinct()
    # "allow" sorts before "block", so an allowed alias takes precedence.
    decided = ruled.join(parts, "node").groupBy("component").agg(F.min("verdict").alias("shared")).where("shared is not null")
    shared = parts.join(decided, "component").select(F.col("node").alias("address"), "shared")

    verdict = F.coalesce("own.verdict", "shared", F.lit("allow"))
    judged = page.drop("html").join(shared, "address", "left")
    return judged.select(F.col("key").alias(key), "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
