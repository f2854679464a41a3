"""Allow and block decisions for web addresses, extended to their aliases."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.components import connected_components, stored

# (verdict, host and path): a rule holds for the host and its subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["'][^"'>]*?url\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, group), F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return _lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return _part(url, 2)


def url_address(url: Column) -> Column:
    """Host, path and query: what names a page, whatever the scheme and fragment; null without a host."""
    host = url_host(url)
    return F.when(host != "", F.concat(host, _part(url, 2), _part(url, 3)))


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments carried out."""
    # A last dot segment names a folder, so it leaves a slash behind.
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part:
                       F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                       .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.when(path.contains("/."), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def resolved(target: Column, url: Column) -> Column:
    """The full address that a link ``target`` on the page ``url`` means; null for other schemes such as ``mailto:``."""
    path, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(url), r"(?s)^/(.*/)?", 1))
    own = F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    site = F.concat(F.lit("http://"), url_host(url))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
            .when(target.startswith("#"), url)
            .when(target.startswith("?"), F.concat(site, url_path(url), target))
            .otherwise(F.concat(site, _without_dots(own), rest)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target`` addresses that serve the same page.

    Pages name their canonical address or refresh to another one in their
    markup, and hosts redirect their ``www.`` and ``m.`` forms to the plain
    name. Relative targets are resolved against the page's own address.
    """
    own = url_address(F.col(url))
    named = F.explode(F.array(F.regexp_extract(html, _CANONICAL, 1), F.regexp_extract(html, _REFRESH, 1)))
    found = pages.select(F.col(url).alias("url"), named.alias("target")).where("target <> ''")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    marked = found.select(url_address(F.col("url")).alias("source"), url_address(resolved(target, F.col("url"))).alias("target"))
    plain = pages.select(own.alias("source"), F.regexp_replace(own, r"^(?:www|m)\.(?=[^/?]*\.)", "").alias("target"))
    return marked.unionByName(plain).where("source <> target")


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``verdict, rule, rule_host, rule_path`` from pairs of a verdict and a host with its path."""
    rows = [(verdict, rule, *rule.partition("/")[::2]) for verdict, rule in rules]
    return (spark.createDataFrame(rows, "verdict string, rule string, rule_host string, rule_path string")
            .withColumn("rule_path", F.concat(F.lit("/"), "rule_path")))


def _best_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, best`` for the places that a rule fits; the longest rule wins, allow before block."""
    # No more of a host's endings are written out than the longest rule has labels.
    longest = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))),
                           lambda i: F.array_join(F.slice(labels, -i, i), "."))
    return (places.select("host", "path").distinct()
            .select("host", "path", F.explode(suffixes).alias("rule_host"))
            .join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allow"),
                                "rule", "verdict")).alias("best")))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A page that a rule fits has that rule's verdict, so an explicit allow always
    stands. Any other page is blocked if a rule blocks one of its aliases: the
    addresses connected to it over ``links`` (``source, target``), whether they
    were crawled or not. All others are allowed. A null address, or one without
    ``://``, has an empty host and path, fits no rule and has no alias.
    """
    judged = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"), url_address(F.col(url)).alias("address"))
    groups = stored(connected_components(links, "source", "target"), "aliases")
    named = F.concat(F.lit("x://"), F.col("node"))
    members = groups.select("component", url_host(named).alias("host"), url_path(named).alias("path"))
    blocked = (members.join(_best_rules(members, rules), ["host", "path"])
               .where("best.verdict = 'block'").select("component").distinct())
    aliases = groups.join(blocked, "component").select(F.col("node").alias("address"), F.lit(True).alias("blocked"))
    return (judged.join(_best_rules(judged, rules), ["host", "path"], "left")
            .join(aliases, "address", "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of the stored ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, rule_table(spark), page_links(pages))
