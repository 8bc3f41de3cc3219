"""Allow or block URLs by host and path rules, and carry block decisions over to aliases of blocked URLs."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_workspace
from .components import connected_components
from .tables import written


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path begins with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)

_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for rule in sorted(rules, key=lambda r: (-len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = found.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return found


def same_page(url: Column) -> Column:
    """What URLs of one page have in common: scheme, fragment and campaign parameters are left out."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)://[^?#]*\?([^#]*)", 1), r"(^|&)utm_[^&]*", "")
    return F.concat(host_of(url), path_of(url), F.lit("?"), F.ltrim(query, F.lit("&")))


def link_target(tag: Column, attribute: str, url: Column) -> Column:
    """The URL that a canonical or refresh tag points to, or null. A path counts from the page's host."""
    href = F.regexp_extract(tag, attribute, 1)
    return (F.when(href.contains("://"), href).when(href.startswith("//"), F.concat(F.lit("http:"), href))
            .when(href.startswith("/"), F.concat(F.lit("http://"), host_of(url), href)))


def judged_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every page, with its id.

    The longest rule that fits decides. Other pages take over a block from their aliases: pages joined by canonical links
    and by redirects in the page, over any number of steps, whether their targets are in ``pages`` or not. If a rule allows
    one of the aliases, that outweighs blocks. Pages without rule and blocked aliases are allowed, as are null URLs.
    """
    folder = fresh_workspace(pages.sparkSession, "url-filter")
    url, html = F.col(url_column), F.col(html_column)
    canonical = link_target(F.regexp_extract(html, _CANONICAL, 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", url)
    redirect = link_target(F.regexp_extract(html, _REFRESH, 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>;]+)", url)
    rows = pages.select(F.col(id_column).alias("id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"),
                        F.when(url.contains("://"), same_page(url)).alias("page"),
                        F.array_compact(F.array(canonical, redirect)).alias("targets"))
    rows = written(rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)), folder, "pages")

    targets = rows.where("page IS NOT NULL").select("page", F.explode("targets").alias("url"))
    links = targets.select(F.col("page").alias("a"), same_page(F.col("url")).alias("b"))
    groups = connected_components(links, f"{folder}/aliases").withColumnRenamed("node", "page")
    group = F.coalesce("component_id", "page").alias("group")
    judged = (rows.select("page", "found.verdict").union(targets.select(
        same_page(F.col("url")), fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"]))
        .where("page IS NOT NULL AND verdict IS NOT NULL").distinct())
    blocked = (judged.join(groups, "page", "left").groupBy(group).agg(F.min("verdict").alias("first"))
               .where("first = 'block'").select("group"))  # 'allow' comes first in order, if there is one
    open_pages = rows.where("found IS NULL AND page IS NOT NULL").select("page").distinct()
    inherited = open_pages.join(groups, "page", "left").select("page", group).join(blocked, "group", "left_semi")
    verdict = F.coalesce("found.verdict", F.when(F.col("inherits"), F.lit("block")), F.lit("allow"))
    return (rows.join(inherited.select("page", F.lit(True).alias("inherits")), "page", "left")
            .select(F.col("id").alias(id_column), "host", "path", "found.rule", verdict.alias("verdict")))
