"""Allow and block decisions for pages, carried over to their aliases.

Rules name a host and the start of a path.  A page that no rule fits takes its
verdict from the pages it is equivalent to: those whose address differs only in
scheme, ``www.`` or ``m.``, closing slash, fragment or tracking parameters, and
those it is connected with over redirects and canonical links, in any number of
steps.  One explicitly allowed member clears the whole group; else one blocked
member blocks it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.components import connected_components
from indicator_mart.session import materialise


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


POLICY = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, ASCII letters lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule], field: str) -> Column:
    """A field of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """The form that equivalent addresses share; null for what has no host.

    A leading ``www.`` or ``m.`` makes no difference, unless it is the site's own name (``m.com``).
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.(?=[^.]+\.[^.])", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"))
    return F.when(host != "", F.concat_ws("?", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")),
                                          F.when(F.size(kept) > 0, F.array_join(kept, "&"))))


def _resolved(target: Column, url: Column) -> Column:
    """The absolute address of a link on a page; null for an empty one or one that leads to no host."""
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    below = F.regexp_replace(url_path(url), "[^/]*$", "")
    full = (F.when(path.startswith("/"), path).when(path == "", url_path(url))
            .otherwise(F.concat(F.when(below == "", F.lit("/")).otherwise(below), path)))
    absolute = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
                .when(target.startswith("//"), F.concat(F.lit("http:"), target))
                .when((target != "") & (url_host(url) != ""),
                      F.concat(F.lit("http://"), url_host(url), full, F.regexp_extract(target, r"(?s)[?#].*$", 0))))
    parts = F.split(url_path(absolute), "/", -1)
    last = F.element_at(parts, -1)
    steps = F.aggregate(F.slice(parts, 2, F.size(parts)), F.expr("cast(array() as array<string>)"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(part == ".", done)
        .otherwise(F.concat(done, F.array(part)))))
    plain = F.concat(F.lit("/"), F.array_join(steps, "/"), F.when(last.isin(".", "..") & (F.size(steps) > 0), "/").otherwise(""))
    return F.when(url_path(absolute).rlike(r"/\.\.?(/|$)"), F.concat(
        F.lit("http://"), url_host(absolute), plain, F.regexp_extract(absolute, r"(?s)[?#].*$", 0))).otherwise(absolute)


def link_targets(html: Column, url: Column) -> Column:
    """Where a page's canonical link and its refresh lead, as an array; null for one that leads to no host."""
    canonical = F.regexp_extract(F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0),
                                 r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0),
                               r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    return F.transform(F.filter(F.array(canonical, refresh), lambda t: t != ""), lambda t: _resolved(t, url))


def judge_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                rules: Sequence[UrlRule] = POLICY) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest rule that fits the page itself, or null.  Pages
    without one follow their group, and are allowed if it has no decision.  A
    null address, or one without a host, belongs to no group.  Repeated rows are
    each judged; other columns are not read.
    """
    url = F.col(url_col)
    seen = materialise(pages.select(
        F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("_node"),
        link_targets(F.col(html_col), url).alias("_links")))
    host, path, to = F.col("host"), F.col("path"), F.col("_to")
    linked = seen.select("_node", F.explode("_links").alias("_to")).select(
        "_node", address(to).alias("_next"), fitting_rule(url_host(to), url_path(to), rules, "verdict").alias("_there")).where("_next is not null")
    seen = seen.select("*", fitting_rule(host, path, rules, "name").alias("rule"), fitting_rule(host, path, rules, "verdict").alias("_own"))
    groups = materialise(connected_components(linked, "_node", "_next").select(F.col("node").alias("_node"), F.col("component").alias("_group")))
    decided = (seen.select("_node", F.col("_own").alias("v")).union(linked.select("_next", "_there"))
               .where("v is not null and _node is not null").distinct().join(groups, "_node", "left")
               .groupBy(F.coalesce("_group", "_node").alias("_group"))
               .agg(F.min("v").alias("_carried")))       # "allow" sorts before "block"
    placed = seen.join(groups, "_node", "left").withColumn("_group", F.coalesce("_group", "_node"))
    return placed.join(decided, "_group", "left").select(
        id_col, "host", "path", "rule", F.coalesce("_own", "_carried", F.lit("allow")).alias("verdict"))
