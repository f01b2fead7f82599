"""URL allow and block rules that follow redirects and canonical links.

A rule such as ``example.org/news/`` fits the host and its subdomains where the
path starts with the rule's path; the longest fitting rule decides.  A page that
no rule fits takes the decision of its aliases: URLs joined by redirects or
canonical links are one component, and a block of any of them blocks the rest.
An explicit allow protects the URL that it fits from such a block.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
fits no rule, has no aliases and is allowed; of two fitting rules of one length
the allow wins; repeated pages are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.components import connected_components
from graphloom.runtime import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"
TRACKING = r"(?i)([?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """Host with ASCII letters lower-cased: from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_address(url: Column) -> Column:
    """The address that sites commonly redirect a URL to: https, without ``www.`` or
    ``m.``, fragment, tracking parameters or closing slash."""
    rest = F.regexp_replace(_after_scheme(url), r"(?s)#.*\z", "")
    host = F.regexp_replace(url_host(url), r"\A(?:www|m)\.", "")
    tail = F.regexp_replace(rest, r"\A[^/?]*", "")
    tail = F.regexp_replace(F.regexp_replace(tail, TRACKING, "$1"), r"[?&]+\z", "")
    tail = F.regexp_replace(F.regexp_replace(tail, r"([?&])&+", "$1"), r"/\z", "")
    return F.when(host != "", F.concat(F.lit("https://"), host, tail))


def resolve_link(link: Column, url: Column) -> Column:
    """The URL that a link on the page ``url`` leads to; null for none, or for another
    kind of address such as ``mailto:``."""
    site = F.regexp_extract(url, r"\A[^/?#]*://[^/?#]*", 0)
    folder = F.regexp_replace(url_path(url), r"[^/]*\z", "")
    written = F.regexp_extract(link, r"\A[^?#]*", 0)
    path = F.when(written.startswith("/"), written).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), written)
    )
    # A closing dot segment names a folder.
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)\z", "/$1/"), "/")
    kept = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(link == "", None)
        .when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(url, r"\A[^/?#]*:(?=//)", 0), link))
        .when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("?"), F.concat(F.regexp_extract(url, r"\A[^?#]*", 0), link))
        .when(link.startswith("#"), F.concat(F.regexp_extract(url, r"\A[^#]*", 0), link))
        .otherwise(F.concat(site, F.array_join(kept, "/"), F.regexp_extract(link, r"(?s)[?#].*\z", 0)))
    )


def alias_edges(pages: DataFrame) -> DataFrame:
    """(src, dst): each page's URL with its canonical link and its refresh target, and
    each of these URLs with its usual address."""
    url = F.col("url")

    def target(tag: str, attribute: str) -> Column:
        return resolve_link(F.regexp_extract(F.regexp_extract("html", tag, 0), attribute, 1), url)

    def edge(src: Column, dst: Column) -> Column:
        return F.struct(src.alias("src"), dst.alias("dst"))

    canonical, refresh = F.col("canonical"), F.col("refresh")
    found = (
        pages.where(F.locate("://", "url") > 0)
        .select("url", target(CANONICAL, HREF).alias("canonical"), target(REFRESH, REFRESH_URL).alias("refresh"))
        .select(
            F.inline(
                F.array(
                    edge(url, canonical),
                    edge(url, refresh),
                    *[edge(address, usual_address(address)) for address in (url, canonical, refresh)],
                )
            )
        )
    )
    return found.where("src is not null and dst is not null and dst != src").distinct()


def fitting_rule(url: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else null.

    ``rules`` are (verdict, rule) pairs with verdict ``allow`` or ``block``: a
    configured list, written into the expression."""
    host, path = url_host(url), url_path(url)
    fits = []
    for verdict, rule in rules:
        site, slash, rest = rule.partition("/")
        on_site = (host == site) | host.endswith("." + site)
        fits.append(
            F.when(
                on_site & path.startswith(slash + rest),
                F.struct(
                    F.lit(len(rule)).alias("size"),
                    F.lit(verdict == "allow").alias("allow"),
                    F.lit(rule).alias("rule"),
                    F.lit(verdict).alias("verdict"),
                ),
            )
        )
    return F.array_max(F.array(*fits))


def judge_pages(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    edges: DataFrame | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """(page_id, url, host, path, rule, verdict, inherited) for every page.

    ``edges`` are the (src, dst) URLs of redirects and canonical links; by
    default those that the pages themselves show.  ``inherited`` tells whether
    the verdict is a block taken over from an alias."""
    ws = workspace or Workspace(pages.sparkSession, "urls")
    links = ws.materialize(edges if edges is not None else alias_edges(pages), "aliases")
    groups = ws.materialize(connected_components(links, ws), "groups")
    blocked = (
        groups.where(fitting_rule(F.col("id"), rules)["verdict"] == "block").select("component").distinct()
    )
    aliases = groups.join(blocked, "component").select(F.col("id").alias("url"), F.lit(True).alias("alias_blocked"))
    fit = fitting_rule(F.col("url"), rules)
    inherited = F.col("fit").isNull() & F.coalesce("alias_blocked", F.lit(False))
    return (
        pages.select("page_id", "url")
        .join(aliases, "url", "left")
        .withColumn("fit", fit)
        .select(
            "page_id",
            "url",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
            F.col("fit.rule").alias("rule"),
            F.when(inherited, "block").otherwise(F.coalesce("fit.verdict", F.lit("allow"))).alias("verdict"),
            inherited.alias("inherited"),
        )
    )
