"""URL rules, aliases, and what aliases pass on."""

import pytest
from pyspark.sql import functions as F

from graphloom.llm import url_rules

RULES = [("block", "bad.com/"), ("allow", "bad.com/press/"), ("block", "site.org/en/1"), ("allow", "org/")]


@pytest.mark.parametrize(
    "url, host, path",
    [
        (None, "", ""),
        ("", "", ""),
        ("no-scheme.com/x", "", ""),
        ("http://A.Ex.COM/Path?q#f", "a.ex.com", "/Path"),
        ("http://ÄA.com", "Äa.com", ""),
        ("https://x.org#top", "x.org", ""),
        ("a://b?c://d/e", "b", ""),
        ("http:///only/path", "", "/only/path"),
    ],
)
def test_host_and_path(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string")
    assert tuple(row.select(url_rules.url_host(F.col("url")), url_rules.url_path(F.col("url"))).first()) == (host, path)


@pytest.mark.parametrize(
    "url, usual",
    [
        ("http://www.x.com/a/?utm_source=f#top", "https://x.com/a"),
        ("https://m.x.com/a?page=2&ref=x", "https://x.com/a?page=2"),
        ("https://x.com/a?ref=x&page=2", "https://x.com/a?page=2"),
        ("http://X.com", "https://x.com"),
        ("nothing", None),
    ],
)
def test_usual_address(spark, url, usual):
    assert spark.createDataFrame([(url,)], "url string").select(url_rules.usual_address(F.col("url"))).first()[0] == usual


def judged(spark, pages, **more):
    rows = [(i, url, html, "clash") for i, (url, html) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, verdict string")
    found = url_rules.judge_pages(table, RULES, **more).collect()
    assert len(found) == len(pages)
    return [(r["rule"], r["verdict"]) for r in sorted(found, key=lambda r: r["page_id"])]


def test_longest_rule_wins_on_host_and_subdomains(spark):
    urls = [
        "http://bad.com/x",
        "http://www.bad.com/press/1",
        "http://notbad.com/x",
        "http://site.org/en/12",
        "http://a.site.org/de",
        "http://bad.com",
        None,
        "http://bad.com/x",
    ]
    assert judged(spark, [(u, None) for u in urls]) == [
        ("bad.com/", "block"),
        ("bad.com/press/", "allow"),
        (None, "allow"),
        ("site.org/en/1", "block"),
        ("org/", "allow"),
        (None, "allow"),
        (None, "allow"),
        ("bad.com/", "block"),
    ]


def test_blocks_pass_along_redirects_and_canonical_links(spark):
    pages = [
        ("http://mirror.net/a", "<head><LINK href='http://bad.com/a' rel=canonical></head>"),
        ("http://short.net/b", '<meta http-equiv="refresh" content="0; url=http://mirror.net/a">'),
        ("http://fine.net/c", '<link rel="stylesheet" href="http://bad.com/style.css">'),
        ("http://news.org/d", '<link rel="canonical" href="http://bad.com/a">'),
        ("http://www.mirror.net/a#part", None),
        ("http://short.net/e", '<link rel="canonical" href="/b">'),
    ]
    assert judged(spark, pages) == [
        (None, "block"),
        (None, "block"),
        (None, "allow"),
        ("org/", "allow"),
        (None, "block"),
        (None, "block"),
    ]


def test_given_edges_form_long_chains(spark):
    chain = [f"http://c{i}.net/" for i in range(60)]
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (chain[-1], "http://bad.com/z")], "src string, dst string")
    assert {v for _, v in judged(spark, [(u, None) for u in chain], edges=edges)} == {"block"}


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert url_rules.judge_pages(empty, RULES).count() == 0


def test_links_are_resolved_against_their_page(spark):
    page = "http://a.org/docs/one.html?x=1"
    wanted = {
        "//b.org/x": "http://b.org/x",
        "two.html": "http://a.org/docs/two.html",
        "../up/./three?y=2": "http://a.org/up/three?y=2",
        "/four": "http://a.org/four",
        "https://www.c.org/p/": "https://www.c.org/p/",
        "mailto:someone": None,
    }
    rows = [(page, f'<link rel="canonical" href="{link}">') for link in wanted]
    edges = {tuple(r) for r in url_rules.alias_edges(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert {dst for src, dst in edges if src == page} == {*wanted.values(), "https://a.org/docs/one.html?x=1"} - {None}
    assert ("https://www.c.org/p/", "https://c.org/p") in edges
