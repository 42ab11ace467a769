"""Tests for URL filter rules and block propagation to aliases. All URLs are synthetic."""

import random

from rxmart.llm.aliases import alias_components, extract_aliases
from rxmart.llm.jobs import URL_RULES
from rxmart.llm.url_filter import Rule, filter_urls, rule_table
from tests.llm.support import table, with_clashing_columns
from tests.support import assert_rows, collect_rows

PAGES = "page_id long, url string"
ALIASES = "url string, target string"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [*URL_RULES, Rule("block", "Tie.test", ""), Rule("allow", "tie.test", "")]
    rules += [Rule("block", None, "/"), *URL_RULES]
    long_path = "/de/" + "x" * 500_000
    cases = [
        (
            "http://WWW.Example.ORG/es/1?a#b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?next=/es/", "example.org", "", None, "allow"),
        (
            "x://É.com/de/http://a.org/",
            "É.com",
            "/de/http://a.org/",
            "com/de/",
            "block",
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://tie.test#/x", "tie.test", "", "tie.test", "allow"),
        (f"://com{long_path}", "com", long_path, "com/de/", "block"),
        ("a.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = with_clashing_columns(
        table(spark, PAGES, [(None, case[0]) for case in cases])
    )
    result = filter_urls(pages, rule_table(spark, rules), table(spark, ALIASES, []))
    assert_rows(result, *[(None, *case[1:], None) for case in cases])


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, either_path):
    hops = [f"http://hop.test/{n}" for n in range(6)] + ["https://a.com/de/bad"]
    short_urls = [f"http://short.test/{n}" for n in range(40)]
    aliases = [*zip(hops, hops[1:]), *[(url, hops[2]) for url in short_urls]]
    aliases += [
        (hops[0], "http://a.org/"),
        ("http://x.test/", "http://y.test"),
        (None, hops[0]),
    ]
    aliases += [("http://y.test/", "http://x.test/"), ("no host", hops[0])]
    blocked = [*short_urls, "https://HOP.test/0?utm_source=feed#top"]
    allowed = [
        "http://a.org/",
        "http://x.test/",
        "http://hop.test/0?page=2",
        None,
        "no host",
    ]

    pages = table(spark, PAGES, list(enumerate(blocked + allowed)))
    result = filter_urls(
        pages, rule_table(spark, URL_RULES), table(spark, ALIASES, aliases)
    )
    verdicts = [
        row[1:]
        for row in sorted(collect_rows(result, "page_id", "verdict", "blocked_alias"))
    ]
    assert verdicts == [("block", "a.com/de/bad")] * len(blocked) + [
        ("allow", None)
    ] * len(allowed)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    edges += [(n, n + 1) for n in range(1000, 1300)]
    edges = [(f"://s.test/{a}", f"://s.test/{b}") for a, b in edges if a != b]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, {b}
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    result = alias_components(table(spark, ALIASES, edges)).toPandas()
    assert len(result) == len(component_by_node)
    assert set(result.groupby("leader").node.agg(frozenset)) == set(
        component_by_node.values()
    )


def test_extracts_aliases_from_html(spark):
    target_by_html = {
        '<link rel="canonical" href="https://b.test/x?a=1&amp;b=2">': "https://b.test/x?a=1&b=2",
        "<LINK HREF='/top' REL=canonical>": "http://a.test/top",
        '<link rel="canonical" href="//c.test/y"/>': "http://c.test/y",
        '<meta http-equiv="Refresh" content="0; URL=../up/./z">': "http://a.test/one/up/z",
        "<meta content=\"5;url='b.html'\" http-equiv=refresh>": "http://a.test/one/two/b.html",
        '<link rel="canonical" href="?p=2">': "http://a.test/one/two/page?p=2",
    }
    no_alias_html = [
        None,
        "",
        '<link rel="stylesheet" href="/s">',
        '<meta http-equiv=refresh content="30">',
    ]
    no_alias_html += [
        '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"'
    ]
    rows = [
        ("http://a.test/one/two/page?q", html)
        for html in [*target_by_html, *no_alias_html]
    ]
    result = extract_aliases(table(spark, "url string, html string", rows))
    assert_rows(result.select("target"), *zip(target_by_html.values()))
