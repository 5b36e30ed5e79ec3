"""Tests for URL filtering. All URLs and pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from procurelens.llm.queries import URL_RULES
from procurelens.llm.url_filter import RULE_SCHEMA, apply_url_rules
from procurelens.sources.literals import literal_table
from tests.llm.corpora import (
    row_multiset,
    reference_connected_components,
    with_clashing_columns,
)


def judge(spark, pages, rules=URL_RULES, **options):
    pages_df = with_clashing_columns(
        literal_table(spark, pages, "page_id long, url string, html string")
    )
    return apply_url_rules(
        pages_df, literal_table(spark, rules, RULE_SCHEMA), **options
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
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
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://com/de/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://É.com/fr/#/de/", "É.com", "/fr/", "com/fr/", "allow"),
        ("http://tie.net/a", "tie.net", "/a", "tie.net", "allow"),
        (
            f"http://{'a.' * 50_000}com/de/",
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        ("file:///de/", "", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("block", "TIE.net", None),
        ("allow", "tie.net", ""),
        ("block", None, "/"),
        ("maybe", "org", "/en/2"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = [(page_id, case[0], None) for page_id, case in cases_with_ids]

    verdicts_df = judge(spark, pages, [*URL_RULES, *URL_RULES, *edge_case_rules])

    expected = Counter((page_id, *case[1:]) for page_id, case in cases_with_ids)
    assert (
        row_multiset(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_block_propagates_through_canonical_and_refresh_links_unless_allowlisted(spark):
    rules = [("block", "bad.net", "/x/"), ("allow", "good.net", "/")]
    cases = [
        (
            "http://a.net/1",
            '<link href="https://BAD.net/x/1#top" rel="canonical">',
            "bad.net/x/1",
        ),
        (
            "http://a.net/2",
            "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='/1'\">",
            "bad.net/x/1",
        ),
        ("http://a.net/sub/3", "<link rel='canonical' href='./../2' />", "bad.net/x/1"),
        (
            "http://a.net/" + "x/" * 100_000,
            f"<link rel=canonical href={'../' * 100_005}1>",
            "bad.net/x/1",
        ),
        ("http://a.net/1?page=2", "<link rel=canonical href=1>", "bad.net/x/1"),
        ("http://a.net/5?p=1&q=2", "", "bad.net/x/2"),
        (
            "http://bad.net/x/2",
            '<link rel="canonical" href="//a.net/5?p=1&amp;q=2">',
            None,
        ),
        ("http://good.net/6", '<link rel="canonical" href="http://bad.net/x/1">', None),
        (
            "http://a.net/7",
            '<link rel="stylesheet" href="/1"><a href="http://bad.net/x/1">',
            None,
        ),
        (
            "http://a.net/8",
            "<!-- <link rel=canonical href=/1> --><script><link rel=canonical href=/1></script>",
            None,
        ),
        (
            "http://a.net/1?other",
            '<link rel=canonical href=""><link rel=canonical href="#a">'
            + "<p " * 50_000,
            None,
        ),
        (None, '<link rel="canonical" href="http://bad.net/x/1">', None),
    ]
    verdicts_df = judge(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        rules,
    )
    assert row_multiset(verdicts_df, "page_id", "verdict", "blocked_alias") == Counter(
        (page_id, "block" if page_id <= 6 else "allow", alias)
        for page_id, (*_, alias) in enumerate(cases)
    )


@pytest.mark.parametrize(
    ("follow_custom", "blocked"), [(True, {0, 1, 2, 3}), (False, {0})]
)
def test_common_url_variants_are_treated_as_aliases(spark, follow_custom, blocked):
    url_variants = [
        "www.a.net/x/?id=1",
        "a.net/x?id=1",
        "m.a.net/x/index.html?id=1",
        "a.net/x?utm_source=feed&id=1",
    ]
    unrelated_urls = ["a.net/x?id=2", "a.net/x", "blog.a.net/x?id=1"]
    pages = [
        (page_id, f"http://{url}", None)
        for page_id, url in enumerate([*url_variants, *unrelated_urls])
    ]
    verdicts_df = judge(
        spark, pages, [("block", "www.a.net", "/")], follow_custom=follow_custom
    )
    assert {
        row.page_id for row in verdicts_df.collect() if row.verdict == "block"
    } == blocked


def test_redirect_chains_cycles_and_hubs_match_reference_connected_components(
    spark, as_if_large
):
    rng = random.Random(0)
    urls = [
        f"http://{rng.choices(['a', 'good', 'bad'], [90, 7, 3])[0]}.net/{page_id}"
        for page_id in range(300)
    ]
    chain_edges = list(zip(urls[:40], urls[1:40]))
    hub_edges = [(url, urls[40]) for url in urls[40:140]]
    redirects = [
        *chain_edges,
        *hub_edges,
        *[tuple(rng.choices(urls[140:], k=2)) for _ in range(70)],
    ]
    component_by_url = reference_connected_components(urls, redirects)
    blocked_components = {component_by_url[url] for url in urls if "bad" in url}

    verdicts_df = judge(
        spark,
        [(page_id, url, None) for page_id, url in enumerate(urls)],
        [("block", "bad.net", ""), ("allow", "good.net", "")],
        redirects=literal_table(
            spark,
            [*redirects, (None, urls[0]), (urls[0], "")],
            "source string, target string",
        ),
    )

    assert row_multiset(verdicts_df, "page_id", "verdict") == Counter(
        (
            page_id,
            (
                "block"
                if component_by_url[url] in blocked_components and "good" not in url
                else "allow"
            ),
        )
        for page_id, url in enumerate(urls)
    )


def test_handles_empty_pages_or_rules(spark):
    assert judge(spark, []).collect() == []
    assert row_multiset(
        judge(spark, [(1, "http://a.org/", "")], [], default="block"), "rule", "verdict"
    ) == {(None, "block"): 1}
