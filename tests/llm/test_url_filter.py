"""Tests for URL filtering. The URLs and pages in this file are synthetic."""

import random
import re

import pytest

from annals.llm import jobs
from annals.llm.url_filter import (
    RULES_SCHEMA,
    judge_urls,
    extract_page_links,
    build_normalization_links,
)
from annals.session import create_small_df
from tests.brute_force.basics import group_by
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    find_connected_components,
    read_table_rows,
)

LINKS_SCHEMA = "url string, target string"


def reference_verdict(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        (-len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = min(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict, None


def run_url_filter(spark, urls, rules, links=()):
    pages_df = documents(
        spark,
        urls,
        ["host", "rule", "verdict", "address"],
        "page_id bigint, url string",
    )
    return judge_urls(
        pages_df,
        create_small_df(spark, rules, RULES_SCHEMA),
        create_small_df(spark, links, LINKS_SCHEMA),
    )


def test_sample_pages_match_reference(spark, corpus_dir):
    expected = [
        reference_verdict(*row, jobs.URL_RULES)
        for row in read_table_rows(corpus_dir, "pages", "page_id", "url")
    ]
    assert_same_rows(jobs.page_verdicts(spark, corpus_dir), expected)


def test_edge_case_urls_and_rules_match_reference(spark):
    urls = [
        None,
        "",
        "net/",
        "://",
        "http://",
        "x://NET/",
        "http://a.net",
        "http://a.net?/",
        "http://internet/",
    ]
    urls += [
        "HTTP://A.Example.NET/en/x#y",
        "http://example.net/EN/",
        "http://a.net:80/",
    ]
    urls += [
        "http://É.org/fr/?q=://x.net/",
        "http://a.b/cd/e",
        "http://a.net/\n" + "p" * 100_000,
    ]
    urls += [f"http://{'a.' * 100_000}net/", "http://.net/", "http://a..b/"]
    rows = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    rules = [
        *jobs.URL_RULES,
        ("block", "a.b", "/"),
        ("allow", "b", "/cd"),
        ("allow", "b", "/cd"),
    ]
    invalid_rules = [
        (None, "net", "/en"),
        ("block", None, "/"),
        ("block", "org", None),
        ("ponder", "internet", "/"),
    ]
    assert_same_rows(
        run_url_filter(spark, rows, rules + invalid_rules),
        [reference_verdict(*row, rules) for row in rows],
    )


def test_scales_to_one_rule_per_page_on_single_host(spark):
    ids_df = spark.range(200_000)
    pages_df = ids_df.selectExpr(
        "id AS page_id", "'http://www.site/' || id || '/page' AS url"
    )
    rules_df = ids_df.selectExpr(
        "if(id % 3 = 0, 'block', 'allow') verdict",
        "'site' host",
        "'/' || id || '/' path",
    )
    verdicts_df = judge_urls(
        pages_df, rules_df, create_small_df(spark, [], LINKS_SCHEMA)
    )
    matched_df = verdicts_df.where(
        "rule = 'site/' || page_id || '/' AND (verdict = 'block') = (page_id % 3 = 0)"
    )
    assert matched_df.count() == 200_000


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    rules = [("block", "bad", "/"), ("allow", "good", "/")]
    chain = [f"http://hop{n}/" for n in range(40)]
    links = [*zip(chain, [*chain[1:], "https://BAD/never-crawled#top"], strict=True)]
    links += [(f"http://fan/{n}", "http://bad/hub") for n in range(300)]
    links += [("http://mirror/", "http://bad/1"), ("http://good/", "http://mirror/")]
    links += [("http://plain/", "http://other/"), ("http://lost/", None)]
    links += [("nonsense", "http://bad/1"), (None, "http://bad/")]
    expected = {
        "https://hop0/#x": ("block", "bad/"),
        "http://fan/7": ("block", "bad/"),
        "http://fan/7?another": ("allow", None),
        "http://bad/hub": ("block", None),
        "http://mirror/": ("allow", None),
        "http://good/": ("allow", None),
        "http://bad/1": ("block", None),
        "http://plain/": ("allow", None),
        "http://lost/": ("allow", None),
        "nonsense": ("allow", None),
        None: ("allow", None),
    }
    verdicts_df = run_url_filter(spark, list(enumerate(expected)), rules, links).select(
        "page_id", "verdict", "blocked_by"
    )
    assert_same_rows(
        verdicts_df, [(n, *outcome) for n, outcome in enumerate(expected.values())]
    )


@pytest.mark.parametrize("edges", [400, 900])
def test_block_propagation_matches_connected_components_of_random_graph(spark, edges):
    rng = random.Random(edges)
    rules = [("block", "bad", "/"), ("block", "worse", "/"), ("allow", "good", "/")]
    hosts = rng.choices(["bad", "worse", "good", "other"], [4, 2, 1, 40], k=1500)
    urls = [f"http://{host}/{n}" for n, host in enumerate(hosts)]
    links = [rng.sample(urls, 2) for _ in range(edges)] + [
        (url, urls[0]) for url in rng.sample(urls, 30)
    ]
    direct_verdicts = {
        url: reference_verdict(n, url, rules) for n, url in enumerate(urls)
    }
    expected = []
    for aliases in group_by(urls, find_connected_components(urls, links).get).values():
        matched_rules = {direct_verdicts[url][3] for url in aliases} - {None}
        propagated = (
            ("block", min(matched_rules))
            if matched_rules and "good/" not in matched_rules
            else ("allow", None)
        )
        expected += [
            (
                direct_verdicts[url]
                if direct_verdicts[url][3]
                else (*direct_verdicts[url][:4], *propagated)
            )
            for url in aliases
        ]
    assert sum(bool(row[-1]) for row in expected) > 50
    assert_same_rows(
        run_url_filter(spark, list(enumerate(urls)), rules, links), expected
    )


def test_extracts_links_from_canonical_tags_and_refresh_redirects(spark):
    targets = {
        '<link rel="canonical" href="https://b/x?a=1&amp;b=2">': "https://b/x?a=1&b=2",
        "<LINK HREF='//c/y' REL=canonical />": "://c/y",
        '<link rel="canonical" href="/top">': "://site/top",
        '<link\nrel="canonical" href="../up/./z?q">': "://site/a/up/z?q",
        '<link rel="canonical" href="?page=1">': "://site/a/b/c.html?page=1",
        '<meta http-equiv="Refresh" content="0; URL=next.html">': "://site/a/b/next.html",
        '<link rel="canonical" href="..">': "://site/a/",
        '<base target=_top><base href="//d/e/"><base href="/late/"><link rel=canonical href=f>': "://d/e/f",
        '<!-- <base href="/old/"> --><link rel=canonical href=g>': "://site/a/b/g",
    }
    ignored_html = [
        None,
        "",
        '<link rel="stylesheet" href="/s.css">',
        '<link rel="canonical">',
        '<meta content="0;url=/x">',
    ]
    ignored_html += [
        '<!-- <link rel="canonical" href="/old"> -->',
        "<script>'<link rel=canonical href=/js>'</script>",
    ]
    rows = [("http://site/a/b/c.html?x", html) for html in [*targets, *ignored_html]]
    pages_df = create_small_df(spark, rows, "url string, html string")
    assert_same_rows(
        extract_page_links(pages_df).select("target"),
        [(target,) for target in targets.values()],
    )


def test_unnormalized_urls_do_not_bypass_block_rules(spark):
    normalized_by_url = {
        "http://bad:80/no/": "://bad/no/",
        "https://someone@BAD.:443/no/x?q=%41#top": "://bad/no/x?q=%41",
        "http://bad/%6e%6F/a+é%2Fb%zz%": "://bad/no/a+é%2Fb%zz%",
        "http://bad/yes/%2e%2E/no/.": "://bad/no/",
        "http://worse?x": "://worse/?x",
    }
    unaffected_urls = [
        None,
        "",
        "bad/no/",
        "http://",
        "http://bad:8080/no/",
        "http://bad/no%2F",
        "http://bad/.no/.../",
    ]
    urls = list(enumerate([*normalized_by_url, *unaffected_urls]))
    links_df = build_normalization_links(
        documents(spark, urls, ["host", "path", "target"], "page_id bigint, url string")
    )
    assert_same_rows(links_df, normalized_by_url.items())
    verdicts_df = run_url_filter(
        spark,
        urls,
        [("block", "bad", "/no/"), ("block", "worse", "/")],
        normalized_by_url.items(),
    )
    expected = [
        (n, "block" if url in normalized_by_url else "allow") for n, url in urls
    ]
    assert_same_rows(verdicts_df.select("page_id", "verdict"), expected)


def test_empty_tables(spark):
    assert run_url_filter(spark, [], []).isEmpty()
