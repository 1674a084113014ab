"""Tests for URL rule matching and block propagation through synthetic redirects and canonical links."""

import re

from airshed.llm import queries
from airshed.llm.url_filter import filter_urls, create_rule_table
from tests.llm.support import (
    create_df,
    collect_sorted_rows,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)

PAGE_SCHEMA = "page_id long, url string, html string"
RULES = [("block", "bad.example", "/"), ("allow", "good.example", "/")]


def make_canonical_link_html(target: str) -> str:
    return f'<head><link href="{target}" rel="canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    edge_case_urls = [
        None,
        "",
        "example.org/es/1",
        "HTTP://Example.ORG/es/?x=://y",
        "http://example.org",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://example.org:8080/es/",
        "http://com/de/#",
        "http://a.com?/de/",
        "://É.Com/fr/\n",
    ]
    pages = [
        *read_sample_rows("pages"),
        *((-1 - n, url, None) for n, url in enumerate(edge_case_urls)),
    ]
    rows = collect_sorted_rows(
        queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    )
    expected = []
    for page_id, url, _ in sorted(pages):
        host, path = (
            url_match.groups()
            if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
            else ("", "")
        )
        host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
        matching_rules = [
            (len(rule_host + rule_path), rule_host + rule_path, action)
            for action, rule_host, rule_path in queries.URL_RULES
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, None, "allow"))[1:],
                None,
            )
        )
    assert rows == expected


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = {
        "http://bad.example/a": (
            make_canonical_link_html("https://mirror.example/x/a"),
            "block",
        ),
        "https://www.mirror.example/x/a/?utm_source=feed#top": (None, "block"),
        "http://mirror.example/x/b": (make_canonical_link_html("a"), "block"),
        "http://mirror.example/y/z/c": (
            make_canonical_link_html("../../x/./b"),
            "block",
        ),
        "http://mirror.example/d": (
            "<META content='0; URL=/y/z/c' HTTP-EQUIV=Refresh>",
            "block",
        ),
        "http://far.example/": (
            make_canonical_link_html("//hop.example/0?p=1&amp;q=2"),
            "block",
        ),
        "http://good.example/a": (
            make_canonical_link_html("http://bad.example/a"),
            "allow",
        ),
        "http://mirror.example/x/a?page=2": (None, "allow"),
        "http://quoted.example/": (
            f"<!-- {make_canonical_link_html('http://bad.example/a')} --><a href='http://bad.example/a'>",
            "allow",
        ),
        "http://loop.example/1": (make_canonical_link_html("/2"), "allow"),
        "http://loop.example/2": (make_canonical_link_html("/1"), "allow"),
    }
    hops = [f"http://hop.example/{n}?p=1&q=2" for n in range(40)] + [
        "http://sub.bad.example/never-crawled"
    ]
    redirects_df = create_df(
        spark,
        [*zip(hops, hops[1:]), (None, hops[0]), (hops[0], None)],
        "url string, target string",
    )
    rows = [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())]
    verdicts = collect_sorted_rows(
        filter_urls(
            create_df(spark, rows, PAGE_SCHEMA),
            create_rule_table(spark, RULES),
            redirects_df,
        ),
        "page_id",
        "verdict",
        "blocked_by",
    )
    assert [verdict for _, verdict, _ in verdicts] == [
        verdict for _, verdict in pages.values()
    ]
    assert [blocked_by for _, _, blocked_by in verdicts if blocked_by] == [
        "http://bad.example/a"
    ] * 4 + [hops[-1]]


def test_handles_skewed_link_target_without_broadcast_joins(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (
            n,
            f"http://s{n}.example/",
            make_canonical_link_html("http://zz.bad.example/") if n % 2 else None,
        )
        for n in range(2400)
    ]
    verdicts_df = filter_urls(
        create_df(spark, rows, PAGE_SCHEMA), create_rule_table(spark, RULES)
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == [
        (n, "block" if n % 2 else "allow") for n in range(2400)
    ]


def test_scales_to_many_rules_per_host(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids_df = spark.range(30_000)
    pages_df = ids_df.selectExpr(
        "id AS page_id", "'http://big.example/u/' || id || '/a' AS url", "'' AS html"
    )
    blocked_ids_df = ids_df.filter("id % 3 > 0")
    rules_df = blocked_ids_df.selectExpr(
        "'block' AS action", "'big.example' AS host", "'/u/' || id || '/' AS path"
    )
    verdicts_df = filter_urls(
        pages_df, rules_df.union(create_rule_table(spark, [("allow", "example", "")]))
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == [
        (n, f"big.example/u/{n}/", "block") if n % 3 else (n, "example", "allow")
        for n in range(30_000)
    ]


def test_handles_ties_nulls_and_duplicates(spark):
    rules = [
        ("block", "a.example", "/"),
        ("allow", "A.example", "/"),
        ("block", None, "/"),
        ("block", "b.example", None),
    ]
    rules = create_df(
        spark,
        [*rules, (None, "b.example", "/")] * 2,
        "action string, host string, path string",
    )
    rows = [
        (None, None, make_canonical_link_html("x")),
        (1, "http://a.example/", None),
        (1, "http://a.example/", None),
        (2, "http://b.example/", ""),
    ]
    verdicts_df = filter_urls(
        with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)),
        with_conflicting_columns(rules),
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == [
        (None, None, "allow"),
        (1, "a.example/", "allow"),
        (1, "a.example/", "allow"),
        (2, None, "allow"),
    ]
