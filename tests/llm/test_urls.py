"""Tests for URL rules and path-template trees. All sites and labels are synthetic."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import assert_no_python_udfs, read_sample_rows
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.urls import TreeSettings, classify_urls


def create_pages_df(spark, labelled_urls):
    rows = [(page_id, *row) for page_id, row in enumerate(labelled_urls)]
    return spark.createDataFrame(rows, "page_id bigint, url string, is_bad boolean")


def reference_match_rule(url):
    """Return the URL's host, path, longest matching rule and verdict."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule.verdict if best_rule else "allow",
    )


def make_slug(number):
    return "".join("ghijklmnop"[int(digit)] for digit in str(number))


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://com",
        "x://com/",
        "a?b://net/fr/x://example.com/en/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/A",
        "http://É.example.com/en/",
        "http://example.com/EN/",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://internet/fr/",
        "http://a.www.example.com/en/?q",
    ]
    urls += [
        "http://example.com?/en/",
        "http://a.net#/es/",
        "http://example.com:80/en/",
        "http://u@example.com/en/",
    ]
    urls += [
        "http://a.net/es",
        *["http://a.net/es/"] * 2,
        "http://a\n.net/fr/\nb",
        "http://a.org" + "/*" * 20_000,
    ]
    conflicting_columns = {
        name: lit(0) for name in ("host", "path", "shape", "template", "verdict")
    }
    classified_df = classify_urls(
        create_pages_df(spark, [(url, None) for url in urls]).withColumns(
            conflicting_columns
        ),
        queries.URL_RULES,
    )
    expected = [
        (page_id, *reference_match_rule(url)) for page_id, url in enumerate(urls)
    ]
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert classify_urls(create_pages_df(spark, [])).isEmpty()


def test_merges_similar_branches_and_blocks_bad_templates(strained):
    labelled_urls = []
    for i in range(40):
        labelled_urls += [
            (f"http://a.org/{section}/{make_slug(i)}", i % 10 == 0)
            for section in ("news", "sport")
        ]
        labelled_urls += [
            (f"http://a.org/ads/{i}/{i:032x}", True),
            (f"http://b.org/ads/{i}", False),
        ]
    unlabelled_urls = [
        f"http://a.org/{path}"
        for path in ("ads/77/" + "f" * 32, "news/fresh", "rare/x")
    ]
    unlabelled_urls.append("http://b.org/ads/77")
    rows = (
        [(url, None) for url in unlabelled_urls]
        + [("http://c.org/once", True), ("http://a.com/ads/1", True)]
        + labelled_urls
    )
    classified_rows = (
        classify_urls(create_pages_df(strained, rows), queries.URL_RULES)
        .orderBy("page_id")
        .collect()
    )

    assert [(row.template, row.verdict) for row in classified_rows[:6]] == [
        ("/ads/{n}/{id}", "block"),
        ("/{news..sport}/*", "allow"),
        ("/*/*", "allow"),
        ("/ads/{n}", "allow"),
        ("/*", "allow"),
        ("/*/*", "allow"),
    ]
    host_purity = (48 + 8 * 50 / 162) / (120 + 8)
    section_purity = (8 + 8 * host_purity) / (80 + 8)
    assert classified_rows[1].purity == pytest.approx(
        (8 + 8 * section_purity) / (80 + 8)
    )


def test_merged_branches_combine_subtrees_and_deep_paths_are_not_truncated(spark):
    leaf_labels = {"x/spam": True, "x/posts": False}
    rows = [
        (f"http://a.org/{make_slug(user)}/{leaf}", is_bad)
        for user in range(30)
        for leaf, is_bad in leaf_labels.items()
    ]
    classified_df = classify_urls(
        create_pages_df(spark, rows), settings=TreeSettings(max_depth=2)
    )
    assert set(collect_rows(classified_df, "template", "verdict")) == {
        ("/*/x/spam", "block"),
        ("/*/x/posts", "allow"),
    }


def test_query_classifies_all_sample_pages_without_python_udfs(spark, data_root):
    result_df = queries.url_verdicts(spark, f"{data_root}/sf0.01")
    assert_no_python_udfs(result_df)
    rows_by_page_id = {row.page_id: row for row in result_df.collect()}
    for page_id, url in read_sample_rows(data_root, "pages", "page_id", "url"):
        row, (*url_parts, rule, verdict) = rows_by_page_id.pop(
            page_id
        ), reference_match_rule(url)
        template_verdict = (
            "block" if row.purity > TreeSettings().max_purity else "allow"
        )
        assert [row.host, row.path, row.rule, row.verdict] == [
            *url_parts,
            rule,
            verdict if rule else template_verdict,
        ]
    assert not rows_by_page_id
