"""Test URL parsing, rule matching and classification. All URLs are made up for these tests."""

import re

import pytest

from tallystar.llm import defaults, queries, urls
from tallystar.model import TEXT, build_schema
from tallystar.sources.literals import create_lookup_table
from tallystar.sources.scratch import materialize
from tests.compare import rows
from tests.llm.corpus import with_clashing_columns, words
from tests.plans import get_executed_plan

ZERO_WEIGHT_MODEL = urls.UrlModel([0.0] * 8)
# Maps each URL to its expected (host, path, rule, verdict).
EXPECTED_BY_URL = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "HTTP://WWW.Example.ORG/es/Á?x=/y#z": (
        "www.example.org",
        "/es/Á",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/123#top": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?to=/es/": ("example.org", "", None, "allow"),
    "http://ÄB.com/de/\n://x": ("Äb.com", "/de/\n://x", "com/de/", "block"),
    "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "http://shop.com:80/de/": ("shop.com:80", "/de/", None, "allow"),
    "file:///de/" + "x" * 100_000: ("", "/de/" + "x" * 100_000, None, "allow"),
}


def pages(spark, page_urls):
    return create_lookup_table(
        spark, [(url,) for url in page_urls], build_schema(url=TEXT)
    )


def test_longest_matching_rule_takes_precedence(spark):
    page_urls = [*EXPECTED_BY_URL, *EXPECTED_BY_URL]
    classified_df = urls.classify_urls(
        with_clashing_columns(pages(spark, page_urls)),
        ZERO_WEIGHT_MODEL,
        defaults.URL_RULES,
    )
    assert rows(classified_df, "host", "path", "rule", "verdict") == [
        EXPECTED_BY_URL[url] for url in page_urls
    ]


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        urls.UrlRule("block", "net", "/ab"),
        urls.UrlRule("allow", "a.net"),
        urls.UrlRule("allow", "b.net"),
    ]
    pages_df = pages(spark, ["http://a.net/ab", "http://b.net/ab"])
    classified_df = urls.classify_urls(
        pages_df, ZERO_WEIGHT_MODEL, [*rules, urls.UrlRule("block", "b.net")]
    )
    assert rows(classified_df, "rule", "verdict") == [
        ("a.net/", "allow"),
        ("b.net/", "block"),
    ]


def test_classifier_blocks_unseen_spam_urls_unless_allowlisted(spark):
    def make_url(seed: int) -> str:
        site = "".join(words(seed, 2))
        slug = "-".join(words(-seed, 3))
        host, section = {0: (f"{site}-casino", "news"), 1: (site, "cheap-pills")}.get(
            seed % 6, (site, "news")
        )
        return f"https://{host}.example.net/{section}/{slug}"

    train_df = pages(spark, [*map(make_url, range(300)), make_url(0), None])
    model = urls.fit_url_model(
        train_df.selectExpr("url", "url RLIKE 'casino|pills' AS blocked"),
        4096,
        passes=10,
    )
    unseen_df = pages(
        spark,
        [*map(make_url, range(300, 420)), "https://casino.example.org/cheap-pills/"],
    )
    classified_df = urls.classify_urls(
        materialize(unseen_df.coalesce(1)), model, defaults.URL_RULES
    )
    assert rows(classified_df, "verdict") == [
        *(("block" if n % 6 < 2 else "allow",) for n in range(120)),
        ("allow",),
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    model = urls.fit_url_model(
        pages(spark, []).selectExpr("url", "true AS blocked"), buckets=16
    )
    assert rows(
        urls.classify_urls(pages(spark, ["http://a.net/"]), model), "score"
    ) == [(pytest.approx(0.5),)]
    assert rows(urls.classify_urls(pages(spark, []), model)) == []


def test_classification_avoids_python_udfs_shuffles_and_reading_page_content(
    spark, sample_folder
):
    classified_df = urls.classify_urls(
        queries.load_table(spark, sample_folder, "pages"),
        ZERO_WEIGHT_MODEL,
        defaults.URL_RULES,
    )
    assert not re.search(
        "Python|Arrow|Exchange|html|from_json",
        get_executed_plan(classified_df.select("page_id", "verdict")),
    )
