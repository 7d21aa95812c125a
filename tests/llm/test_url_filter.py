"""Tests for site rules, URL canonicalization, and Bloom filtering before the exact join."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from kerbstone.llm.queries import SITE_RULES, url_verdicts
from kerbstone.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    SiteRule,
    filter_urls,
)
from kerbstone.llm.urls import canonical_url, reversed_host_key
from tests.comparing import get_physical_plan, rows
from tests.llm.made_up import table, with_conflicting_columns

# All URLs are synthetic test data.
URL_VERDICT_CASES = [
    ("https://a.NET/x", "a.net", "/x", "net/", BLOCK),
    ("https://net/", "net", "/", "net/", BLOCK),
    ("https://a.net", "a.net", "", None, ALLOW),
    ("https://magnet/x", "magnet", "/x", None, ALLOW),
    (
        "http://b.example.net/en/1?q=/de/#x",
        "b.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("http://b.example.net/EN/1", "b.example.net", "/EN/1", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("x://example.com/de/a://b", "example.com", "/de/a://b", "example.com/de/", BLOCK),
    ("http://example.com?/de/", "example.com", "", None, ALLOW),
    ("http://É.example.org/fr/listed", "É.example.org", "/fr/listed", "org/fr/", ALLOW),
    ("http://WWW.example.org/listed/#top", "www.example.org", "/listed/", None, BLOCK),
    ("http://example.org/listed/below", "example.org", "/listed/below", None, ALLOW),
    (
        "http://example.org" + "/abcd" * 20_000,
        "example.org",
        "/abcd" * 20_000,
        None,
        ALLOW,
    ),
    ("example.net/x", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]
LISTED_URLS = ["https://example.org/listed"] * 2 + [
    "http://É.example.org/fr/listed",
    "",
    None,
]


def urls(spark, values, ids=None):
    url_rows = list(zip(ids or range(len(values)), values))
    return with_conflicting_columns(table(spark, url_rows, "page_id long, url string"))


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark, any_size):
    verdicts_df = filter_urls(
        urls(spark, [url for url, *_ in URL_VERDICT_CASES]),
        urls(spark, LISTED_URLS),
        SITE_RULES,
    )
    expected = [
        (page_id, *verdict) for page_id, (_, *verdict) in enumerate(URL_VERDICT_CASES)
    ]
    assert (
        rows(verdicts_df.select("page_id", "host", "path", "rule", "verdict"))
        == expected
    )
    assert "Python" not in get_physical_plan(verdicts_df)


def test_url_verdicts_match_brute_force_with_page_level_blocklist(spark, tmp_path):
    hosts = (
        "example.net",
        "a.example.net",
        "example.com",
        "a.example.org",
        "myexample.com",
    )
    host_paths = list(
        product(hosts, ("/en/1", "/en/2", "/de/1", "/fr/1", "/fr", "/x/de/1"))
    )
    blocked = host_paths[::4]
    crawled_urls = []
    expected = []
    for (host, path), www, query in product(
        host_paths, ("", "www."), ("", "?utm_source=x", "?p=2")
    ):
        matching_rules = [
            rule
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        fallback = BLOCK if (host, path) in blocked and query != "?p=2" else ALLOW
        expected.append(
            (len(crawled_urls), rule and rule.name, rule.verdict if rule else fallback)
        )
        crawled_urls.append(f"https://{www}{host}{path}{query}")
    urls(spark, crawled_urls).write.parquet(f"{tmp_path}/pages.parquet")
    blocklist = urls(spark, [f"http://{host}{path}" for host, path in blocked])
    blocklist.write.parquet(f"{tmp_path}/blocked_urls.parquet")
    assert (
        rows(url_verdicts(spark, str(tmp_path)).select("page_id", "rule", "verdict"))
        == expected
    )


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [SiteRule(ALLOW, "a.org"), SiteRule(BLOCK, "org", "/x/")]
    verdicts_df = filter_urls(
        urls(spark, ["http://a.org/x/"] * 3, [1, 1, None]), urls(spark, []), rules
    )
    assert rows(verdicts_df.select("page_id", "verdict")) == [
        (None, BLOCK),
        (1, BLOCK),
        (1, BLOCK),
    ]


def test_filter_urls_handles_empty_input(spark):
    assert filter_urls(urls(spark, []), urls(spark, LISTED_URLS)).count() == 0


def test_equivalent_urls_normalize_to_same_keys(spark):
    url_variants = [
        "https://blog.example.org/a+b/c?x=1&y=2",
        "HTTP://user@WWW.Blog.Example.org.:80//a+b/./d/../%63/?y=2&utm_source=feed&x=1#part",
    ]
    url = F.col("url")
    keys = (
        urls(spark, url_variants)
        .select(canonical_url(url), reversed_host_key(url))
        .distinct()
    )
    assert rows(keys) == [
        ("blog.example.org/a+b/c?x=1&y=2", "org,example,blog)/a+b/c?x=1&y=2")
    ]


def make_numbered_urls(spark, count):
    return spark.range(count).selectExpr(
        "id AS page_id", "concat('http://example.org/', id) AS url"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    pages = make_numbered_urls(spark, 50_000)
    bloom = BlockedBloomFilter.of(pages.where("page_id < 10000"), "url", 16, 1 << 20)
    hits = bloom.probe(pages, "url", "hit").where("hit")
    true_positives, false_positives = hits.selectExpr(
        "count_if(page_id < 10000)", "count_if(page_id >= 10000)"
    ).first()
    assert true_positives == 10_000
    assert false_positives < 0.005 * 40_000


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages = make_numbered_urls(spark, 3000)
    verdicts_df = filter_urls(
        pages, pages.where("page_id % 3 = 0"), max_filter_bytes=64
    )
    assert rows(verdicts_df.select("page_id", "listed")) == [
        (n, n % 3 == 0) for n in range(3000)
    ]
