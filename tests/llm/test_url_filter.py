from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from propensity.llm.bloom import BlockedBloomFilter
from propensity.llm.jobs import URL_RULES
from propensity.llm.url_filter import RULE_SCHEMA, canonical_url, apply_url_rules
from propensity.sources.tables import create_dataframe
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_multiset,
    with_colliding_columns,
)

HOSTS = [
    "net",
    "a.net",
    "Example.NET",
    "x.example.net",
    "badexample.net",
    "example.com",
    "É.org",
]
HOSTS += ["example.net:80", "example.net.", "org.example", ".net", ""]
PATHS = [
    "",
    "/",
    "/en/",
    "/EN/x",
    "/en",
    "/de/é?a=/fr/",
    "/fr/#x",
    "?/en/",
    "#/de/",
    "/\n/en/",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.net/en/",
    "a?b=http://a.net/://c",
    "://a.net/" + "x" * 100_000,
]


def reference_url_match(url):
    def take_until(text, delimiters):
        return text[
            : min(
                [text.find(delimiter) for delimiter in delimiters if delimiter in text],
                default=None,
            )
        ]

    after_scheme = (url or "").partition("://")[2]
    host = take_until(after_scheme, "/?#")
    path, host = (
        take_until(after_scheme[len(host) :], "?#"),
        host.encode().lower().decode(),
    )
    matching_rules = [
        (suffix + prefix, verdict)
        for suffix, prefix, verdict in URL_RULES
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return (
        url,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_urls_df(spark, urls):
    return create_dataframe(spark, [(url,) for url in urls], "url string")


def test_url_rules_match_brute_force(spark):
    rules_df = create_dataframe(spark, URL_RULES * 2, RULE_SCHEMA)
    result_df = apply_url_rules(
        with_colliding_columns(make_urls_df(spark, URLS * 2)), rules_df
    )
    expected = Counter(map(reference_url_match, URLS * 2))
    assert (
        collect_multiset(result_df.select("url", "host", "path", "rule", "verdict"))
        == expected
    )
    assert_colliding_columns_preserved(result_df, replaced=["host", "rule", "verdict"])


def test_breaks_ties_and_ignores_invalid_rules(spark):
    rules = [
        ("b.c", "/", "allow"),
        ("c", "/xy", "block"),
        ("D", None, "allow"),
        ("d", "", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("e", "/", None),
        ("e", "/", "maybe"),
        ("e", "f", "block"),
    ]
    urls_df = make_urls_df(
        spark, ["http://b.c/xy", "http://d", "http://e/", "http://ef"]
    )
    result_df = apply_url_rules(urls_df, create_dataframe(spark, rules, RULE_SCHEMA))
    expected = [("b.c/", "allow"), ("d", "block"), (None, "allow"), (None, "allow")]
    assert collect_multiset(result_df.select("rule", "verdict")) == Counter(expected)


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "http://a.example/p?x=1&y=2",
        "HTTPS://u@WWW.A.example.:443/p/?y=2&utm_id=7&&x=1#top",
    ]
    other_urls = [
        "http://a.example/P?x=1&y=2",
        "http://a.example:8080/p",
        "nothing",
        None,
    ]
    canonical_urls = [
        url
        for [url] in make_urls_df(spark, equivalent_urls + other_urls)
        .select(canonical_url())
        .collect()
    ]
    assert canonical_urls[:2] == ["a.example/p?x=1&y=2"] * 2
    assert canonical_urls[2:] == ["a.example/P?x=1&y=2", "a.example:8080/p", None, None]


@pytest.mark.parametrize("filter_bytes, broadcast_bytes", [(1 << 20, 1 << 20), (64, 0)])
def test_blocklist_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_bytes, broadcast_bytes
):
    monkeypatch.setattr("propensity.llm.tables.MAX_BROADCAST_BYTES", broadcast_bytes)
    urls = [f"https://a.example/{number}" for number in range(3000)]
    blocklist = [
        f"http://www.a.example/{number}/" for number in range(0, 3000, 3)
    ] * 2 + [None, ""]
    rules_df = create_dataframe(spark, [("a.example", "/9", "allow")], RULE_SCHEMA)
    result_df = apply_url_rules(
        make_urls_df(spark, [*urls, None]),
        rules_df,
        make_urls_df(spark, blocklist),
        filter_bytes,
    )
    blocked_urls = [
        url for [url] in result_df.filter("verdict = 'block'").select("url").collect()
    ]
    assert sorted(blocked_urls) == sorted(url for url in urls[::3] if "/9" not in url)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.build(keys_df.filter("id < 20000"))
    candidates_df = keys_df.filter(bloom.might_contain(col("key")))
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.filter("id >= 20000").count() < 200


def test_empty_tables(spark):
    empty_rules_df = create_dataframe(spark, [], RULE_SCHEMA)
    assert (
        apply_url_rules(
            make_urls_df(spark, []), create_dataframe(spark, URL_RULES, RULE_SCHEMA)
        ).count()
        == 0
    )
    result_df = apply_url_rules(
        make_urls_df(spark, ["http://a.net/"]), empty_rules_df, make_urls_df(spark, [])
    )
    assert result_df.first().verdict == "allow"
