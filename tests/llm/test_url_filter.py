"""Tests for URL verdicts against brute-force rule matching, including heavy hash collisions."""

import random
from itertools import product

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql
from trackpulse.llm import queries, url_filter
from trackpulse.llm.queries_sql import URL_VERDICTS
from trackpulse.sources.inputs import create_small_dataframe

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/x#/y",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/?u=http://b.net/es/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://É.net/es/\nñ",
    "http://.net/fr/",
    f"http://{'a.' * 100_000}net/fr/{'b' * 200_000}",
]


def make_pages_df(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), PAGES_SCHEMA)


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_longest_matching_rule_takes_precedence(spark, digest_bits):
    rng = random.Random(2)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3, 4)
        for labels in product(["a", "bé"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("x😀", repeat=n)),
    ]
    rule_keys = rng.sample(list(product(hosts[1:14], paths)), 60)
    rules = [(*key, rng.choice(["allow", "block"])) for key in rule_keys]

    def get_expected_match(host, path):
        matches = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matches)[2:] if matches else (None, "block")

    index = url_filter.build_index(
        create_small_dataframe(spark, rules, RULES_SCHEMA), None, 7, digest_bits
    )
    pages_df = make_pages_df(
        spark, [f"https://{host}{path}?q" for host, path in product(hosts, paths)]
    )
    classified_df = url_filter.classify_urls(pages_df, index, default="block").select(
        "rule", "verdict"
    )
    assert classified_df.collect() == [
        get_expected_match(*url) for url in product(hosts, paths)
    ]


def test_handles_edge_case_rules_and_conflicting_columns(spark):
    rules = [
        ("A.org", None, "block"),
        *[("b.org", "/", verdict) for verdict in ("allow", "block", "allow")],
        (None, "/", "block"),
        ("", "", "block"),
        ("c.org", "/", None),
    ]
    index = url_filter.build_index(create_small_dataframe(spark, rules, RULES_SCHEMA))
    pages_df = make_pages_df(spark, ["x://a.org", "x://b.org/1", "x://c.org/", None])
    classified_df = url_filter.classify_urls(
        with_conflicting_columns(pages_df, "host", "Verdict"), index
    )
    assert classified_df.select("rule", "verdict", "found").collect() == [
        ("a.org", "block", "mine"),
        ("b.org/", "block", "mine"),
        *[(None, "allow", "mine")] * 2,
    ]
    assert url_filter.classify_urls(make_pages_df(spark, []), index).collect() == []
    with pytest.raises(Exception, match="Unknown verdict: maybe"):
        url_filter.build_index(
            create_small_dataframe(spark, [("a", "/", "maybe")], RULES_SCHEMA)
        )


def test_empty_rule_set_uses_default_verdict(spark):
    index = url_filter.build_index(create_small_dataframe(spark, [], RULES_SCHEMA))
    assert url_filter.classify_urls(
        make_pages_df(spark, ["x://a.org/"]), index
    ).first()[-2:] == (None, "allow")


def test_edge_case_and_sample_pages_match_sql(spark, sample_dir, tmp_path):
    rows = [*enumerate(EDGE_CASE_URLS), *[(None, "http://net/es/")] * 2]
    create_small_dataframe(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    for data_dir in (str(tmp_path), sample_dir):
        assert_matches_sql(
            queries.classify_page_urls(spark, data_dir), data_dir, URL_VERDICTS
        )
