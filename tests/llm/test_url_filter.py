"""Tests for URL filtering. All URLs are synthetic."""

import re
from random import Random

from pacehouse.llm.queries import SITE_RULES
from pacehouse.llm.url_filter import SiteRule, UrlVocabulary, classify_urls
from tests.support import get_query_plan, values


def collect_url_verdicts(spark, urls, *columns, **options) -> dict:
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return {
        row[0]: row[1:]
        for row in values(classify_urls(pages_df, **options), "url", *columns)
    }


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?next=/a": ("example.net", "", None, "allow"),
        "http://example.net:80/a": ("example.net:80", "/a", None, "allow"),
        "x://Éxample.com/de/\n/a://b": ("Éxample.com", "/de/\n/a://b", None, "allow"),
        "http://www.example.com/de/#top": (
            "www.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.org/fr/porn": ("example.org", "/fr/porn", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        collect_url_verdicts(
            spark, cases, "host", "path", "rule", "verdict", rules=SITE_RULES
        )
        == cases
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.example/PORN4": (1, 0, "block"),
        "http://a.example/?q=%70orn": (1, 0, "block"),
        "warez": (1, 0, "block"),
        "http://essex.example/sextant-pornichet": (0, 0, "allow"),
        "http://casino.example/casino/casino": (0, 1, "allow"),
        "http://casino.example/bonus": (0, 2, "block"),
        "http://a.example/free-hot-soup": (0, 2, "allow"),
        "http://a.example/poker/éroulette": (0, 1, "allow"),
        "http://a.example/" + "x/" * 200_000 + "porn": (1, 0, "block"),
    }
    assert (
        collect_url_verdicts(spark, cases, "strict_hits", "soft_hits", "verdict")
        == cases
    )


def test_term_hits_match_per_term_regex_reference(spark):
    rng = Random(1)
    vocabulary = UrlVocabulary(
        ["aba", "b-a"], {"a": 0.5, "ab": 1.0, "ba": 2.0, "a-b": 4.0}
    )

    def find_matching_terms(terms, url):
        return [
            term
            for term in terms
            if re.search(f"(?<![a-z]){term}(?![a-z])", url.lower())
        ]

    urls = {"".join(rng.choices("abAb-/7", k=rng.randrange(20))) for _ in range(2000)}
    expected = {
        url: (
            len(find_matching_terms(vocabulary.strict, url)),
            sum(map(vocabulary.soft.get, find_matching_terms(vocabulary.soft, url))),
        )
        for url in urls
    }
    assert (
        collect_url_verdicts(
            spark, urls, "strict_hits", "soft_weight", vocabulary=vocabulary
        )
        == expected
    )


def test_preserves_other_columns_and_duplicate_rows_and_blocks_on_rule_tie(spark):
    row = (None, "http://a.example/", "p", "h", "f", "old")
    schema = "id int, url string, page string, hits string, fitting string, Host string"
    pages_df = spark.createDataFrame([row] * 2, schema)
    result_df = classify_urls(
        pages_df,
        [SiteRule("allow", "example"), SiteRule("block", "example")],
        UrlVocabulary([], {}),
    )
    assert (
        values(result_df)
        == [(*row[:5], "a.example", "/", "example/", 0, 0, 0.0, "block")] * 2
    )
    assert "Exchange" not in get_query_plan(result_df)
