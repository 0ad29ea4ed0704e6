"""URL classification tests. All URLs are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from airledger.llm import queries
from airledger.llm.urls import Rule, Vocabulary, classify_urls
from airledger.session import create_small_dataframe
from tests.building import collect_sorted_rows

# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    ("https://casino.COM/x?y#z", "casino.com", "/x", "com/", "allow"),
    ("https://casino.com?x=/", "casino.com", "", None, "block"),
    ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
    ("http://net/es/\n#x", "net", "/es/\n", "net/es/", "block"),
    ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
    ("x://example.net/FR/y://z", "example.net", "/FR/y://z", None, "allow"),
    (
        "https://essex-alphabets.example.org/",
        "essex-alphabets.example.org",
        "/",
        None,
        "allow",
    ),
    ("https://example.org/%43asino777", "example.org", "/%43asino777", None, "block"),
    ("https://free-bets.example.org/", "free-bets.example.org", "/", None, "block"),
    (
        "https://bets.example.org/bets/bets",
        "bets.example.org",
        "/bets/bets",
        None,
        "allow",
    ),
    ("https://example.org/buy-online", "example.org", "/buy-online", None, "allow"),
    ("https://example.org?" + "a" * 100_000 + "&xxx", "example.org", "", None, "block"),
    ("example.com/casino", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id long, url string")


def test_rules_take_precedence_over_vocabulary(spark, tmp_path):
    pages(spark, (url for url, *_ in 2 * CASES)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts = collect_sorted_rows(
        queries.url_verdicts(spark, str(tmp_path)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert verdicts == [(page_id, *case[1:]) for page_id, case in enumerate(2 * CASES)]


def test_overlapping_terms_match_per_term_regex_search(spark):
    rng = random.Random(9)
    soft_weights = {"a": 1, "ab": 2, "b-a": 3, "ba": 4}
    urls = ["".join(rng.choices("ab-1é", k=12)) for _ in range(300)]
    actual = collect_sorted_rows(
        classify_urls(
            pages(spark, urls), vocabulary=Vocabulary(["abab"], soft_weights)
        ),
        "page_id",
        "hits",
        "verdict",
    )
    for url, (_, hits, verdict) in zip(urls, actual, strict=True):
        terms = [
            term
            for term in ["abab", *soft_weights]
            if re.search(f"(?<![abé]){term}(?![abé])", url)
        ]
        assert hits.strict_terms + hits.soft_terms == terms
        assert (verdict == "block") == (
            "abab" in terms or len(terms) > 1 and sum(map(soft_weights.get, terms)) >= 5
        )


def test_block_rule_wins_ties_and_stale_result_columns_are_overwritten(spark):
    stale_columns = dict.fromkeys(["host", "path", "rule", "hits", "verdict"], lit(0))
    stale_df = pages(spark, ["ftp://a.org/"]).withColumns(stale_columns)
    rules = [Rule("allow", "org"), Rule("block", "org")]
    classified_df = classify_urls(stale_df, rules, Vocabulary([], {}))
    assert collect_sorted_rows(classified_df, "host", "rule", "verdict") == [
        ("a.org", "org/", "block")
    ]
    assert classify_urls(stale_df.limit(0)).collect() == []
