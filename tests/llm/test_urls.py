"""Tests for URL rules on hand-written cases and the URL classifier on held-out hosts. All URLs are synthetic."""

import random

import pytest

from tests.llm.samples import table
from timepoint.llm.urls import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(BLOCK, "net", "/"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(BLOCK, "example.com", "/de/"),
    ]
    expected = {
        "https://A.Example.NET/en/1?x=/y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/#z": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=http://example.com/de/": (
            "example.net",
            "",
            None,
            ALLOW,
        ),
        "://example.com/de/a\nb": ("example.com", "/de/a\nb", "example.com/de/", BLOCK),
        "ftp://É.planet/": ("É.planet", "/", None, ALLOW),
        "http://x/" + "y" * 300_000: ("x", "/" + "y" * 300_000, None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = table(
        spark, [(url, 1, 2) for url in expected] * 2, "url string, host int, rule int"
    )
    result = classify_urls(
        pages_df, fit_url_model(table(spark, [], LABELLED_URL_SCHEMA)), rules
    ).collect()
    assert len(result) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == expected


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    rng = random.Random(1)

    def make_example() -> tuple[str, bool]:
        blocked = rng.random() < 0.3
        noise = "".join(rng.choices("abcdefghijklmnop", k=5))
        word = rng.choice(
            ["casino", "pills", "jackpot"]
            if blocked
            else ["library", "museum", "garden"]
        )
        return (
            rng.choice(
                [f"https://{noise}-{word}.example/", f"http://{noise}.example/{word}/1"]
            ),
            blocked,
        )

    train_df = table(
        spark,
        [*[make_example() for _ in range(400)], (None, True), ("http://a/", None)],
        LABELLED_URL_SCHEMA,
    )
    model = fit_url_model(train_df, most_labelled=300)
    result = classify_urls(
        table(spark, [make_example() for _ in range(300)], LABELLED_URL_SCHEMA), model
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in result) >= 297
    assert classify_urls(table(spark, [], LABELLED_URL_SCHEMA), model).isEmpty()


def test_url_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "net", "/")
