"""Test the URL rule trie against brute-force rule matching. All hosts are synthetic."""

import itertools
import random

import pytest

from tests.llm.corpus import sort_by_id
from waitscope.llm.queries import URL_RULES
from waitscope.llm.url_filter import apply_url_rules


def run_url_filter(spark, urls, rules, **options) -> list[tuple]:
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )
    return [
        tuple(row)[2:]
        for row in sort_by_id(apply_url_rules(pages_df, rules, **options), "page_id")
    ]


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "a://WWW.Example.COM/en/A?b#c": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://É.net/ES/": ("É.net", "/ES/", None, "allow"),
        "a://net/fr/b://com/": ("net", "/fr/b://com/", "net/fr/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, cases, URL_RULES) == list(cases.values())


@pytest.mark.parametrize("block_bytes", [10**9, 30_000])
def test_selected_rule_matches_brute_force(spark, block_bytes):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product(["a", "ba"], repeat=n)
    ]
    paths = [""] + [
        "/" + "".join(chars)
        for n in range(4)
        for chars in itertools.product("x/", repeat=n)
    ]
    rules = [
        tuple(map(rng.choice, (hosts, paths, ["allow", "block"]))) for _ in range(40)
    ]
    pages = list(itertools.product(hosts, paths))

    def find_best_match(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), len(h), verdict == "block", h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return (host, path, *max(matches, default=(None, "block"))[-2:])

    urls = [f"http://{host}{path}" for host, path in pages]
    actual = run_url_filter(
        spark, urls, rules, default="block", block_bytes=block_bytes
    )
    assert actual == [find_best_match(*page) for page in pages]


def test_ties_resolve_to_block_and_invalid_rules_are_ignored(spark):
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        (None, "/", "allow"),
        ("a", "/x", None),
    ] * 2
    assert (
        run_url_filter(spark, ["http://a/x"] * 2, rules)
        == [("a", "/x", "a", "block")] * 2
    )


def test_handles_very_long_url(spark):
    host = "a." * 20_000 + "net"
    path = "/es" + "/b" * 20_000
    assert run_url_filter(spark, [f"http://{host}{path}"], URL_RULES) == [
        (host, path, "net/es/", "block")
    ]


def test_handles_column_collisions_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(None, "http://a/", 1, 2)], "page_id long, url string, host int, rule int"
    )
    rules_df = spark.createDataFrame(
        [("a", "/", "block", "x")], ["host", "path", "verdict", "url"]
    )
    assert tuple(apply_url_rules(pages_df, rules_df).first()) == (
        None,
        "http://a/",
        "a",
        "a/",
        "/",
        "block",
    )
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, ["http://a/"], []) == [("a", "/", None, "allow")]
