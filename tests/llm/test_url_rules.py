"""Tests for URL rule mining and classification. All URLs are synthetic."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm import url_rules
from tillflow.llm.queries import LISTED_RULES, label_pages
from tillflow.llm.url_rules import drop_blocked, classify_urls, mine_rules

LABELLED_URL_SCHEMA = "page_id bigint, url string, unwanted boolean"


def crawl(size, seed):
    """Yield labelled URLs, unwanted only if they contain both "free" and "casino", with 5% label noise."""
    rng = random.Random(seed)
    for page_id in range(size):
        host = rng.choice(["free", "news", "shop"])
        section = rng.choice(["casino", "books", "sport"])
        unwanted = (host, section) == ("free", "casino")
        query = "?print" if page_id % 5 == 0 else ""
        yield page_id, f"https://{host}.test/{section}/{page_id}{query}", unwanted != (
            rng.random() < 0.05
        )


def tokens(url):
    _, host, domain, section, _, *query = re.split(r"\W+", url)
    return {
        f"host:{host}",
        f"host:{domain}",
        f"path:{section}",
        *(f"query:{word}" for word in query),
    }


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules(
        with_conflicting_columns(
            table(spark, LABELLED_URL_SCHEMA, crawl(900, "training"))
        )
    )


@pytest.mark.parametrize("widest_grown", [12, 3, 0])
def test_mined_rules_match_brute_force_for_any_basket_size_threshold(
    spark, monkeypatch, widest_grown
):
    monkeypatch.setattr(url_rules, "_WIDEST_GROWN_BASKET", widest_grown)
    rules_df = mine_rules(table(spark, LABELLED_URL_SCHEMA, crawl(900, "training")))
    examples = [
        (tokens(url), "block" if unwanted else "allow")
        for _, url, unwanted in crawl(900, "training")
    ]
    rules = {}
    subsets = (
        subset
        for basket, _ in examples
        for n in (1, 2, 3)
        for subset in combinations(basket, n)
    )
    for itemset in set(map(frozenset, subsets)):
        verdicts = [verdict for basket, verdict in examples if itemset <= basket]
        for verdict in set(verdicts):
            if verdicts.count(verdict) >= max(20, 0.7 * len(verdicts)):
                rules[itemset, verdict] = verdicts.count(verdict) / len(verdicts)
    expected = {
        (itemset, verdict): confidence
        for (itemset, verdict), confidence in rules.items()
        if all(
            confidence > rules.get((itemset - {token}, verdict), 0) for token in itemset
        )
    }
    actual = {
        (frozenset(rule.tokens), rule.verdict): rule.confidence
        for rule in rules_df.collect()
    }
    assert actual == pytest.approx(expected)


def test_unseen_urls_use_highest_confidence_matching_rule(spark, mined):
    holdout_rows = list(crawl(400, "held out"))
    rules = mined.collect()
    actual = collect_by_id(
        classify_urls(table(spark, LABELLED_URL_SCHEMA, holdout_rows), [], mined),
        "page_id",
    )
    for page_id, url, _ in holdout_rows:
        confidences = (
            rule.confidence for rule in rules if set(rule.tokens) <= tokens(url)
        )
        assert actual[page_id]["confidence"] == max(confidences)
        assert (actual[page_id]["verdict"] == "block") == ("free.test/casino" in url)


def test_longest_listed_rule_takes_precedence_over_mined_rules(pages, mined):
    expected = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://planet/": ("planet", "/", None, "allow"),
        "x://example.com/de/://org/fr/": (
            "example.com",
            "/de/://org/fr/",
            "example.com/de/",
            "block",
        ),
        "https://free.org/fr/casino": ("free.org", "/fr/casino", "org/fr/", "allow"),
        "https://É.free.org/\ncasino": ("É.free.org", "/\ncasino", None, "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages((n, url, None) for n, url in enumerate(expected)), LISTED_RULES, mined
    )
    actual = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_handles_edge_case_rows(pages, mined):
    allowed_url = "https://news.test/"
    blocked_url = f"https://free.test/{'long/' * 50_000}casino"
    input_df = with_conflicting_columns(
        pages(
            [
                (1, allowed_url, "a"),
                (1, allowed_url, "a"),
                (1, blocked_url, "b"),
                (None, blocked_url, None),
            ]
        )
    )
    allowed_df = drop_blocked(input_df, LISTED_RULES, mined)
    assert collect_sorted_rows(allowed_df, "page_id", "html") == [(1, "a"), (1, "a")]
    assert_conflicting_columns_preserved(allowed_df)
    assert collect_sorted_rows(classify_urls(pages([]), LISTED_RULES, mined)) == []


@pytest.mark.parametrize(
    "rows", [[], [(1, "x://a/", None), (2, None, True), (3, "x://y", True)] * 50]
)
def test_too_few_distinct_examples_produce_no_rules(spark, rows):
    assert mine_rules(table(spark, LABELLED_URL_SCHEMA, rows)).isEmpty()


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    url = "https://spam.test/" + "/".join(
        a + b for a, b in combinations("abcdefghijkl", 2)
    )
    rules_df = mine_rules(
        table(spark, LABELLED_URL_SCHEMA, [(n, url, True) for n in range(30)])
    )
    assert (
        collect_sorted_rows(rules_df, "verdict", "confidence") == [("block", 1.0)] * 68
    )


def test_label_pages_joins_on_doc_id_in_url_path(spark, pages):
    urls = [
        "x://a/en/7.html",
        "x://a/8/?page=7",
        "x://a/9#top",
        f"x://a/{'7' * 30}",
        None,
    ]
    labels_df = table(
        spark,
        "doc_id bigint, quality int, toxic int",
        [(7, 1, 0), (8, 1, 1), (9, 0, None)],
    )
    labelled_df = label_pages(
        pages((n, url, None) for n, url in enumerate(urls)), labels_df
    )
    assert collect_sorted_rows(labelled_df, "page_id", "unwanted") == [
        (0, False),
        (1, True),
        (2, True),
    ]
