"""Tests for listed and mined URL rules, using a brute-force reference. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from docketlake.llm import queries, url_filter
from docketlake.llm.url_filter import ALLOW, BLOCK, ListedRule, PruningThresholds
from tests.expected import to_multiset
from tests.llm.texts import query_corpus, documents, with_conflicting_columns

PRUNING = PruningThresholds(min_support=0.02, min_confidence=0.9)


def pages(spark, urls):
    return documents(spark, urls).toDF("page_id", "url")


def tokenize_url(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?", url).groups("")
    named_parts = zip(("host", "path", "query"), parts)
    return sorted(
        {
            f"{name}:{word}"
            for name, part in named_parts
            for word in re.findall("[a-z]+", part)
        }
    )


def brute_force_minimal_rules(rows, min_count, min_confidence):
    """Return the minimal rules found by counting every token subset of every URL."""
    support = Counter(
        (itemset, verdict)
        for url, verdict in rows
        for n in range(len(tokenize_url(url)))
        for itemset in combinations(tokenize_url(url), n + 1)
    )
    rules = []
    for (itemset, verdict), n in sorted(
        support.items(), key=lambda item: len(item[0][0])
    ):
        confidence = n / (support[itemset, ALLOW] + support[itemset, BLOCK])
        subset_checks = (
            set(rule[0]) < set(itemset) for rule in rules if rule[1] == verdict
        )
        if n >= min_count and confidence >= min_confidence and not any(subset_checks):
            rules.append((itemset, verdict, n, confidence))
    return sorted(rules)


def mine_sorted_rules(spark, rows, thresholds=PruningThresholds()):
    examples_df = spark.createDataFrame(rows, "url string, verdict string")
    rules = url_filter.mine_rules(examples_df, thresholds).collect()
    return sorted((tuple(sorted(rule[0])), *rule[1:]) for rule in rules)


@pytest.fixture(scope="module")
def labelled():
    """Return URLs labelled BLOCK for "casino" hosts and "free" downloads, with 2% label noise."""
    rng = random.Random(1)

    def generate_example():
        host = rng.choice(["casino", "free", "news", "shop"])
        path_segment = rng.choice(["download", "about", "help"])
        should_block = host == "casino" or (host, path_segment) == ("free", "download")
        url = f"http://{host}.{rng.choice(['com', 'net'])}/{path_segment}/{rng.randrange(99)}"
        return url, BLOCK if should_block != (rng.random() < 0.02) else ALLOW

    return [generate_example() for _ in range(600)]


@pytest.fixture(scope="module")
def mined(spark, labelled):
    rows = [*labelled, ("http://casino.com/", None)]
    return url_filter.mine_rules(
        spark.createDataFrame(rows, "url string, verdict string"), PRUNING
    )


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = {
        "https://M.Example.ORG/es/x?a=/b#c": (
            "m.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://a.org:80/": ("a.org:80", "/", None, None),
        "x://com/de/\nhttp://org/": ("com", "/de/\nhttp://org/", "com/de/", BLOCK),
        "://É.com#/fr/": ("É.com", "", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    classified_df = url_filter.apply_listed_rules(
        pages(spark, cases), queries.URL_RULES
    )
    assert {row["url"]: row[2:] for row in classified_df.collect()} == cases


def test_mines_minimal_rules_meeting_support_and_confidence(labelled, mined):
    support = Counter(
        (itemset, verdict)
        for url, verdict in labelled
        for n in (1, 2, 3)
        for itemset in combinations(tokenize_url(url), n)
    )
    candidate_rules = {
        (itemset, verdict): (n, confidence)
        for (itemset, verdict), n in support.items()
        for confidence in [n / (support[itemset, ALLOW] + support[itemset, BLOCK])]
        if n >= 12 and confidence >= 0.9
    }
    expected = [
        (itemset, verdict, *metrics)
        for (itemset, verdict), metrics in candidate_rules.items()
        if not any(
            set(other) < set(itemset) and other_verdict == verdict
            for other, other_verdict in candidate_rules
        )
    ]
    assert to_multiset(
        (tuple(sorted(row[0])), *row[1:]) for row in mined.collect()
    ) == to_multiset(expected)
    assert (("host:free", "path:download"), BLOCK) in {rule[:2] for rule in expected}


def test_mined_rules_apply_only_when_no_listed_rule_matches(spark, mined):
    long_path = "/".join(
        f"{a}{b}{c}" for a, b, c in combinations("abcdefghijklmnopqrstuvwxyz", 3)
    )
    cases = [
        ("http://my-casino.example/new", BLOCK, "host:casino"),
        ("http://my-casino.example/new", BLOCK, "host:casino"),
        (
            f"http://free.example/{long_path}/download",
            BLOCK,
            "host:free & path:download",
        ),
        ("http://casino.gov/", ALLOW, None),
        ("http://unknown.example/download", ALLOW, None),
        (None, ALLOW, None),
    ]
    pages_df = with_conflicting_columns(pages(spark, [url for url, _, _ in cases]))
    classified_df = url_filter.classify_urls(
        pages_df, [ListedRule(ALLOW, "gov")], mined
    )
    assert to_multiset(
        classified_df.select("url", "verdict", "mined_rule", "tokens")
    ) == to_multiset((*case, "my tokens") for case in cases)


def test_mines_last_token_of_long_frequent_url(strained_spark):
    path = "/".join(a + b for a, b in combinations("abcdefgh", 2))
    rows = [
        (f"http://a.com/{path}/{verdict}", verdict) for verdict in (ALLOW, BLOCK)
    ] * 20
    examples_df = strained_spark.createDataFrame(rows, "url string, verdict string")
    rules = sorted(row[:2] for row in url_filter.mine_rules(examples_df).collect())
    assert rules == [(["path:allow"], ALLOW), (["path:block"], BLOCK)]


def test_mines_rule_from_distant_tokens(spark):
    rows = [
        (f"http://{host}.example/a/b/c/d/e/f/g/h/{slug}/{page}", verdict)
        for slug in "uvwxyz"
        for host, page, verdict in [
            ("free", "download", BLOCK),
            ("free", "about", ALLOW),
            ("news", "download", ALLOW),
        ]
    ]
    rules = mine_sorted_rules(spark, rows)
    assert (("host:free", "path:download"), BLOCK, 6, 1.0) in rules
    assert rules == brute_force_minimal_rules(rows, 5, 0.95)


def test_rule_length_is_not_capped(strained_spark):
    near_misses = [
        (f"http://x/{'/'.join(path)}", ALLOW) for path in combinations("abcde", 4)
    ]
    rows = [("http://x/a/b/c/d/e", BLOCK), *near_misses] * 5
    rules = mine_sorted_rules(strained_spark, rows)
    assert rules == [(tuple(f"path:{word}" for word in "abcde"), BLOCK, 5, 1.0)]


def test_rules_of_all_lengths_match_brute_force_on_noisy_labels(spark):
    rng = random.Random(2)
    paths = [rng.sample("abcdefghijkl", rng.randint(3, 10)) for _ in range(300)]
    rows = [
        (
            f"http://x/{'/'.join(path)}",
            BLOCK if should_block != (rng.random() < 0.1) else ALLOW,
        )
        for path in paths
        for should_block in [set("abcd") <= set(path)]
    ]
    expected = brute_force_minimal_rules(rows, 6, 0.9)
    assert mine_sorted_rules(spark, rows, PRUNING) == expected
    assert max(len(rule[0]) for rule in expected) > 4


def test_handles_unlabelled_training_data_and_empty_input(spark):
    rules_df = url_filter.mine_rules(
        url_filter.apply_listed_rules(pages(spark, [None, "a://b"]), [])
    )
    assert rules_df.collect() == []
    assert (
        url_filter.classify_urls(
            pages(spark, []), queries.URL_RULES, rules_df
        ).collect()
        == []
    )


def test_url_query_classifies_every_page(spark, sample_tables):
    urls = dict(query_corpus(sample_tables, "SELECT page_id, url FROM pages"))
    rows = queries.classify_page_urls(spark, sample_tables).collect()
    verdict_by_rule = {str(rule): rule.verdict for rule in queries.URL_RULES}
    assert sorted(row["page_id"] for row in rows) == sorted(urls)
    for page_id, host, path, rule, verdict, mined_rule in rows:
        assert f"://{host}{path}" in urls[page_id]
        if mined_rule:
            assert rule is None and set(mined_rule.split(" & ")) <= set(
                tokenize_url(urls[page_id])
            )
        else:
            assert verdict == verdict_by_rule.get(rule, ALLOW)
    assert {row["verdict"] for row in rows if row["mined_rule"]} == {ALLOW, BLOCK}
