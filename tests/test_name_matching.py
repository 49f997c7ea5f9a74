"""Tests that compare bucketed fuzzy name matching with a brute-force, all-pairs reference."""

import random
import re
from collections import Counter

import pytest

from docketlake.operators.curate import create_tickers_df
from docketlake.operators.name_matching import suggest_ticker_matches
from docketlake.queries import quality
from tests.expected import to_multiset, fetch_sql_rows
from tests.rows import make_filing, make_dataframe


def within(max_edits, left, right):
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not max_edits or not left or not right:
        return len(left) + len(right) <= max_edits
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return any(within(max_edits - 1, *pair) for pair in suffix_pairs)


def brute_force_name_matches(companies, tickers):
    def normalise(name):
        return re.sub("[  ]+", " ", name.encode().lower().decode()).strip(" ")

    candidates = [(name, normalise(name)) for name in sorted(tickers)]

    def find_closest_match(text):
        matches = (
            (name, tickers[name], distance)
            for distance in range(3)
            for name, candidate in candidates
            if within(distance, text, candidate)
        )
        return next(matches, (None, None, None))

    unmapped_counts = Counter(
        name for name in companies if name is not None and name not in tickers
    )
    return to_multiset(
        (name, n, *find_closest_match(normalise(name)))
        for name, n in unmapped_counts.items()
    )


def assert_matches_brute_force(spark, companies, mapped_names, **options):
    tickers = {name: f"T{index}" for index, name in enumerate(mapped_names)}
    filings_df = make_dataframe(
        spark, "filings", [make_filing(1, company=name) for name in companies]
    )
    matches_df = suggest_ticker_matches(
        filings_df, create_tickers_df(spark, tickers), **options
    )
    assert to_multiset(matches_df) == brute_force_name_matches(companies, tickers)


def add_typos(rng, name, alphabet):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", *alphabet])
            + name[position + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("bucket_size", [1, 32])
def test_matches_short_names_from_small_alphabet(spark, bucket_size):
    rng = random.Random(bucket_size)
    alphabet = "abA é𝒵 "
    mapped_names = [
        "".join(rng.choices(alphabet, k=rng.randrange(13))) for _ in range(150)
    ]
    companies = [add_typos(rng, rng.choice(mapped_names), alphabet) for _ in range(400)]
    assert_matches_brute_force(
        spark, [*companies, None, ""], mapped_names, bucket_size=bucket_size
    )


def test_matches_many_names_with_common_prefix(spark):
    rng = random.Random(2)
    mapped_names = [
        f"Alder Bank Mortgage Trust Series {n:04d}"
        for n in rng.sample(range(3000), 300)
    ]
    companies = [add_typos(rng, rng.choice(mapped_names), "019x") for _ in range(150)]
    assert_matches_brute_force(spark, companies, mapped_names, bucket_size=4)


def test_handles_edits_at_end_of_long_name(spark):
    prefix = "Alder Bank Holdings " * 200
    assert_matches_brute_force(
        spark, [f"x{prefix}Ltd.", f"{prefix}Corp"], [f"{prefix}Ltd"]
    )


@pytest.mark.parametrize("folder", ["sample_tables", "odd_tables", "empty_tables"])
def test_query_matches_brute_force(request, spark, folder):
    tables = request.getfixturevalue(folder)
    companies = [
        name for (name,) in fetch_sql_rows(tables, "SELECT company FROM filings")
    ]
    expected = brute_force_name_matches(
        companies, dict(fetch_sql_rows(tables, "FROM tickers"))
    )
    assert to_multiset(quality.suggest_ticker_matches(spark, tables)) == expected
