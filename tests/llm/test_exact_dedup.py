"""Test that block-based deduplication groups exactly the texts that are equal ignoring whitespace."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

from docketlake.llm import exact_dedup, queries
from tests.expected import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    for normalised, members in groups.items():
        keep_id, digest = min(members)[1], sha256(normalised.encode()).hexdigest()
        yield from (
            (member_id, keep_id, len(members), member_id == keep_id, digest)
            for _, member_id in members
        )


def test_distinct_texts_with_shared_blocks_are_not_grouped(strained_spark):
    texts = [
        "".join(chars) for length in range(7) for chars in product("aé ", repeat=length)
    ]
    groups_df = exact_dedup.find_duplicate_groups(
        documents(strained_spark, texts), block_bytes=3
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_exact_dedup(texts))


def test_handles_edge_cases_long_texts_and_hot_keys(spark):
    long_text = generate_text(20_000, seed=1)
    variants = [
        long_text,
        long_text.replace(" ", "\r\n"),
        long_text + ".",
        "." + long_text,
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *variants, *["hot"] * 500]
    groups_df = exact_dedup.find_duplicate_groups(
        documents(spark, texts), block_bytes=16_384
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_exact_dedup(texts))


def test_dedup_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rows = [(1, "a"), (None, "c")] * 2 + [(1, "b"), (None, "d"), (2, "d"), (3, "a ")]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text", "row")) == to_multiset(
        (*row, "my row") for row in [(3, "a "), (1, "b"), (None, "c"), (2, "d")]
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.find_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_tables):
    expected = query_corpus(sample_tables, exact_dedup.DUPLICATE_GROUPS_SQL)
    assert to_multiset(
        queries.find_exact_duplicates(spark, sample_tables)
    ) == to_multiset(expected)
