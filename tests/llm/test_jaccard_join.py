"""Test that the block matrix product finds the same edges as a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketlake.llm import jaccard_join, queries
from docketlake.llm.incidence import SimilarityConfig
from docketlake.llm.sparse_product import label_connected_components, count_overlaps
from tests.expected import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def lowest_by_flooding(n_nodes, edges):
    labels = list(range(n_nodes))
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_jaccard_clusters(texts, width=5, percent=80):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (a, b)
        for a, left in enumerate(shingle_sets)
        for b, right in enumerate(shingle_sets[:a])
        if left
        and 100 * (overlap := len(left & right))
        >= percent * (len(left) + len(right) - overlap)
    ]
    labels = lowest_by_flooding(len(shingle_sets), edges)
    degrees = [
        sum(doc_id in edge for edge in edges) for doc_id in range(len(shingle_sets))
    ]
    return [
        (doc_id, len(shingles), labels[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_sparse_and_dense_counts_sum_to_intersection_size():
    rng = random.Random(1)

    def make_block(n_rows):
        return [
            {
                *rng.sample(range(1500), 300),
                *rng.sample(range(2000, 9000), rng.randrange(50)),
            }
            for _ in range(n_rows)
        ]

    left, right = make_block(70), make_block(90)
    counts = count_overlaps(
        *([np.array(list(row)) for row in side] for side in (left, right))
    )
    assert counts.tolist() == [
        [len(left_row & right_row) for right_row in right] for left_row in left
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_labels_connected_components_with_min_node_id(edges):
    endpoints = np.array(edges, int).reshape(-1, 2).T
    assert label_connected_components(20, *endpoints).tolist() == lowest_by_flooding(
        20, edges
    )


@pytest.fixture(scope="module")
def crowded_texts():
    base_text = generate_text(120, seed=1)
    passage = generate_text(60, seed=2)
    chain_words = generate_text(400, seed=3).split()
    return [
        *(replace_random_words(base_text, 1 + n % 4, seed=n) for n in range(60)),
        *[base_text] * 30,
        *(f"{generate_text(n % 20, seed=100 + n)} {passage}" for n in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(290, -1, -10)),
        *(
            replace_random_words(generate_text(80, seed=200 + n // 2), n % 2, seed=n)
            for n in range(40)
        ),
    ]


def test_finds_all_edges_in_groups_spanning_many_blocks(strained_spark, crowded_texts):
    groups_df = jaccard_join.find_near_duplicate_groups(
        documents(strained_spark, crowded_texts), block_rows=8
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force_jaccard_clusters(crowded_texts)
    )


def test_skipping_connected_rows_does_not_change_dedup_result(spark, crowded_texts):
    deduplicated_df = jaccard_join.drop_near_duplicates(
        documents(spark, crowded_texts), block_rows=4
    )
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        {(row[2],) for row in brute_force_jaccard_clusters(crowded_texts)}
    )


def test_dedup_of_large_dense_group_scales_linearly(spark, monkeypatch):
    base_text = generate_text(200, seed=1)
    original_multiply = jaccard_join._multiply
    result_dfs = []

    def multiply_spy(*args):
        result_dfs.append(original_multiply(*args))
        return result_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    docs_df = documents(
        spark, [replace_random_words(base_text, 1, seed=n) for n in range(2000)]
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df, block_rows=16)
    assert deduplicated_df.select("doc_id").collect() == [(0,)]
    assert sum(df.count() for df in result_dfs) < 8 * 2000


def test_handles_edge_cases_long_texts_and_threshold_boundary(spark):
    words = generate_text(104, seed=1).split()
    long_text = generate_text(400_000, seed=2)
    boundary_texts = [" ".join(part) for part in (words, words[:84], words[21:])]
    short_texts = ["A b", "a\tB ", "b a", "a b c d", "a b c d e", "É", "é", "a\u00a0b"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *boundary_texts,
        *short_texts,
        long_text,
        replace_random_words(long_text, 1000, seed=3),
    ]
    assert to_multiset(
        jaccard_join.find_near_duplicate_groups(documents(spark, texts))
    ) == to_multiset(brute_force_jaccard_clusters(texts))


def test_custom_shingle_width_and_threshold(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(14))) for _ in range(150)]
    docs_df = documents(spark, texts)
    groups_df = jaccard_join.find_near_duplicate_groups(
        docs_df, SimilarityConfig(2, 50), block_rows=32
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force_jaccard_clusters(texts, width=2, percent=50)
    )
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)


def test_dedup_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rows = [(-5, "a")] * 2 + [
        (-5, "b"),
        (None, "c"),
        (None, "d"),
        (2, "D"),
        (3, "A"),
        (4, None),
    ]
    ids, texts = zip(*rows, (5, None))
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(-5, "a"), (-5, "b"), (None, "c"), (2, "D"), (4, None), (5, None)]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert to_multiset(
        jaccard_join.find_near_duplicate_groups(documents(spark, texts))
    ) == to_multiset(brute_force_jaccard_clusters(texts))


def test_query_matches_reference_sql(spark, sample_tables):
    expected = query_corpus(sample_tables, jaccard_join.NEAR_DUPLICATE_GROUPS_SQL)
    assert to_multiset(
        queries.find_near_duplicates(spark, sample_tables)
    ) == to_multiset(expected)
