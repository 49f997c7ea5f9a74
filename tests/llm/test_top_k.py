"""Tests that top-k search pruned by segment statistics matches brute-force search."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from docketlake.llm import queries, top_k
from tests.expected import to_multiset
from tests.llm.texts import query_corpus, with_conflicting_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


def brute_force_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        candidates = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(10**8), 10**8), min_size=32, max_size=32))
def test_upper_bounds_hold_and_tighten_with_shorter_segments(components):
    vectors = np.array(components).reshape(2, 16)
    bounds = [
        np.dot(*top_k.segment_statistics(vectors, n)) for n in top_k.SEGMENT_LENGTHS
    ]
    tolerance = 1e-12 * np.linalg.norm(vectors, axis=1).prod()
    assert min(bounds) >= np.dot(*vectors) and (np.diff(bounds) <= tolerance).all()


def test_blocked_search_matches_brute_force_with_clusters_ties_and_skew(strained_spark):
    rng = random.Random(1)
    centroids = [[rng.randint(-40, 40) for _ in range(19)] for _ in range(5)]
    vectors = {
        n * 7
        - 900: (
            centroids[0]
            if n % 3 == 0
            else [x + rng.randint(-2, 2) for x in centroids[n % 5]]
        )
        for n in range(600)
    }
    vectors_df = make_vectors_df(strained_spark, vectors.items())
    block_sizes = top_k.BlockSizes(queries=60, candidates=200)
    result_df = top_k.top_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 7, block_sizes
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k([n for n in vectors if n % 4 == 0], vectors, 7)
    )


def test_handles_edge_case_invalid_and_duplicate_vectors(spark):
    valid_vectors = {
        1: [2**31, 1],
        2: [2**31, 2],
        3: [-(2**31), 0, 5],
        4: [],
        5: [0, 0],
        6: [1],
    }
    invalid_rows = [(7, None), (8, [1, None]), (9, [2**40]), (None, [1])]
    duplicate_id_rows = [(6, [1]), (6, [2])]
    df = with_conflicting_columns(
        make_vectors_df(
            spark, [*valid_vectors.items(), *invalid_rows, *duplicate_id_rows]
        )
    )
    assert to_multiset(top_k.top_inner_products(df, df, 9)) == to_multiset(
        brute_force_top_k(valid_vectors, valid_vectors, 9)
    )


def test_quantise_rounds_down_and_nulls_invalid_components(spark):
    values = [0.999, -0.001, None, float("nan"), float("-inf"), 3e38]
    embeddings_df = spark.createDataFrame([(values,)], "embedding array<float>")
    (vector,) = embeddings_df.select(top_k.quantise(col("embedding"), 256)).first()
    assert vector == [255, -1, None, None, None, None]


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k.top_inner_products(*inputs, k=5).collect() == []


def test_nearest_vectors_query_matches_reference_sql(spark, large_tables):
    expected = query_corpus(large_tables, queries.NEAREST_VECTORS_SQL)
    assert to_multiset(
        queries.find_nearest_vectors(spark, large_tables)
    ) == to_multiset(expected)
