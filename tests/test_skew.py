"""Tests for the skew-resistant replacements for per-key windows and joins, using hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, row_number, spark_partition_id, when

from docketlake.operators import graph, ingest
from docketlake.operators.joins import (
    lookup_join,
    prefilter_for_batch,
    salts_per_key,
    prefilter_duplicate_keys,
)
from docketlake.operators.ordering import (
    first_per_key,
    flag_first,
    last_per_key,
    with_previous,
)
from docketlake.schemas import INT, STRING, build_schema
from docketlake.sources.tables import create_local_dataframe
from tests.expected import to_multiset
from tests.rows import (
    make_document,
    filer,
    make_dataframe,
    make_filing_arrays,
    make_history_page,
)


def make_ordered_window():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(scope="module")
def rows(strained_spark):
    rng = random.Random(7)
    keys = ["hot"] * 30 + [None] * 3 + list("abcdxyz")
    data = [
        (rng.choice(keys), position, position if rng.random() < 0.004 else None)
        for position in range(2000)
    ]
    rng.shuffle(data)
    return create_local_dataframe(
        strained_spark, data, build_schema(key=STRING, place=INT, rare=INT)
    )


@pytest.fixture(scope="module")
def lookup(strained_spark):
    data = [("hot", 1), ("a", 2), ("unused", 3), (None, 4)]
    return create_local_dataframe(
        strained_spark, data, build_schema(key=STRING, found=INT)
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("value", ["place", "rare"])
def test_with_previous_matches_window_function(rows, value):
    preceding_window = make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumn(
        "previous", last(value, ignorenulls=True).over(preceding_window)
    )
    assert to_multiset(
        with_previous(rows, ["key"], ["place"], col(value), "previous")
    ) == to_multiset(expected_df)


def test_with_previous_forward_fills_across_all_null_ranges(rows):
    hot_key_df = rows.filter("key = 'hot'")
    first_position = hot_key_df.agg(F.min("place")).first()[0]
    first_row_value = when(col("place") == first_position, "carried")
    result_df = with_previous(
        hot_key_df, ["key"], ["place"], first_row_value, "previous"
    )
    assert to_multiset(result_df.select("previous")) == {
        ("carried",): hot_key_df.count() - 1,
        (None,): 1,
    }


def test_flag_first_matches_window_function(rows):
    expected_df = rows.withColumn(
        "leads", row_number().over(make_ordered_window()) == 1
    )
    assert to_multiset(flag_first(rows, ["key"], ["place"], "leads")) == to_multiset(
        expected_df
    )


def test_first_and_last_per_key_return_whole_rows(rows):
    sorted_rows = sorted(rows.collect(), key=lambda row: row["place"])
    last_by_key = {row["key"]: row for row in sorted_rows}
    first_by_key = {row["key"]: row for row in reversed(sorted_rows)}
    assert to_multiset(last_per_key(rows, ["key"], ["place"])) == to_multiset(
        last_by_key.values()
    )
    assert to_multiset(first_per_key(rows, ["key"], ["place"])) == to_multiset(
        first_by_key.values()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_unsalted_join(rows, lookup, how):
    salted_df = lookup_join(rows, lookup, ["key"], ["place"], how)
    assert to_multiset(salted_df) == to_multiset(rows.join(lookup, "key", how))


def test_salted_lookup_distributes_hot_key_across_partitions(rows, lookup):
    assert get_max_partition_fraction(rows.join(lookup, "key", "left")) > 0.7
    assert (
        get_max_partition_fraction(lookup_join(rows, lookup, ["key"], ["place"])) < 0.45
    )


def test_prefilter_keeps_all_rows_with_duplicate_keys(spark, rows, lookup):
    input_df = rows.unionByName(lookup.select("key"), allowMissingColumns=True)
    filtered_df = prefilter_duplicate_keys(
        create_local_dataframe(spark, input_df.collect(), input_df.schema), "key"
    )
    assert to_multiset(filtered_df) == to_multiset(input_df.filter("key != 'unused'"))
    assert to_multiset(prefilter_duplicate_keys(input_df, "key")) == to_multiset(
        input_df.filter("key IS NOT NULL")
    )


def test_high_degree_node_edges_are_distributed_across_partitions(rows, lookup):
    edges_df = rows.selectExpr("key AS tail", "string(place) AS head", "1 AS length")
    frontier_df = lookup.selectExpr("key AS node", "0 AS distance", "found AS source")
    candidates_df = graph.propagate_distances(
        frontier_df, edges_df, salts_per_key(edges_df, ["tail"])
    )
    assert candidates_df.count() == rows.filter("key IN ('hot', 'a')").count()
    assert get_max_partition_fraction(candidates_df) < 0.5


@pytest.mark.parametrize(("name", "error_kind"), [("shared", None), (None, "unnamed")])
def test_filers_sharing_a_page_are_distributed_across_partitions(
    strained_spark, name, error_kind
):
    filer_ids = range(1, 301)
    sources_df = ingest.build_filer_sources(
        make_dataframe(strained_spark, "filers", map(filer, filer_ids)),
        make_dataframe(
            strained_spark,
            "submissions",
            [make_document(n, make_filing_arrays(), name) for n in filer_ids],
        ),
        make_dataframe(
            strained_spark,
            "history_pages",
            [make_history_page("shared", make_filing_arrays("a-1"))],
        ),
        ingest.FULL_HISTORY,
    )
    source_rows = sources_df.select(
        "page_ord", "error_kind", spark_partition_id()
    ).collect()
    partition_counts = to_multiset(
        row[1:] for row in source_rows if row["page_ord"] == 1
    )
    assert {kind for kind, _ in partition_counts} == {error_kind}
    assert partition_counts.total() == len(filer_ids)
    assert max(partition_counts.values()) < 0.7 * len(filer_ids)


def test_static_table_is_prefiltered_to_batch_keys_without_shuffle(
    rows, lookup, capsys
):
    filtered_df = prefilter_for_batch(
        rows, col("key"), lookup.filter("found > 1").select("key").dropna()
    )
    assert to_multiset(filtered_df) == to_multiset(rows.filter("key = 'a'"))
    filtered_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
