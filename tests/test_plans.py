"""Tests for the physical plan properties that determine how queries perform at scale."""

import re
from types import SimpleNamespace

import pytest

from docketlake import workspace
from docketlake.operators import crawl, rollups
from docketlake.queries.index import all_queries
from docketlake.queries.inputs import create_lake_with_curated_table
from docketlake.sizing import repartition_small_text_table
from docketlake.sources.tables import read_table


@pytest.fixture
def plan_of(spark, odd_tables, capsys):
    def explain_query(name, session=spark):
        all_queries()[name](session, odd_tables).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall("ReadSchema: (.*)", plan)
    ]


def test_month_slice_prunes_partitions_and_columns(plan_of):
    plan = plan_of("curated_month_slice")
    assert re.search(r"PartitionFilters: .*year#\d+ = 2025.*month#\d+ = 2", plan)
    assert get_scanned_columns(plan) == [
        {"company_standardised", "form_type", "filing_date"}
    ]


def test_report_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("filer_turnover")
    assert {"company", "form_type", "filing_date"} in get_scanned_columns(plan)
    assert "EqualTo(form_type,10-K)" in plan
    assert "sha2" not in plan


def test_tickers_are_broadcast_only_below_threshold(plan_of, strained_spark):
    assert "BroadcastHashJoin" in plan_of("analyst_view")
    over_threshold_plan = plan_of("analyst_view", strained_spark)
    assert "Broadcast" not in over_threshold_plan and "_salt" in over_threshold_plan


@pytest.mark.parametrize(
    "name", ["top_filers_by_year", "latest_annual_reports", "first_saved_filings"]
)
def test_per_key_limits_apply_before_shuffle(plan_of, strained_spark, name):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(name, strained_spark))


@pytest.mark.parametrize(
    "name", ["retention_report", "unscanned_objects", "consolidate_findings"]
)
def test_inventory_reports_do_not_scan_content_column(plan_of, name):
    assert not any(
        "content_text" in columns for columns in get_scanned_columns(plan_of(name))
    )


@pytest.mark.parametrize(
    "name", ["flatten_filing_history", "source_errors", "filer_ingest_counts"]
)
def test_documents_and_pages_are_each_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 2


def test_name_matching_broadcasts_candidates_not_probes(plan_of):
    plan = plan_of("suggest_ticker_matches")
    assert "Inner BuildRight" in plan and "Inner BuildLeft" not in plan


def get_physical_plan_tree(df):
    """Return the physical plan as a tree string, with each operator above its children."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "describe",
    [
        crawl.file_columns,
        lambda files_df: crawl.parse_records(crawl.csv_rows(files_df)),
    ],
)
def test_csv_content_is_split_once_and_never_shuffled(
    strained_spark, odd_tables, describe, capsys
):
    objects_df = read_table(strained_spark, odd_tables, "lake_objects")
    crawl.map_raw_data_files(objects_df, describe).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "content_text" in columns for columns in shuffle_inputs
    )
    assert plan.count("regexp_extract_all(content_text") == 1


@pytest.mark.parametrize(
    "name",
    [
        "lake_summary",
        "company_year_form_counts",
        "top_filers_by_year",
        "form_year_totals",
    ],
)
def test_filings_are_counted_before_ticker_join(strained_spark, odd_tables, name):
    plan = get_physical_plan_tree(all_queries()[name](strained_spark, odd_tables))
    join_input_plan = plan.partition("SortMergeJoin")[2].partition("filings.parquet")[0]
    assert "partial_sum" in join_input_plan and "_salt" not in plan


@pytest.mark.parametrize(
    "name", ["filer_turnover", "annual_report_gaps", "reporting_cycles"]
)
def test_report_dates_are_aggregated_before_ticker_join(
    strained_spark, odd_tables, name
):
    plan = get_physical_plan_tree(all_queries()[name](strained_spark, odd_tables))
    join_input_plan = plan.partition("SortMergeJoin")[2].partition("filings.parquet")[0]
    assert "HashAggregate" in join_input_plan and "_salt" not in plan


def test_only_stale_groups_are_recomputed(strained_spark, odd_tables):
    curated_df = create_lake_with_curated_table(
        strained_spark, odd_tables
    ).curated.read(strained_spark)
    stored_df = rollups.aggregate_by_company_year(curated_df).limit(0)
    plan = get_physical_plan_tree(
        rollups.compute_rollup_changes(stored_df, curated_df, stale=curated_df.limit(1))
    )
    assert "pmod(hash(" in plan.rpartition("HashAggregate")[2]


@pytest.mark.parametrize(
    "name, n_scans", [("duplicate_accessions", 1), ("director_preview", 0)]
)
def test_queries_avoid_redundant_filing_scans(plan_of, strained_spark, name, n_scans):
    assert (
        sum(
            "cik" in columns
            for columns in get_scanned_columns(plan_of(name, strained_spark))
        )
        == n_scans
    )


def test_text_tables_are_repartitioned_only_to_avoid_single_core_bottleneck(
    spark, odd_tables, large_tables
):
    small_df, large_df = (
        read_table(spark, tables, "lake_objects")
        for tables in (odd_tables, large_tables)
    )
    assert repartition_small_text_table(small_df) is small_df
    assert (
        repartition_small_text_table(large_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
