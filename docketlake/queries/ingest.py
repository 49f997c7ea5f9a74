"""Queries for ingesting filings from the registry and the filers' JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators import ingest
from docketlake.operators.ingest import (
    ANNUAL_REPORTS,
    FULL_HISTORY,
    NO_RECORDS,
    RecordSelection,
)
from docketlake.plans import ingest as ingest_plan
from docketlake.queries.inputs import JSON_SOURCES, create_lake
from docketlake.sources.tables import read_table, read_tables


def _load_sources(
    spark: SparkSession, tables: str, selection: RecordSelection
) -> DataFrame:
    return ingest.build_filer_sources(
        *read_tables(spark, tables, *JSON_SOURCES), selection
    )


def _load_fetched_records(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.select_fetched_records(
        _load_sources(spark, tables, ANNUAL_REPORTS), ANNUAL_REPORTS
    )


def ingest_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest each filer's first ten annual reports and read back the saved CSV."""
    lake = create_lake(spark)
    ingest_plan.ingest_filings(*read_tables(spark, tables, *JSON_SOURCES), lake)
    return ingest_plan.read_ingested(spark, lake)


def source_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents and history pages that need refetching, with their errors."""
    return ingest.source_errors(_load_sources(spark, tables, NO_RECORDS))


def unclaimed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Find fetched documents and pages that no registered filer references."""
    return ingest.find_unreferenced_sources(*read_tables(spark, tables, *JSON_SOURCES))


def flatten_filing_history(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten registered filers' sources into one row per listed filing, with its source order."""
    return ingest.explode_source_records(_load_sources(spark, tables, FULL_HISTORY))


def ingest_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row with an ingest run's fetched, invalid, duplicate and saved record counts."""
    return ingest.count_outcomes(
        ingest.classify_records(_load_fetched_records(spark, tables))
    )


def skipped_source_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the annual reports that an ingest run skips as invalid or duplicate."""
    return ingest.get_skipped_records(
        ingest.classify_records(_load_fetched_records(spark, tables))
    )


def filer_ingest_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count fetched, rejected, skipped and accepted annual reports per registered filer."""
    classified = ingest.classify_records(_load_fetched_records(spark, tables))
    return ingest.filer_ingest_counts(read_table(spark, tables, "filers"), classified)


def first_saved_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five filings that an ingest run saves, as a spot check."""
    return ingest.preview_saved_records(
        ingest.dedup_valid_records(_load_fetched_records(spark, tables))
    )


def unlanded_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Find listed filings that need a backfill because no fetch run delivered a valid record."""
    history = flatten_filing_history(spark, tables)
    return ingest.find_filings_to_backfill(
        history, read_table(spark, tables, "filings")
    )
