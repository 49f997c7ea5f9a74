"""Queries for column-level access control: role views, grant audits and role-based SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docketlake.concurrency import map_concurrently
from docketlake.lake import Lake
from docketlake.models import access_habits
from docketlake.operators import curate, grants, requests
from docketlake.plans.role_sql import RoleSession
from docketlake.queries.inputs import (
    curated_filings,
    create_lake_with_curated_table,
    load_typed_filings,
)
from docketlake.schemas import CURATED_PARTITION_KEYS, INT, LONG, STRING, build_schema
from docketlake.sources.tables import create_local_dataframe, read_table, read_tables

DEFAULT_ROLES = ("director", "analyst", "crawler")
DEFAULT_STATEMENTS = {
    "summary": (
        "SELECT count(*) AS total_filings, count(DISTINCT company_standardised) AS"
        " unique_companies, min(filing_date) AS earliest_filing, max(filing_date) AS latest_filing"
        " FROM curated_filings"
    ),
    "by_company": (
        "SELECT company_standardised, year, count(*) AS filing_count, count(DISTINCT form_type) AS"
        " form_types FROM curated_filings GROUP BY ALL ORDER BY year DESC, company_standardised"
    ),
    "all_rows": "SELECT * FROM curated_filings",
    "by_mask": "SELECT company FROM curated_filings WHERE cik_masked IS NOT NULL",
}

_OUTCOMES_SCHEMA = build_schema(
    principal_name=STRING,
    statement_name=STRING,
    status=STRING,
    n_columns=INT,
    n_rows=LONG,
)
_REQUESTS_AND_GRANTS = ("query_requests", "grant_events", "catalog_columns")


def director_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return the director's view of the curated table, which includes all ten columns."""
    return grants.DIRECTOR_GRANT.view(
        curated_filings(spark, tables), CURATED_PARTITION_KEYS
    )


def director_preview(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Return ``n`` arbitrary rows of the director's view, stopping the scan once they are found."""
    filings, tickers = read_tables(spark, tables, "filings", "tickers")
    preview_rows = filings.filter(curate.drop_reason().isNull()).take(n)
    matching_tickers = tickers.filter(
        tickers["company"].isin([row["company"] for row in preview_rows])
    )
    curated = curate.to_curated_rows(
        create_local_dataframe(spark, preview_rows, filings.schema), matching_tickers
    )
    return grants.DIRECTOR_GRANT.view(curated, CURATED_PARTITION_KEYS)


def analyst_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return the analyst's view of the curated table, which excludes the identifier columns."""
    return grants.ANALYST_GRANT.view(
        curated_filings(spark, tables), CURATED_PARTITION_KEYS
    )


def serve_role_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Run the default statements as each default role and summarise the saved results."""
    lake = create_lake_with_curated_table(spark, tables)
    events = read_table(spark, tables, "grant_events")
    role_outcomes = map_concurrently(
        spark, partial(_run_statements_as_role, lake, events), DEFAULT_ROLES
    )
    return create_local_dataframe(
        spark, (row for outcomes in role_outcomes for row in outcomes), _OUTCOMES_SCHEMA
    )


def _run_statements_as_role(lake: Lake, events: DataFrame, role: str) -> list[tuple]:
    session = RoleSession.of_principal(lake, events, role)

    def run_statement(name: str) -> tuple:
        try:
            result = session.save(
                DEFAULT_STATEMENTS[name], lake.path("results", role, name)
            )
        except grants.AccessDenied:
            return role, name, "denied", None, None
        return role, name, "ok", result.n_columns, result.n_rows

    return map_concurrently(events.sparkSession, run_statement, DEFAULT_STATEMENTS)


def effective_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Return the columns that each principal can currently read."""
    return grants.get_effective_columns(
        *read_tables(spark, tables, "grant_events", "catalog_columns")
    )


def identifier_access_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Return the periods during which each principal could read the identifier columns."""
    return grants.compute_access_periods(
        *read_tables(spark, tables, "grant_events", "catalog_columns")
    )


def authorize_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each logged request against the grants active at request time."""
    return requests.authorize_requests(
        *read_tables(spark, tables, *_REQUESTS_AND_GRANTS)
    )


def missing_grants(spark: SparkSession, tables: str) -> DataFrame:
    """Find requested columns that the principal's current grants do not cover."""
    return requests.find_missing_grants(
        *read_tables(spark, tables, *_REQUESTS_AND_GRANTS)
    )


def unused_grants(spark: SparkSession, tables: str) -> DataFrame:
    """Find columns that a principal has not requested since they were granted."""
    return requests.find_unused_grants(
        *read_tables(spark, tables, *_REQUESTS_AND_GRANTS)
    )


def partition_scan_savings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute curated rows scanned and year/month partition pruning savings per principal."""
    query_requests = read_table(spark, tables, "query_requests")
    return requests.compute_pruning_savings(
        query_requests, load_typed_filings(spark, tables)
    )


def unusual_access(spark: SparkSession, tables: str) -> DataFrame:
    """Detect requests whose tables, columns or hours deviate from the principal's history."""
    return access_habits.detect_anomalous_requests(
        *read_tables(spark, tables, *_REQUESTS_AND_GRANTS)
    )


def unusual_desk_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Detect anomalous desk requests, using a looser threshold as desk access patterns are stable."""
    inputs = read_tables(
        spark, tables, "desk_requests", "grant_events", "catalog_columns"
    )
    return access_habits.detect_anomalous_requests(*inputs, max_probability=0.03)
