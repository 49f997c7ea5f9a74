"""Reports on filing activity."""

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators import annual_reports, rollups, senders, summaries
from docketlake.queries.inputs import (
    curated_filings,
    load_filings_and_tickers,
    create_lake,
    load_typed_filings,
)
from docketlake.sources.tables import read_table
from docketlake.sources.writing import overwrite_and_reload


def lake_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the curated filing count, company count and filing date range."""
    return rollups.lake_summary(*load_filings_and_tickers(spark, tables))


def company_year_form_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count filings and distinct form types per company and calendar year, latest year first."""
    return rollups.company_year_form_counts(*load_filings_and_tickers(spark, tables))


def top_filers_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten companies by filing count for each year."""
    return rollups.top_filers_by_year(*load_filings_and_tickers(spark, tables))


def monthly_filing_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each month's filing volume with its year, the prior year and the trailing 12 months."""
    return rollups.compute_monthly_trend(load_typed_filings(spark, tables))


def form_year_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Count filings and filers by year and form type, with subtotals and a grand total."""
    return rollups.form_year_totals(*load_filings_and_tickers(spark, tables))


def latest_annual_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten latest annual reports for each company."""
    return annual_reports.latest_annual_reports(
        *load_filings_and_tickers(spark, tables)
    )


def filer_turnover(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise active, new, returning and churned companies per year."""
    return annual_reports.filer_turnover(*load_filings_and_tickers(spark, tables))


def annual_report_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find ranges of missing years between each company's annual reports."""
    return annual_reports.annual_report_gaps(*load_filings_and_tickers(spark, tables))


def reporting_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the intervals between a company's annual reports and the quarterly reports in each."""
    return annual_reports.reporting_cycles(*load_filings_and_tickers(spark, tables))


def amendment_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link each amended annual report to its original filing."""
    return annual_reports.link_amendments(*load_filings_and_tickers(spark, tables))


def filing_agent_share(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each filing agent's clients and share of filings per year."""
    return senders.compute_filing_agent_share(read_table(spark, tables, "filings"))


def frequent_senders(spark: SparkSession, tables: str) -> DataFrame:
    """Find agents and filers that submit at least 1% of all records."""
    return senders.find_frequent_senders(read_table(spark, tables, "filings"))


def approx_unique_filers(spark: SparkSession, tables: str) -> DataFrame:
    """Write monthly filer sketches and use them to estimate distinct filers for each period."""
    sketches = summaries.build_monthly_filer_sketches(curated_filings(spark, tables))
    stored_sketches = overwrite_and_reload(
        sketches, create_lake(spark).path("refined", "monthly_filer_sketches")
    )
    return summaries.estimate_unique_filers(stored_sketches)


def approx_filing_season(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile filing dates per year and form type."""
    return summaries.compute_filing_date_percentiles(load_typed_filings(spark, tables))
