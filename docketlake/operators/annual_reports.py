"""Analyse companies' annual report filing history from curated rows.

Windows run over a company's distinct years or dates rather than its individual rows, so window
partitions are bounded by the date range regardless of filing volume. When ``tickers`` is given,
company names need not be standardised yet: the lookup runs on just the years, dates or reports used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    last,
    lead,
    struct,
    when,
)

from docketlake.forms import AMENDED_ANNUAL_REPORT, ANNUAL_REPORT, QUARTERLY_REPORT
from docketlake.operators.curate import standardise_companies
from docketlake.operators.joins import lookup_join
from docketlake.operators.ordering import top_per_key
from docketlake.schemas import COMPANY_COLUMN
from docketlake.workspace import checkpoint


def _is_form(*form_types: str) -> Column:
    return col("form_type").isin(*form_types)


def _select_by_company(
    df: DataFrame, tickers: DataFrame | None, *columns: str
) -> DataFrame:
    """Select the standardised company and ``columns``, which must be low-cardinality (e.g. dates)."""
    if tickers is None:
        return df.select(COMPANY_COLUMN, *columns)
    joined = df.select("company", *columns).distinct().join(tickers, "company", "left")
    return joined.select(coalesce("ticker", "company").alias(COMPANY_COLUMN), *columns)


def _reports_with_accession(
    df: DataFrame, tickers: DataFrame | None, *form_types: str
) -> DataFrame:
    """Filter to ``form_types`` rows with an accession number, so skew detection scans only those."""
    reports = df.filter(_is_form(*form_types) & (col("accession_number") != ""))
    return reports if tickers is None else standardise_companies(reports, tickers)


def latest_annual_reports(
    curated: DataFrame, tickers: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Return each company's ``n`` latest annual reports by filing date."""
    reports = (
        _reports_with_accession(curated, tickers, ANNUAL_REPORT)
        .groupBy(COMPANY_COLUMN, "accession_number")
        .agg(F.max("filing_date").alias("filing_date"))
    )
    newest_first = [desc("filing_date"), desc("accession_number")]
    return top_per_key(
        reports, [COMPANY_COLUMN], newest_first, n, "report_rank"
    ).select(COMPANY_COLUMN, "report_rank", "accession_number", "filing_date")


def _reporting_years(curated: DataFrame, tickers: DataFrame | None) -> DataFrame:
    """Return each company's annual reporting years, with the previous and next reporting year."""
    year_window = Window.partitionBy(COMPANY_COLUMN).orderBy("year")
    years = _select_by_company(
        curated.filter(_is_form(ANNUAL_REPORT)), tickers, "year"
    ).distinct()
    return years.withColumns(
        {
            "previous_year": lag("year").over(year_window),
            "next_year": lead("year").over(year_window),
        }
    )


def filer_turnover(curated: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Count companies per year that are active, new, continuing, returning or in their last year."""
    years_since_previous = col("year") - col("previous_year")
    return (
        _reporting_years(curated, tickers)
        .groupBy("year")
        .agg(
            count("*").alias("n_active"),
            count_if(years_since_previous.isNull()).alias("n_new"),
            count_if(years_since_previous == 1).alias("n_continuing"),
            count_if(years_since_previous > 1).alias("n_returning"),
            count_if(col("next_year").isNull()).alias("n_last"),
        )
    )


def annual_report_gaps(
    curated: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Find ranges of missing years between each company's first and last annual report."""
    return (
        _reporting_years(curated, tickers)
        .select(
            COMPANY_COLUMN,
            (col("previous_year") + 1).alias("gap_start"),
            (col("year") - 1).alias("gap_end"),
            (col("year") - col("previous_year") - 1).alias("n_years"),
        )
        .filter(col("n_years") > 0)
    )


def reporting_cycles(curated: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Count the days and quarterly report dates between consecutive annual reports."""
    date_window = Window.partitionBy(COMPANY_COLUMN).orderBy("filing_date")
    reports = curated.filter(_is_form(ANNUAL_REPORT, QUARTERLY_REPORT))
    filing_dates = (
        _select_by_company(reports, tickers, "filing_date", "form_type")
        .groupBy(COMPANY_COLUMN, "filing_date")
        .agg(
            bool_or(_is_form(ANNUAL_REPORT)).alias("has_annual"),
            bool_or(_is_form(QUARTERLY_REPORT)).alias("has_quarterly"),
        )
        .withColumn("quarterly_so_far", count_if("has_quarterly").over(date_window))
    )
    previous_date = lag("filing_date").over(date_window)
    n_quarterly = col("quarterly_so_far") - lag("quarterly_so_far").over(date_window)
    return (
        filing_dates.filter("has_annual")
        .select(
            COMPANY_COLUMN,
            "filing_date",
            previous_date.alias("previous_date"),
            datediff("filing_date", previous_date).alias("days_between"),
            n_quarterly.alias("n_quarterly"),
        )
        .filter(col("previous_date").isNotNull())
    )


def link_amendments(curated: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Link each amendment to the company's latest original report filed on or before it.

    An amendment also recorded as an original links to the preceding original instead of itself.
    """
    reports = checkpoint(
        _reports_with_accession(curated, tickers, ANNUAL_REPORT, AMENDED_ANNUAL_REPORT)
        .select(COMPANY_COLUMN, "form_type", "filing_date", "accession_number")
        .distinct()
    )
    amendments = reports.filter(_is_form(AMENDED_ANNUAL_REPORT))
    linked = lookup_join(
        amendments,
        _originals_by_amendment_day(reports),
        [COMPANY_COLUMN, "filing_date"],
        spread_by=["accession_number"],
    )
    is_self_match = col("latest.accession_number") == col("accession_number")
    original = when(is_self_match, col("runner_up")).otherwise(col("latest"))
    return linked.select(
        COMPANY_COLUMN,
        "accession_number",
        "filing_date",
        original["accession_number"].alias("original_accession"),
        original["filing_date"].alias("original_date"),
        datediff("filing_date", original["filing_date"]).alias("days_after"),
    )


def _originals_by_amendment_day(reports: DataFrame) -> DataFrame:
    """Return the two latest originals with distinct accession numbers as of each amendment date.

    Only a date's two highest accession numbers can qualify, so the timeline is pruned to two rows
    per company, date and form type.
    """
    group_keys = [COMPANY_COLUMN, "filing_date", "form_type"]
    timeline = top_per_key(reports, group_keys, [desc("accession_number")], 2, "place")
    is_amendment = _is_form(AMENDED_ANNUAL_REPORT)
    window = Window.partitionBy(COMPANY_COLUMN).orderBy(
        "filing_date", is_amendment, "accession_number"
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    original = when(~is_amendment, struct("filing_date", "accession_number"))
    previous_original = when(
        original["accession_number"] != col("latest.accession_number"), col("latest")
    )
    return (
        timeline.withColumn(
            "latest", last(original, ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "runner_up",
            last(previous_original, ignorenulls=True).over(preceding_window),
        )
        .filter(is_amendment & (col("place") == 1))
        .select(COMPANY_COLUMN, "filing_date", "latest", "runner_up")
    )
