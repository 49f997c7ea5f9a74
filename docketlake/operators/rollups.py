"""Aggregations over curated rows: the refined rollups and the dashboard summaries.

All use map-side partial aggregation, so a high-volume filer shuffles only a few partial counts.
Functions that take ``tickers`` also accept rows whose company names are not yet standardised,
and join the ticker lookup after aggregating by name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    grouping_id,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from docketlake.forms import ANNUAL_REPORT
from docketlake.functions.dates import month_index
from docketlake.operators.joins import null_safe_join_condition
from docketlake.operators.ordering import top_per_key
from docketlake.schemas import COMPANY_COLUMN

COMPANY_YEAR_KEYS = (COMPANY_COLUMN, "filing_year")
_MEASURES = ("total_filings", "first_filing", "most_recent_filing")
# Number of hash buckets used to prefilter stale groups at scan time.
_STALE_BUCKETS = 2**16


def _preaggregate_by_company(
    curated: DataFrame, tickers: DataFrame | None, *keys: str
) -> DataFrame:
    """Compute partial measures by standardised company and ``keys``; groups may span many rows."""
    if tickers is None:
        measures = (lit(1).cast("bigint"), "filing_date", "filing_date")
        return curated.select(COMPANY_COLUMN, *keys, *measures).toDF(
            COMPANY_COLUMN, *keys, *_MEASURES
        )
    measures_by_name = _preaggregate_by_company(
        curated.withColumn(COMPANY_COLUMN, col("company")), None, *keys
    )
    return (
        combine_tallies(measures_by_name, (COMPANY_COLUMN, *keys))
        .join(tickers, col(COMPANY_COLUMN) == col("company"), "left")
        .select(
            coalesce("ticker", COMPANY_COLUMN).alias(COMPANY_COLUMN), *keys, *_MEASURES
        )
    )


def combine_tallies(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial filing counts and date ranges into one row per ``keys`` group."""
    return tallies.groupBy(*keys).agg(
        F.sum("total_filings").alias("total_filings"),
        F.min("first_filing").alias("first_filing"),
        F.max("most_recent_filing").alias("most_recent_filing"),
    )


def aggregate_by_company_year(
    curated: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Compute the filing count and date range per company and filing year."""
    return combine_tallies(
        _preaggregate_by_company(curated, tickers, "filing_year"), COMPANY_YEAR_KEYS
    )


def filings_by_year(company_years: DataFrame) -> DataFrame:
    """Count filings and distinct filers per year.

    The company-year rollup lists a company once per year, so the curated table is not read again.
    """
    return company_years.groupBy("filing_year").agg(
        F.sum("total_filings").alias("total_filings"),
        count(COMPANY_COLUMN).alias("unique_filers"),
    )


def compute_rollup_changes(
    stored_rollup: DataFrame, curated: DataFrame, stale: DataFrame | None = None
) -> DataFrame:
    """Diff the stored company-year rollup against one recomputed from ``curated``.

    A group's first or last date cannot be updated incrementally once a row is removed, so groups
    are recomputed: the ``stale`` ones if given, otherwise all. Deleted groups have null measures.
    """
    if stale is not None:
        may_be_stale = _group_prefilter_condition(stale)
        stored_rollup = stored_rollup.filter(may_be_stale)
        curated = curated.filter(may_be_stale)

    def pack_measures(rollup: DataFrame, alias: str) -> DataFrame:
        group_key = struct(*COMPANY_YEAR_KEYS).alias("group")
        return rollup.select(group_key, struct(*_MEASURES).alias(alias))

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        pack_measures(stored_rollup, "old")
        .join(pack_measures(aggregate_by_company_year(curated), "new"), "group", "full")
        .filter(~old.eqNullSafe(new))
        .select("group.*", change_kind.alias("change_kind"), "new.*")
    )


def _group_prefilter_condition(groups: DataFrame) -> Column:
    """Build a bounded-size predicate that matches the company-years in ``groups``.

    Hash collisions may match a few other groups, but a group is never partially matched.
    """
    bucket_expr = f"pmod(hash({', '.join(COMPANY_YEAR_KEYS)}), {_STALE_BUCKETS})"
    bucket_ids = [
        str(row[0]) for row in groups.selectExpr(bucket_expr).distinct().collect()
    ]
    return (
        expr(f"{bucket_expr} IN ({', '.join(bucket_ids)})")
        if bucket_ids
        else lit(False)
    )


def apply_rollup_changes(stored_rollup: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``compute_rollup_changes`` to the company-year rollup."""
    unchanged = stored_rollup.join(
        changes,
        null_safe_join_condition(stored_rollup, changes, COMPANY_YEAR_KEYS),
        "left_anti",
    )
    return unchanged.unionByName(
        changes.filter(col("change_kind") != "deleted").drop("change_kind")
    )


def lake_summary(curated: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Return one row with the filing count, distinct company count and filing date range."""
    return _preaggregate_by_company(curated, tickers).agg(
        zeroifnull(F.sum("total_filings")).alias("total_filings"),
        count_distinct(COMPANY_COLUMN).alias("unique_companies"),
        F.min("first_filing").alias("earliest_filing"),
        F.max("most_recent_filing").alias("latest_filing"),
    )


def company_year_form_counts(
    curated: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Count filings and distinct form types per company and calendar year, latest year first."""
    return (
        _preaggregate_by_company(curated, tickers, "year", "form_type")
        .groupBy(COMPANY_COLUMN, "year")
        .agg(
            F.sum("total_filings").alias("filing_count"),
            count_distinct("form_type").alias("form_types"),
        )
        .orderBy(desc("year"), COMPANY_COLUMN)
    )


def select_month(
    curated: DataFrame, year: int, month: int, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` for one month. Filtering on the partition keys prunes all other months."""
    return curated.filter((col("year") == year) & (col("month") == month)).select(
        *columns
    )


def with_year_share(df: DataFrame, counts: DataFrame, measure: str) -> DataFrame:
    """Add ``year_share``: each row's ``measure`` divided by its year's total in ``counts``.

    Four-digit years bound the broadcast size. A window would shuffle a whole year to one task.
    """
    year_totals = counts.groupBy("year").agg(F.sum(measure).alias("year_total"))
    share = col(measure) / col("year_total")
    return (
        df.join(broadcast(year_totals), "year")
        .withColumn("year_share", share)
        .drop("year_total")
    )


def top_filers_by_year(
    curated: DataFrame, tickers: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Return the ``n`` most active companies per calendar year and their share of its filings."""
    counts = combine_tallies(
        _preaggregate_by_company(curated, tickers, "year"), ("year", COMPANY_COLUMN)
    )
    top_filers = top_per_key(
        counts, ["year"], [desc("total_filings"), COMPANY_COLUMN], n, "filer_rank"
    )
    ranked = top_filers.select("year", "filer_rank", COMPANY_COLUMN, "total_filings")
    return with_year_share(ranked, counts, "total_filings")


def compute_monthly_trend(curated: DataFrame) -> DataFrame:
    """Compute monthly volume with its year share, prior-year count and trailing 12-month total.

    Each month's count is exploded across the next twelve months, so missing months count as zero.
    """
    monthly_counts = curated.groupBy("year", "month").agg(
        count("*").alias("n_filings"),
        count_if(col("form_type") == ANNUAL_REPORT).alias("n_annual"),
    )
    months_ago = col("months_ago")
    n_filings = col("n_filings")
    trend = (
        monthly_counts.withColumn("months_ago", explode(sequence(lit(0), lit(12))))
        .groupBy(month_index(col("year"), col("month")) + months_ago)
        .agg(
            F.max(when(months_ago == 0, struct(*monthly_counts.columns))).alias("own"),
            F.sum(when(months_ago == 12, n_filings).otherwise(0)).alias(
                "prior_year_filings"
            ),
            F.sum(when(months_ago < 12, n_filings)).alias("trailing_12_filings"),
        )
        .filter(col("own").isNotNull())
    )
    year_total = F.sum("own.n_filings").over(Window.partitionBy("own.year"))
    return trend.select(
        "own.*",
        (col("own.n_filings") / year_total).alias("year_share"),
        "prior_year_filings",
        "trailing_12_filings",
    )


def form_year_totals(curated: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Count filings and exact distinct filers by year and form, with subtotals and a grand total.

    Rows are pre-aggregated per company before the cube expands them into its four grouping sets.
    """
    grains = lit(["year_form", "year", "form", "all"])
    partial_counts = _preaggregate_by_company(curated, tickers, "year", "form_type")
    return (
        combine_tallies(partial_counts, ("year", "form_type", COMPANY_COLUMN))
        .cube("year", "form_type")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("total_filings").alias("total_filings"),
            count_distinct(COMPANY_COLUMN).alias("unique_filers"),
        )
        .select("grain", "year", "form_type", "total_filings", "unique_filers")
    )
