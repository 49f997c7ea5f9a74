"""Load and maintain the raw, curated and refined zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    count,
    count_distinct,
    zeroifnull,
)

from docketlake.operators import rollups
from docketlake.operators.grants import DEFAULT_ROLE_GRANTS
from docketlake.operators.joins import null_safe_join_condition
from docketlake.operators.quality import split_last_batch
from docketlake.plans import build, compaction, curated_zone, raw_zone, refined_zone
from docketlake.plans.role_sql import RoleSession
from docketlake.queries.inputs import (
    JSON_SOURCES,
    load_filings_and_tickers,
    register_filings_as_raw_table,
    create_curated_lake_from_raw_files,
    create_lake_with_curated_table,
    create_lake,
)
from docketlake.schemas import (
    FILING_COLUMNS,
    LONG,
    RAW_PARTITION_KEYS,
    STRING,
    build_schema,
)
from docketlake.sources.catalog import Table
from docketlake.sources.csv_files import write_csv
from docketlake.sources.tables import create_local_dataframe, read_table, read_tables


def land_raw_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Export filings to CSV, land them partitioned by filing month, and return the raw table."""
    lake = create_lake(spark)
    write_csv(
        read_table(spark, tables, "filings").select(*FILING_COLUMNS), lake.fetched_csv
    )
    raw_zone.land_csv(spark, lake.fetched_csv, lake)
    return lake.raw.read_stored(spark)


def reload_raw_months(spark: SparkSession, tables: str) -> DataFrame:
    """Load earlier batches, reload the months in the latest batch, and return monthly counts."""
    lake = create_lake(spark)
    earlier_df, latest_df = split_last_batch(read_table(spark, tables, "filings"))
    raw_zone.land_filings(earlier_df, lake)
    reloaded_months = [
        "-".join(month)
        for month in raw_zone.land_filings(latest_df, lake).rows_per_month
    ]
    is_reloaded = concat_ws("-", *RAW_PARTITION_KEYS).isin(reloaded_months)
    return _summarise_stored_months(spark, lake.raw).withColumn("reloaded", is_reloaded)


def raw_to_curated(spark: SparkSession, tables: str) -> DataFrame:
    """Register ``filings`` as the raw table, curate it, and return the curated table."""
    lake = create_lake(spark)
    raw_table = register_filings_as_raw_table(lake, tables)
    curated_zone.curate(spark, read_table(spark, tables, "tickers"), lake, raw_table)
    return lake.curated.read_stored(spark)


def curate_crawled_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Write and crawl raw files with schema drift, and return the resulting curated table."""
    return create_curated_lake_from_raw_files(spark, tables).curated.read_stored(spark)


def curated_to_refined(spark: SparkSession, tables: str) -> DataFrame:
    """Publish both rollups from the stored curated table, and return the company-year rollup."""
    lake = create_lake_with_curated_table(spark, tables)
    refined_zone.refine(spark, lake)
    return lake.by_company_year.read(spark)


def refined_filings_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the yearly rollup of filings and filers, and return it sorted by year."""
    lake = create_lake(spark)
    company_year_df = rollups.aggregate_by_company_year(
        *load_filings_and_tickers(spark, tables)
    )
    refined_zone.publish_year_rollup(company_year_df, lake)
    return refined_zone.read_year_rollup(spark, lake)


def build_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pipeline from JSON documents to rollups, and return the row count per stage."""
    sources = build.Sources(*read_tables(spark, tables, *JSON_SOURCES, "tickers"))
    row_counts = build.build_lake(sources, create_lake(spark))
    return create_local_dataframe(
        spark, row_counts.items(), build_schema(stage=STRING, n_rows=LONG)
    )


def update_built_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Build a lake, merge the latest batch, and return the rollups with analyst-visible counts."""
    lake = create_lake(spark)
    sources = build.Sources(*read_tables(spark, tables, *JSON_SOURCES, "tickers"))
    build.build_lake(sources, lake)
    _, latest_df = split_last_batch(read_table(spark, tables, "filings"))
    curated_zone.merge_batch(latest_df, sources.tickers, lake)
    refined_zone.refresh_rollups(spark, lake)

    company_year_df = lake.by_company_year.read(spark)
    year_df = lake.by_year.read(spark)
    analyst_counts_df = RoleSession(spark, lake, DEFAULT_ROLE_GRANTS["analyst"]).sql(
        "SELECT company_standardised, filing_year, count(*) AS n FROM curated_filings GROUP BY ALL"
    )
    # Safe to broadcast: four-digit years bound the size of the yearly rollup.
    return (
        company_year_df.join(
            broadcast(year_df),
            null_safe_join_condition(company_year_df, year_df, ["filing_year"]),
            "left",
        )
        .join(
            analyst_counts_df,
            null_safe_join_condition(
                company_year_df, analyst_counts_df, rollups.COMPANY_YEAR_KEYS
            ),
            "left",
        )
        .select(
            company_year_df["*"],
            year_df["total_filings"].alias("year_filings"),
            year_df["unique_filers"].alias("year_filers"),
            zeroifnull("n").alias("analyst_filings"),
        )
    )


def curated_month_slice(
    spark: SparkSession, tables: str, year: int = 2025, month: int = 2
) -> DataFrame:
    """Return company, form type and filing date, scanning only one month's curated partition."""
    curated_df = create_lake_with_curated_table(spark, tables).curated.read(spark)
    return rollups.select_month(
        curated_df, year, month, [rollups.COMPANY_COLUMN, "form_type", "filing_date"]
    )


def upsert_curated(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the earlier batches, then the latest, and return the stored row for each filing."""
    lake = create_lake(spark)
    filings_df, tickers_df = read_tables(spark, tables, "filings", "tickers")
    for batch_df in split_last_batch(filings_df):
        curated_zone.merge_batch(batch_df, tickers_df, lake)
    return lake.curated.read_stored(spark)


def refresh_refined_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the latest batch, refresh the stored rollup, and return the changes."""
    lake = create_lake(spark)
    filings_df, tickers_df = read_tables(spark, tables, "filings", "tickers")
    earlier_df, latest_df = split_last_batch(filings_df)
    curated_zone.merge_batch(earlier_df, tickers_df, lake)
    refined_zone.refine(spark, lake)
    curated_zone.merge_batch(latest_df, tickers_df, lake)
    return refined_zone.refresh_rollups(spark, lake)


def compact_curated(spark: SparkSession, tables: str) -> DataFrame:
    """Append each batch as separate files, compact them, and return per-month statistics."""
    lake = create_lake(spark)
    curated_zone.append_batches(*read_tables(spark, tables, "filings", "tickers"), lake)
    file_stats_df = compaction.compact(spark, lake.curated)
    return _summarise_stored_months(spark, lake.curated).join(
        file_stats_df, ["year", "month"]
    )


def _summarise_stored_months(spark: SparkSession, table: Table) -> DataFrame:
    grouped_by_month = table.read_stored(spark).groupBy(*table.partition_keys)
    return grouped_by_month.agg(
        count("*").alias("n_rows"),
        count_distinct("accession_number").alias("n_accessions"),
    )
