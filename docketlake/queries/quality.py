"""Data quality checks for fetched filing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from docketlake.functions.validation import VALID
from docketlake.operators import curate, history, name_matching, quality
from docketlake.plans import ingest
from docketlake.queries.inputs import create_lake, load_typed_filings
from docketlake.sources.tables import read_table, read_tables


def validate_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Write valid records, quarantine invalid ones and return each record's validation result."""
    valid, rejected = ingest.validate_filings(
        read_table(spark, tables, "filings"), create_lake(spark)
    )
    results = valid.withColumn("reason", lit(VALID)).unionByName(rejected)
    return results.select(
        "record_id", (col("reason") == VALID).alias("is_valid"), "reason"
    )


def dedup_accessions(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate filings across all filers and fetch runs, keeping the first valid record."""
    return quality.dedup_accessions(read_table(spark, tables, "filings"))


def duplicate_accessions(spark: SparkSession, tables: str) -> DataFrame:
    """Find accession numbers with records that deduplication drops."""
    return quality.duplicate_accessions(read_table(spark, tables, "filings"))


def batch_ingest_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count saved records, duplicates and failures by reason for each fetch run."""
    return quality.summarise_batches(read_table(spark, tables, "filings"))


def profile_filing_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the seven filing columns: nulls, empty strings, extra spaces, cardinality and length."""
    return quality.profile_columns(read_table(spark, tables, "filings"))


def late_filing_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Count the filings that arrived after each filing month's initial load."""
    return quality.count_late_arrivals(read_table(spark, tables, "filings"))


def filing_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Find fields that later fetch runs changed in previously received filings."""
    return history.find_filing_corrections(read_table(spark, tables, "filings"))


def partition_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows that a full load would write to each monthly partition of the raw zone."""
    return quality.count_rows_by_partition(
        curate.raw_rows(read_table(spark, tables, "filings"))
    )


def reconcile_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Compare raw and curated row counts for each monthly partition."""
    raw = curate.raw_rows(read_table(spark, tables, "filings"))
    return quality.reconcile_partitions(raw, load_typed_filings(spark, tables))


def suggest_ticker_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Fuzzy-match company names without a ticker to the closest name that has one."""
    return name_matching.suggest_ticker_matches(
        *read_tables(spark, tables, "filings", "tickers")
    )
