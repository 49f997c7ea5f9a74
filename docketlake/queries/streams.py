"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from docketlake.queries.inputs import create_lake
from docketlake.streaming.jobs import STREAM_JOBS


def stream_landing_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Stream records to the landing zone by fetch date and summarise it per date and fetch run."""
    landed = STREAM_JOBS["landing"].catch_up(spark, tables, create_lake(spark))
    return landed.groupBy("fetch_date", "batch_id").agg(
        count("*").alias("n_rows"),
        count_distinct("record_id").alias("n_records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def stream_ingest_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the filers' documents as they arrive and return the saved filings."""
    return STREAM_JOBS["ingest"].catch_up(spark, tables, create_lake(spark))


def stream_curate_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Curate and mask records as they arrive, deduplicating redelivered records."""
    return STREAM_JOBS["curation"].catch_up(spark, tables, create_lake(spark))


def stream_latest_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest valid record for each filing, regardless of arrival order."""
    return STREAM_JOBS["latest_filings"].catch_up(spark, tables, create_lake(spark))


def stream_refined_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Update the company-year rollup as records arrive."""
    return STREAM_JOBS["rollup"].catch_up(spark, tables, create_lake(spark))


def stream_fetch_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the hourly validation failure rate of the fetch runs."""
    return STREAM_JOBS["fetch_quality"].catch_up(spark, tables, create_lake(spark))


def stream_scan_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Scan each object version as it is written and return the findings."""
    return STREAM_JOBS["object_scan"].catch_up(spark, tables, create_lake(spark))


def stream_finding_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Generate hourly alerts per zone from the findings stream."""
    return STREAM_JOBS["alerts"].catch_up(spark, tables, create_lake(spark))


def stream_overdue_scans(spark: SparkSession, tables: str) -> DataFrame:
    """Match each raw object version to its first scan within a day, or flag it as overdue."""
    return STREAM_JOBS["overdue_scans"].catch_up(spark, tables, create_lake(spark))


def stream_effective_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Update each principal's visible columns per table as grant and revoke events arrive."""
    return STREAM_JOBS["access"].catch_up(spark, tables, create_lake(spark))


def stream_access_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Group each principal's read requests into sessions for the audit trail."""
    return STREAM_JOBS["sessions"].catch_up(spark, tables, create_lake(spark))
