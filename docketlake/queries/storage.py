"""Queries that inspect stored objects and check them against the catalog and lake policies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketlake.operators import crawl, objects, quality
from docketlake.plans import crawler
from docketlake.queries.inputs import create_lake_with_raw_files, create_lake
from docketlake.schemas import BOOLEAN, INT, STRING, build_schema
from docketlake.sources.small_files import small_file_scan_settings
from docketlake.sources.tables import create_local_dataframe, read_table, read_tables
from docketlake.workspace import checkpoint_to_parquet

_REGISTERED_COLUMNS_SCHEMA = build_schema(
    position=INT, column_name=STRING, is_partition_key=BOOLEAN, data_type=STRING
)


def crawl_raw_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Discover and register the raw table, and return its columns and partition keys."""
    inventory = read_table(spark, tables, "lake_objects")
    return crawler.crawl_raw_table(spark, create_lake(spark), inventory)


def read_raw_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Read all raw CSV files into one DataFrame, aligning columns by header name."""
    return crawler.read_raw_objects(
        read_table(spark, tables, "lake_objects"), create_lake(spark)
    )


def misfiled_raw_records(spark: SparkSession, tables: str) -> DataFrame:
    """Find raw records whose monthly partition does not match their filing date."""
    return crawl.map_raw_data_files(
        read_table(spark, tables, "lake_objects"),
        lambda files: crawl.find_mispartitioned_records(
            crawl.filing_records(crawl.csv_rows(files))
        ),
    )


def refresh_catalog_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Update the catalog from a new crawl and return the schema changes per raw column."""
    inventory, catalog = read_tables(spark, tables, "lake_objects", "catalog_columns")
    return crawler.refresh_catalog(catalog, create_lake(spark), inventory)


def evolve_raw_table(spark: SparkSession, tables: str) -> DataFrame:
    """Crawl raw files registered with a stale schema and profile the updated table.

    The table's column count is capped. Columns that are missing from its schema, or still
    registered with a stale type, are profiled directly from the CSV cells.
    """
    lake = create_lake_with_raw_files(spark, tables)
    catalog = read_table(spark, tables, "catalog_columns")
    crawler.register_catalog_entry(catalog, lake)
    changes = crawler.refresh_catalog(catalog, lake)
    column_rows = (
        (position, *column)
        for position, column in enumerate(lake.raw.registered_columns(spark))
    )
    registered = create_local_dataframe(spark, column_rows, _REGISTERED_COLUMNS_SCHEMA)
    with small_file_scan_settings(spark):
        value_stats = checkpoint_to_parquet(
            quality.profile_values(lake.raw.read(spark)), "column_profiles"
        )
    profile = registered.join(value_stats, "position", "left").drop("position")

    join_keys = ["column_name", "is_partition_key"]
    discovered = changes.select(
        *join_keys, col("found_type").alias("data_type")
    ).dropna()
    unmatched = checkpoint_to_parquet(
        discovered.join(registered, discovered.columns, "left_anti"), "unshown_columns"
    )
    if not unmatched.isEmpty():
        cells = crawl.extract_named_cells(
            crawl.csv_rows(lake.raw.contents(spark)), unmatched
        )
        with small_file_scan_settings(spark):
            text_stats = checkpoint_to_parquet(
                quality.profile_texts(cells), "column_profiles"
            )
        unmatched_profile = unmatched.join(text_stats, "column_name", "left")
        profile = profile.join(unmatched, join_keys, "left_anti").unionByName(
            unmatched_profile
        )
    return profile.fillna(0, ["n_values", "n_distinct"])


def discover_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """List stored raw and curated partitions with file count, total bytes and last modified time."""
    return objects.discover_partitions(read_table(spark, tables, "lake_objects"))


def retention_report(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise stored versions and bytes per zone and lifecycle tier."""
    return objects.retention_report(read_table(spark, tables, "lake_objects"))


def restore_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """List the changes needed to restore to the earliest point in the backup retention window."""
    return objects.build_restore_manifest(read_table(spark, tables, "lake_objects"))


def raw_zone_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Find unexpected, overwritten and deleted objects in the raw zone."""
    return objects.find_raw_zone_violations(read_table(spark, tables, "lake_objects"))
