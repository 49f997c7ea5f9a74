"""Shared query helpers for loading input tables and creating output lakes."""

from pyspark.sql import DataFrame, SparkSession

from docketlake.lake import Lake
from docketlake.operators.crawl import map_raw_data_files
from docketlake.operators.curate import to_curated_rows, to_typed_rows
from docketlake.plans.crawler import crawl_raw_table
from docketlake.plans.curated_zone import curate, replace_curated
from docketlake.plans.raw_zone import write_raw_files
from docketlake.schemas import INPUT_TABLE_SCHEMAS
from docketlake.sources.catalog import Table
from docketlake.sources.tables import read_table, read_tables, get_table_location
from docketlake.workspace import make_unique_location

JSON_SOURCES = ("filers", "submissions", "history_pages")


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with a unique root directory and database name."""
    root = make_unique_location(spark, "lake")
    return Lake(root, database_name=root.rpartition("/")[2])


def curated_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Derive curated rows on read from the ``filings`` and ``tickers`` input tables."""
    return to_curated_rows(*read_tables(spark, tables, "filings", "tickers"))


def load_typed_filings(spark: SparkSession, tables: str) -> DataFrame:
    """Load typed filings without standardised names, for reports that need no ticker lookup."""
    return to_typed_rows(read_table(spark, tables, "filings"))


def load_filings_and_tickers(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    """Load typed filings and tickers, for reports that aggregate by name before the ticker lookup."""
    return load_typed_filings(spark, tables), read_table(spark, tables, "tickers")


def register_filings_as_raw_table(lake: Lake, tables: str) -> Table:
    """Return a raw table definition that points to the ``filings`` input without copying it."""
    location = get_table_location(tables, "filings")
    return Table(lake.database, lake.raw.name, location, INPUT_TABLE_SCHEMAS["filings"])


def create_lake_with_curated_table(spark: SparkSession, tables: str) -> Lake:
    """Create a lake and populate its curated table."""
    lake = create_lake(spark)
    replace_curated(*read_tables(spark, tables, "filings", "tickers"), lake)
    return lake


def create_lake_with_raw_files(spark: SparkSession, tables: str) -> Lake:
    """Create a lake with the inventory's live raw data files, without registering the raw table."""
    lake = create_lake(spark)
    inventory = read_table(spark, tables, "lake_objects")
    write_raw_files(map_raw_data_files(inventory, lambda files: files), lake)
    return lake


def create_curated_lake_from_raw_files(spark: SparkSession, tables: str) -> Lake:
    """Create a lake with ``create_lake_with_raw_files``, then crawl and curate its raw data."""
    lake = create_lake_with_raw_files(spark, tables)
    crawl_raw_table(spark, lake)
    curate(spark, read_table(spark, tables, "tickers"), lake)
    return lake
