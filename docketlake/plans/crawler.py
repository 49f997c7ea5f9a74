"""Jobs that sync the catalog with the files in each zone.

Raw files come from the ``objects`` inventory if one is provided, and otherwise from storage.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketlake.lake import Lake
from docketlake.operators import crawl
from docketlake.plans.quarantine import set_aside
from docketlake.schemas import RAW_PARTITION_KEYS
from docketlake.sources import storage
from docketlake.sources.catalog import Table
from docketlake.sources.csv_table import CsvColumn
from docketlake.sources.small_files import small_file_scan_settings
from docketlake.sources.writing import overwrite_and_reload, write_files
from docketlake.workspace import cached, checkpoint

logger = logging.getLogger(__name__)


def crawl_raw_table(
    spark: SparkSession,
    lake: Lake,
    objects: DataFrame | None = None,
    prefix: str = "",
    max_columns: int = 1000,
) -> DataFrame:
    """Infer the raw table's schema and register it as ``prefix`` plus its directory name.

    An existing table gets new columns, types and partitions; nothing is dropped. Headerless files
    are excluded from schema inference, and only the ``max_columns`` most common columns are
    registered. The affected files are listed in the quarantine zone. Returns every discovered
    column, registered or not.
    """
    table = replace(lake.raw, name=prefix + lake.raw.name)
    if objects is None:
        file_columns = crawl.file_columns(table.stored_contents(spark))
    else:
        file_columns = crawl.map_raw_data_files(objects, crawl.file_columns)

    with small_file_scan_settings(spark), cached(file_columns):
        columns = crawl.table_columns(file_columns, max_columns).collect()
        partition_columns = (
            CsvColumn(key, True, "string") for key in RAW_PARTITION_KEYS
        )
        table.update_columns(
            spark, [*map(CsvColumn._make, columns), *partition_columns]
        )
        partitions = sorted(
            file_columns.select(*RAW_PARTITION_KEYS).distinct().collect()
        )
        table.add_partitions(spark, partitions)
        logger.info(
            "Registered %s with %d partitions", table.full_name, len(partitions)
        )

        column_names = [column["column_name"] for column in columns]
        set_aside(crawl.misfit_files(file_columns, column_names), lake, "misfit_files")
        results_location = lake.path("control", "crawls", table.name)
        return overwrite_and_reload(crawl.infer_columns(file_columns), results_location)


def crawl_parquet_table(
    spark: SparkSession, location: str, lake: Lake, prefix: str = ""
) -> Table:
    """Register a Parquet table, inferring its schema from footers and partition directories."""
    schema = spark.read.parquet(location, mergeSchema=True).schema
    name = prefix + location.rstrip("/").rpartition("/")[2]
    table = Table(
        lake.database, name, location, schema, storage.partition_keys(spark, location)
    )
    table.register(spark)
    table.add_missing_columns(spark)
    logger.info("Registered %s from %s", table.full_name, location)
    return table


def read_raw_objects(objects: DataFrame, lake: Lake) -> DataFrame:
    """Read all raw files into one DataFrame, aligning columns by header name.

    Records with the wrong number of fields are quarantined. The files are parsed once and staged
    in the landing zone, and both outputs are read from there.
    """
    records = crawl.map_raw_data_files(
        objects, lambda files: crawl.parse_records(crawl.csv_rows(files))
    )
    staged = overwrite_and_reload(records, lake.path("landing", "raw_records"))
    set_aside(crawl.malformed_records(staged), lake, "malformed_records")
    return crawl.well_formed_records(staged)


def register_catalog_entry(catalog: DataFrame, lake: Lake) -> None:
    """Register the raw table using the schema defined in ``catalog``."""
    entry = catalog.filter(col("table_name") == lake.raw.name).orderBy("column_ord")
    if columns := entry.select(*CsvColumn._fields).collect():
        lake.raw.update_columns(catalog.sparkSession, map(CsvColumn._make, columns))
        lake.raw.register(catalog.sparkSession)


def refresh_catalog(
    catalog: DataFrame, lake: Lake, objects: DataFrame | None = None
) -> DataFrame:
    """Recrawl the raw files and apply new columns and type changes to the table and ``catalog``.

    Missing columns are logged but not dropped. Writes the catalog and returns the schema diff.
    """
    inferred_columns = crawl_raw_table(catalog.sparkSession, lake, objects)
    changes = checkpoint(
        crawl.detect_schema_changes(inferred_columns, catalog, lake.raw.name)
    )
    # Checkpoint first: the input catalog may be read from the location about to be overwritten.
    refreshed_catalog = checkpoint(
        crawl.apply_schema_changes(catalog, changes, lake.raw.name)
    )
    write_files(refreshed_catalog, catalog_location(lake))
    for column in changes.filter(col("change_kind") == "missing").toLocalIterator():
        logger.warning(
            "No file of %s has the column %r", lake.raw.name, column["column_name"]
        )
    return changes


def catalog_location(lake: Lake) -> str:
    """Return the path where ``refresh_catalog`` writes the catalog."""
    return lake.path("governance", "catalog_columns")
