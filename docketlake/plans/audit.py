"""Read-only audits that inspect the lake's files directly, bypassing the catalog."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_extract, when
from pyspark.sql.types import StructType

from docketlake.concurrency import map_concurrently
from docketlake.functions.matching import CIK_RULE, IdentifierRule
from docketlake.lake import Lake
from docketlake.operators import crawl, scanning
from docketlake.schemas import BOOLEAN, IDENTIFIER_COLUMNS, LONG, STRING, build_schema
from docketlake.sources.catalog import Table
from docketlake.sources.small_files import small_file_scan_settings
from docketlake.sources.tables import create_local_dataframe, read_if_present

_COLUMN_KEYS = ("lake_zone", "folder", "column_name")
_MATCH_COUNTS_SCHEMA = build_schema(
    **dict.fromkeys(_COLUMN_KEYS, STRING),
    n_cells=LONG,
    n_matching=LONG,
    intended=BOOLEAN
)
# Captures the trailing KEY=VALUE partition directories of a file path.
_PARTITION_PATH_PATTERN = r"((?:/[^/=]+=[^/]*)*)/[^/]+\z"


def reconcile_zones(spark: SparkSession, lake: Lake) -> DataFrame:
    """Reconcile the curated files against the raw files for each month.

    Rows added by a merge bypass the raw zone, so they are reported as differences.
    """
    raw_records = crawl.filing_records(crawl.csv_rows(lake.raw.stored_contents(spark)))
    curated = read_if_present(spark, lake.curated.location, lake.curated.schema)
    monthly_counts = crawl.month_tallies(raw_records, curated)
    with small_file_scan_settings(spark):
        # Safe to collect: there is only one row per month.
        return create_local_dataframe(
            spark, monthly_counts.collect(), monthly_counts.schema
        )


def audit_columns(
    spark: SparkSession, lake: Lake, rule: IdentifierRule = CIK_RULE
) -> DataFrame:
    """Classify each column in each curated and refined directory, without reporting its values.

    The ``verdict`` is 'identifier' for a column prohibited in the zone, 'unexpected' for one
    missing from the table schema, 'exposed' if any value matches ``rule``, and otherwise 'clean'.
    """
    tables_by_zone = {
        "curated": [lake.curated],
        "refined": [lake.by_company_year, lake.by_year],
    }
    match_counts = (
        counts.withColumn("lake_zone", lit(zone))
        for zone, tables in tables_by_zone.items()
        for table in tables
        if table.exists(spark)
        for counts in _iter_column_match_counts(spark, table, rule)
    )
    column_name = col("column_name")
    is_refined = col("lake_zone") == "refined"
    verdict = (
        when(
            (column_name == "cik")
            | (is_refined & column_name.isin(*IDENTIFIER_COLUMNS)),
            "identifier",
        )
        .when(~col("intended"), "unexpected")
        .when(col("n_matching") > 0, "exposed")
        .otherwise("clean")
    )
    return (
        reduce(
            DataFrame.unionByName,
            match_counts,
            create_local_dataframe(spark, [], _MATCH_COUNTS_SCHEMA),
        )
        .groupBy(*_COLUMN_KEYS, "intended")
        .agg(F.sum("n_cells").alias("n_cells"), F.sum("n_matching").alias("n_matching"))
        .withColumn("verdict", verdict)
        .drop("intended")
    )


def _iter_column_match_counts(
    spark: SparkSession, table: Table, rule: IdentifierRule
) -> Iterator[DataFrame]:
    """Yield per-column match counts, with one scan for each distinct file schema.

    The directories are date partitions, so there are few enough to collect to the driver.
    """
    files = spark.read.load(table.location, "binaryFile", recursiveFileLookup=True)
    folders = files.select(regexp_extract("path", "(.*)/", 1)).distinct().collect()
    paths_by_schema = defaultdict(list)
    for schemas_by_path in map_concurrently(
        spark, partial(_read_parquet_schemas, spark), (row[0] for row in folders)
    ):
        for path, schema in schemas_by_path.items():
            paths_by_schema[schema].append(path)

    folder = concat(
        lit(table.location.rpartition("/")[2]),
        regexp_extract("_metadata.file_path", _PARTITION_PATH_PATTERN, 1),
    )
    for schema, paths in paths_by_schema.items():
        df = spark.read.schema(schema).parquet(*paths)
        columns = [name for name in schema.names if name not in table.partition_keys]
        yield scanning.count_matches_by_column(
            df, columns, rule, folder.alias("folder")
        ).withColumn("intended", col("column_name").isin(table.schema.names))


def _read_parquet_schemas(spark: SparkSession, folder: str) -> dict[str, StructType]:
    """Return the folder's merged Parquet schema, or one schema per file if column types conflict."""
    try:
        return {folder: spark.read.parquet(folder, mergeSchema=True).schema}
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    files = spark.read.load(folder, "binaryFile").inputFiles()
    return {path: spark.read.parquet(path).schema for path in files}
