"""Read fetched JSON responses, stored as one document or history page per file.

Files are read as text using the schemas of the ``submissions`` and ``history_pages`` tables,
so file and table sources share the same parsing and error reporting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read filer documents, each named CIK<cik>.json, from a directory."""
    return _read_responses(spark, location, "doc_name")


def read_history_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read history pages from a directory. File names match those listed in filer documents."""
    return _read_responses(spark, location, "page_name")


def _read_responses(spark: SparkSession, location: str, name_column: str) -> DataFrame:
    # File names are percent-encoded. Escape literal "+" so it is not decoded as a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return spark.read.text(location, wholetext=True, pathGlobFilter="*.json").select(
        file_name.alias(name_column),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        col("value").alias("payload"),
    )
