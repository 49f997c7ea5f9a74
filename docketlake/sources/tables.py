"""Readers for the input tables, each stored as a NAME.parquet file or directory."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketlake.schemas import INPUT_TABLE_SCHEMAS
from docketlake.sources import storage

# Maximum input size per micro-batch. Also caps how much data a hot key sends to one task at a time.
MAX_BYTES_PER_TRIGGER = 8 * 1024**3
# By default, Spark ignores new files that are over a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


def get_table_location(input_dir: str, name: str) -> str:
    """Return the path of an input table's file or directory."""
    return f"{input_dir}/{name}.parquet"


def _require_table(spark: SparkSession, input_dir: str, name: str) -> None:
    location = get_table_location(input_dir, name)
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"There is no table at {location}")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    _require_table(spark, input_dir, name)
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        get_table_location(input_dir, name)
    )


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, input_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    _require_table(spark, input_dir, name)
    # The file source rejects a plain path to a single file, but a glob works for files and directories.
    return (
        spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(f"{input_dir}/{{{name}.parquet}}")
    )


def read_if_present(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read the Parquet data at ``location``, or return an empty DataFrame if it does not exist yet."""
    if storage.exists(spark, location):
        return spark.read.schema(schema).parquet(location)
    return create_local_dataframe(spark, [], schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. settings or counts) via Arrow, so reads need no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
