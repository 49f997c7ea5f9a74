"""List files in storage as rows of the ``lake_objects`` table.

Feeds the scanners and storage audits when the object store has no native inventory export.
Listings include only the current version of each file.
"""

from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    substr,
    timestamp_millis,
    udf,
    unix_millis,
    xxhash64,
)

from docketlake.functions.paths import COMPRESSED_EXTENSIONS, file_extension
from docketlake.schemas import LONG, STRING, build_schema
from docketlake.sources import storage
from docketlake.sources.tables import create_local_dataframe

BINARY_EXTENSIONS = (
    "parquet",
    "orc",
    "avro",
    "zip",
    "pdf",
    "xlsx",
    "docx",
    "xz",
    "lz4",
    "snappy",
)

_LISTING_SCHEMA = build_schema(path=STRING, modified_millis=LONG, length=LONG)


def list_objects(spark: SparkSession, zone: str, location: str) -> DataFrame:
    """Return one row per file under ``location``, including hidden files, with relative paths.

    The version ID is a hash of zone, path, modification time and size, so a rewritten file counts
    as a new version. Compressed text is decompressed. Binary or unreadable files have null content
    and are flagged in the extra ``is_unreadable`` column.
    """
    prefix = storage.qualify_location(spark, location).rstrip("/") + "/"
    visible_df = (
        spark.read.format("binaryFile")
        .load(location, recursiveFileLookup=True)
        .select("path", unix_millis("modificationTime"), "length", "content")
        .toDF(*_LISTING_SCHEMA.names, "content")
    )
    hidden_df = create_local_dataframe(
        spark, storage.list_hidden_files(spark, location), _LISTING_SCHEMA
    )
    is_binary = file_extension(lower("path")).isin(*BINARY_EXTENSIONS)
    is_compressed = file_extension(col("path")).isin(*COMPRESSED_EXTENSIONS)
    metadata_only_df = (
        visible_df.drop("content")
        .filter(is_binary | is_compressed)
        .unionByName(hidden_df)
    )
    content_dfs = (
        visible_df.filter(~is_binary & ~is_compressed),
        metadata_only_df.filter(~is_binary).withColumn(
            "content", _read_hidden_file(col("path"))
        ),
        metadata_only_df.filter(is_binary).withColumn(
            "content", lit(None).cast("binary")
        ),
    )
    object_path = substr("path", lit(len(prefix) + 1))
    modified_at = timestamp_millis("modified_millis")
    return reduce(DataFrame.unionByName, content_dfs).select(
        xxhash64(lit(zone), object_path, modified_at, "length").alias("version_id"),
        lit(zone).alias("lake_zone"),
        object_path.alias("object_path"),
        modified_at.cast("timestamp_ntz").alias("modified_at"),
        col("length").alias("size_bytes"),
        lit(False).alias("is_delete_marker"),
        make_valid_utf8(col("content").cast("string")).alias("content_text"),
        isnull("content").alias("is_unreadable"),
    )


def _read_hidden_file(path: Column) -> Column:
    """Return a file's decompressed bytes, even if Spark's readers skip it; null if unreadable."""

    def read_bytes(location: str) -> bytes | None:
        try:
            file_system, file_path = FileSystem.from_uri(quote(location, safe="/:@"))
            with file_system.open_input_stream(
                file_path, compression="detect"
            ) as stream:
                return stream.read()
        except (OSError, pa.ArrowException):
            return None

    return udf(read_bytes, "binary", useArrow=False).asNondeterministic()(path)
