"""A CSV table that handles schema drift by resolving columns by header name.

Spark's built-in CSV tables resolve columns by position, so a file with reordered columns would be
misread. Here NAME_files is a whole-text table over the files, and NAME is a view that looks up each
field by its header. Changing the view never rewrites a file. Each task loads one entire file into
memory at a time, so files should stay below a few hundred megabytes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import DataType

from docketlake.functions import csv_text
from docketlake.functions.text import sql_literal
from docketlake.schemas import LONG, STRING, build_schema
from docketlake.session import temporary_settings
from docketlake.sources import storage
from docketlake.sources.catalog import Table, quoted
from docketlake.sources.tables import create_local_dataframe

_FILE_SCHEMA = build_schema(version_id=LONG, object_path=STRING)
_FILE_STATUS_COLUMNS = ("path", "modificationTime", "length")
_UNCOMPRESSED_FILE_PATTERN = r"\.(csv|txt)\z"
# Column comment prefixes that record the source: a CSV header or a partition directory.
_FROM_HEADER, _FROM_FOLDER = "header ", "folder "


class CsvColumn(NamedTuple):
    """A verbatim header name or partition key, with the data type exposed to queries."""

    column_name: str
    is_partition_key: bool
    data_type: str


@dataclass(frozen=True)
class CsvTable(Table):
    """A CSV-backed table that skips records whose field count differs from their header's."""

    file_format: str = "csv"

    @property
    def _files_table(self) -> Table:
        schema = build_schema(
            content_text=STRING, **dict.fromkeys(self.partition_keys, STRING)
        )
        name = f"{self.name}_files"
        return Table(
            self.database, name, self.location, schema, self.partition_keys, "text"
        )

    @property
    def _declared_columns(self) -> list[CsvColumn]:
        return [
            CsvColumn(
                field.name,
                field.name in self.partition_keys,
                field.dataType.simpleString(),
            )
            for field in self.schema
        ]

    def contents(self, spark: SparkSession) -> DataFrame:
        """Read the files registered in the catalog.

        Returns ``version_id``, ``object_path``, ``content_text`` and the partition columns.
        """
        table = self._files_table
        text_df = table.read(spark)
        partitions = spark.sql(f"SHOW PARTITIONS {table.full_name}").collect()
        partition_paths = [f"{self.location}/{name}" for (name,) in partitions]
        if not partition_paths or not all(
            storage.exists(spark, path) for path in partition_paths
        ):
            return _with_version_id_and_path(text_df)
        return _read_file_contents(table.files(spark, partition_paths), lambda: text_df)

    def stored_contents(self, spark: SparkSession) -> DataFrame:
        """Read the same columns as ``contents`` directly from storage, bypassing the catalog."""
        table = self._files_table
        if not self.exists(spark):
            return _with_version_id_and_path(table.read_stored(spark))
        if not storage.partition_keys(spark, self.location):
            return create_local_dataframe(
                spark, [], build_schema(_FILE_SCHEMA, table.schema)
            )
        return _read_file_contents(table.files(spark), lambda: table.read_stored(spark))

    def read_stored(self, spark: SparkSession) -> DataFrame:
        """Read the declared columns directly from storage."""
        query = self._query("{files}", self._declared_columns)
        return spark.sql(query, files=self.stored_contents(spark)).toDF(
            *self.schema.names
        )

    def create(self, spark: SparkSession) -> None:
        """Create the table in the catalog with its declared columns if it does not exist."""
        self._files_table.create(spark)
        if not spark.catalog.tableExists(self.full_name):
            self.update_columns(spark, self._declared_columns)

    def registered_columns(self, spark: SparkSession) -> list[CsvColumn]:
        """Return the catalog columns in order, or an empty list if the table is not registered."""
        if not spark.catalog.tableExists(self.full_name):
            return []
        return [
            CsvColumn(
                field.metadata["comment"].partition(" ")[2],
                field.metadata["comment"].startswith(_FROM_FOLDER),
                field.dataType.simpleString(),
            )
            for field in spark.table(self.full_name).schema
        ]

    def update_columns(self, spark: SparkSession, columns: Iterable[CsvColumn]) -> None:
        """Add ``columns`` or update their types, registering the table if needed.

        Existing columns are never dropped.
        """
        merged_columns = {
            column[:2]: column for column in (*self.registered_columns(spark), *columns)
        }
        ordered_columns = sorted(
            merged_columns.values(), key=lambda column: column.is_partition_key
        )
        comments = (
            (_FROM_FOLDER if is_partition_key else _FROM_HEADER) + name
            for name, is_partition_key, _ in ordered_columns
        )
        columns_ddl = ", ".join(
            f"{quoted(name)} COMMENT {sql_literal(comment)}"
            for name, comment in zip(
                _make_unique_column_names(ordered_columns), comments, strict=True
            )
        )
        self._files_table.create(spark)
        query = self._query(self._files_table.full_name, ordered_columns)
        # Headers are data, so disable variable substitution to keep any ${name} in them literal.
        with temporary_settings(spark, {"spark.sql.variable.substitute": "false"}):
            spark.sql(
                f"CREATE OR REPLACE VIEW {self.full_name} ({columns_ddl}) AS {query}"
            )

    def _query(self, source_table: str, columns: list[CsvColumn]) -> str:
        def build_column_expr(column: CsvColumn) -> str:
            name, is_partition_key, data_type = column
            partition_expr = quoted(name) if name in self.partition_keys else "NULL"
            source_expr = (
                partition_expr if is_partition_key else csv_text.get_cell_by_name(name)
            )
            return f"try_cast({source_expr} AS {DataType.fromDDL(data_type).simpleString()})"

        select_list = ", ".join(
            f"{build_column_expr(column)} AS c{index}"
            for index, column in enumerate(columns)
        )
        rows_query = csv_text.csv_rows(source_table)
        return f"SELECT {select_list} FROM ({rows_query}) WHERE record_no > 0 AND {csv_text.MATCHES_HEADER_WIDTH}"


def _read_file_contents(
    files_df: DataFrame, read_as_text: Callable[[], DataFrame]
) -> DataFrame:
    """Decode file contents as text, falling back to the text reader if any may be compressed.

    Only the text reader can decompress files, but it is several times slower on small files.
    """
    if not files_df.filter(
        ~col("_metadata.file_name").rlike(_UNCOMPRESSED_FILE_PATTERN)
    ).isEmpty():
        return _with_version_id_and_path(read_as_text())
    text_df = _with_version_id_and_path(files_df).withColumn(
        "content", col("content").cast("string")
    )
    return text_df.withColumnRenamed("content", "content_text").drop(
        *_FILE_STATUS_COLUMNS
    )


def _with_version_id_and_path(files_df: DataFrame) -> DataFrame:
    path = col("_metadata.file_path")
    return files_df.select(
        xxhash64(path).alias("version_id"), path.alias("object_path"), "*"
    )


def _make_unique_column_names(columns: list[CsvColumn]) -> Iterator[str]:
    """Yield non-empty, case-insensitively unique column names for the catalog."""
    used_names = {
        "",
        *(name.lower() for name, is_partition_key, _ in columns if is_partition_key),
    }
    for name, is_partition_key, _ in columns:
        while not is_partition_key and name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        yield name
