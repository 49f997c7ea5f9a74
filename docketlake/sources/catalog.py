"""External tables backed by files in a lake zone and registered in the session catalog."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType, TimestampType

from docketlake.functions.text import sql_literal
from docketlake.schemas import LONG, STRING, build_schema
from docketlake.sizing import can_broadcast, get_shuffle_partitions
from docketlake.sources import storage
from docketlake.sources.csv_files import CSV_OPTIONS
from docketlake.sources.tables import create_local_dataframe
from docketlake.sources.writing import (
    PartitionCounts,
    observe_row_count,
    observe_partition_counts,
)

_BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)
_FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "text": {"wholetext": "true"}}
_PARTITIONS_PER_STATEMENT = 500


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    columns = (
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )
    return f"({', '.join(columns)})"


@dataclass(frozen=True)
class Database:
    """A namespace for tables. Its location holds no data, since all tables are external."""

    name: str
    location: str

    def create(self, spark: SparkSession) -> None:
        """Create the database if it does not exist."""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} "
            f"LOCATION {sql_literal(storage.qualify_location(spark, self.location))}"
        )


@dataclass(frozen=True)
class Table:
    """An external table with a fixed schema.

    Every write selects only the schema's columns, so extra columns cannot leak into a zone, then
    updates the catalog and returns the number of rows written. Partitioned writes call
    ``distribute`` first, unless the caller has already distributed the data.
    """

    database: Database
    name: str
    location: str
    schema: StructType
    partition_keys: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def full_name(self) -> str:
        """The quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.database.name)}.{quoted(self.name)}"

    @property
    def _options(self) -> Mapping[str, str]:
        return _FORMAT_OPTIONS.get(self.file_format, {})

    @property
    def _files_table(self) -> "Table":
        """The backing catalog table that holds the location and partition metadata."""
        return self

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table's location exists in storage."""
        return storage.exists(spark, self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read through the catalog, registering files written by an earlier session if needed."""
        if spark.catalog.tableExists(self.full_name):
            self._check_registered_location(spark)
        elif self.exists(spark):
            self.register(spark)
        else:
            raise FileNotFoundError(
                f"Table {self.name} has not been written to {self.location}"
            )
        return spark.table(self.full_name)

    def read_stored(self, spark: SparkSession) -> DataFrame:
        """Read directly from storage, including partitions an interrupted job left unregistered."""
        return spark.read.load(
            self.location, self.file_format, self.schema, **self._options
        )

    def files(
        self, spark: SparkSession, partition_paths: Sequence[str] = ()
    ) -> DataFrame:
        """List each file's partition values and ``length`` using only file metadata.

        If ``partition_paths`` is given, only those partitions are listed.
        """
        partition_schema = StructType([self.schema[key] for key in self.partition_keys])
        listing_schema = build_schema(_BINARY_FILE_SCHEMA, partition_schema)
        if not storage.partition_keys(spark, self.location):
            return create_local_dataframe(spark, [], listing_schema)
        if partition_paths:
            return spark.read.load(
                list(partition_paths),
                "binaryFile",
                listing_schema,
                basePath=self.location,
            )
        return spark.read.load(self.location, "binaryFile", listing_schema)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to balance write tasks and limit the number of output files.

        Filings are skewed towards February. A rebalance splits skewed partitions and coalesces
        small ones, but would collapse a small load into one task that writes files sequentially.
        """
        if can_broadcast(df):
            return df.repartition(
                get_shuffle_partitions(df.sparkSession), *self.partition_keys
            )
        return df.hint("rebalance", *self.partition_keys)

    def overwrite(self, df: DataFrame, distributed: bool = False) -> int:
        """Overwrite the entire table."""
        df, get_row_count = observe_row_count(self._prepared(df, distributed))
        self._save(df, "overwrite", partitionOverwriteMode="STATIC")
        self.register(df.sparkSession)
        return get_row_count()

    def overwrite_partitions(
        self, df: DataFrame, distributed: bool = False, keep_others: bool = True
    ) -> PartitionCounts:
        """Overwrite the partitions present in ``df`` and return the row count per partition.

        With ``keep_others`` (dynamic partition overwrite), old files remain until all new files
        are written, so ``df`` can safely read from this table.
        """
        df, get_partition_counts = observe_partition_counts(
            self._prepared(df, distributed), self.partition_keys
        )
        self._save(
            df,
            "overwrite",
            partitionOverwriteMode="DYNAMIC" if keep_others else "STATIC",
        )
        spark = df.sparkSession
        partition_counts = get_partition_counts()
        if keep_others and spark.catalog.tableExists(self.full_name):
            self.add_partitions(spark, sorted(partition_counts))
        else:
            self.register(spark)
        return partition_counts

    def append(self, df: DataFrame, distributed: bool = False) -> int:
        """Append ``df`` to the table as new files."""
        df, get_row_count = observe_row_count(self._prepared(df, distributed))
        self._save(df, "append")
        self.register(df.sparkSession)
        return get_row_count()

    def empty_partitions(
        self, spark: SparkSession, partitions: Sequence[Sequence[int]]
    ) -> None:
        """Truncate the given partitions, which ``overwrite_partitions`` cannot do."""
        for partition_values in partitions:
            empty_df = create_local_dataframe(spark, [], self.schema).drop(
                *self.partition_keys
            )
            target = f"{self.full_name} {self._partition_clause(partition_values)}"
            spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{no_rows}}", no_rows=empty_df
            )

    def register(self, spark: SparkSession) -> None:
        """Register the table in the catalog and sync its partitions with storage."""
        self.create(spark)
        if self.partition_keys:
            spark.sql(f"REPAIR TABLE {self._files_table.full_name} SYNC PARTITIONS")
        else:
            spark.catalog.refreshTable(self.full_name)

    def create(self, spark: SparkSession) -> None:
        """Create the table in the catalog if it does not exist."""
        if spark.catalog.tableExists(self.full_name):
            self._check_registered_location(spark)
            return
        self.database.create(spark)
        clauses = [
            "CREATE TABLE",
            self.full_name,
            _format_columns_ddl(self.schema),
            "USING",
            self.file_format,
        ]
        if self._options:
            options = (
                f"{key} {sql_literal(value)}" for key, value in self._options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(options)})")
        if self.partition_keys:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_keys))})"
            )
        clauses.append(
            f"LOCATION {sql_literal(storage.qualify_location(spark, self.location))}"
        )
        spark.sql(" ".join(clauses))

    def add_missing_columns(self, spark: SparkSession) -> None:
        """Add schema columns missing from the catalog table. Existing columns are never dropped."""
        existing_names = {name.lower() for name in spark.table(self.full_name).columns}
        missing_fields = [
            field for field in self.schema if field.name.lower() not in existing_names
        ]
        if missing_fields:
            spark.sql(
                f"ALTER TABLE {self.full_name} ADD COLUMNS {_format_columns_ddl(missing_fields)}"
            )

    def add_partitions(
        self, spark: SparkSession, partitions: Sequence[Sequence[Any]]
    ) -> None:
        """Register partitions that are known to exist, avoiding a full storage listing."""
        self._check_registered_location(spark)
        name = self._files_table.full_name
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(map(self._partition_clause, batch))
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        spark.catalog.refreshTable(name)

    def _partition_clause(self, partition_values: Sequence[Any]) -> str:
        pairs = zip(self.partition_keys, partition_values, strict=True)
        assignments = (
            f"{quoted(key)} = {sql_literal(str(value))}" for key, value in pairs
        )
        return f"PARTITION ({', '.join(assignments)})"

    def _prepared(self, df: DataFrame, distributed: bool) -> DataFrame:
        df = df.select(*self.schema.names)
        return df if distributed or not self.partition_keys else self.distribute(df)

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        partition_keys = list(self.partition_keys) or None
        df.write.save(
            self.location,
            self.file_format,
            mode,
            partition_keys,
            **self._options,
            **options,
        )

    def _check_registered_location(self, spark: SparkSession) -> None:
        name = self._files_table.full_name
        description = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        registered_location = storage.qualify_location(
            spark, json.loads(description)["location"]
        )
        if registered_location != storage.qualify_location(spark, self.location):
            raise ValueError(
                f"{self.full_name} is registered at {registered_location}, not {self.location}"
            )
