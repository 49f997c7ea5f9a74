"""A merge-on-read Parquet table with one row per key, for streaming upserts.

Plain Parquet has no in-place updates, and the cost of rewriting partitions for each micro-batch
would grow with table size. Instead, each micro-batch writes only its changed rows to a directory
named by batch ID, and reads merge the rows by key. Replaying a micro-batch overwrites its own
directory, which makes the sink idempotent. All rows are periodically compacted into a snapshot
to bound the number of directories that a read must merge.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from docketlake.operators.ordering import last_per_key
from docketlake.schemas import LONG, build_schema
from docketlake.sources import storage
from docketlake.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

_CHANGES_DIR = "changes"
_SNAPSHOTS_DIR = "snapshots"
_COMPLETE_MARKER = "_COMPLETE"


def _get_latest_per_key(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return last_per_key(rows, key, ["micro_batch"])


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the latest row per key, or merges rows with ``combine`` if provided.

    ``combine`` must reduce its input to one row per key. It is applied both within and across
    micro-batches, so its result must not depend on how the rows are batched.
    """

    location: str
    schema: StructType
    key: tuple[str, ...]
    combine: Callable[[DataFrame, tuple[str, ...]], DataFrame] | None = None
    batches_per_snapshot: int = 50

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Without ``combine``, it must have at most one row per key."""
        spark = rows.sparkSession
        self._store(
            self.combine(rows, self.key) if self.combine else rows,
            _CHANGES_DIR,
            batch_id,
        )
        if len(self._live_folders(spark)) > self.batches_per_snapshot:
            self._store(self.read(spark), _SNAPSHOTS_DIR, batch_id)
            n_superseded = len(self.superseded_folders(spark))
            logger.info(
                "%d folders of %s may now be expired", n_superseded, self.location
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        paths = self._live_folders(spark)
        if not paths:
            return create_local_dataframe(spark, [], self.schema)
        rows = spark.read.schema(build_schema(self.schema, micro_batch=LONG)).parquet(
            *paths
        )
        if len(paths) > 1:
            rows = (self.combine or _get_latest_per_key)(rows, self.key)
        return rows.select(*self.schema.names)

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List directories superseded by the latest snapshot, which a lifecycle rule may expire."""
        snapshot_id = self._latest_snapshot(spark)
        max_superseded_ids = {
            _CHANGES_DIR: snapshot_id,
            _SNAPSHOTS_DIR: snapshot_id - 1,
        }
        return [
            self._folder(subdir, batch_id)
            for subdir, max_batch_id in max_superseded_ids.items()
            for batch_id in self._batch_ids(spark, subdir)
            if batch_id <= max_batch_id
        ]

    def _store(self, rows: DataFrame, subdir: str, batch_id: int) -> None:
        path = self._folder(subdir, batch_id)
        batch_df = rows.select(
            *self.schema.names, lit(batch_id).cast(LONG).alias("micro_batch")
        )
        batch_df.write.mode("overwrite").parquet(path)
        storage.write_text(rows.sparkSession, f"{path}/{_COMPLETE_MARKER}", "")

    def _live_folders(self, spark: SparkSession) -> list[str]:
        snapshot_id = self._latest_snapshot(spark)
        change_paths = [
            self._folder(_CHANGES_DIR, batch_id)
            for batch_id in self._batch_ids(spark, _CHANGES_DIR)
            if batch_id > snapshot_id
            and self._is_complete(spark, _CHANGES_DIR, batch_id)
        ]
        return (
            change_paths
            if snapshot_id < 0
            else [self._folder(_SNAPSHOTS_DIR, snapshot_id), *change_paths]
        )

    def _latest_snapshot(self, spark: SparkSession) -> int:
        snapshot_ids_desc = reversed(self._batch_ids(spark, _SNAPSHOTS_DIR))
        return next(
            (
                batch_id
                for batch_id in snapshot_ids_desc
                if self._is_complete(spark, _SNAPSHOTS_DIR, batch_id)
            ),
            -1,
        )

    def _batch_ids(self, spark: SparkSession, subdir: str) -> list[int]:
        names = storage.list_child_names(spark, f"{self.location}/{subdir}")
        return sorted(int(name) for name in names if name.isdecimal())

    def _is_complete(self, spark: SparkSession, subdir: str, batch_id: int) -> bool:
        return storage.exists(
            spark, f"{self._folder(subdir, batch_id)}/{_COMPLETE_MARKER}"
        )

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.location}/{subdir}/{batch_id:010d}"
