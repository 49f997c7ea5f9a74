"""Run checkpointed streaming queries with exactly-once semantics across restarts.

No stream sets a watermark, because a filing may arrive months late and must still be processed.
State is therefore retained for every key, on disk in RocksDB rather than on the heap, and is kept
minimal: one ID per record for deduplication, one row per group for aggregation.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docketlake.functions.identifiers import mask_cik
from docketlake.lake import Lake
from docketlake.operators.curate import Mask
from docketlake.session import temporary_settings
from docketlake.sources.tables import MAX_BYTES_PER_TRIGGER

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts a lake's streaming queries, each with its own checkpoint in the control zone.

    With a trigger ``interval`` such as '1 minute', queries run until stopped. Without one, they
    process all available data and terminate, which suits scheduled jobs.

    Each of the ``state_partitions`` adds overhead to every micro-batch, and their number cannot
    change after a query's first start. It defaults to the session's shuffle partition count.
    """

    lake: Lake
    interval: str | None = None
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER
    state_partitions: int | None = None
    mask: Mask = mask_cik

    def append(
        self,
        name: str,
        df: DataFrame,
        location: str,
        partition_keys: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append rows to a Parquet file sink, whose metadata log tracks committed files for readers."""
        writer = df.writeStream.format("parquet").option("path", location)
        if partition_keys:
            writer = writer.partitionBy(*partition_keys)
        return self._start(df.sparkSession, name, writer)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``process_batch``, which must be idempotent per batch ID."""
        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, name, writer)

    def _start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_location = self.lake.path("control", "streams", name)
        settings = {
            key: spark.conf.get(key, value)
            for key, value in STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config at start, so the overrides can be reverted afterwards.
        with temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint_location)
                .trigger(**trigger)
                .start()
            )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
