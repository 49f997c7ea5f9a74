"""Registry of streaming jobs and the input tables they read."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketlake.lake import Lake
from docketlake.sizing import estimate_num_partitions
from docketlake.sources.tables import read_tables, stream_table
from docketlake.streaming import access, filings, scanning, submissions
from docketlake.streaming.runner import StreamRunner, await_all


@dataclass(frozen=True)
class StreamJob:
    """A job definition: its start function, output reader, and streaming and static inputs."""

    start_streams: Callable[..., list[StreamingQuery]]
    read: Callable[[SparkSession, Lake], DataFrame]
    streamed: tuple[str, ...]
    fixed: tuple[str, ...] = ()

    def start(
        self, spark: SparkSession, input_dir: str, streams: StreamRunner
    ) -> list[StreamingQuery]:
        """Start the job, resuming from its checkpoints if it has run on this lake before."""
        max_bytes = streams.max_bytes_per_trigger
        streaming_dfs = [
            stream_table(spark, input_dir, name, max_bytes) for name in self.streamed
        ]
        return self.start_streams(
            *streaming_dfs, *read_tables(spark, input_dir, *self.fixed), streams
        )

    def catch_up(self, spark: SparkSession, input_dir: str, lake: Lake) -> DataFrame:
        """Process all available files, sizing state partitions to the input, and return the output."""
        n_partitions = estimate_num_partitions(
            *read_tables(spark, input_dir, *self.streamed)
        )
        await_all(
            self.start(
                spark, input_dir, StreamRunner(lake, state_partitions=n_partitions)
            )
        )
        return self.read(spark, lake)


STREAM_JOBS = {
    "landing": StreamJob(filings.start_landing, filings.read_landing, ("filings",)),
    "ingest": StreamJob(
        submissions.start_ingest,
        submissions.read_saved_filings,
        ("submissions",),
        ("filers", "history_pages"),
    ),
    "curation": StreamJob(
        filings.start_curation, filings.read_curated_records, ("filings",), ("tickers",)
    ),
    "latest_filings": StreamJob(
        filings.start_latest_filings, filings.read_latest_filings, ("filings",)
    ),
    "rollup": StreamJob(
        filings.start_rollup, filings.read_rollup, ("filings",), ("tickers",)
    ),
    "fetch_quality": StreamJob(
        filings.start_fetch_quality, filings.read_fetch_quality, ("filings",)
    ),
    "object_scan": StreamJob(
        scanning.start_object_scan, scanning.read_object_findings, ("lake_objects",)
    ),
    "alerts": StreamJob(scanning.start_alerts, scanning.read_alerts, ("findings",)),
    "overdue_scans": StreamJob(
        scanning.start_overdue_scans,
        scanning.read_scan_status,
        ("lake_objects", "scan_ledger"),
    ),
    "access": StreamJob(
        access.start_access_table,
        access.read_access_table,
        ("grant_events",),
        ("catalog_columns",),
    ),
    "sessions": StreamJob(
        access.start_sessions, access.read_sessions, ("query_requests",)
    ),
}
