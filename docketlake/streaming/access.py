"""Streaming jobs over the grant and read request logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join
from pyspark.sql.streaming import StreamingQuery

from docketlake.lake import Lake
from docketlake.operators import grants
from docketlake.operators.requests import (
    aggregate_activity_slots,
    merge_slots_into_sessions,
)
from docketlake.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from docketlake.sources.keyed_table import KeyedTable
from docketlake.streaming.runner import StreamRunner
from docketlake.workspace import cached

_ACCESS_SCHEMA = build_schema(
    principal_name=STRING, table_name=STRING, event_id=LONG, visible_columns=STRING
)
_ACTIVITY_SCHEMA = build_schema(
    principal_name=STRING,
    slot_start=TIMESTAMP_NTZ,
    first_at=TIMESTAMP_NTZ,
    last_at=TIMESTAMP_NTZ,
    n_requests=LONG,
    n_identifier_requests=LONG,
)


def start_access_table(
    events: DataFrame, catalog: DataFrame, streams: StreamRunner
) -> list[StreamingQuery]:
    """Start a stream that upserts the visible columns for each principal and table.

    State holds the latest event, so a late-arriving older grant never overrides a revoke.
    The catalog is joined per micro-batch, where skew from heavily granted tables can be detected
    and mitigated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visible_columns = array_join("visible.column_name", ",")
        with cached(batch_df) as latest_events_df:
            access_df = grants.with_visible_columns(latest_events_df, catalog)
            _get_access_table(streams.lake).upsert(
                access_df.withColumn("visible_columns", visible_columns), batch_id
            )

    return [
        streams.for_each_batch(
            "access", grants.get_latest_select_events(events), process_batch
        )
    ]


def read_access_table(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return one row per (principal, table) pair that has had a SELECT event."""
    return _get_access_table(lake).read(spark)


def _get_access_table(lake: Lake) -> KeyedTable:
    return KeyedTable(
        lake.path("governance", "access"), _ACCESS_SCHEMA, grants.GRANT_KEYS
    )


def start_sessions(requests: DataFrame, streams: StreamRunner) -> list[StreamingQuery]:
    """Aggregate each principal's activity into 30-minute slots, which are sessionized on read.

    A late request updates a single row, even if it merges two sessions. This also reduces skew,
    as a high-volume principal gets a separate key for each active slot.
    """
    slots_df = aggregate_activity_slots(requests)
    return [
        streams.for_each_batch(
            "activity", slots_df, _get_activity_table(streams.lake).upsert
        )
    ]


def read_sessions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return all sessions so far, including each principal's open session."""
    return merge_slots_into_sessions(_get_activity_table(lake).read(spark))


def _get_activity_table(lake: Lake) -> KeyedTable:
    location = lake.path("governance", "request_activity")
    return KeyedTable(location, _ACTIVITY_SCHEMA, ("principal_name", "slot_start"))
