"""Streaming jobs that scan new objects, raise alerts and detect overdue scans."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from docketlake.functions.matching import CIK_RULE, IdentifierRule
from docketlake.lake import Lake
from docketlake.operators.findings import (
    SUPPRESSION_RULES,
    SuppressionRule,
    aggregate_hourly_alerts,
)
from docketlake.operators.objects import filter_by_zone
from docketlake.operators.ordering import first_per_key
from docketlake.operators.scanning import build_text_findings
from docketlake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, build_schema
from docketlake.sources.keyed_table import KeyedTable
from docketlake.streaming.runner import StreamRunner

SCAN_DEADLINE = timedelta(hours=24)

_FINDINGS_SCHEMA = build_schema(
    version_id=LONG, lake_zone=STRING, object_path=STRING, occurrences=LONG
)
_ALERTS_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ, lake_zone=STRING, n_findings=LONG, n_high=LONG
)
_SCAN_STATUS_SCHEMA = build_schema(
    version_id=LONG,
    modified_at=TIMESTAMP_NTZ,
    first_scanned_at=TIMESTAMP_NTZ,
    overdue=BOOLEAN,
)


def start_object_scan(
    objects: DataFrame, streams: StreamRunner, rule: IdentifierRule = CIK_RULE
) -> list[StreamingQuery]:
    """Start a stateless stream that appends a finding for each object version matching ``rule``."""
    return [
        streams.append(
            "object_scan",
            build_text_findings(objects, rule),
            _get_findings_location(streams.lake),
        )
    ]


def read_object_findings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the findings written by ``start_object_scan``."""
    return spark.read.schema(_FINDINGS_SCHEMA).parquet(_get_findings_location(lake))


def _get_findings_location(lake: Lake) -> str:
    return lake.path("governance", "streamed_findings")


def start_alerts(
    findings: DataFrame,
    streams: StreamRunner,
    suppressions: Sequence[SuppressionRule] = SUPPRESSION_RULES,
) -> list[StreamingQuery]:
    """Upsert hourly alerts per zone. A late finding updates the window for its event time."""
    alerts_df = aggregate_hourly_alerts(findings, suppressions)
    return [
        streams.for_each_batch(
            "alerts", alerts_df, _get_alerts_table(streams.lake).upsert
        )
    ]


def read_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return one alert per hour and zone."""
    return _get_alerts_table(lake).read(spark)


def _get_alerts_table(lake: Lake) -> KeyedTable:
    return KeyedTable(
        lake.path("governance", "alerts"), _ALERTS_SCHEMA, ("hour_start", "lake_zone")
    )


def start_overdue_scans(
    objects: DataFrame,
    ledger: DataFrame,
    streams: StreamRunner,
    deadline: timedelta = SCAN_DEADLINE,
) -> list[StreamingQuery]:
    """Track the first scan within ``deadline`` for each object version in the raw zone.

    A version is overdue until such a scan is seen, and the two may arrive in either order. The
    join key is (version, day), which spreads a frequently scanned version across state partitions
    and matches it only against scans from days within the deadline.
    """
    modified_at = col("modified_at")
    scanned_at = col("scanned_at")
    due_at = modified_at + lit(deadline)
    versions_df = (
        filter_by_zone(objects, "raw")
        .filter(~col("is_delete_marker"))
        .select("version_id", modified_at)
    )
    eligible_days = sequence(modified_at.cast("date"), due_at.cast("date"))
    scans_df = ledger.select(
        "version_id", scanned_at, scanned_at.cast("date").alias("day")
    )
    on_time_scans_df = (
        versions_df.withColumn("day", explode(eligible_days))
        .join(scans_df, ["version_id", "day"])
        .filter(scanned_at.between(modified_at, due_at))
        .select("version_id", modified_at, scanned_at.alias("first_scanned_at"))
    )
    status_updates_df = versions_df.unionByName(
        on_time_scans_df, allowMissingColumns=True
    ).withColumn("overdue", col("first_scanned_at").isNull())
    upsert_batch = _get_scan_status_table(streams.lake).upsert
    return [
        streams.for_each_batch(
            "overdue_scans", status_updates_df, upsert_batch, "append"
        )
    ]


def read_scan_status(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each raw-zone version with its first on-time scan, flagged ``overdue`` if it has none."""
    return _get_scan_status_table(lake).read(spark)


def _get_scan_status_table(lake: Lake) -> KeyedTable:
    location = lake.path("governance", "scan_status")
    get_earliest_scan = partial(first_per_key, order=("overdue", "first_scanned_at"))
    return KeyedTable(location, _SCAN_STATUS_SCHEMA, ("version_id",), get_earliest_scan)
