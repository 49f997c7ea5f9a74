"""Read-only reports over the inventory of stored object versions.

All reports aggregate an object's versions without reading their content, so a marker file with
millions of versions costs no more than the same number of other rows.
"""

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline_outer,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from docketlake.functions.paths import is_raw_data_file, parse_partition
from docketlake.operators.ordering import last_per_key
from docketlake.sizing import can_broadcast
from docketlake.workspace import checkpoint_to_parquet

OBJECT_KEYS = ("lake_zone", "object_path")
VERSION_ORDER = ("modified_at", "version_id")

# Lifecycle rules: per zone, the age in days at which a current version transitions to each tier.
LIFECYCLE_RULES = {
    "raw": {"infrequent": 90, "archive": 365},
    "results": {"expired": 30},
    "backup": {"expired": 35},
}
BACKED_UP_ZONES = ("raw", "curated", "refined")
BACKUP_RETENTION = timedelta(days=35)


def filter_by_zone(objects: DataFrame, *zones: str) -> DataFrame:
    """Return the versions stored in any of ``zones``."""
    return objects.filter(col("lake_zone").isin(*zones))


def get_latest_versions(objects: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each object's latest version, without content, plus per-object ``extra_aggs``."""
    return last_per_key(
        objects.drop("content_text"), OBJECT_KEYS, VERSION_ORDER, *extra_aggs
    )


def get_live_versions(objects: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Like ``get_latest_versions``, but exclude deleted objects."""
    return get_latest_versions(objects, *extra_aggs).filter(~col("is_delete_marker"))


def transform_selected_versions(
    objects: DataFrame,
    selected_versions: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the selected versions without shuffling their content.

    If the ids can be broadcast, the versions are filtered first. Otherwise all versions are
    transformed and the results are filtered by ``version_id``.
    """
    version_ids = selected_versions.select("version_id")
    if not can_broadcast(version_ids):
        version_ids = checkpoint_to_parquet(version_ids, "version_ids")
    if can_broadcast(version_ids):
        return transform(
            objects.join(broadcast(version_ids), "version_id", "left_semi")
        )
    # Use an inner join: the optimizer would push a semi join down and shuffle the content.
    return transform(objects).join(version_ids, "version_id")


def _max_modified_at(objects: DataFrame) -> Column:
    return objects.agg(F.max("modified_at")).scalar()


def discover_partitions(objects: DataFrame) -> DataFrame:
    """List raw and curated month partitions with live files, with size and last modified time."""
    partition_columns = parse_partition(col("lake_zone"), col("object_path"))
    return (
        get_live_versions(filter_by_zone(objects, "raw", "curated"))
        .withColumns(partition_columns)
        .filter(col("month").isNotNull())
        .groupBy("lake_zone", "year", "month")
        .agg(
            count("*").alias("n_objects"),
            F.sum(zeroifnull("size_bytes")).alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def retention_report(
    objects: DataFrame,
    rules: Mapping[str, Mapping[str, int]] = LIFECYCLE_RULES,
    as_of: date | None = None,
) -> DataFrame:
    """Report version counts and bytes per zone and storage tier.

    ``as_of`` defaults to the lake's last modified date. Superseded versions are 'noncurrent'.
    Delete markers supersede earlier versions but are not counted.
    """
    report_date = lit(as_of) if as_of else _max_modified_at(objects).cast("date")
    is_stored = ~col("is_delete_marker")
    stored_bytes = when(is_stored, zeroifnull("size_bytes")).otherwise(0)
    age_days = datediff(report_date, col("modified_at").cast("date"))
    current = struct(
        _storage_tier(rules, age_days).alias("tier"),
        is_stored.cast("bigint").alias("n"),
        stored_bytes.alias("size"),
    )
    noncurrent = struct(
        lit("noncurrent").alias("tier"),
        (col("n_stored") - current["n"]).alias("n"),
        (col("size_stored") - current["size"]).alias("size"),
    )
    return (
        get_latest_versions(
            objects,
            count_if(is_stored).alias("n_stored"),
            F.sum(stored_bytes).alias("size_stored"),
        )
        .withColumn("tiers", array(current, noncurrent))
        .select("lake_zone", inline_outer("tiers"))
        .filter(col("n") > 0)
        .groupBy("lake_zone", "tier")
        .agg(F.sum("n").alias("n_versions"), F.sum("size").alias("total_bytes"))
    )


def _storage_tier(rules: Mapping[str, Mapping[str, int]], age_days: Column) -> Column:
    tier_cases = (
        when((col("lake_zone") == zone) & (age_days >= thresholds[tier]), tier)
        for zone, thresholds in rules.items()
        for tier in sorted(thresholds, key=thresholds.get, reverse=True)
    )
    return coalesce(*tier_cases, lit("standard"))


def build_restore_manifest(
    objects: DataFrame, lookback: timedelta = BACKUP_RETENTION
) -> DataFrame:
    """List the objects to revert, undelete or remove for a point-in-time restore.

    Covers the backed-up zones. The restore point is ``lookback`` before the lake's last change.
    """
    live_version = when(~col("is_delete_marker"), struct("version_id", "size_bytes"))
    sort_key = struct(*VERSION_ORDER)
    target_id = col("target.version_id")
    current_id = col("current.version_id")
    action = (
        when(target_id.isNull(), "remove")
        .when(current_id.isNull(), "undelete")
        .otherwise("revert")
    )
    return (
        filter_by_zone(objects, *BACKED_UP_ZONES)
        .withColumn(
            "existed", col("modified_at") <= _max_modified_at(objects) - lit(lookback)
        )
        .groupBy(*OBJECT_KEYS)
        .agg(
            max_by(live_version, when(col("existed"), sort_key)).alias("target"),
            max_by(live_version, sort_key).alias("current"),
        )
        .filter(~target_id.eqNullSafe(current_id))
        .select(
            *OBJECT_KEYS,
            action.alias("restore_action"),
            target_id.alias("target_version_id"),
            current_id.alias("current_version_id"),
            "target.size_bytes",
        )
    )


def find_raw_zone_violations(objects: DataFrame) -> DataFrame:
    """Find misplaced, overwritten or deleted objects in the raw zone, which must be immutable."""
    is_delete_marker = col("is_delete_marker")
    return (
        filter_by_zone(objects, "raw")
        .groupBy("object_path")
        .agg(
            (~is_raw_data_file(col("object_path"))).alias("misplaced"),
            greatest(count_if(~is_delete_marker) - 1, lit(0)).alias("n_overwrites"),
            count_if(is_delete_marker).alias("n_deletes"),
            max_by(~is_delete_marker, struct(*VERSION_ORDER)).alias("is_live"),
        )
        .filter(col("misplaced") | (col("n_overwrites") > 0) | (col("n_deletes") > 0))
    )


def _get_live_scan_states(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return live versions with a ``state``: 'scanned', 'changed' since a scan, or 'new'."""
    scanned_ids = (
        ledger.select("version_id").distinct().withColumn("scanned", lit(True))
    )
    versions = objects.join(scanned_ids, "version_id", "left")
    state = when(col("scanned"), "scanned").when(col("n_scanned") > 0, "changed")
    live_versions = get_live_versions(versions, count("scanned").alias("n_scanned"))
    return live_versions.withColumn("state", state.otherwise("new"))


def unscanned_objects(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find the live objects to scan next: those whose current version is not in the ledger."""
    pending = _get_live_scan_states(objects, ledger).filter(col("state") != "scanned")
    return pending.select(
        *OBJECT_KEYS, "version_id", "size_bytes", col("state").alias("reason")
    )


def compute_scan_coverage(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute per-zone scan coverage of live objects and the oldest pending modification time."""
    is_pending = col("state") != "scanned"
    return (
        _get_live_scan_states(objects, ledger)
        .groupBy("lake_zone")
        .agg(
            count("*").alias("n_objects"),
            count_if(~is_pending).alias("n_scanned"),
            zeroifnull(F.sum(when(is_pending, col("size_bytes")))).alias(
                "unscanned_bytes"
            ),
            F.min(when(is_pending, col("modified_at"))).alias("waiting_since"),
        )
    )


def sample_live_objects(
    objects: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a fraction of the live objects for background discovery.

    Sampling hashes the object key, so it is deterministic, independent of all other objects,
    and applied at read time. A different ``seed`` gives a different sample.
    """
    normalised_hash = (
        shiftrightunsigned(xxhash64(lit(seed), *OBJECT_KEYS), 11) / 2.0**53
    )
    return get_live_versions(objects.filter(normalised_hash < fraction)).select(
        *OBJECT_KEYS, "version_id"
    )
