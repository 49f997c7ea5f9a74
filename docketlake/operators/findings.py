"""Suppression, alerting and case consolidation for scanner findings."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    max_by,
    struct,
    when,
    window,
)

from docketlake.operators.objects import OBJECT_KEYS, VERSION_ORDER, get_latest_versions

# Ordered from lowest to highest.
SEVERITIES = ("Low", "Medium", "High")


class SuppressionRule(NamedTuple):
    """A rule that archives findings matching both the lake zone and the finding type."""

    lake_zone: str
    finding_type: str


# This policy finding is expected and requires no action.
SUPPRESSION_RULES = (
    SuppressionRule("curated", "Policy:IAMUser/S3BucketPublicAccessDisabled"),
)


def is_suppressed(rules: Sequence[SuppressionRule] = SUPPRESSION_RULES) -> Column:
    """Return a non-null boolean column that is true if a finding matches any of ``rules``."""
    conditions = (
        col("lake_zone").eqNullSafe(zone) & col("finding_type").eqNullSafe(finding_type)
        for zone, finding_type in rules
    )
    return reduce(or_, conditions, lit(False))


def suppress_findings(
    findings: DataFrame, rules: Sequence[SuppressionRule] = SUPPRESSION_RULES
) -> DataFrame:
    """Deduplicate findings and flag suppressed ones as ``archived`` without dropping them."""
    deduplicated = findings.select(
        "finding_id", "lake_zone", "finding_type", "severity"
    ).distinct()
    return deduplicated.withColumn("archived", is_suppressed(rules))


def aggregate_hourly_alerts(
    findings: DataFrame, rules: Sequence[SuppressionRule] = SUPPRESSION_RULES
) -> DataFrame:
    """Count findings per hour and zone, excluding suppressed and low-severity findings.

    Supports both batch and streaming DataFrames.
    """
    return (
        findings.filter(~is_suppressed(rules) & ~col("severity").eqNullSafe("Low"))
        .select("finding_id", "created_at", "lake_zone", "severity")
        .dropDuplicates(["finding_id"])
        .groupBy(window("created_at", "1 hour"), "lake_zone")
        .agg(
            count("*").alias("n_findings"),
            count_if(col("severity") == "High").alias("n_high"),
        )
        .select(
            col("window.start").alias("hour_start"), "lake_zone", "n_findings", "n_high"
        )
    )


def consolidate_findings(findings: DataFrame, objects: DataFrame) -> DataFrame:
    """Aggregate findings into one case per object and finding type.

    ``status`` indicates whether the flagged content is 'current', 'superseded' or 'deleted'.
    """
    severities = lit(list(SEVERITIES))
    version_stats = (
        findings.filter(col("version_id").isNotNull())
        .groupBy("version_id", "finding_type")
        .agg(
            count_distinct("finding_id").alias("n_findings"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.max(array_position(severities, col("severity")).cast("int")).alias(
                "level"
            ),
        )
    )
    cases = (
        version_stats.join(objects.select(*OBJECT_KEYS, *VERSION_ORDER), "version_id")
        .groupBy(*OBJECT_KEYS, "finding_type")
        .agg(
            F.sum("n_findings").alias("n_findings"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            get(severities, F.max("level") - 1).alias("top_severity"),
            max_by("version_id", struct(*VERSION_ORDER)).alias("newest_flagged"),
        )
    )
    status = (
        when(col("is_delete_marker"), "deleted")
        .when(col("version_id") == col("newest_flagged"), "current")
        .otherwise("superseded")
    )
    return cases.join(get_latest_versions(objects), list(OBJECT_KEYS)).select(
        *cases.drop("newest_flagged").columns, status.alias("status")
    )
