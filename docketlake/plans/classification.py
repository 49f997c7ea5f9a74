"""Incrementally scan a zone for identifiers, processing each object version only once."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, localtimestamp

from docketlake.functions.matching import CIK_RULE, IdentifierRule
from docketlake.lake import Lake
from docketlake.operators.joins import lookup_join
from docketlake.operators.objects import (
    filter_by_zone,
    get_live_versions,
    transform_selected_versions,
)
from docketlake.operators.scanning import object_findings
from docketlake.schemas import INPUT_TABLE_SCHEMAS, LONG, STRING, build_schema
from docketlake.sources.tables import read_if_present
from docketlake.sources.writing import write_files
from docketlake.workspace import checkpoint, checkpoint_to_parquet

logger = logging.getLogger(__name__)

_FINDINGS_SCHEMA = build_schema(
    version_id=LONG,
    lake_zone=STRING,
    object_path=STRING,
    occurrences=LONG,
    rule_name=STRING,
)
_LEDGER_SCHEMA = build_schema(INPUT_TABLE_SCHEMAS["scan_ledger"], rule_name=STRING)


def classify_zone(
    objects: DataFrame,
    ledger: DataFrame,
    lake: Lake,
    zone: str = "raw",
    rule: IdentifierRule = CIK_RULE,
) -> DataFrame:
    """Scan the zone's live versions that are neither in ``ledger`` nor already scanned by ``rule``.

    Findings are written before the versions are added to the lake's ledger. If a run fails between
    the two writes, a retry rescans those versions without duplicating their findings. Files listed
    as ``is_unreadable`` are left out of the ledger and remain unscanned. Returns this run's findings.
    """
    spark = objects.sparkSession
    rule_name = lit(rule.name)
    stored_ledger = read_ledger(spark, lake)
    imported_entries = stored_ledger.filter(col("rule_name").isNull())
    previous_scans = stored_ledger.filter(coalesce("rule_name", rule_name) == rule_name)

    versions = filter_by_zone(objects, zone)
    scanned = ledger.unionByName(previous_scans, allowMissingColumns=True)
    live_versions = get_live_versions(versions)
    if "is_unreadable" in live_versions.columns:
        live_versions = live_versions.filter(~col("is_unreadable"))
    pending = checkpoint_to_parquet(
        _exclude_known_versions(live_versions.select("version_id"), scanned),
        "pending_scans",
    )
    scan_results = transform_selected_versions(
        versions, pending, partial(object_findings, rule=rule)
    )
    findings = checkpoint(scan_results.withColumn("rule_name", rule_name))

    existing_findings = read_findings(spark, lake).filter(col("rule_name") == rule_name)
    n_findings = write_files(
        _exclude_known_versions(findings, existing_findings),
        _findings_location(lake),
        mode="append",
    )
    scan_metadata = {
        "scanned_at": localtimestamp(),
        "scanner": lit("job"),
        "rule_name": rule_name,
    }
    new_entries = pending.withColumns(scan_metadata).unionByName(
        _exclude_known_versions(ledger, imported_entries), allowMissingColumns=True
    )
    n_entries = write_files(new_entries, _ledger_location(lake), mode="append")
    logger.info(
        "Stored %d findings in %s and %d ledger entries", n_findings, zone, n_entries
    )
    return findings


def _exclude_known_versions(df: DataFrame, known_versions: DataFrame) -> DataFrame:
    version_ids = known_versions.select("version_id").distinct()
    return lookup_join(
        df, version_ids, ["version_id"], spread_by=df.columns, how="left_anti"
    )


def read_findings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the findings from all runs."""
    return read_if_present(spark, _findings_location(lake), _FINDINGS_SCHEMA)


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the lake's scan ledger: imported entries, plus this job's entries with their rule name."""
    return read_if_present(spark, _ledger_location(lake), _LEDGER_SCHEMA)


def _findings_location(lake: Lake) -> str:
    return lake.path("governance", "identifier_findings")


def _ledger_location(lake: Lake) -> str:
    return lake.path("governance", "scan_ledger")
