"""Queries for data masking, sensitive data scans and scan findings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketlake.models import triage
from docketlake.operators import curate, findings, masking, objects, rollups, scanning
from docketlake.plans import classification, curated_zone
from docketlake.queries.inputs import (
    curated_filings,
    register_filings_as_raw_table,
    create_lake,
    load_typed_filings,
)
from docketlake.sources.tables import read_table, read_tables

# Insecure placeholder. Load production keys from a secret store.
EXAMPLE_MASK_KEY = b"example-mask-key"


def mask_leak_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report masked filer IDs recoverable from accession numbers or the registry, per year."""
    masked = curate.mask_ciks(load_typed_filings(spark, tables))
    return masking.audit_mask_leaks(masked, read_table(spark, tables, "filers"))


def rekey_cik_masks(
    spark: SparkSession, tables: str, key: bytes = EXAMPLE_MASK_KEY
) -> DataFrame:
    """Write the curated table with keyed masks and return the unkeyed-to-keyed mask mapping.

    The mapping is not stored because it makes the new masks as easy to reverse as the old ones.
    """
    lake = create_lake(spark)
    raw_table = register_filings_as_raw_table(lake, tables)
    keyed_mask = masking.create_keyed_mask(spark, key)
    curated_zone.curate(
        spark, read_table(spark, tables, "tickers"), lake, raw_table, keyed_mask
    )
    return masking.build_mask_mapping(raw_table.read(spark), keyed_mask)


def classify_raw_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Scan previously unscanned raw objects and return one finding per match."""
    inputs = read_tables(spark, tables, "lake_objects", "scan_ledger")
    scan_findings = classification.classify_zone(
        *inputs, create_lake(spark), zone="raw"
    )
    return scan_findings.select("version_id", "object_path", "occurrences")


def scan_text_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Find unmasked filer IDs and their positions in the text of all stored object versions."""
    return scanning.find_text_matches(read_table(spark, tables, "lake_objects"))


def scan_table_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Find cells in the filing records that contain an unmasked filer ID."""
    return scanning.find_cell_matches(read_table(spark, tables, "filings"), "record_id")


def scan_builtin_sensitive_types(spark: SparkSession, tables: str) -> DataFrame:
    """Scan each live text object for financial data, personal data and credentials."""
    return scanning.scan_sensitive_data(read_table(spark, tables, "lake_objects"))


def scan_uploaded_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Find live, manually uploaded files containing financial data, personal data or credentials."""
    results = scanning.scan_sensitive_data(
        read_table(spark, tables, "uploaded_objects")
    )
    return results.filter("is_sensitive").drop("is_sensitive")


def audit_identifier_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Audit string columns in the raw, curated and refined zones for disallowed identifiers."""
    curated = curated_filings(spark, tables)
    zones = {
        "raw": read_table(spark, tables, "filings"),
        "curated": curated,
        "refined": rollups.aggregate_by_company_year(curated),
    }
    return scanning.audit_exposure(zones)


def exposed_filers(spark: SparkSession, tables: str) -> DataFrame:
    """Find registered filers whose unmasked ID appears in live objects outside the raw zone."""
    return scanning.find_exposed_filers(
        *read_tables(spark, tables, "lake_objects", "filers")
    )


def unscanned_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Find live objects whose current version has never been scanned."""
    return objects.unscanned_objects(
        *read_tables(spark, tables, "lake_objects", "scan_ledger")
    )


def scan_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute scan coverage of live objects per zone, with the size and age of the backlog."""
    return objects.compute_scan_coverage(
        *read_tables(spark, tables, "lake_objects", "scan_ledger")
    )


def sample_discovery_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Return a reproducible 10% random sample of the live objects."""
    return objects.sample_live_objects(read_table(spark, tables, "lake_objects"))


def suppress_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return all findings, marking expected policy findings on the curated zone as archived."""
    return findings.suppress_findings(read_table(spark, tables, "findings"))


def consolidate_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Group findings by object and type, and report whether the flagged content is still present."""
    return findings.consolidate_findings(
        *read_tables(spark, tables, "findings", "lake_objects")
    )


def triage_findings(
    spark: SparkSession, tables: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Use earlier verdicts to score how likely findings on or after ``cutoff`` are to need action."""
    return triage.score_findings(
        *read_tables(spark, tables, "findings", "lake_objects"), cutoff
    )
