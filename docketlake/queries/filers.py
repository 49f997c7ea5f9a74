"""Queries for filer name history, entity resolution, relationships and peer groups."""

from pyspark.sql import DataFrame, SparkSession

from docketlake.models import peer_groups
from docketlake.operators import filer_network, history
from docketlake.sources.tables import read_table, read_tables


def filer_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each filer's company names with their effective date ranges."""
    return history.build_filer_name_history(read_table(spark, tables, "filings"))


def cofiler_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of filers connected by shared filings."""
    return filer_network.find_cofiler_groups(read_table(spark, tables, "filings"))


def company_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve company names to identities that are stable across renames and successors."""
    return filer_network.resolve_company_identities(
        read_table(spark, tables, "filings")
    )


def registry_affiliates(spark: SparkSession, tables: str) -> DataFrame:
    """Find registry candidates: filers connected to a registered filer by shared filings."""
    return filer_network.find_registry_affiliates(
        *read_tables(spark, tables, "filings", "filers")
    )


def filer_peer_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster filers into four peer groups by form type distribution."""
    return peer_groups.cluster_filers(read_table(spark, tables, "filings"))
