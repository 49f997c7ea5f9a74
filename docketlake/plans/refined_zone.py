"""Jobs that publish the refined rollups. The refined zone contains no identifier columns."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, zeroifnull

from docketlake.concurrency import run_concurrently
from docketlake.lake import Lake
from docketlake.operators import rollups
from docketlake.sources import storage
from docketlake.sources.tables import read_if_present
from docketlake.sources.writing import write_files
from docketlake.workspace import checkpoint

logger = logging.getLogger(__name__)

# State that allows an incremental refresh: both rollups are complete and match the curated table,
# except for the groups recorded as stale.
_REFRESHABLE = "refreshable"


@dataclass(frozen=True)
class RefinementReport:
    """Row counts for the curated input and for each rollup."""

    rows_read: int
    company_year_rows: int
    year_rows: int


def refine(spark: SparkSession, lake: Lake) -> RefinementReport:
    """Rebuild both rollups with one scan of the curated table."""
    return _publish_rollups(
        rollups.aggregate_by_company_year(lake.curated.read(spark)), lake
    )


def _publish_rollups(company_years: DataFrame, lake: Lake) -> RefinementReport:
    spark = company_years.sparkSession
    company_years = checkpoint(company_years)
    mark_rollups_stale(spark, lake)
    sorted_company_years = company_years.orderBy(*rollups.COMPANY_YEAR_KEYS)
    counts = run_concurrently(
        spark,
        lambda: company_years.agg(zeroifnull(F.sum("total_filings"))).first()[0],
        lambda: lake.by_company_year.overwrite(sorted_company_years),
        lambda: publish_year_rollup(company_years, lake),
    )
    storage.write_text(spark, _rollup_state_location(lake), _REFRESHABLE)
    report = RefinementReport(*counts)
    logger.info("Published the rollups in %s: %s", lake.path("refined"), report)
    return report


def publish_year_rollup(company_years: DataFrame, lake: Lake) -> int:
    """Aggregate the company-year rollup by year and overwrite the yearly table."""
    year_rollup = rollups.filings_by_year(company_years)
    return lake.by_year.overwrite(year_rollup.orderBy(asc_nulls_last("filing_year")))


def read_year_rollup(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the yearly table and sort it by year, since file reads do not guarantee row order."""
    return lake.by_year.read(spark).orderBy(asc_nulls_last("filing_year"))


def refresh_rollups(spark: SparkSession, lake: Lake) -> DataFrame:
    """Sync the stored rollups with the curated table after any number of merges.

    Only the groups affected by the merges are recomputed, unless the rollups are missing,
    incomplete or older than the last full curation. Returns the company-years that changed.
    """
    table = lake.by_company_year
    stored_rollup = read_if_present(spark, table.location, table.schema)
    stale_groups = read_if_present(
        spark,
        lake.stale_groups,
        stored_rollup.select(*rollups.COMPANY_YEAR_KEYS).schema,
    )
    state_location = _rollup_state_location(lake)
    state = (
        storage.read_text(spark, state_location)
        if storage.exists(spark, state_location)
        else ""
    )
    refresh_groups = stale_groups if state == _REFRESHABLE else None
    changes = checkpoint(
        rollups.compute_rollup_changes(
            stored_rollup, lake.curated.read_stored(spark), refresh_groups
        )
    )
    if refresh_groups is None or not changes.isEmpty():
        _publish_rollups(rollups.apply_rollup_changes(stored_rollup, changes), lake)
    write_files(stale_groups.limit(0), lake.stale_groups)
    return changes


def mark_rollups_stale(spark: SparkSession, lake: Lake) -> None:
    """Force a full recompute on the next refresh. Call before changes that record no stale groups."""
    if storage.exists(spark, _rollup_state_location(lake)):
        storage.write_text(spark, _rollup_state_location(lake), "")


def _rollup_state_location(lake: Lake) -> str:
    return lake.path("control", "rollup_state.txt")
