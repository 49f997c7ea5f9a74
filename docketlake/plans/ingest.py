"""Jobs that ingest records into the lake and quarantine rejected ones."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketlake.concurrency import run_concurrently
from docketlake.lake import Lake
from docketlake.operators import ingest, quality
from docketlake.operators.ingest import ANNUAL_REPORTS, RecordSelection
from docketlake.schemas import FILING_SCHEMA, FILING_COLUMNS
from docketlake.sources.csv_files import read_csv, write_csv
from docketlake.sources.writing import overwrite_and_reload, write_files
from docketlake.workspace import cached

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts by outcome for an ingest run. Duplicates are not validation failures."""

    saved: int
    invalid: int
    duplicate: int
    failed_sources: int

    @property
    def fetched(self) -> int:
        """Total number of records selected from the sources."""
        return self.saved + self.invalid + self.duplicate


def ingest_filings(
    filers: DataFrame,
    submissions: DataFrame,
    history_pages: DataFrame,
    lake: Lake,
    selection: RecordSelection = ANNUAL_REPORTS,
) -> IngestReport:
    """Overwrite ``lake.fetched_csv`` with registered filers' selected, valid, deduplicated filings.

    Unreadable sources, invalid records and duplicates are quarantined without failing the run.
    All four outputs reuse the cached, parsed sources, and no copy of the unmasked CIKs is left
    outside the lake.
    """
    with (
        cached(
            ingest.build_filer_sources(filers, submissions, history_pages, selection)
        ) as sources,
        cached(
            ingest.classify_records(ingest.select_fetched_records(sources, selection))
        ) as records,
    ):
        report = _write_outcomes(sources, records, lake)
    logger.info("Ingested into %s: %s", lake.fetched_csv, report)
    return report


def _write_outcomes(sources: DataFrame, records: DataFrame, lake: Lake) -> IngestReport:
    accepted, invalid, duplicates = (
        records.filter(col("outcome") == outcome).drop("outcome")
        for outcome in ("saved", "invalid", "duplicate")
    )
    errors = ingest.source_errors(sources)
    quarantine_path = partial(lake.path, "quarantine")
    counts = run_concurrently(
        sources.sparkSession,
        lambda: write_csv(accepted.select(*FILING_COLUMNS), lake.fetched_csv),
        lambda: write_files(invalid, quarantine_path("ingest_invalid")),
        lambda: write_files(
            duplicates.drop("reason"), quarantine_path("ingest_duplicates")
        ),
        lambda: write_files(errors, quarantine_path("source_errors")),
    )
    return IngestReport(*counts)


def read_ingested(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ingested filings. They contain no nulls, so empty fields become empty strings."""
    return read_csv(spark, lake.fetched_csv, FILING_SCHEMA).fillna("")


def validate_filings(filings: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Write the valid records and quarantine the rejected ones in full, with their ``reason``.

    Returns both DataFrames, read back from storage.
    """
    valid, rejected = run_concurrently(
        filings.sparkSession,
        lambda: overwrite_and_reload(
            quality.filter_valid_filings(filings), lake.path("landing", "valid_filings")
        ),
        lambda: overwrite_and_reload(
            quality.filter_rejected_filings(filings), lake.path("quarantine", "filings")
        ),
    )
    return valid, rejected
