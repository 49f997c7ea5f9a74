"""Build the whole lake from the fetched JSON in resumable stages."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketlake.functions.identifiers import mask_cik
from docketlake.lake import Lake
from docketlake.operators.curate import Mask
from docketlake.operators.ingest import ANNUAL_REPORTS, RecordSelection
from docketlake.plans import curated_zone, ingest, raw_zone, refined_zone
from docketlake.sources import storage

logger = logging.getLogger(__name__)

RowCounts = dict[str, int]


class ResumeMismatchError(ValueError):
    """Raised when a build is resumed with different parameters than it was started with."""


@dataclass(frozen=True)
class Sources:
    """Input DataFrames and settings for a lake build."""

    filers: DataFrame
    submissions: DataFrame
    history_pages: DataFrame
    tickers: DataFrame
    selection: RecordSelection = ANNUAL_REPORTS
    mask: Mask = mask_cik

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the input DataFrames."""
        return self.filers.sparkSession

    def parameters(self) -> dict[str, str]:
        """Return the record selection and a fingerprint of the masking key.

        The fingerprint is a masked constant, which distinguishes keys without exposing them.
        """
        fingerprint_df = self.spark.sql("SELECT 'mask' AS word").select(
            self.mask(col("word"))
        )
        return {"selection": repr(self.selection), "mask": fingerprint_df.first()[0]}


def _run_ingest_stage(sources: Sources, lake: Lake) -> RowCounts:
    report = ingest.ingest_filings(
        sources.filers,
        sources.submissions,
        sources.history_pages,
        lake,
        sources.selection,
    )
    return {
        "fetched": report.fetched,
        "invalid": report.invalid,
        "duplicate": report.duplicate,
        "saved": report.saved,
    }


def _run_raw_stage(sources: Sources, lake: Lake) -> RowCounts:
    report = raw_zone.land_csv(sources.spark, lake.fetched_csv, lake, replace_all=True)
    return {"raw": report.landed}


def _run_curated_stage(sources: Sources, lake: Lake) -> RowCounts:
    report = curated_zone.curate(
        sources.spark, sources.tickers, lake, mask=sources.mask
    )
    return {"curated": report.rows_written}


def _run_refined_stage(sources: Sources, lake: Lake) -> RowCounts:
    report = refined_zone.refine(sources.spark, lake)
    return {
        "refined_by_company_year": report.company_year_rows,
        "refined_by_year": report.year_rows,
    }


STAGES: dict[str, Callable[[Sources, Lake], RowCounts]] = {
    "ingest": _run_ingest_stage,
    "raw": _run_raw_stage,
    "curated": _run_curated_stage,
    "refined": _run_refined_stage,
}


def build_lake(
    sources: Sources, lake: Lake, resume: bool = False, last_stage: str = "refined"
) -> RowCounts:
    """Run the stages through ``last_stage``, each reading the previous stage's stored output.

    A stage overwrites its entire output and is marked complete only after that output is
    registered. With ``resume``, completed stages are skipped and the first incomplete one reruns
    from scratch, so no stage reads partially written data. The selection and mask must then match
    those of the interrupted run. Returns the row counts of all stages.
    """
    if last_stage not in STAGES:
        raise ValueError(f"Unknown stage {last_stage!r}; the stages are {list(STAGES)}")
    spark = sources.spark
    parameters = sources.parameters()
    completed_stages = get_completed_stages(spark, lake) if resume else {}
    if not completed_stages:
        _write_progress(spark, lake, parameters, completed_stages)
    elif _read_progress(spark, lake)["parameters"] != parameters:
        raise ResumeMismatchError("The stopped build had another selection or mask key")
    for name, run_stage in STAGES.items():
        if name in completed_stages:
            logger.info("Stage %s is complete already", name)
        else:
            completed_stages[name] = run_stage(sources, lake)
            _write_progress(spark, lake, parameters, completed_stages)
        if name == last_stage:
            break
    return {
        label: n_rows
        for counts in completed_stages.values()
        for label, n_rows in counts.items()
    }


def get_completed_stages(spark: SparkSession, lake: Lake) -> dict[str, RowCounts]:
    """Return the latest build's completed stages, or no stages if the progress file is corrupt."""
    return _read_progress(spark, lake).get("stages", {})


def _read_progress(spark: SparkSession, lake: Lake) -> dict:
    location = _progress_location(lake)
    if not storage.exists(spark, location):
        return {}
    try:
        return json.loads(storage.read_text(spark, location))
    except ValueError:
        logger.warning("%s is unreadable; all stages will run", location)
        return {}


def _write_progress(
    spark: SparkSession,
    lake: Lake,
    parameters: dict[str, str],
    stages: dict[str, RowCounts],
) -> None:
    progress_json = json.dumps({"parameters": parameters, "stages": stages}, indent=2)
    storage.write_text(spark, _progress_location(lake), progress_json)


def _progress_location(lake: Lake) -> str:
    return lake.path("control", "build_progress.json")
