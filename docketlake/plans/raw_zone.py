"""Jobs that load the raw zone."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, substring

from docketlake.concurrency import run_concurrently
from docketlake.lake import Lake
from docketlake.operators.curate import raw_rows, filter_undated_rows
from docketlake.plans.quarantine import set_aside
from docketlake.schemas import FILING_SCHEMA, RAW_PARTITION_KEYS
from docketlake.sources import storage
from docketlake.sources.csv_files import read_csv
from docketlake.sources.small_files import write_mounted_files
from docketlake.workspace import cached

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """Counts of rows written to each (year, month) partition and of rows quarantined."""

    rows_per_month: dict[tuple[str, str], int]
    set_aside: int

    @property
    def landed(self) -> int:
        """Total number of rows written across all partitions."""
        return sum(self.rows_per_month.values())


def land_filings(
    filings: DataFrame, lake: Lake, replace_all: bool = False
) -> LandingReport:
    """Load records into the raw table, partitioned by filing month, and quarantine undated ones.

    Affected partitions are overwritten rather than merged, so the load is idempotent. Other
    partitions are preserved unless ``replace_all`` is set.
    """
    undated = filter_undated_rows(filings).withColumn("reason", lit("No date"))
    rows_per_month, n_undated = run_concurrently(
        filings.sparkSession,
        lambda: lake.raw.overwrite_partitions(
            raw_rows(filings), keep_others=not replace_all
        ),
        lambda: set_aside(undated, lake, "undated_filings"),
    )
    report = LandingReport(dict(sorted(rows_per_month.items())), n_undated)
    for (year, month), n_rows in report.rows_per_month.items():
        logger.info("Landed %d rows in %s-%s", n_rows, year, month)
    logger.info(
        "Landed %d rows and set aside %d without a date", report.landed, n_undated
    )
    return report


def land_csv(
    spark: SparkSession, csv_location: str, lake: Lake, replace_all: bool = False
) -> LandingReport:
    """Run ``land_filings`` on a CSV with a header row and the seven filing columns."""
    return land_filings(read_csv(spark, csv_location, FILING_SCHEMA), lake, replace_all)


def write_raw_files(files: DataFrame, lake: Lake) -> None:
    """Write each non-empty ``content_text``, byte for byte, as a file in its raw partition.

    The files get new names and are not registered in the catalog until the crawler runs.
    """
    non_empty_files = files.filter(col("content_text") != "")
    if mount_path := storage.mounted_path(files.sparkSession, lake.raw.location):
        write_mounted_files(non_empty_files, RAW_PARTITION_KEYS, mount_path)
    else:
        _write_texts(non_empty_files, lake)


def _write_texts(files: DataFrame, lake: Lake) -> None:
    """Write each file's exact content using Spark's text writer.

    Spark always appends a line separator, so the content's last character is used as ``lineSep``.
    """
    text = col("content_text")
    split_texts = files.select(
        substring(text, -1, 1).alias("ending"),
        left(text, length(text) - 1).alias("body"),
        *RAW_PARTITION_KEYS,
    )
    with cached(lake.raw.distribute(split_texts)) as texts:
        for line_sep in {
            "\n",
            *(row[0] for row in texts.select("ending").distinct().collect()),
        }:
            bodies = texts.filter(col("ending") == line_sep).drop("ending")
            writer = bodies.write.mode("append").partitionBy(*RAW_PARTITION_KEYS)
            writer.option("maxRecordsPerFile", 1).text(
                lake.raw.location, lineSep=line_sep
            )
