"""Jobs that load the curated table by full refresh, batch append or upsert."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from docketlake.concurrency import run_concurrently
from docketlake.functions.dates import strict_date
from docketlake.functions.identifiers import mask_cik
from docketlake.lake import Lake
from docketlake.operators import crawl
from docketlake.operators.curate import (
    Mask,
    to_curated_rows,
    drop_reason,
    get_latest_curated_rows,
    get_latest_records,
    mask_ciks,
    standardise_companies,
    to_typed_rows,
)
from docketlake.operators.joins import lookup_join, apply_bloom_filter
from docketlake.operators.quality import filter_rejected_filings
from docketlake.operators.rollups import COMPANY_YEAR_KEYS
from docketlake.plans.months import in_months, collect_months
from docketlake.plans.quarantine import set_aside
from docketlake.plans.refined_zone import mark_rollups_stale
from docketlake.schemas import (
    CURATED_COLUMNS,
    CURATED_PARTITION_KEYS,
    FETCH_ORDER,
    INT,
    LONG,
    MERGED_VERSION_SCHEMA,
    build_schema,
)
from docketlake.sizing import can_broadcast
from docketlake.sources import storage
from docketlake.sources.catalog import Table
from docketlake.sources.csv_table import CsvTable
from docketlake.sources.small_files import small_file_scan_settings
from docketlake.sources.tables import create_local_dataframe, read_if_present
from docketlake.sources.writing import observe_row_count, write_files
from docketlake.workspace import cached, checkpoint, checkpoint_to_parquet

logger = logging.getLogger(__name__)

_ROWS_PER_WRITER = 5_000_000
# Shuffling this many rows costs less than writing, listing and opening one more file.
_MIN_ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class CurationReport:
    """Input and output row counts for a full refresh."""

    rows_read: int
    rows_written: int


def curate(
    spark: SparkSession,
    tickers: DataFrame,
    lake: Lake,
    source: Table | None = None,
    mask: Mask = mask_cik,
) -> CurationReport:
    """Overwrite the curated table with the cleaned, masked rows of ``source``.

    The source is read by its catalog name and defaults to the lake's raw table. CSV fields are read
    as strings, regardless of the types the crawler inferred. Rows that fail cleaning are quarantined.
    """
    source = source or lake.raw
    if isinstance(source, CsvTable):
        records = crawl.parse_records(
            crawl.csv_rows(source.contents(spark), spread=False)
        )
        reason = when(isnotnull("malformed"), "Wrong number of cells").otherwise(
            drop_reason()
        )
        with cached(records):
            # The first pass populates the cache, so later passes do not reread the files.
            with small_file_scan_settings(spark):
                clustered_by_month = _is_clustered_by_month(records)
            report = _curate_rows(
                records, reason, tickers, lake, mask, clustered_by_month
            )
    else:
        clustered_by_month = bool(source.partition_keys)
        report = _curate_rows(
            source.read(spark), drop_reason(), tickers, lake, mask, clustered_by_month
        )
    logger.info(
        "Curated %s into %s: %s", source.full_name, lake.curated.location, report
    )
    return report


def _is_clustered_by_month(raw: DataFrame) -> bool:
    """Return whether writing one file per input task and month would yield few or large files."""
    month = trunc(strict_date(col("filing_date")), "month").alias("month")
    rows_per_file = (
        raw.select(spark_partition_id().alias("task"), month)
        .groupBy("task", "month")
        .count()
    )
    n_files, n_months, n_rows = rows_per_file.agg(
        count("month"), count_distinct("month"), zeroifnull(F.sum("count"))
    ).first()
    return n_files <= 2 * n_months + n_rows // _MIN_ROWS_PER_FILE


def _curate_rows(
    raw: DataFrame,
    reason: Column,
    tickers: DataFrame,
    lake: Lake,
    mask: Mask,
    clustered_by_month: bool,
) -> CurationReport:
    rejected = raw.withColumn("reason", reason).filter(isnotnull("reason"))
    observed, get_rows_read = observe_row_count(raw)
    rows_written, _ = run_concurrently(
        raw.sparkSession,
        lambda: replace_curated(observed, tickers, lake, mask, clustered_by_month),
        lambda: set_aside(rejected, lake, "uncurated_records"),
    )
    return CurationReport(
        get_rows_read() if rows_written else raw.count(), rows_written
    )


def replace_curated(
    raw: DataFrame,
    tickers: DataFrame,
    lake: Lake,
    mask: Mask = mask_cik,
    clustered_by_month: bool = False,
) -> int:
    """Overwrite the curated table with the curated rows of ``raw`` and return the row count.

    Input that is ``clustered_by_month`` needs no shuffle, unless the ticker join repartitions it.
    Masking runs after any shuffle, since a masked value is as large as the rest of its row and does
    not compress. Previously merged rows are first copied to quarantine, as ``raw`` may lack them.
    """
    df = standardise_companies(to_typed_rows(raw), tickers)
    if not (clustered_by_month and can_broadcast(tickers)):
        df = lake.curated.distribute(df)
    spark = raw.sparkSession
    mark_rollups_stale(spark, lake)
    if storage.exists(spark, lake.merged_versions):
        _archive_merge_state(spark, lake)
    return lake.curated.overwrite(mask_ciks(df, mask), distributed=True)


def _archive_merge_state(spark: SparkSession, lake: Lake) -> None:
    """Back up the merged rows to quarantine before clearing the log of merged versions."""
    versions = read_if_present(spark, lake.merged_versions, MERGED_VERSION_SCHEMA)
    if versions.isEmpty():
        return
    existing = read_if_present(spark, lake.curated.location, lake.curated.schema)
    merged = existing.join(versions, "accession_number", "left_semi")
    reason = lit("Replaced by a full curation")
    if n_rows := set_aside(
        merged.withColumn("reason", reason), lake, "replaced_merges"
    ):
        logger.warning(
            "Replacing %d merged rows; merge again what the raw zone lacks", n_rows
        )
    write_files(
        create_local_dataframe(spark, [], MERGED_VERSION_SCHEMA), lake.merged_versions
    )


def append_batches(
    filings: DataFrame, tickers: DataFrame, lake: Lake, mask: Mask = mask_cik
) -> int:
    """Append batches to the curated table, each in its own files as if loaded separately.

    All batches share a single write. Each gets dedicated writer tasks in proportion to its size.
    """
    spark = filings.sparkSession
    writer_assignments, n_writers = [], 0
    for batch_id, n_rows in filings.groupBy("batch_id").count().toLocalIterator():
        n_batch_writers = math.ceil(n_rows / _ROWS_PER_WRITER)
        writer_assignments.append((batch_id, n_writers, n_batch_writers))
        n_writers += n_batch_writers
    # Include the input partition ID in the salt so that duplicates also spread across writers.
    salted = filings.withColumn("draw", F.hash("record_id", spark_partition_id()))
    df = lookup_join(
        to_curated_rows(salted, tickers, mask, keep=["batch_id", "draw"]),
        create_local_dataframe(
            spark,
            writer_assignments,
            build_schema(batch_id=LONG, first_writer=INT, share=INT),
        ),
        ["batch_id"],
        spread_by=["draw"],
    )
    writer_id = col("first_writer") + pmod("draw", "share")
    repartitioned = df.repartitionById(max(n_writers, 1), writer_id)
    mark_rollups_stale(spark, lake)
    return lake.curated.append(repartitioned, distributed=True)


def merge_batch(
    filings: DataFrame, tickers: DataFrame, lake: Lake, mask: Mask = mask_cik
) -> int:
    """Upsert valid records into the curated table and quarantine the rest with a rejection reason.

    The latest record for each accession number replaces its existing rows, unless a newer version
    was already merged. Only affected monthly partitions are rewritten. The merge is idempotent,
    and rerunning it completes an interrupted merge. Returns the number of rows written.
    """
    spark, table = filings.sparkSession, lake.curated
    if not table.exists(spark) and not storage.exists(spark, lake.merged_versions):
        return _merge_first_batch(filings, tickers, lake, mask)

    incoming, _ = run_concurrently(
        spark,
        lambda: _accept_latest_versions(
            get_latest_curated_rows(filings, tickers, mask), filings, lake
        ),
        lambda: set_aside(filter_rejected_filings(filings), lake, "unmerged_records"),
    )
    if not table.exists(spark):
        mark_rollups_stale(spark, lake)
        return table.overwrite(incoming)

    existing = table.read_stored(spark)
    superseded, upserts = _compute_row_changes(existing, incoming)
    key_columns = [*COMPANY_YEAR_KEYS, *table.partition_keys]
    changed_keys = checkpoint(
        superseded.select(key_columns).union(upserts.select(key_columns)).distinct()
    )
    affected_months = collect_months(changed_keys)
    if not affected_months:
        table.register(spark)
        return 0

    # Mark changed groups stale first, so the next refresh picks them up even if this job fails.
    write_files(
        changed_keys.select(*COMPANY_YEAR_KEYS), lake.stale_groups, mode="append"
    )
    retained = existing.filter(in_months(affected_months)).join(
        upserts, "accession_number", "left_anti"
    )
    row_counts = table.overwrite_partitions(retained.unionByName(upserts))
    written_months = {(int(year), int(month)) for year, month in row_counts}
    table.empty_partitions(spark, sorted(affected_months - written_months))
    logger.info(
        "Rewrote %d months of %s: %d rows",
        len(affected_months),
        table.location,
        row_counts.total(),
    )
    return row_counts.total()


def _merge_first_batch(
    filings: DataFrame, tickers: DataFrame, lake: Lake, mask: Mask
) -> int:
    """Run the initial load, masking on write. With no rows to compare, staging is unnecessary."""
    spark = filings.sparkSession
    latest, *_ = run_concurrently(
        spark,
        lambda: get_latest_curated_rows(filings, tickers, mask, keep=["cik"]).drop(
            "cik_masked"
        ),
        lambda: _record_merged_versions(
            get_latest_records(filings, MERGED_VERSION_SCHEMA.names), lake
        ),
        lambda: set_aside(filter_rejected_filings(filings), lake, "unmerged_records"),
    )
    mark_rollups_stale(spark, lake)
    repartitioned = lake.curated.distribute(latest)
    return lake.curated.overwrite(mask_ciks(repartitioned, mask), distributed=True)


def _record_merged_versions(records: DataFrame, lake: Lake) -> None:
    write_files(
        records.select(*MERGED_VERSION_SCHEMA.names),
        lake.merged_versions,
        mode="append",
    )


def _prefilter_by_accession(batch: DataFrame, df: DataFrame) -> DataFrame:
    """Prune ``df`` before a join, using a Bloom filter on the accession numbers in ``batch``.

    False positives may remain. Input that is small enough to broadcast is returned unfiltered.
    """
    if can_broadcast(df):
        return df
    key_hash = xxhash64("accession_number")
    return apply_bloom_filter(df, key_hash, batch.select(key_hash))


def _accept_latest_versions(
    latest: DataFrame, batch: DataFrame, lake: Lake
) -> DataFrame:
    """Return the curated rows at least as new as any merged version, and record them as merged."""
    version = struct(*FETCH_ORDER)
    merge_log = read_if_present(
        latest.sparkSession, lake.merged_versions, MERGED_VERSION_SCHEMA
    )
    merged_versions = _prefilter_by_accession(batch, merge_log)
    max_versions = merged_versions.groupBy("accession_number").agg(
        F.max(version).alias("merged")
    )
    accepted = checkpoint_to_parquet(
        latest.join(max_versions, "accession_number", "left").filter(
            isnull("merged") | (col("merged") <= version)
        ),
        "incoming",
    )
    _record_merged_versions(accepted.filter(~version.eqNullSafe(col("merged"))), lake)
    return accepted.select(*CURATED_COLUMNS)


def _compute_row_changes(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the group and partition keys of superseded rows, and the new or changed incoming rows.

    A correction can move a filing to any month, so all partitions are scanned, but only once.
    Rows are compared by hash rather than by their wide columns.
    """
    row_hash = xxhash64(*CURATED_COLUMNS).alias("content")
    key_columns = (*COMPANY_YEAR_KEYS, *CURATED_PARTITION_KEYS)
    incoming_hashes = incoming.select("accession_number", row_hash.alias("offered"))
    existing_hashes = _prefilter_by_accession(incoming, existing).select(
        "accession_number", *key_columns, row_hash
    )
    matched = checkpoint_to_parquet(
        existing_hashes.join(incoming_hashes, "accession_number"), "merge_rivals"
    )
    unchanged = (
        matched.groupBy("accession_number")
        .agg(expr("count(*) = 1 AND every(content = offered)").alias("is_settled"))
        .filter("is_settled")
    )
    superseded, upserts = (
        df.join(unchanged, "accession_number", "anti") for df in (matched, incoming)
    )
    return superseded, checkpoint_to_parquet(upserts, "entering")
