"""Streaming jobs over fetched filing records. Each ``start_`` function has a matching ``read_``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from docketlake import schemas
from docketlake.functions import validation
from docketlake.functions.dates import lenient_date
from docketlake.lake import Lake
from docketlake.operators import quality, rollups
from docketlake.operators.curate import mask_ciks, standardise_companies, to_typed_rows
from docketlake.operators.joins import prefilter_for_batch
from docketlake.operators.ordering import last_per_key
from docketlake.schemas import (
    DATE,
    FETCH_ORDER,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from docketlake.sizing import can_broadcast
from docketlake.sources.keyed_table import KeyedTable
from docketlake.sources.tables import read_if_present
from docketlake.streaming.runner import StreamRunner
from docketlake.workspace import cached

_LANDING_SCHEMA = build_schema(schemas.INPUT_TABLE_SCHEMAS["filings"], fetch_date=DATE)
_LATEST_FILINGS_SCHEMA = build_schema(
    accession_number=STRING,
    record_id=LONG,
    company=STRING,
    form_type=STRING,
    filing_date=DATE,
    primary_document=STRING,
    n_records=LONG,
    fetched_at=TIMESTAMP_NTZ,
)
_FETCH_QUALITY_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ, n_rows=LONG, n_invalid=LONG
)


def start_landing(filings: DataFrame, streams: StreamRunner) -> list[StreamingQuery]:
    """Append raw records, partitioned by fetch date, without validation or deduplication."""
    landing_df = filings.withColumn("fetch_date", col("fetched_at").cast("date"))
    return [
        streams.append(
            "landing", landing_df, _get_landing_location(streams.lake), ["fetch_date"]
        )
    ]


def read_landing(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return all raw records in the landing table."""
    return spark.read.schema(_LANDING_SCHEMA).parquet(_get_landing_location(lake))


def _get_landing_location(lake: Lake) -> str:
    return lake.path("landing", "records")


def start_curation(
    filings: DataFrame, tickers: DataFrame, streams: StreamRunner
) -> list[StreamingQuery]:
    """Write curated, masked rows to ``lake.streamed``, deduplicated by ``record_id``.

    Each micro-batch has its own partition within each month, which is overwritten on replay.
    """
    table = streams.lake.streamed

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with cached(to_typed_rows(records)) as typed_df:
            standardised_df = standardise_companies(
                typed_df, _filter_tickers_for_batch(typed_df, tickers)
            )
            partitioned_df = table.distribute(
                standardised_df.withColumn("micro_batch", lit(batch_id).cast(LONG))
            )
            table.overwrite_partitions(
                mask_ciks(partitioned_df, streams.mask), distributed=True
            )

    records = filings.select("record_id", *schemas.FILING_COLUMNS).dropDuplicates(
        ["record_id"]
    )
    return [streams.for_each_batch("curation", records, process_batch, "append")]


def read_curated_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the rows written by ``start_curation``."""
    return read_if_present(spark, lake.streamed.location, lake.streamed.schema).drop(
        "micro_batch"
    )


def _filter_tickers_for_batch(batch_df: DataFrame, tickers: DataFrame) -> DataFrame:
    if can_broadcast(tickers):
        return tickers
    return prefilter_for_batch(tickers, col("company"), batch_df.select("company"))


def start_latest_filings(
    filings: DataFrame, streams: StreamRunner
) -> list[StreamingQuery]:
    """Upsert each filing's latest valid record and quarantine invalid records with a reason.

    State holds only record IDs. The target table resolves which record is the latest.
    """
    records = (
        quality.filter_valid_filings(filings)
        .withColumn("filing_date", lenient_date(col("filing_date")))
        .withColumn("n_records", lit(1))
        .select(*_LATEST_FILINGS_SCHEMA.names)
        .dropDuplicates(["record_id"])
    )
    upsert_batch = _get_latest_filings_table(streams.lake).upsert
    quarantine_location = streams.lake.path("quarantine", "streamed_filings")
    return [
        streams.for_each_batch("latest_filings", records, upsert_batch, "append"),
        streams.append(
            "rejected_filings",
            quality.filter_rejected_filings(filings),
            quarantine_location,
        ),
    ]


def read_latest_filings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the latest record and the record count for each accession number."""
    return _get_latest_filings_table(lake).read(spark).drop("fetched_at")


def _get_latest_filings_table(lake: Lake) -> KeyedTable:
    location = lake.path("curated", "latest_filings")
    return KeyedTable(
        location,
        _LATEST_FILINGS_SCHEMA,
        ("accession_number",),
        _get_latest_with_record_count,
    )


def _get_latest_with_record_count(
    records: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    latest_df = last_per_key(
        records, key, FETCH_ORDER, F.sum("n_records").alias("total")
    )
    return latest_df.withColumn("n_records", col("total"))


def start_rollup(
    filings: DataFrame, tickers: DataFrame, streams: StreamRunner
) -> list[StreamingQuery]:
    """Incrementally update the company-year rollup.

    The stream is stateless: each micro-batch writes partial counts and dates that the table merges.
    """

    def process_batch(records: DataFrame, batch_id: int) -> None:
        batch_tickers_df = _filter_tickers_for_batch(records, tickers)
        aggregates_df = rollups.aggregate_by_company_year(
            to_typed_rows(records), batch_tickers_df
        )
        _get_rollup_table(streams.lake).upsert(aggregates_df, batch_id)

    records = filings.select("company", "filing_date", "filing_year")
    return [streams.for_each_batch("rollup", records, process_batch, "append")]


def read_rollup(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the company-year rollup of all records processed so far."""
    return _get_rollup_table(lake).read(spark)


def _get_rollup_table(lake: Lake) -> KeyedTable:
    location = lake.path("refined", "live_filings_by_company_year")
    schema = schemas.COMPANY_YEAR_ROLLUP_SCHEMA
    return KeyedTable(
        location, schema, rollups.COMPANY_YEAR_KEYS, rollups.combine_tallies
    )


def start_fetch_quality(
    filings: DataFrame, streams: StreamRunner
) -> list[StreamingQuery]:
    """Count records and validation failures in hourly windows of ``fetched_at``."""
    hourly_df = (
        filings.groupBy(window("fetched_at", "1 hour"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~validation.is_valid()).alias("n_invalid"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    return [
        streams.for_each_batch(
            "fetch_quality", hourly_df, _get_fetch_quality_table(streams.lake).upsert
        )
    ]


def read_fetch_quality(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the validation failure rate for each hour that has records."""
    hourly_df = _get_fetch_quality_table(lake).read(spark)
    return hourly_df.withColumn("invalid_share", col("n_invalid") / col("n_rows"))


def _get_fetch_quality_table(lake: Lake) -> KeyedTable:
    return KeyedTable(
        lake.path("governance", "fetch_quality"), _FETCH_QUALITY_SCHEMA, ("hour_start",)
    )
