"""Streaming ingest of filer submissions, producing the same result as the batch ingest."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from docketlake.concurrency import run_concurrently
from docketlake.functions.identifiers import document_name
from docketlake.lake import Lake
from docketlake.operators import ingest, quality
from docketlake.operators.ingest import ANNUAL_REPORTS, SOURCE_ORDER, RecordSelection
from docketlake.operators.joins import prefilter_for_batch
from docketlake.operators.ordering import first_per_key
from docketlake.schemas import FILING_SCHEMA, FILING_COLUMNS, INT, LONG, build_schema
from docketlake.sources.keyed_table import KeyedTable
from docketlake.streaming.runner import StreamRunner
from docketlake.workspace import cached

_SAVED_FILINGS_SCHEMA = build_schema(
    FILING_SCHEMA, company_ord=LONG, page_ord=INT, pos=INT
)


def start_ingest(
    submissions: DataFrame,
    filers: DataFrame,
    history_pages: DataFrame,
    streams: StreamRunner,
    selection: RecordSelection = ANNUAL_REPORTS,
) -> list[StreamingQuery]:
    """Incrementally update the saved filings table from a stream of ``submissions``.

    All of a filer's records come from one document, so each micro-batch can select and validate
    them without state. Only deduplication spans batches, and the target table handles it by
    keeping the first record in source order, regardless of arrival time.
    """
    lake = streams.lake

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_to_quarantine(df: DataFrame, name: str) -> None:
            location = lake.path("quarantine", name, f"micro_batch={batch_id}")
            df.write.mode("overwrite").parquet(location)

        with (
            cached(
                _get_listed_sources(batch_df, filers, selection)
            ) as listed_sources_df,
            cached(
                _with_history_pages(listed_sources_df, history_pages, selection)
            ) as sources_df,
        ):
            fetched_df = ingest.select_fetched_records(sources_df, selection)
            run_concurrently(
                sources_df.sparkSession,
                lambda: _get_saved_filings_table(lake).upsert(
                    quality.filter_valid_filings(fetched_df), batch_id
                ),
                lambda: write_to_quarantine(
                    quality.filter_rejected_filings(fetched_df),
                    "streamed_ingest_invalid",
                ),
                lambda: write_to_quarantine(
                    ingest.source_errors(sources_df), "streamed_source_errors"
                ),
            )

    return [streams.for_each_batch("ingest", submissions, process_batch, "append")]


def _get_listed_sources(
    documents: DataFrame, filers: DataFrame, selection: RecordSelection
) -> DataFrame:
    """Return the sources for filers that have a document in ``documents``."""
    batch_filers_df = filers.join(
        documents, document_name(col("cik")) == col("doc_name"), "left_semi"
    )
    return ingest.list_sources(batch_filers_df, documents, selection)


def _with_history_pages(
    sources_df: DataFrame, history_pages: DataFrame, selection: RecordSelection
) -> DataFrame:
    """Join history pages, prefiltered so only those listed in ``sources_df`` are parsed or shuffled."""
    batch_pages_df = prefilter_for_batch(
        history_pages, col("page_name"), sources_df.select("source_name")
    )
    return ingest.join_history_pages(sources_df, batch_pages_df, selection)


def read_saved_filings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the filings saved from all documents ingested so far."""
    return _get_saved_filings_table(lake).read(spark).select(*FILING_COLUMNS)


def _get_saved_filings_table(lake: Lake) -> KeyedTable:
    location = lake.path("landing", "saved_filings")
    deduplicate = partial(first_per_key, order=SOURCE_ORDER)
    return KeyedTable(
        location, _SAVED_FILINGS_SCHEMA, ("accession_number",), deduplicate
    )
