"""Build filing records from the filer registry and the fetched JSON responses.

The steps run in a fixed order: filter by form type, apply the per-filer limit, validate,
deduplicate. As a result, invalid and duplicate records count towards the filer's limit, and an
invalid record never displaces a valid one with the same accession number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from docketlake.forms import ANNUAL_REPORT
from docketlake.functions import validation
from docketlake.functions.dates import year_prefix
from docketlake.functions.identifiers import document_name
from docketlake.functions.json_pages import (
    LISTED_FIELDS,
    extract_page_records,
    parse_payload,
    payload_body,
    payload_error,
)
from docketlake.functions.text import empty_if_null
from docketlake.operators.joins import lookup_join
from docketlake.operators.ordering import first_per_key, flag_first, top_per_key
from docketlake.schemas import DOCUMENT_JSON_SCHEMA, PAGE_JSON_SCHEMA
from docketlake.sizing import repartition_small_text_table

# Sort by registry order, then page (0 for the document, then history pages as listed), then position.
SOURCE_ORDER = ("company_ord", "page_ord", "pos")
OUTCOMES = ("invalid", "duplicate", "saved")

_FILER_COLUMNS = ("company_ord", "company", "cik")


@dataclass(frozen=True)
class RecordSelection:
    """Form type filter and per-filer limit for fetched records. None disables a restriction."""

    form_types: tuple[str, ...] | None = (ANNUAL_REPORT,)
    max_per_filer: int | None = 10

    def within_page(self, records: Column) -> Column:
        """Apply the filter and limit to a page's records before the shuffle.

        This is safe because a filer's first n records are all among the first n of their pages.
        """
        if self.form_types is not None:
            records = F.filter(
                records, lambda record: record["form_type"].isin(*self.form_types)
            )
        if self.max_per_filer is not None:
            records = F.slice(records, 1, self.max_per_filer)
        return records


ANNUAL_REPORTS = RecordSelection()
FULL_HISTORY = RecordSelection(form_types=None, max_per_filer=None)
NO_RECORDS = RecordSelection(form_types=None, max_per_filer=0)


def list_sources(
    filers: DataFrame, submissions: DataFrame, selection: RecordSelection
) -> DataFrame:
    """Return one row per registered filer's document (``page_ord`` 0) and per page it lists.

    On document rows, the ``document`` struct holds the ``error_kind`` and selected ``records``.
    """
    parsed = col("parsed")
    filings = payload_body(parsed)["filings"]
    documents = _parse_responses(submissions, DOCUMENT_JSON_SCHEMA).select(
        "doc_name",
        _response_struct(parsed, filings["recent"], selection).alias("document"),
        filings["files"]["name"].alias("page_names"),
    )
    expected_documents = filers.select(
        *_FILER_COLUMNS, document_name(col("cik")).alias("doc_name")
    )
    source_names = concat(array("doc_name"), coalesce("page_names", array()))
    return (
        lookup_join(
            expected_documents, documents, ["doc_name"], spread_by=["company_ord"]
        )
        .select(
            *_FILER_COLUMNS,
            "document",
            posexplode(source_names).alias("page_ord", "source_name"),
        )
        .withColumn("document", when(col("page_ord") == 0, col("document")))
    )


def join_history_pages(
    sources: DataFrame, history_pages: DataFrame, selection: RecordSelection
) -> DataFrame:
    """Add ``records`` to each row from ``list_sources``, or an ``error_kind`` if it failed.

    Each page is parsed once, before the join, regardless of how often it is listed. Rows for
    frequently listed pages and null page names are spread across tasks to avoid skew.
    """
    parsed = col("parsed")
    pages = _parse_responses(history_pages, PAGE_JSON_SCHEMA).select(
        col("page_name").alias("source_name"),
        _response_struct(parsed, payload_body(parsed), selection).alias("page"),
    )
    response = when(col("page_ord") == 0, col("document")).otherwise(col("page"))
    error_kind = (
        when(col("source_name").isNull(), "unnamed")
        .when(response.isNull(), "missing")
        .otherwise(response["error_kind"])
    )
    return lookup_join(
        sources, pages, ["source_name"], ["company_ord", "page_ord"]
    ).select(
        *_FILER_COLUMNS,
        "page_ord",
        "source_name",
        error_kind.alias("error_kind"),
        response["records"].alias("records"),
    )


def _parse_responses(responses: DataFrame, schema: StructType) -> DataFrame:
    return repartition_small_text_table(responses).withColumn(
        "parsed", parse_payload(col("payload"), schema)
    )


def _response_struct(
    parsed: Column, page: Column, selection: RecordSelection
) -> Column:
    records = selection.within_page(extract_page_records(page))
    return struct(payload_error(parsed).alias("error_kind"), records.alias("records"))


def build_filer_sources(
    filers: DataFrame,
    submissions: DataFrame,
    history_pages: DataFrame,
    selection: RecordSelection,
) -> DataFrame:
    """Return all sources of the registered filers, each with its records or ``error_kind``."""
    sources = list_sources(filers, submissions, selection)
    return join_history_pages(sources, history_pages, selection)


def source_errors(sources: DataFrame) -> DataFrame:
    """Return documents and pages that could not be read: 'unnamed', 'missing' or 'unparsable'."""
    return sources.filter(col("error_kind").isNotNull()).select(
        "company_ord", "page_ord", "company", "source_name", "error_kind"
    )


def find_unreferenced_sources(
    filers: DataFrame, submissions: DataFrame, history_pages: DataFrame
) -> DataFrame:
    """Find responses that are never ingested: unregistered filers' documents and unlisted pages."""
    join_keys = ["source_kind", "source_name"]
    source_kind = when(col("page_ord") == 0, "document").otherwise("page")
    referenced = list_sources(filers, submissions, NO_RECORDS).withColumn(
        "source_kind", source_kind
    )
    documents = submissions.select(lit("document"), "doc_name", "fetched_at")
    pages = history_pages.select(lit("page"), "page_name", "fetched_at")
    fetched = documents.union(pages).toDF(*join_keys, "fetched_at")
    return fetched.join(referenced.select(join_keys).distinct(), join_keys, "left_anti")


def explode_source_records(sources: DataFrame) -> DataFrame:
    """Explode to one row per record with its source order. Name and CIK come from the registry."""
    records = sources.select(*_FILER_COLUMNS, "page_ord", inline("records"))
    record_columns = (
        empty_if_null(col(name)).alias(name) for name in LISTED_FIELDS.values()
    )
    return records.select(*SOURCE_ORDER, "company", "cik", *record_columns)


def select_fetched_records(sources: DataFrame, selection: RecordSelection) -> DataFrame:
    """Return each filer's selected, unvalidated records: source order and seven filing columns."""
    records = explode_source_records(sources).withColumn(
        "filing_year", year_prefix(col("filing_date"))
    )
    if selection.max_per_filer is None:
        return records
    order_by = ["page_ord", "pos"]
    return top_per_key(
        records, ["company_ord"], order_by, selection.max_per_filer, "_n"
    ).drop("_n")


def dedup_valid_records(records: DataFrame) -> DataFrame:
    """Keep the first valid record per accession number, across all filers."""
    return first_per_key(
        records.filter(validation.is_valid()), ["accession_number"], SOURCE_ORDER
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Add a validation ``reason`` and an ``outcome`` to each fetched record."""
    validated = records.withColumn("reason", validation.reason())
    outcome = (
        when(col("reason") != validation.VALID, "invalid")
        .when(col("is_first"), "saved")
        .otherwise("duplicate")
    )
    flagged = flag_first(
        validated, ["accession_number", "reason"], SOURCE_ORDER, "is_first"
    )
    return flagged.withColumn("outcome", outcome).drop("is_first")


def get_skipped_records(classified: DataFrame) -> DataFrame:
    """Return invalid and duplicate records with their source position and why they were skipped."""
    reason = when(col("outcome") == "invalid", col("reason")).alias("reason")
    return classified.filter(col("outcome") != "saved").select(
        *SOURCE_ORDER, "company", "accession_number", "outcome", reason
    )


def count_outcomes(classified: DataFrame, *keys: str) -> DataFrame:
    """Count records in total (``fetched``) and per outcome, grouped by ``keys`` if given."""
    outcome_counts = (count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    return classified.groupBy(*keys).agg(count("*").alias("fetched"), *outcome_counts)


def filer_ingest_counts(filers: DataFrame, classified: DataFrame) -> DataFrame:
    """Return outcome counts for every registry row, with zeros where nothing was fetched."""
    return filers.join(
        count_outcomes(classified, "company_ord"), "company_ord", "left"
    ).select(
        "company_ord",
        "company",
        zeroifnull("fetched").alias("fetched"),
        zeroifnull("invalid").alias("n_invalid"),
        zeroifnull("duplicate").alias("n_duplicate"),
        zeroifnull("saved").alias("accepted"),
    )


def preview_saved_records(saved_records: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` saved records in source order, numbered from 1, as a spot check."""
    preview_columns = ("company", "filing_date", "form_type")
    first_records = saved_records.orderBy(*SOURCE_ORDER).limit(n)
    sorted_records = first_records.agg(
        sort_array(collect_list(struct(*SOURCE_ORDER, *preview_columns))).alias("all")
    )
    return sorted_records.select(posexplode("all").alias("index", "record")).select(
        (col("index") + 1).alias("row_no"),
        *(f"record.{name}" for name in preview_columns),
    )


def find_filings_to_backfill(history: DataFrame, filings: DataFrame) -> DataFrame:
    """Find filings in the source ``history`` for which no run has ingested a valid record.

    Both sides are reduced to one row per accession number before the join.
    """
    has_valid_accession = validation.check_accession().passes
    source_filings = history.filter(has_valid_accession).select(
        "accession_number", *SOURCE_ORDER, "form_type", "filing_date"
    )
    ingested_filings = (
        filings.filter(has_valid_accession)
        .groupBy("accession_number")
        .agg(bool_or(validation.is_valid()).alias("landed"))
    )
    status = when(col("landed").isNull(), "never_fetched").otherwise("only_invalid")
    return (
        first_per_key(source_filings, ["accession_number"], SOURCE_ORDER)
        .join(ingested_filings, "accession_number", "left")
        .filter(~col("landed").eqNullSafe(True))
        .select(
            "accession_number",
            "company_ord",
            "form_type",
            "filing_date",
            status.alias("status"),
        )
    )
