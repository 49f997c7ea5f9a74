"""Schema definitions for the source feeds and lake tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A page stores filings as parallel arrays. A filer's document embeds the most recent page and
# references older pages by name.
PAGE_JSON_SCHEMA = build_schema(
    form=STRING_ARRAY,
    filingDate=STRING_ARRAY,
    accessionNumber=STRING_ARRAY,
    primaryDocument=STRING_ARRAY,
)
DOCUMENT_JSON_SCHEMA = build_schema(
    filings=build_schema(
        recent=PAGE_JSON_SCHEMA, files=ArrayType(build_schema(name=STRING))
    )
)

FILING_SCHEMA = build_schema(
    company=STRING,
    cik=STRING,
    form_type=STRING,
    filing_date=STRING,
    accession_number=STRING,
    primary_document=STRING,
    filing_year=STRING,
)
FILING_COLUMNS = tuple(FILING_SCHEMA.names)

RAW = build_schema(FILING_SCHEMA, ingest_year=STRING, ingest_month=STRING)
RAW_PARTITION_KEYS = ("ingest_year", "ingest_month")

CURATED_SCHEMA = build_schema(
    company=STRING,
    company_standardised=STRING,
    form_type=STRING,
    filing_date=DATE,
    filing_year=INT,
    primary_document=STRING,
    accession_number=STRING,
    cik_masked=STRING,
    year=INT,
    month=INT,
)
CURATED_COLUMNS = tuple(CURATED_SCHEMA.names)
CURATED_PARTITION_KEYS = ("year", "month")
COMPANY_COLUMN = "company_standardised"

# Sort key that orders records across all fetch batches, earliest first.
FETCH_ORDER = ("fetched_at", "record_id")
MERGED_VERSION_SCHEMA = build_schema(
    accession_number=STRING, fetched_at=TIMESTAMP_NTZ, record_id=LONG
)
STREAMED_CURATED_SCHEMA = build_schema(
    build_schema(record_id=LONG), CURATED_SCHEMA, micro_batch=LONG
)

COMPANY_YEAR_ROLLUP_SCHEMA = build_schema(
    company_standardised=STRING,
    filing_year=INT,
    total_filings=LONG,
    first_filing=DATE,
    most_recent_filing=DATE,
)
YEAR_ROLLUP_SCHEMA = build_schema(
    filing_year=INT, total_filings=LONG, unique_filers=LONG
)

# Columns that identify a filer or a filing.
IDENTIFIER_COLUMNS = ("cik", "cik_masked", "accession_number")

INPUT_TABLE_SCHEMAS = {
    "filers": build_schema(company_ord=LONG, company=STRING, cik=STRING),
    "tickers": build_schema(company=STRING, ticker=STRING),
    "submissions": build_schema(
        doc_name=STRING, fetched_at=TIMESTAMP_NTZ, payload=STRING
    ),
    "history_pages": build_schema(
        page_name=STRING, fetched_at=TIMESTAMP_NTZ, payload=STRING
    ),
    "filings": build_schema(
        build_schema(record_id=LONG, batch_id=LONG, fetched_at=TIMESTAMP_NTZ),
        FILING_SCHEMA,
    ),
    "lake_objects": build_schema(
        version_id=LONG,
        lake_zone=STRING,
        object_path=STRING,
        modified_at=TIMESTAMP_NTZ,
        size_bytes=LONG,
        is_delete_marker=BOOLEAN,
        content_text=STRING,
    ),
    "scan_ledger": build_schema(
        version_id=LONG, scanned_at=TIMESTAMP_NTZ, scanner=STRING
    ),
    "findings": build_schema(
        finding_id=LONG,
        created_at=TIMESTAMP_NTZ,
        lake_zone=STRING,
        version_id=LONG,
        finding_type=STRING,
        severity=STRING,
        review_label=STRING,
    ),
    "grant_events": build_schema(
        event_id=LONG,
        event_at=TIMESTAMP_NTZ,
        event_kind=STRING,
        principal_name=STRING,
        table_name=STRING,
        permission=STRING,
        column_names=STRING_ARRAY,
    ),
    "query_requests": build_schema(
        request_id=LONG,
        requested_at=TIMESTAMP_NTZ,
        principal_name=STRING,
        table_name=STRING,
        column_names=STRING_ARRAY,
        filter_year=INT,
        filter_month=INT,
    ),
    "catalog_columns": build_schema(
        column_id=LONG,
        table_name=STRING,
        column_ord=INT,
        column_name=STRING,
        data_type=STRING,
        is_partition_key=BOOLEAN,
    ),
}
INPUT_TABLE_SCHEMAS["uploaded_objects"] = INPUT_TABLE_SCHEMAS["lake_objects"]
INPUT_TABLE_SCHEMAS["desk_requests"] = INPUT_TABLE_SCHEMAS["query_requests"]
