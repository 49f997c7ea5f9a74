"""Expressions for parsing the JSON that the source publishes for each filer."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    from_json,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

from docketlake.schemas import BOOLEAN, STRING, build_schema

# Maps the JSON keys of a page's arrays to filing column names.
LISTED_FIELDS = {
    "form": "form_type",
    "filingDate": "filing_date",
    "accessionNumber": "accession_number",
    "primaryDocument": "primary_document",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_payload(payload: Column, schema: StructType) -> Column:
    """Parse a JSON response for use with ``payload_body`` and ``payload_error``.

    ``from_json`` stops after the first value and does not flag blank input. Wrapping the payload
    in an envelope with a trailing sentinel field verifies that it is a single complete object.
    """
    envelope = concat(lit('{"body":'), payload, lit(',"complete":true}'))
    return from_json(
        envelope,
        build_schema(body=schema, complete=BOOLEAN, corrupt=STRING),
        _STRICT_JSON_OPTIONS,
    )


def payload_body(parsed: Column) -> Column:
    """Return the parsed object, or null if any part of the payload is malformed."""
    return when(parsed["complete"] & parsed["corrupt"].isNull(), parsed["body"])


def payload_error(parsed: Column) -> Column:
    """Return 'missing' for a failed fetch, 'unparsable' for a malformed response, else null."""
    return when(parsed.isNull(), "missing").when(
        payload_body(parsed).isNull(), "unparsable"
    )


def extract_page_records(page: Column) -> Column:
    """Zip a page's parallel arrays into one array of records, each with its position ``pos``.

    ``form`` determines the length: shorter or missing arrays are padded with nulls, and longer
    arrays are truncated.
    """
    positions = transform(page["form"], lambda _, pos: pos).alias("pos")
    fields = (
        coalesce(page[key], array()).alias(name) for key, name in LISTED_FIELDS.items()
    )
    return F.slice(arrays_zip(positions, *fields), 1, array_size(page["form"]))
