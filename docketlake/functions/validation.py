"""Validation checks for records with the seven filing columns."""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from docketlake.functions.dates import lenient_date

REQUIRED_FIELDS = ("company", "cik", "form_type", "filing_date", "accession_number")

# Validation messages. Downstream consumers match on this exact wording.
MISSING_FIELD_MESSAGE = "Missing or empty field: "
INVALID_DATE_MESSAGE = "Invalid date format: "
INVALID_ACCESSION_MESSAGE = "Malformed accession number: "
VALID = "valid"

FAILURE_CAUSES = ("missing_field", "bad_date", "bad_accession")


class Check(NamedTuple):
    """A validation predicate with its failure cause and error message."""

    cause: str
    passes: Column
    reason: Column


def check_required(field: str) -> Check:
    """Check that the field is neither null nor empty. Whitespace-only values pass."""
    value = col(field)
    return Check(
        "missing_field",
        value.isNotNull() & (value != ""),
        lit(MISSING_FIELD_MESSAGE + field),
    )


def check_date() -> Check:
    """Check that the filing date is a valid date, with or without zero-padding."""
    value = col("filing_date")
    return Check(
        "bad_date",
        lenient_date(value).isNotNull(),
        concat(lit(INVALID_DATE_MESSAGE), value),
    )


def check_accession() -> Check:
    """Check that the accession number contains a hyphen."""
    value = col("accession_number")
    return Check(
        "bad_accession",
        value.contains("-"),
        concat(lit(INVALID_ACCESSION_MESSAGE), value),
    )


def filing_checks() -> list[Check]:
    """Return all checks, in order of precedence for error reporting."""
    return [*map(check_required, REQUIRED_FIELDS), check_date(), check_accession()]


def is_valid() -> Column:
    """Return a non-null conjunction of all checks, most of which can be pushed down to Parquet."""
    return reduce(and_, (check.passes for check in filing_checks()))


def reason() -> Column:
    """Return the error message of the first failed check, or 'valid'."""
    failures = (when(~check.passes, check.reason) for check in filing_checks())
    return coalesce(*failures, lit(VALID))


def failure_cause() -> Column:
    """Return the first failed check's ``FAILURE_CAUSES`` value, or null for a valid record."""
    return coalesce(*(when(~check.passes, check.cause) for check in filing_checks()))
