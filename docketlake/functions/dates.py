"""Date parsing that returns null for invalid input, regardless of ANSI and parser settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, instr, lit, octet_length, substring, when

from docketlake.functions.text import fully_matches


def lenient_date(text: Column) -> Column:
    """Parse a yyyy-M-d date with optional zero-padding, returning null if it is invalid.

    Nearly every job runs this on every row, so it avoids regular expressions. The cast validates
    the digits and calendar date; the other checks reject additional formats the cast would accept.
    """
    has_four_digit_year = (instr(text, "-") == 5) & (text >= "0001")
    has_time = text.contains("T") | text.contains(" ")
    # Appending "T" stops the cast from trimming the input or defaulting a missing day.
    date = concat(text, lit("T")).try_cast("date")
    return when(has_four_digit_year & ~has_time, date)


def strict_date(text: Column) -> Column:
    """Parse a date in exactly yyyy-MM-dd format, returning null if it is invalid."""
    return when(octet_length(text) == len("yyyy-MM-dd"), lenient_date(text))


def padded_date_text(text: Column) -> Column:
    """Normalize a yyyy-M-d date string to yyyy-MM-dd, returning null if it is invalid."""
    return when(strict_date(text).isNotNull(), text).otherwise(
        lenient_date(text).cast("string")
    )


def year_prefix(date_text: Column) -> Column:
    """Return the first four characters of an unvalidated date string."""
    return substring(date_text, 1, 4)


def parse_year(text: Column) -> Column:
    """Parse ``text`` as an integer, returning null unless it is exactly four digits."""
    return when(fully_matches(text, "[0-9]{4}"), text.try_cast("int"))


def raw_partition_keys(padded_date: Column) -> dict[str, Column]:
    """The raw zone's folder keys, zero-padded text, for a date written yyyy-MM-dd."""
    return {
        "ingest_year": year_prefix(padded_date),
        "ingest_month": substring(padded_date, 6, 2),
    }


def curated_partition_keys(date: Column) -> dict[str, Column]:
    """Derive the curated zone's integer partition columns from a date."""
    return {"year": F.year(date), "month": F.month(date)}


def month_index(year: Column, month: Column) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year * 12 + month - 1
