"""String helpers whose behavior must not depend on locale or Unicode tables."""

import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
)


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_if_null(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def lower_for_search(text: Column) -> Column:
    """Lowercase ASCII much faster than ``ascii_lower``. Non-ASCII behavior is unspecified."""
    # In a Turkish locale, "I" lowercases to a dotless i.
    return replace(lower(text), lit("\N{LATIN SMALL LETTER DOTLESS I}"), lit("i"))


def may_contain_any(searchable_text: Column, words: Iterable[str]) -> Column:
    """Return a cheap regex prefilter that is false only if no word occurs, ignoring ASCII case."""
    conditions = (
        searchable_text.contains(word.lower()) if word.isascii() else lit(True)
        for word in words
    )
    return reduce(or_, conditions)


def comparable_name(name: Column) -> Column:
    """Normalize a company name's ASCII case, spacing and non-breaking spaces for comparison."""
    return trim(regexp_replace(ascii_lower(name), r"[ \u00a0]+", " "))


def sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
