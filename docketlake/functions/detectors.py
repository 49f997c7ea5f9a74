"""Built-in detectors for financial data, personal data and credentials in free text.

Filings contain many long digit strings, so pattern matching alone is prone to false positives.
Detectors for such numbers therefore also require a valid check digit or a nearby keyword.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    concat,
    conv,
    get,
    lit,
    regexp_extract_all,
    reverse,
    substr,
    substring,
    transform,
    when,
)

from docketlake.functions.matching import IdentifierRule, with_word_boundaries
from docketlake.functions.text import may_contain_any

FINANCIAL = "financial"
PERSONAL = "personal"
CREDENTIALS = "credentials"
CATEGORIES = (FINANCIAL, PERSONAL, CREDENTIALS)

KEYWORD_DISTANCE = 50


@dataclass(frozen=True)
class Detector:
    """Detector for one type of sensitive data.

    Candidates must match ``value_pattern``, closely follow one of the ``keywords`` (if any) and
    pass the ``confirm`` validator. ``marker`` is a substring of every match, used as a prefilter.
    """

    name: str
    category: str
    value_pattern: str
    keywords: tuple[str, ...] = ()
    marker: str = ""
    confirm: Callable[[Column], Column] | None = None

    def may_match(self, searchable_text: Column) -> Column:
        """Return a cheap prefilter that lets most rows skip the regex."""
        return may_contain_any(searchable_text, self.keywords or [self.marker])

    def count(self, text: Column) -> Column:
        """Count the validated matches in ``text``, returning 0 for null."""
        values = regexp_extract_all(text, lit(self._pattern), 1)
        if self.confirm is not None:
            values = F.filter(values, self.confirm)
        return coalesce(array_size(values), lit(0))

    @property
    def _pattern(self) -> str:
        if not self.keywords:
            return with_word_boundaries(self.value_pattern)
        rule = IdentifierRule(
            self.name, self.value_pattern, self.keywords, KEYWORD_DISTANCE
        )
        return rule.pattern


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def passes_luhn(value: Column) -> Column:
    """Validate a card number's Luhn checksum, doubling every second digit from the right."""

    def apply_weight(digit: Column, i: Column) -> Column:
        doubled = when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return when(i % 2 == 1, doubled).otherwise(digit)

    return (
        _array_sum(transform(reverse(_extract_digits(value)), apply_weight)) % 10 == 0
    )


def passes_routing_check(value: Column) -> Column:
    """Validate a US routing number: digits weighted 3, 7, 1 must sum to a multiple of ten."""
    weights = lit([3, 7, 1])
    weighted = transform(
        _extract_digits(value), lambda digit, i: digit * get(weights, i % 3)
    )
    return _array_sum(weighted) % 10 == 0


def passes_iban_check(value: Column) -> Column:
    """Validate an IBAN (ISO 13616): rotated left by four characters, it must equal 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
    characters = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    return aggregate(characters, lit(0), update_remainder) == 1


BUILTIN_DETECTORS = (
    Detector(
        "payment_card",
        FINANCIAL,
        r"[2-6][0-9]{3}(?<gap>[ -]?)(?:[0-9]{4}\k<gap>){2}[0-9]{4}"
        r"|3[47][0-9]{2}(?<space>[ -]?)[0-9]{6}\k<space>[0-9]{5}",
        confirm=passes_luhn,
    ),
    Detector(
        "iban",
        FINANCIAL,
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        confirm=passes_iban_check,
    ),
    Detector(
        "bank_routing_number",
        FINANCIAL,
        "[0-9]{9}",
        keywords=("routing",),
        confirm=passes_routing_check,
    ),
    Detector(
        "bank_account_number",
        FINANCIAL,
        "[0-9]{8,17}",
        keywords=("bank account", "checking account", "savings account"),
    ),
    Detector(
        "social_security_number",
        PERSONAL,
        r"(?!000|666|9)[0-9]{3}(?<gap>[ -]?)(?!00)[0-9]{2}\k<gap>(?!0000)[0-9]{4}",
        keywords=("ssn", "social security"),
    ),
    Detector(
        "taxpayer_id",
        PERSONAL,
        "[0-9]{2}-[0-9]{7}",
        keywords=("tax id", "taxpayer", "employer identification"),
    ),
    Detector("passport_number", PERSONAL, "[A-Z0-9][0-9]{8}", keywords=("passport",)),
    Detector(
        "date_of_birth",
        PERSONAL,
        "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
        keywords=("date of birth", "birth date", "born on"),
    ),
    Detector(
        "phone_number",
        PERSONAL,
        r"\+[0-9]{1,3}(?:[ .-][0-9]{2,4}){3,4}"
        r"|(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}",
    ),
    Detector(
        "email_address",
        PERSONAL,
        r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        marker="@",
    ),
    Detector("access_key", CREDENTIALS, "AKIA[A-Z0-9]{16}", marker="akia"),
    Detector(
        "private_key",
        CREDENTIALS,
        "(?<=-----)BEGIN (?:[A-Z]{1,16} )?PRIVATE KEY(?: BLOCK)?(?=-----)",
        marker="private key",
    ),
)
