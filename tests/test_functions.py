"""Tests for column expressions, using Python's standard parsers and hashes as references."""

import csv
import hashlib
import hmac
import io
import random
import re
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr

from docketlake.functions import csv_text, dates, identifiers, validation
from docketlake.functions.detectors import BUILTIN_DETECTORS
from docketlake.functions.matching import CIK_RULE, IdentifierRule
from docketlake.functions.text import comparable_name, lower_for_search
from docketlake.operators.masking import create_keyed_mask
from docketlake.schemas import STRING, build_schema
from docketlake.sources.tables import create_local_dataframe
from tests.odd_tables import RandomDataGenerator
from tests.rows import make_filing, make_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, texts):
        df = create_local_dataframe(
            spark, [(text,) for text in texts], build_schema(text=STRING)
        )
        return [row[0] for row in df.select(expression(col("text"))).collect()]

    return evaluate_expression


def test_only_lenient_parser_accepts_unpadded_dates(evaluate):
    texts = ["2024-02-05", "2024-2-5", "0001-01-01"]
    assert evaluate(dates.lenient_date, texts) == [
        date(2024, 2, 5),
        date(2024, 2, 5),
        date.min,
    ]
    assert evaluate(dates.strict_date, texts) == [date(2024, 2, 5), None, date.min]
    assert evaluate(dates.padded_date_text, texts) == [
        "2024-02-05",
        "2024-02-05",
        "0001-01-01",
    ]


def test_invalid_dates_parse_to_null(evaluate):
    texts = [
        None,
        "",
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-02-05\n",
        "2024-02-05T00:00:00",
    ]
    assert set(evaluate(dates.lenient_date, texts)) == {None}


def test_date_parsers_match_reference_on_fuzzed_input(evaluate):
    def parse(text, quantifier):
        match = re.fullmatch(
            f"([0-9]{{4}})-([0-9]{quantifier})-([0-9]{quantifier})", text
        )
        try:
            return match and date(*map(int, match.groups()))
        except ValueError:
            return None

    def corrupt(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(noise_chars)
            + text[position + rng.randrange(3) :]
        )

    # The dates are deliberately corrupted, in up to two places.
    rng = random.Random(11)
    noise_chars = ["", "", *"0129--+ TtZ:/\t\n\x00\x7f\xa0٤"]
    seed_dates = ["2024-02-29", "2023-2-28", "0001-01-1", "9999-12-31", "1000-1-1"]
    corrupted_once = [corrupt(rng.choice(seed_dates)) for _ in range(4000)]
    texts = corrupted_once + [corrupt(text) for text in corrupted_once]
    assert evaluate(dates.lenient_date, texts) == [
        parse(text, "{1,2}") for text in texts
    ]
    assert evaluate(dates.strict_date, texts) == [parse(text, "{2}") for text in texts]


def test_validation_reports_first_failed_check(spark):
    cases = [
        (
            {"company": " ", "filing_date": "2024-2-5", "primary_document": None},
            "valid",
        ),
        ({"company": None, "filing_date": "n/a"}, "Missing or empty field: company"),
        ({"cik": "", "form_type": ""}, "Missing or empty field: cik"),
        ({"filing_date": ""}, "Missing or empty field: filing_date"),
        (
            {"filing_date": "n/a", "accession_number": ""},
            "Missing or empty field: accession_number",
        ),
        (
            {"filing_date": "1999-02-30", "accession_number": "1"},
            "Invalid date format: 1999-02-30",
        ),
        ({"accession_number": "123"}, "Malformed accession number: 123"),
    ]
    filings_df = make_dataframe(
        spark, "filings", [make_filing(1, **overrides) for overrides, _ in cases]
    )
    results = filings_df.select(validation.is_valid(), validation.reason()).collect()
    assert results == [(reason == "valid", reason) for _, reason in cases]


def test_padded_and_unpadded_ciks_have_same_mask(evaluate):
    hash_42, hash_0 = (hashlib.sha256(text).hexdigest() for text in (b"42", b"0"))
    masks = evaluate(identifiers.mask_cik, ["0000000042", "42", "0000000000", "", None])
    assert masks == [hash_42, hash_42, hash_0, None, None]


# These are dummy keys for testing.
@pytest.mark.parametrize("key", [b"k", bytes(range(64)), b"longer than a block " * 5])
def test_keyed_mask_matches_standard_hmac(spark, evaluate, key):
    expected = [
        hmac.new(key, text.encode(), "sha256").hexdigest() for text in ("42", "0", "é")
    ]
    assert evaluate(create_keyed_mask(spark, key), ["0042", "000", "é", ""]) == [
        *expected,
        None,
    ]


def test_empty_mask_key_is_rejected(spark):
    with pytest.raises(ValueError, match="must not be empty"):
        create_keyed_mask(spark, b"")


def test_comparable_name_normalises_ascii_case_and_spaces(evaluate):
    assert evaluate(comparable_name, [" CRÉDIT   Bank\t "]) == ["crÉdit bank\t"]


def _split_csv(_):
    records_expr = csv_text.csv_records("text")
    return expr(f"transform({records_expr}, record -> {csv_text.csv_cells('record')})")


def test_csv_splitting_matches_python_csv_reader(evaluate):
    rng = random.Random(3)
    fragments = ["a", "é", " ", "\\", ",", ",", '"', '""', "\n", "\r\n"]
    contents = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)
    ]
    expected = [
        [cells for cells in csv.reader(io.StringIO(content, newline="")) if cells]
        for content in contents
    ]
    assert evaluate(_split_csv, contents) == expected


def test_large_quoted_cell_does_not_cause_stack_overflow(evaluate):
    cell = 'a"\n,' * 200_000
    escaped = cell.replace('"', '""')
    assert evaluate(_split_csv, [f'x,"{escaped}"\n']) == [[["x", cell]]]


@pytest.mark.parametrize("filler", [" ", "\n", "📎"])
def test_keyword_distance_is_measured_in_code_points(evaluate, filler):
    texts = [f"cik{filler * gap}7" for gap in (49, 50)]
    assert evaluate(CIK_RULE.find_all, texts) == [["7"], []]


def test_cik_rule_matches_reference_regex_search(evaluate):
    def search(text):
        keyword_ends = [
            keyword_match.end()
            for keyword_match in re.finditer("(?ai)cik|central index key", text)
        ]
        number_matches = re.finditer(r"(?a)\b[0-9]{1,10}\b", text)
        return [
            m
            for m in number_matches
            if any(0 < m.end() - end <= 50 for end in keyword_ends)
        ]

    rng = RandomDataGenerator(5)
    texts = [rng.text() for _ in range(2000)] + ["cik" + " 7" * 40]
    values = evaluate(CIK_RULE.find_all, texts)
    strides = evaluate(CIK_RULE.strides, texts)
    assert evaluate(CIK_RULE.count_in_text, texts) == list(map(len, values))
    assert values == [[match[0] for match in search(text)] for text in texts]
    assert [list(accumulate(row)) for row in strides] == [
        [match.end() for match in search(text)] for text in texts
    ]


def test_custom_rule_keywords_match_literally(evaluate):
    rule = IdentifierRule("account", "[A-Z]{2}[0-9]{2}", ("acct. (no)",), 10)
    assert evaluate(rule.count_in_text, ["ACCT. (NO) AB12", "acctx no AB12", None]) == [
        1,
        0,
        0,
    ]


def test_rule_without_keywords_is_rejected():
    with pytest.raises(ValueError, match="keywords"):
        IdentifierRule("account", "[0-9]+", (), 10)


# All values are synthetic or published examples; none is real personal data or a real credential.
DETECTOR_CASES = {
    "payment_card": (
        ["4111 1111 1111 1111", "pay 5555555555554444.", "3782-822463-10005"],
        ["4111 1111 1111 1112", "4111 1111-1111 1111", "004111111111111111"],
    ),
    "iban": (
        ["GB82WEST12345698765432", "to DE89 3704 0044 0532 0130 00 now"],
        ["GB83WEST12345698765432"],
    ),
    "bank_routing_number": (
        ["Routing: 123456780"],
        ["Routing: 123456789", "123456780"],
    ),
    "bank_account_number": (["bank account 12345678"], ["account of 12345678"]),
    "social_security_number": (
        ["SSN 219-09-9999", "ssn=219099999"],
        ["SSN 000-09-9999"],
    ),
    "taxpayer_id": (["Tax ID 12-3456789"], ["12-3456789"]),
    "passport_number": (["passport no. X12345678"], ["X12345678"]),
    "date_of_birth": (
        ["born on 1980-01-31", "Date of birth: 1/31/1980"],
        ["filed 1980-01-31"],
    ),
    "phone_number": (
        ["(202) 555-0143", "+44 20 7946 0958"],
        ["0000000042-24-000001", "2024-02-15"],
    ),
    "email_address": (["write to a.b+c@mail.example.org."], ["a@b", "@example.org"]),
    "access_key": (
        ["id=AKIA" + "EXAMPLE0" * 2],
        ["AKIAEXAMPLE0", "akia" + "example0" * 2],
    ),
    "private_key": (["-----BEGIN PRIVATE KEY-----"], ["-----BEGIN PUBLIC KEY-----"]),
}


@pytest.mark.parametrize(
    "detector", BUILTIN_DETECTORS, ids=lambda detector: detector.name
)
def test_detector_matches_valid_values_without_false_positives(evaluate, detector):
    positives, negatives = DETECTOR_CASES[detector.name]
    counts = evaluate(detector.count, [*positives, *negatives, None])
    assert counts == [1] * len(positives) + [0] * (len(negatives) + 1)
    assert all(
        evaluate(lambda text: detector.may_match(lower_for_search(text)), positives)
    )
