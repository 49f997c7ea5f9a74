"""Tests for ingestion step ordering and the handling of malformed sources."""

import csv
from pathlib import Path

import pytest

from docketlake.operators import ingest
from docketlake.plans.ingest import (
    IngestReport,
    ingest_filings,
    read_ingested,
    validate_filings,
)
from docketlake.schemas import FILING_COLUMNS
from docketlake.sources import json_files
from tests.expected import to_multiset
from tests.rows import (
    make_document,
    filer,
    make_filing,
    make_dataframe,
    make_filing_arrays,
    make_history_page,
    make_response,
)


@pytest.fixture
def sources(spark):
    def make_source_tables(filers, documents, pages=()):
        return (
            make_dataframe(spark, "filers", filers),
            make_dataframe(spark, "submissions", documents),
            make_dataframe(spark, "history_pages", pages),
        )

    return make_source_tables


def saved(tables, selection=ingest.ANNUAL_REPORTS):
    fetched_df = ingest.select_fetched_records(
        ingest.build_filer_sources(*tables, selection), selection
    )
    records_df = ingest.dedup_valid_records(fetched_df).orderBy(*ingest.SOURCE_ORDER)
    return [
        tuple(row)
        for row in records_df.select("company_ord", "accession_number").collect()
    ]


def test_invalid_record_counts_towards_record_limit(sources):
    accessions = ["a-0", "no hyphen", *(f"a-{n}" for n in range(2, 12))]
    tables = sources(
        [filer(1)],
        [make_document(1, make_filing_arrays(*accessions[:6]), "p")],
        [make_history_page("p", make_filing_arrays(*accessions[6:]))],
    )
    assert saved(tables) == [(1, f"a-{n}") for n in (0, *range(2, 10))]


def test_unselected_forms_do_not_count_towards_record_limit(sources):
    amendments = make_filing_arrays(*(f"x-{n}" for n in range(12)), form="10-K/A")
    tables = sources(
        [filer(1)],
        [make_document(1, amendments, "p")],
        [make_history_page("p", make_filing_arrays("a-1"))],
    )
    assert saved(tables) == [(1, "a-1")]
    assert len(saved(tables, ingest.FULL_HISTORY)) == 13
    assert saved(tables, ingest.RecordSelection(("10-K/A",), 2)) == [
        (1, "x-0"),
        (1, "x-1"),
    ]


def test_dedup_keeps_earliest_registry_entry_with_valid_record(sources):
    documents = [
        make_document(3, make_filing_arrays("a-1")),
        make_document(2, make_filing_arrays("a-1")),
        make_document(1, make_filing_arrays("a-1", day="2024-02-30")),
    ]
    assert saved(sources([filer(3), filer(2), filer(1)], documents)) == [(2, "a-1")]


def test_reads_pages_in_listed_order_and_skips_missing_pages(sources):
    pages = [
        make_history_page(name, make_filing_arrays(f"{name}-1"))
        for name in ("a", "b", "unlisted")
    ]
    tables = sources([filer(1)], [make_document(1, {}, "b", "gone", "a")], pages)
    assert saved(tables) == [(1, "b-1"), (1, "a-1")]


def test_form_array_length_determines_record_count(sources):
    ragged_arrays = {
        "form": ["4", None],
        "filingDate": ["d1"],
        "accessionNumber": [None, "n2", "n3"],
    }
    sources_df = ingest.build_filer_sources(
        *sources([filer(1)], [make_document(1, ragged_arrays)]), ingest.FULL_HISTORY
    )
    records_df = ingest.explode_source_records(sources_df).drop(
        "company_ord", "page_ord", "company", "cik"
    )
    assert to_multiset(records_df) == to_multiset(
        [(0, "4", "d1", "", ""), (1, "", "", "n2", "")]
    )


def test_reports_malformed_and_wrongly_typed_documents(sources):
    # Synthetic, deliberately malformed JSON payloads.
    payloads = [
        "",
        "{} x",
        "{}{}",
        "[{}]",
        "{'a': 1}",
        '{"filings": {"recent": {"form": 1}}}',
    ]
    documents = [
        make_response(n, payload) for n, payload in enumerate([*payloads, None, "{}"])
    ]
    filers = [*map(filer, range(9)), filer(9, cik=None)]
    sources_df = ingest.build_filer_sources(
        *sources(filers, documents), ingest.FULL_HISTORY
    )
    errors = dict(
        ingest.source_errors(sources_df).select("company_ord", "error_kind").collect()
    )
    parse_errors = dict.fromkeys(range(6), "unparsable")
    assert errors == {**parse_errors, 6: "missing", 8: "missing", 9: "unnamed"}


def test_ingest_writes_csv_and_quarantines_rejected_records(spark, sources, lake):
    ingest_filings(
        *sources([filer(5)], [make_document(5, make_filing_arrays("old-1"))]), lake
    )
    tables = sources(
        [filer(1), filer(2)],
        [make_document(1, make_filing_arrays("a-1", "a-1", "bad", "a-2"))],
    )

    report = ingest_filings(*tables, lake)

    def read_quarantine(name, column):
        return (
            spark.read.parquet(lake.path("quarantine", name)).select(column).collect()
        )

    assert report == IngestReport(saved=2, invalid=1, duplicate=1, failed_sources=1)
    assert to_multiset(
        read_ingested(spark, lake).select("accession_number")
    ) == to_multiset([("a-1",), ("a-2",)])
    assert read_quarantine("ingest_invalid", "reason") == [
        ("Malformed accession number: bad",)
    ]
    assert read_quarantine("ingest_duplicates", "pos") == [(1,)]
    assert read_quarantine("source_errors", "source_name") == [("CIK0000000002.json",)]
    for path in Path(lake.fetched_csv).glob("*.csv"):
        assert tuple(next(csv.reader(path.read_text().splitlines()))) == FILING_COLUMNS


def test_reads_sources_from_json_files(spark, tmp_path):
    payload = make_document(1, make_filing_arrays("a-1"), "p 1+.json")["payload"]
    (tmp_path / "CIK0000000001.json").write_text(payload)
    (tmp_path / "p 1+.json").write_text(
        make_history_page("", make_filing_arrays("a-2"))["payload"].replace(",", ",\n")
    )
    tables = (
        make_dataframe(spark, "filers", [filer(1)]),
        json_files.read_documents(spark, str(tmp_path)),
        json_files.read_history_pages(spark, str(tmp_path)),
    )
    assert saved(tables) == [(1, "a-1"), (1, "a-2")]


def test_validation_quarantines_whole_rows(spark, lake):
    valid_row = make_filing(1)
    invalid_row = make_filing(2, cik="")
    valid_df, rejected_df = validate_filings(
        make_dataframe(spark, "filings", [valid_row, invalid_row, invalid_row]), lake
    )
    assert [row.asDict() for row in valid_df.collect()] == [valid_row]
    assert [row.asDict() for row in rejected_df.collect()] == [
        {**invalid_row, "reason": "Missing or empty field: cik"}
    ] * 2
