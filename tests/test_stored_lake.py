"""Integration tests for schema drift, missing files and identifier leaks. All IDs are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from docketlake.operators import rollups
from docketlake.operators.curate import to_curated_rows, create_tickers_df
from docketlake.operators.grants import DEFAULT_ROLE_GRANTS
from docketlake.plans import (
    audit,
    build,
    classification,
    crawler,
    curated_zone,
    raw_zone,
)
from docketlake.plans.refined_zone import refine, refresh_rollups
from docketlake.plans.role_sql import RoleSession
from docketlake.schemas import FILING_COLUMNS
from docketlake.sources.inventory import list_objects
from tests.expected import to_multiset
from tests.rows import (
    get_data_file_mtimes,
    make_document,
    filer,
    make_filing,
    make_dataframe,
    make_filing_arrays,
)

FEBRUARY_PARTITION = "filings/ingest_year=2024/ingest_month=02"


@pytest.fixture
def tickers(spark):
    return create_tickers_df(spark, {"Filer 1": "ONE"})


def write_raw_file(lake, relative_path, content: bytes):
    path = Path(lake.path("raw", relative_path))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def read_quarantined_rows(spark, lake, dataset_name, *columns):
    return to_multiset(
        spark.read.parquet(lake.path("quarantine", dataset_name)).select(*columns)
    )


@pytest.mark.parametrize("crawled", [False, True])
def test_curation_resolves_schema_drift_by_header_name(spark, lake, tickers, crawled):
    files = {
        "reordered.csv": b"cik,filing_year,company,filing_date\r\n0077,0999,A,2024-02-01\r\n",
        "shorter.csv": b"company,filing_date\nB,2024-02-02\n,2024-02-02\nC,2024-2-2\nlonely\n",
        "wider.csv.gz": gzip.compress(
            b"note,company,cik,filing_date\nx,D,0000,2024-02-03\n"
        ),
    }
    for name, content in files.items():
        write_raw_file(lake, f"{FEBRUARY_PARTITION}/{name}", content)
    if crawled:
        crawler.crawl_raw_table(spark, lake)
        assert dict(lake.raw.read(spark).dtypes)["cik"] == "bigint"

    assert curated_zone.curate(spark, tickers, lake) == curated_zone.CurationReport(
        6, 3
    )

    expected_sql = "VALUES ('A', 999, sha2('77', 256)), ('B', NULL, NULL), ('D', NULL, sha2('0', 256))"
    curated_df = lake.curated.read(spark).select("company", "filing_year", "cik_masked")
    assert to_multiset(curated_df) == to_multiset(spark.sql(expected_sql))
    assert read_quarantined_rows(
        spark, lake, "uncurated_records", "record_no", "reason"
    ) == to_multiset(
        [
            (2, "No company"),
            (3, "No date written yyyy-MM-dd"),
            (4, "Wrong number of cells"),
        ]
    )


def test_recrawl_updates_column_types_of_existing_table(spark, lake):
    def crawl_file_and_get_ciks(name, content):
        write_raw_file(lake, f"{FEBRUARY_PARTITION}/{name}", content)
        crawler.crawl_raw_table(spark, lake)
        return dict(
            spark.sql(
                f"SELECT company, cik FROM {lake.database_name}.filings"
            ).collect()
        )

    assert crawl_file_and_get_ciks("a.csv", b"company,cik\nA,007\n") == {"A": 7}
    assert crawl_file_and_get_ciks("b.csv", b"cik,company\nunknown,B\n") == {
        "A": "007",
        "B": "unknown",
    }


def test_csv_headers_are_not_interpreted_as_sql(spark, lake):
    column_names = ["it's", "a`b", "c\\", "${spark.master}", "{files}", "d.e"]
    write_raw_file(
        lake,
        f"{FEBRUARY_PARTITION}/a.csv",
        f"{','.join(column_names)}\n1,2,3,4,5,6\n".encode(),
    )
    for _ in range(2):
        crawler.crawl_raw_table(spark, lake)
    assert lake.raw.read(spark).columns[:-2] == column_names
    assert lake.raw.read(spark).collect() == [(1, 2, 3, 4, 5, 6, "2024", "02")]


def test_files_are_stored_byte_for_byte(spark, lake):
    texts = ["a\r\n1\r\n", "a\n2", 'a\n"📎', "\n"]
    files_df = spark.createDataFrame(
        [(text, "2024", "02") for text in [*texts, "", None]],
        "content_text string, ingest_year string, ingest_month string",
    )
    raw_zone.write_raw_files(files_df, lake)
    stored_contents = [
        Path(lake.raw.location, name).read_bytes()
        for name in get_data_file_mtimes(lake.raw.location)
    ]
    assert sorted(stored_contents) == sorted(text.encode() for text in texts)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_landing_preserves_line_breaks_in_quoted_fields(
    spark, lake, tmp_path, line_end
):
    values = ["x\r\ny", "x\ny", "x\ry"]
    lines = [
        ",".join(FILING_COLUMNS),
        *(f'A,1,10-K,2024-02-15,a-1,"{value}","{value}"' for value in values),
        "",
    ]
    (tmp_path / "the fetched.csv").write_bytes(line_end.join(lines).encode())
    raw_zone.land_csv(spark, str(tmp_path / "the fetched.csv"), lake)
    raw_df = lake.raw.read(spark).select("primary_document", "filing_year")
    assert to_multiset(raw_df) == to_multiset((value, value) for value in values)


def test_landing_preserves_previously_quarantined_rows(spark, lake):
    for record_id in (1, 2, 2):
        raw_zone.land_filings(
            make_dataframe(spark, "filings", [make_filing(record_id, filing_date="?")]),
            lake,
        )
    raw_zone.land_filings(make_dataframe(spark, "filings", [make_filing(3)]), lake)
    assert read_quarantined_rows(
        spark, lake, "undated_filings", "record_id"
    ) == to_multiset([(1,), (2,)])


def test_merge_after_build_propagates_to_rollups_and_analyst_queries(
    spark, lake, tickers
):
    documents = [
        make_document(1, make_filing_arrays("a-1", "a-2")),
        make_document(2, make_filing_arrays("b-1", day="2023-03-01")),
    ]
    tables = {
        "filers": [filer(1), filer(2)],
        "submissions": documents,
        "history_pages": [],
    }
    build.build_lake(
        build.Sources(*(make_dataframe(spark, *t) for t in tables.items()), tickers),
        lake,
    )
    batch = [
        make_filing(1, accession_number="a-1", filing_date="2024-4-1"),
        make_filing(2, company=""),
    ]

    curated_zone.merge_batch(make_dataframe(spark, "filings", batch), tickers, lake)
    refresh_rollups(spark, lake)

    analyst_session = RoleSession(spark, lake, DEFAULT_ROLE_GRANTS["analyst"])
    assert to_multiset(
        analyst_session.sql("SELECT company_standardised, month FROM curated_filings")
    ) == to_multiset([("Alder Bank", 4), ("ONE", 2), ("Filer 2", 3)])
    recomputed_df = rollups.aggregate_by_company_year(lake.curated.read(spark))
    assert to_multiset(lake.by_company_year.read(spark)) == to_multiset(recomputed_df)
    assert to_multiset(lake.by_year.read(spark)) == to_multiset(
        rollups.filings_by_year(recomputed_df)
    )
    quarantined_rows = read_quarantined_rows(
        spark, lake, "unmerged_records", "record_id", "reason"
    )
    assert quarantined_rows == to_multiset([(2, "Missing or empty field: company")])


def test_full_curation_forces_full_recompute_on_next_rollup_refresh(
    spark, lake, tickers
):
    curated_zone.merge_batch(
        make_dataframe(spark, "filings", [make_filing(5)]), tickers, lake
    )
    refresh_rollups(spark, lake)
    curated_zone.replace_curated(
        make_dataframe(spark, "filings", [make_filing(6, company="B")]), tickers, lake
    )
    older_filing = {
        **make_filing(1, company="C"),
        "accession_number": make_filing(5)["accession_number"],
    }
    curated_zone.merge_batch(
        make_dataframe(spark, "filings", [older_filing]), tickers, lake
    )
    refresh_rollups(spark, lake)
    assert to_multiset(
        lake.by_company_year.read(spark).select(rollups.COMPANY_COLUMN)
    ) == to_multiset(["B", "C"])


def test_full_curation_quarantines_overwritten_merged_rows(
    spark, lake, tickers, caplog
):
    raw_df = make_dataframe(spark, "filings", [make_filing(1), make_filing(2)])
    curated_zone.replace_curated(raw_df, tickers, lake)
    curated_zone.merge_batch(
        make_dataframe(spark, "filings", [make_filing(2, company="B")]), tickers, lake
    )

    for _ in range(2):
        curated_zone.replace_curated(raw_df, tickers, lake)

    assert to_multiset(lake.curated.read(spark)) == to_multiset(
        to_curated_rows(raw_df, tickers)
    )
    assert read_quarantined_rows(
        spark, lake, "replaced_merges", "company", "month"
    ) == to_multiset([("B", 2)])
    assert caplog.text.count("Replacing 1 merged rows") == 1


def test_reconciliation_detects_deleted_partition_files(spark, lake, tickers):
    filings = [
        make_filing(1),
        make_filing(2, company=None),
        make_filing(3, filing_date="2024-03-01"),
    ]
    raw_zone.land_filings(make_dataframe(spark, "filings", filings), lake)
    write_raw_file(
        lake,
        f"{FEBRUARY_PARTITION}/misfiled.csv",
        b"company,filing_date\nA,2024-03-02\n",
    )
    lake.raw.register(spark)
    curated_zone.curate(spark, tickers, lake)
    february_row = (2024, 2, 3, 1, 1, 0, 1, "match")
    march_row_prefix = (2024, 3, 1, 0, 0, 1)
    assert to_multiset(audit.reconcile_zones(spark, lake)) == to_multiset(
        [february_row, (*march_row_prefix, 2, "match")]
    )

    for path in Path(lake.curated.location, "year=2024", "month=3").glob("part-*"):
        path.unlink()

    assert to_multiset(audit.reconcile_zones(spark, lake)) == to_multiset(
        [february_row, (*march_row_prefix, 0, "missing_in_curated")]
    )


def test_audit_detects_identifiers_and_unexpected_columns_in_data_files(
    spark, lake, tickers
):
    filings_df = make_dataframe(
        spark, "filings", [make_filing(1), make_filing(2, filing_date="2024-03-01")]
    )
    lake.curated.overwrite(to_curated_rows(filings_df, tickers))
    refine(spark, lake)
    assert audit.audit_columns(spark, lake).filter("verdict != 'clean'").isEmpty()
    leaked_columns_by_path = {
        f"{lake.curated.location}/year=2024/month=3": "42 AS cik, 'cik 42' AS company, 1 AS `x.y`",
        lake.by_year.location: "'a-1' AS accession_number, 'FY24' AS filing_year",
    }
    for path, columns in leaked_columns_by_path.items():
        spark.sql(f"SELECT {columns}").write.parquet(path, mode="append")

    findings_df = audit.audit_columns(spark, lake).filter(col("verdict") != "clean")

    assert to_multiset(findings_df) == to_multiset(
        [
            ("curated", "filings/year=2024/month=3", "cik", 1, 0, "identifier"),
            ("curated", "filings/year=2024/month=3", "company", 2, 1, "exposed"),
            ("curated", "filings/year=2024/month=3", "x.y", 1, 0, "unexpected"),
            ("refined", "filings_by_year", "accession_number", 1, 0, "identifier"),
        ]
    )


def test_scan_reads_compressed_and_hidden_files_and_omits_unread_files_from_ledger(
    spark, lake
):
    readable_files = {
        "a b.csv.gz": gzip.compress(b"name,cik\nA,7\n"),
        "_note.txt": b"cik 8",
        "old/.copies/deep/b.txt": b"cik 9",
        "plain.txt": b"cik 10",
    }
    for name, content in {
        **readable_files,
        "torn.csv.gz": b"not packed",
        "c.parquet": b"PAR1",
    }.items():
        write_raw_file(lake, name, content)
    objects_df = list_objects(spark, "raw", lake.path("raw"))

    findings_df = classification.classify_zone(
        objects_df, make_dataframe(spark, "scan_ledger"), lake
    )

    assert objects_df.count() == 6
    assert {row["object_path"] for row in findings_df.collect()} == set(readable_files)
    ledger_df = classification.read_ledger(spark, lake)
    assert to_multiset(ledger_df.select("version_id")) == to_multiset(
        findings_df.select("version_id")
    )
