"""End-to-end CLI tests, from JSON ingestion to access-controlled queries."""

import hmac
import json
from pathlib import Path

import pytest

from docketlake.cli import main
from tests.rows import (
    append_input_file,
    make_document,
    make_filing,
    make_filing_arrays,
    make_history_page,
)


@pytest.fixture
def run(spark, lake, capsys):
    def run_command(*args):
        command = [
            *map(str, args),
            "--lake",
            lake.root,
            "--database",
            lake.database_name,
        ]
        if main(command, spark) != 0:
            return None
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def sources(tmp_path):
    fetched_dir = tmp_path / "fetched"
    fetched_dir.mkdir()
    (fetched_dir / "CIK0000000001.json").write_text(
        make_document(1, make_filing_arrays("a-1"), "p.json")["payload"]
    )
    (fetched_dir / "p.json").write_text(
        make_history_page("", make_filing_arrays("a-2", "bad", day="2023-2-1"))[
            "payload"
        ]
    )
    registry_file = tmp_path / "registry.csv"
    registry_file.write_text("company_ord,company,cik\n1,Alder Bank,0000000001\n")
    return [
        "--registry",
        registry_file,
        "--documents",
        fetched_dir,
        "--pages",
        fetched_dir,
        "--json-files",
    ]


def test_jobs_run_individually(run, sources, tmp_path):
    ingest_report = run("ingest", *sources)
    assert ingest_report == {
        "saved": 2,
        "invalid": 1,
        "duplicate": 0,
        "failed_sources": 0,
    }
    assert run("land") == {"landed": 2, "set_aside": 0}
    assert run("crawl", "--prefix", "found_")["cik"] == "bigint"
    assert run("crawl")["cik"] == "bigint"
    assert [run("classify"), run("classify")] == [{"findings": 2}, {"findings": 0}]
    assert run("curate") == {"rows_read": 2, "rows_written": 2}
    assert run("compact") == {"files_before": 2, "files_after": 2}
    assert run("refine") == {"rows_read": 2, "company_year_rows": 2, "year_rows": 2}
    assert run("audit") == {"months": {"match": 2}, "columns": {"clean": 2 * 8 + 5 + 3}}

    def query_as(role):
        return run(
            "sql", "TABLE curated_filings", "--role", role, "--output", tmp_path / role
        )

    assert query_as("analyst") == {"n_columns": 8, "n_rows": 2}
    assert query_as("stranger") is None
    assert (
        run("sql", "SELECT 1", "--role", "analyst", "--output", tmp_path / "lake/raw/a")
        is None
    )


def test_build_resumes_only_with_same_parameters(run, sources):
    assert "curated" not in run(
        "build", *sources, "--max-per-filer", 1, "--last-stage", "raw"
    )
    assert run("build", *sources, "--resume") is None
    assert (
        run("build", *sources, "--max-per-filer", 1, "--resume", "--key-file", __file__)
        is None
    )
    assert (
        run("build", *sources, "--max-per-filer", 1, "--resume")["refined_by_year"] == 1
    )


def test_fetched_records_can_be_merged_and_streamed(run, lake, tmp_path):
    append_input_file(tmp_path, "filings", [make_filing(1), make_filing(2)])
    merge_report = run("merge", "--filings", tmp_path / "filings.parquet")
    assert merge_report == {"rows_written": 2, "company_years_changed": 1}
    assert run("stream", "landing", "--tables", tmp_path) == {"caught_up": ["landing"]}
    assert Path(lake.path("landing", "records", "fetch_date=2025-01-01")).is_dir()


def test_build_and_merge_use_given_mask_key(spark, run, sources, lake, tmp_path):
    key_file = tmp_path / "key"
    key_file.write_bytes(b"a key made up for the test")
    append_input_file(tmp_path, "filings", [make_filing(1, cik="1")])
    run("build", *sources, "--last-stage", "curated", "--key-file", key_file)
    run("merge", "--filings", tmp_path / "filings.parquet", "--key-file", key_file)

    expected = hmac.new(key_file.read_bytes(), b"1", "sha256").hexdigest()
    assert lake.curated.read(spark).select("cik_masked").collect() == [(expected,)] * 3


def test_query_command_prints_result(spark, sample_tables, capsys):
    assert main(["query", "lake_summary", "--tables", sample_tables], spark) == 0
    assert "unique_companies" in capsys.readouterr().out
