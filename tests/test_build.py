"""Tests for interrupting and resuming a full lake build."""

from dataclasses import replace
from pathlib import Path

import pytest

from docketlake.lake import Lake
from docketlake.operators.curate import create_tickers_df
from docketlake.plans import build
from docketlake.sources import storage
from tests.expected import to_multiset
from tests.rows import (
    get_data_file_mtimes,
    make_document,
    filer,
    make_dataframe,
    make_filing_arrays,
    make_history_page,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the build process."""


@pytest.fixture(scope="module")
def sources(spark):
    documents = [
        make_document(1, make_filing_arrays("a-1", "bad"), "p"),
        make_document(2, make_filing_arrays("a-1", "b-1")),
    ]
    return build.Sources(
        make_dataframe(spark, "filers", [filer(1), filer(2)]),
        make_dataframe(spark, "submissions", documents),
        make_dataframe(
            spark,
            "history_pages",
            [make_history_page("p", make_filing_arrays("a-2", day="2023-3-1"))],
        ),
        create_tickers_df(spark, {"Filer 1": "ONE"}),
    )


def read_zone_rows(spark, lake):
    tables = (lake.raw, lake.curated, lake.by_company_year, lake.by_year)
    return [to_multiset(table.read(spark)) for table in tables]


def outputs(lake):
    return {
        "ingest": lake.fetched_csv,
        "raw": lake.raw.location,
        "curated": lake.curated.location,
        "refined": lake.path("refined"),
    }


@pytest.fixture(scope="module")
def unbroken(spark, sources, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("unbroken")), "unbroken_build")
    return build.build_lake(sources, lake), read_zone_rows(spark, lake)


def test_build_reports_row_counts_for_every_stage(unbroken):
    assert unbroken[0] == {
        "fetched": 5,
        "invalid": 1,
        "duplicate": 1,
        "saved": 3,
        "raw": 3,
        "curated": 3,
        "refined_by_company_year": 3,
        "refined_by_year": 2,
    }


@pytest.mark.parametrize("stage", build.STAGES)
def test_resumed_build_matches_uninterrupted_build(
    spark, sources, unbroken, lake, monkeypatch, stage
):
    run_stage = build.STAGES[stage]

    def crash_with_corrupt_output(*args):
        run_stage(*args)
        next(Path(outputs(lake)[stage]).rglob("part-*")).write_text("torn")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setitem(build.STAGES, stage, crash_with_corrupt_output)
        build.build_lake(sources, lake)
    completed_mtimes = {
        name: get_data_file_mtimes(outputs(lake)[name])
        for name in build.get_completed_stages(spark, lake)
    }
    assert [*completed_mtimes, stage] == list(build.STAGES)[: len(completed_mtimes) + 1]

    restarted_lake = replace(lake, database_name=f"{lake.database_name}_restarted")
    counts = build.build_lake(sources, restarted_lake, resume=True)

    assert (counts, read_zone_rows(spark, restarted_lake)) == unbroken
    assert {
        name: get_data_file_mtimes(outputs(lake)[name]) for name in completed_mtimes
    } == completed_mtimes


def test_new_build_discards_previous_progress(spark, sources, lake):
    build.build_lake(sources, lake, last_stage="raw")
    single_filer_sources = replace(
        sources, filers=make_dataframe(spark, "filers", [filer(2)])
    )
    assert build.build_lake(single_filer_sources, lake, last_stage="raw")["raw"] == 2
    assert lake.raw.read(spark).count() == 2


def test_truncated_progress_file_is_treated_as_no_progress(spark, lake):
    storage.write_text(
        spark, lake.path("control", "build_progress.json"), '{"ingest": {"fe'
    )
    assert build.get_completed_stages(spark, lake) == {}
