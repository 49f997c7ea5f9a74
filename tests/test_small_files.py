"""Tests for a raw zone with many small files. All filings are synthetic."""

from pathlib import Path

import pytest

from docketlake.operators.curate import create_tickers_df
from docketlake.plans import audit, crawler, curated_zone, raw_zone
from docketlake.queries.storage import evolve_raw_table
from docketlake.sources import storage
from tests.expected import to_multiset
from tests.rows import get_data_file_mtimes, make_object_version, write_tables
from tests.work import recorded_work

N_FILES = 6000
TEXT_FILES_SCHEMA = "content_text string, ingest_year string, ingest_month string"


def generate_small_files():
    for i in range(N_FILES):
        month = f"{i % 3 + 1:02d}"
        yield f"company,filing_date\n{'A' * (i % 50 + 1)},2024-{month}-01\n", "2024", month


def get_max_expected_tasks(spark):
    return max(2 * spark.sparkContext.defaultParallelism, 16)


@pytest.fixture
def filled_lake(spark, lake):
    raw_zone.write_raw_files(
        spark.createDataFrame(generate_small_files(), TEXT_FILES_SCHEMA), lake
    )
    return lake


def test_crawling_and_reconciling_small_files_limits_task_count(spark, filled_lake):
    with recorded_work(spark) as metrics:
        columns = crawler.crawl_raw_table(spark, filled_lake).collect()
        row_counts = to_multiset(
            audit.reconcile_zones(spark, filled_lake).select("month", "raw_rows")
        )
    assert [column["n_objects"] for column in columns] == [N_FILES] * 4
    assert row_counts == to_multiset((month, N_FILES // 3) for month in (1, 2, 3))
    assert metrics.most_tasks <= get_max_expected_tasks(spark)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_raw_file_layout_matches_on_mounted_and_unmounted_storage(
    spark, lake, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(storage, "mounted_path", lambda *_: None)
    files = [("a\r\né", "2024", "02"), ("a\r\né", "2024", "02"), ("b\n", "../x", None)]
    raw_zone.write_raw_files(spark.createDataFrame(files, TEXT_FILES_SCHEMA), lake)
    root = lake.raw.location
    stored_files = (
        (str(Path(name).parent), Path(root, name).read_bytes())
        for name in get_data_file_mtimes(root)
    )
    assert sorted(stored_files) == [
        ("ingest_year=..%2Fx/ingest_month=__HIVE_DEFAULT_PARTITION__", b"b\n"),
        *[("ingest_year=2024/ingest_month=02", "a\r\né".encode())] * 2,
    ]


def test_profiling_small_files_limits_task_count(spark, tmp_path):
    versions = [make_object_version(i, f"cik\n{i}\n") for i in range(N_FILES)]
    tables = write_tables(tmp_path, lake_objects=versions)
    with recorded_work(spark) as metrics:
        profile = {
            row["column_name"]: row for row in evolve_raw_table(spark, tables).collect()
        }
    assert profile["cik"] == ("cik", False, "bigint", N_FILES, N_FILES, 0, N_FILES - 1)
    assert metrics.most_tasks <= get_max_expected_tasks(spark)


def test_curation_compacts_small_files(spark, filled_lake):
    with recorded_work(spark) as metrics:
        report = curated_zone.curate(spark, create_tickers_df(spark), filled_lake)
    assert report == curated_zone.CurationReport(N_FILES, N_FILES)
    assert len(get_data_file_mtimes(filled_lake.curated.location)) <= 6
    assert metrics.most_tasks <= get_max_expected_tasks(spark)


def test_curation_reads_only_registered_partitions(spark, lake):
    csv_text = "company,filing_date\nA,2024-01-01\n"
    raw_zone.write_raw_files(
        spark.createDataFrame([(csv_text, "2024", "01")], TEXT_FILES_SCHEMA), lake
    )
    lake.raw.register(spark)
    raw_zone.write_raw_files(
        spark.createDataFrame([(csv_text, "2024", "02")], TEXT_FILES_SCHEMA), lake
    )
    assert curated_zone.curate(spark, create_tickers_df(spark), lake).rows_read == 1
