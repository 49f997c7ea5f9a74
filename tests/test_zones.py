"""Tests for job output in the raw, curated and refined zones."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from docketlake.functions.identifiers import hmac_pads
from docketlake.lake import Lake
from docketlake.operators import rollups
from docketlake.operators.curate import to_curated_rows, create_tickers_df
from docketlake.operators.masking import create_keyed_mask
from docketlake.plans import compaction, curated_zone, raw_zone, refined_zone
from docketlake.schemas import CURATED_COLUMNS, FILING_COLUMNS
from docketlake.sources.catalog import Table
from tests.expected import to_multiset
from tests.rows import timestamp_at, get_data_file_mtimes, make_filing, make_dataframe

FEBRUARY = "2024-02-15"
MARCH = "2024-03-15"
APRIL = "2024-04-15"


@pytest.fixture
def records(spark):
    return lambda *rows: make_dataframe(spark, "filings", rows)


@pytest.fixture
def tickers(spark):
    return create_tickers_df(spark, {"Alder Bank": "ALD"})


def get_partition_file_mtimes(table, partition_path):
    return get_data_file_mtimes(f"{table.location}/{partition_path}")


def test_reload_overwrites_only_partitions_in_batch(spark, records, lake):
    raw_zone.land_filings(
        records(make_filing(1), make_filing(2, filing_date=MARCH)), lake
    )
    february_mtimes = get_partition_file_mtimes(
        lake.raw, "ingest_year=2024/ingest_month=02"
    )
    batch_df = records(
        make_filing(3, filing_date="2024-3-5"), make_filing(4, filing_date="n/a")
    )

    for _ in range(2):
        report = raw_zone.land_filings(batch_df, lake)

    assert report == raw_zone.LandingReport({("2024", "03"): 1}, set_aside=1)
    assert to_multiset(lake.raw.read(spark).select("filing_date")) == to_multiset(
        [(FEBRUARY,), ("2024-03-05",)]
    )
    assert (
        february_mtimes
        and get_partition_file_mtimes(lake.raw, "ingest_year=2024/ingest_month=02")
        == february_mtimes
    )


def test_raw_files_preserve_filing_columns_verbatim(spark, lake, tmp_path):
    header = ",".join(FILING_COLUMNS)
    line = '" A, ""B"" ",0042,10-K,2024-02-15,a-1,,2024'
    (tmp_path / "fetched.csv").write_bytes(f"{header}\r\n{line}\r\n".encode())
    raw_zone.land_csv(spark, str(tmp_path / "fetched.csv"), lake)
    (name,) = get_data_file_mtimes(lake.raw.location)
    assert Path(lake.raw.location, name).read_text() == f"{header}\n{line}\n"


def test_curation_overwrites_entire_table_and_partitions(spark, records, tickers, lake):
    raw_zone.land_filings(records(make_filing(1)), lake)
    curated_zone.curate(spark, tickers, lake)
    batch_df = records(make_filing(2, filing_date=MARCH), make_filing(3, company=None))
    raw_zone.land_filings(batch_df, lake, replace_all=True)

    report = curated_zone.curate(spark, tickers, lake)

    assert report == curated_zone.CurationReport(rows_read=2, rows_written=1)
    partitions = spark.sql(f"SHOW PARTITIONS {lake.curated.full_name}").collect()
    assert partitions == [("year=2024/month=3",)]
    assert tuple(spark.read.parquet(lake.curated.location).columns) == CURATED_COLUMNS


def test_curation_reports_rows_read_when_all_rows_are_rejected(strained_spark, lake):
    raw_zone.land_filings(
        make_dataframe(strained_spark, "filings", [make_filing(1, company=None)]), lake
    )
    report = curated_zone.curate(
        strained_spark, create_tickers_df(strained_spark), lake
    )
    assert report == curated_zone.CurationReport(rows_read=1, rows_written=0)


def test_default_tickers_match_exact_names_only(spark, records):
    batch_df = records(
        make_filing(1, company="Citigroup"), make_filing(2, company="citigroup")
    )
    names_df = to_curated_rows(batch_df, create_tickers_df(spark)).select(
        "company_standardised"
    )
    assert to_multiset(names_df) == to_multiset([("C",), ("citigroup",)])


def test_masking_key_is_not_exposed_in_query_plans(spark, records, tickers, capsys):
    key = b"a key made up for the test"
    curated_df = to_curated_rows(
        records(make_filing(1)), tickers, create_keyed_mask(spark, key)
    )
    curated_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        curated_df.explain(mode)
    plans = capsys.readouterr().out.lower()
    for secret in (key, *hmac_pads(key).values()):
        assert secret.hex() not in plans and secret.decode().lower() not in plans


def test_refining_publishes_sorted_rollups_without_identifiers(
    spark, records, tickers, lake
):
    batch_df = records(
        make_filing(1, company="Zeta"),
        make_filing(2, filing_year="FY24"),
        make_filing(3),
        make_filing(4),
    )
    lake.curated.overwrite(to_curated_rows(batch_df, tickers))

    assert refined_zone.refine(spark, lake) == refined_zone.RefinementReport(4, 3, 2)

    rollup_rows = spark.table(
        f"{lake.database_name}.refined_filings_by_company_year"
    ).collect()
    assert [row[:3] for row in rollup_rows] == [
        ("ALD", None, 1),
        ("ALD", 2024, 2),
        ("Zeta", 2024, 1),
    ]
    assert refined_zone.read_year_rollup(spark, lake).collect() == [
        (2024, 3, 2),
        (None, 1, 1),
    ]


def test_merge_moves_updated_rows_and_skips_unaffected_partitions(
    spark, records, tickers, lake
):
    initial_df = records(
        make_filing(1, accession_number="a-1"), make_filing(2, filing_date=APRIL)
    )
    curated_zone.merge_batch(initial_df, tickers, lake)
    april_mtimes = get_partition_file_mtimes(lake.curated, "year=2024/month=4")
    stale_filing = {
        **make_filing(2),
        "record_id": 9,
        "fetched_at": timestamp_at(days=-1),
    }
    batch_df = records(
        make_filing(3, accession_number="a-1", filing_date=MARCH), stale_filing
    )

    curated_zone.merge_batch(batch_df, tickers, lake)

    for curated_df in (
        lake.curated.read(spark),
        spark.read.parquet(lake.curated.location),
    ):
        accession_by_month = dict(
            curated_df.select("month", "accession_number").collect()
        )
        assert (
            accession_by_month == {3: "a-1", 4: stale_filing["accession_number"]}
            and curated_df.count() == 2
        )
        assert tuple(curated_df.columns) == CURATED_COLUMNS
    assert (
        april_mtimes
        and get_partition_file_mtimes(lake.curated, "year=2024/month=4") == april_mtimes
    )

    mtimes_after_merge = get_data_file_mtimes(lake.curated.location)
    assert curated_zone.merge_batch(batch_df, tickers, lake) == 0
    assert get_data_file_mtimes(lake.curated.location) == mtimes_after_merge


def test_interrupted_merge_completes_on_retry(
    spark, records, tickers, lake, monkeypatch
):
    curated_zone.merge_batch(
        records(make_filing(1, accession_number="a-1")), tickers, lake
    )
    batch_df = records(make_filing(2, accession_number="a-1", filing_date=MARCH))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "empty_partitions", lambda *_: None)
        curated_zone.merge_batch(batch_df, tickers, lake)
    assert lake.curated.read(spark).count() == 2

    curated_zone.merge_batch(batch_df, tickers, lake)

    assert lake.curated.read(spark).select("month").collect() == [(3,)]


def test_rollup_refresh_includes_all_merges_since_last_refresh(
    spark, records, tickers, lake
):
    initial_df = records(
        make_filing(1, company="Gone", accession_number="a-1"),
        make_filing(2, filing_year=None),
        make_filing(3, company="Same"),
    )
    curated_zone.merge_batch(initial_df, tickers, lake)
    assert refined_zone.refresh_rollups(spark, lake).count() == 3
    updated_filing = make_filing(4, company="New", accession_number="a-1")
    curated_zone.merge_batch(records(updated_filing), tickers, lake)
    curated_zone.merge_batch(
        records(make_filing(5, filing_year="", filing_date=MARCH)), tickers, lake
    )

    changes_df = refined_zone.refresh_rollups(spark, lake)

    february_date = date(2024, 2, 15)
    march_date = date(2024, 3, 15)
    assert to_multiset(changes_df) == to_multiset(
        [
            ("Gone", 2024, "deleted", None, None, None),
            ("New", 2024, "inserted", 1, february_date, february_date),
            ("ALD", None, "updated", 2, february_date, march_date),
        ]
    )
    recomputed_df = rollups.aggregate_by_company_year(lake.curated.read(spark))
    assert to_multiset(lake.by_company_year.read(spark)) == to_multiset(recomputed_df)
    assert to_multiset(lake.by_year.read(spark)) == to_multiset(
        rollups.filings_by_year(recomputed_df)
    )
    assert refined_zone.refresh_rollups(spark, lake).isEmpty()


def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    spark, records, tickers, lake
):
    filings = [make_filing(i, batch_id=i % 6) for i in range(60)]
    batches_df = records(*filings, filings[0], make_filing(99, filing_date=MARCH))
    curated_zone.append_batches(batches_df, tickers, lake)
    rows_before = to_multiset(lake.curated.read(spark))
    march_mtimes = get_partition_file_mtimes(lake.curated, "year=2024/month=3")
    february_bytes = (
        compaction.get_partition_file_stats(spark, lake.curated)
        .filter("month = 2")
        .first()["n_bytes"]
    )

    report_df = compaction.compact(
        spark, lake.curated, target_file_bytes=february_bytes // 2 + 1
    )
    assert to_multiset(report_df) == to_multiset([(2024, 2, 6, 2), (2024, 3, 1, 1)])
    assert to_multiset(compaction.compact(spark, lake.curated)) == to_multiset(
        [(2024, 2, 2, 1), (2024, 3, 1, 1)]
    )

    assert to_multiset(lake.curated.read(spark)) == rows_before
    assert get_partition_file_mtimes(lake.curated, "year=2024/month=3") == march_mtimes


def test_failed_partition_overwrite_preserves_existing_files(
    spark, records, tickers, lake
):
    lake.curated.overwrite(
        to_curated_rows(
            records(make_filing(1), make_filing(2, filing_date=MARCH)), tickers
        )
    )
    mtimes_before = get_data_file_mtimes(lake.curated.location)
    failing_expr = when(col("month") == 3, raise_error("lost")).otherwise(
        col("company")
    )
    with pytest.raises(PySparkException):
        lake.curated.overwrite_partitions(
            lake.curated.read(spark).withColumn("company", failing_expr)
        )
    assert get_data_file_mtimes(lake.curated.location) == mtimes_before


def test_existing_table_is_readable_without_prior_catalog_registration(
    spark, records, lake
):
    raw_zone.land_filings(records(make_filing(1)), lake)
    assert (
        replace(lake, database_name=f"{lake.database_name}_later")
        .raw.read(spark)
        .count()
        == 1
    )


def test_two_lakes_cannot_share_a_table_name(spark, records, lake, tmp_path):
    raw_zone.land_filings(records(make_filing(1)), lake)
    with pytest.raises(ValueError, match="is registered at"):
        replace(lake, root=str(tmp_path / "other")).raw.read(spark)


def test_reading_missing_table_raises_file_not_found(spark, lake):
    with pytest.raises(FileNotFoundError, match="curated_filings"):
        lake.curated.read(spark)


def test_zone_location_can_be_overridden(spark, records, lake, tmp_path):
    bucket = tmp_path / "the team's bucket"
    custom_lake = replace(lake, zone_locations={"raw": str(bucket)})
    raw_zone.land_filings(records(make_filing(1)), custom_lake)
    assert (
        len(get_data_file_mtimes(str(bucket)))
        == custom_lake.raw.read(spark).count()
        == 1
    )
    with pytest.raises(ValueError, match="Unknown zones"):
        Lake("root", zone_locations={"bronze": "elsewhere"})
