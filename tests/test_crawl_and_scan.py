"""Tests for jobs that read the object inventory: crawling, scanning, retention and sampling."""

import math
from collections import Counter
from datetime import date

import pytest

from docketlake.functions.matching import IdentifierRule
from docketlake.operators import objects, scanning
from docketlake.plans import classification, crawler, raw_zone
from docketlake.queries import sql, storage
from docketlake.sources.inventory import list_objects
from docketlake.sources.tables import read_table
from tests.expected import assert_equals_sql, to_multiset
from tests.rows import (
    timestamp_at,
    make_filing,
    make_dataframe,
    make_scan_record,
    make_object_version,
    write_tables,
)


@pytest.fixture
def inventory(spark):
    return lambda *versions: make_dataframe(spark, "lake_objects", versions)


def test_crawled_table_reads_its_source_files(spark, lake):
    filings_df = make_dataframe(
        spark, "filings", [make_filing(1), make_filing(2, filing_date="2023-11-01")]
    )
    raw_zone.land_filings(filings_df, lake)

    crawler.crawl_raw_table(
        spark, lake, list_objects(spark, "raw", lake.path("raw")), "found_"
    )

    crawled_df = spark.table(f"{lake.database_name}.found_filings")
    assert crawled_df.columns == lake.raw.schema.names
    assert to_multiset(crawled_df.select("cik", "ingest_month")) == to_multiset(
        [(42, "02"), (42, "11")]
    )


def test_recrawl_adds_columns_without_dropping_any(spark, inventory, lake):
    crawler.crawl_raw_table(
        spark, lake, inventory(make_object_version(1, "a,A,,ingest_year\n1,2,3,4\n"))
    )
    crawler.crawl_raw_table(spark, lake, inventory(make_object_version(2, "b\ntrue\n")))
    columns = spark.table(f"{lake.database_name}.filings").columns
    assert columns == [
        "a",
        "A_",
        "_",
        "ingest_year_",
        "b",
        "ingest_year",
        "ingest_month",
    ]


def test_crawl_returns_all_columns_but_registers_only_header_columns(
    spark, inventory, lake
):
    without_header = [
        make_object_version(n, ",".join(str(7 * n + i) for i in range(7)))
        for n in range(1500)
    ]
    with_header = [
        make_object_version(2000, "a,b\n"),
        make_object_version(2001, "a,b,rare\n"),
    ]

    columns_df = crawler.crawl_raw_table(
        spark, lake, inventory(*without_header, *with_header), max_columns=2
    )

    assert columns_df.filter("NOT is_partition_key").count() == 7 * 1500 + 3
    assert spark.table(lake.raw.full_name).columns == [
        "a",
        "b",
        "ingest_year",
        "ingest_month",
    ]
    reasons = to_multiset(
        spark.read.parquet(lake.path("quarantine", "misfit_files")).select("reason")
    )
    assert reasons == {("No header",): 1500, ("Columns beyond the table's width",): 1}


def test_columns_beyond_column_limit_are_profiled(strained_spark, tmp_path):
    wide_csv = (
        ",".join(f"c{n}" for n in range(1000)) + "\n" + ",".join(map(str, range(1000)))
    )
    rare_column_lines = [
        "whole,ratio,flag,note,unfilled,stale,note",
        '007,-0.0,true,"a,b",,01,x',
        "7,0,false,,,1,y",
        "-2,1.50,true,c,,3,z",
        "9,too short",
    ]
    column_defaults = {
        "table_name": "filings",
        "data_type": "string",
        "is_partition_key": False,
    }
    tables_dir = write_tables(
        tmp_path,
        lake_objects=[
            make_object_version(1, wide_csv),
            make_object_version(2, wide_csv),
            make_object_version(3, "\n".join(rare_column_lines)),
        ],
        catalog_columns=[
            {**column_defaults, "column_id": n, "column_ord": n, "column_name": name}
            for n, name in enumerate(["stale", "vanished"])
        ],
    )
    profile_df = storage.evolve_raw_table(strained_spark, tables_dir)
    assert_equals_sql(profile_df, tables_dir, sql.statement("evolve_raw_table"))


def test_parquet_recrawl_adds_new_columns_and_partitions(spark, lake):
    def append_and_crawl(*column_exprs):
        location = lake.path("curated", "notes")
        spark.range(1).selectExpr(*column_exprs).write.parquet(
            location, "append", ["year", "month"]
        )
        crawler.crawl_parquet_table(spark, location, lake, prefix="curated_")
        return spark.table(f"{lake.database_name}.curated_notes")

    assert append_and_crawl("'a' AS note", "2024 AS year", "2 AS month").collect() == [
        ("a", 2024, 2)
    ]
    evolved_df = append_and_crawl(
        "'b' AS note", "true AS is_read", "2024 AS year", "3 AS month"
    )
    assert to_multiset(evolved_df) == to_multiset(
        [("a", None, 2024, 2), ("b", True, 2024, 3)]
    )


def test_malformed_records_are_quarantined_with_record_number(spark, inventory, lake):
    content = 'cik,company,cik\r\n007,"A\nB",8\r\n\r\nshort\r\n, C ,9'
    records_df = crawler.read_raw_objects(
        inventory(make_object_version(1, content)), lake
    )
    quarantined_df = spark.read.parquet(lake.path("quarantine", "malformed_records"))
    assert to_multiset(
        records_df.select("record_no", "cik", "company", "form_type")
    ) == to_multiset([(1, "007", "A\nB", None), (3, None, " C ", None)])
    assert quarantined_df.select("version_id", "record_no", "record").collect() == [
        (1, 2, "short")
    ]


def test_catalog_refresh_is_idempotent(spark, sample_tables, lake, caplog):
    versions_df = read_table(spark, sample_tables, "lake_objects")
    catalog_df = read_table(spark, sample_tables, "catalog_columns")

    def read_catalog():
        return spark.read.parquet(crawler.catalog_location(lake))

    crawler.refresh_catalog(catalog_df, lake, versions_df)
    first_refresh_rows = read_catalog().collect()
    second_refresh_df = crawler.refresh_catalog(read_catalog(), lake, versions_df)

    assert {row["change_kind"] for row in second_refresh_df.collect()} == {
        "unchanged",
        "missing",
    }
    assert (
        to_multiset(read_catalog()) == to_multiset(first_refresh_rows)
        and read_catalog().dtypes == catalog_df.dtypes
    )
    assert (
        len({row["column_id"] for row in first_refresh_rows})
        == len(first_refresh_rows)
        > catalog_df.count()
    )
    other_tables_filter = "table_name != 'filings'"
    assert to_multiset(read_catalog().filter(other_tables_filter)) == to_multiset(
        catalog_df.filter(other_tables_filter)
    )
    assert "fiscal_period" in caplog.text


def test_each_version_is_classified_once(spark, inventory, lake):
    versions = [
        make_object_version(1, "cik\n7\n8\n"),
        make_object_version(2, "name\n7\n"),
        make_object_version(3, "cik\n9\n"),
    ]
    ledger_df = make_dataframe(spark, "scan_ledger", [make_scan_record(3)])

    def classify(*extra_versions):
        findings_df = classification.classify_zone(
            inventory(*versions, *extra_versions), ledger_df, lake
        )
        return findings_df.select("version_id", "occurrences").collect()

    assert classify() == [(1, 2)]
    assert classify() == []
    assert classify(
        make_object_version(4, "cik\n7\n", object_path=versions[0]["object_path"])
    ) == [(4, 1)]
    scanned_df = classification.read_ledger(spark, lake).select("version_id")
    assert sorted(scanned_df.collect()) == [(1,), (2,), (3,), (4,)]
    assert classification.read_findings(spark, lake).count() == 2


def test_new_rule_rescans_versions_scanned_by_another_rule(spark, inventory, lake):
    versions_df = inventory(make_object_version(1, "cik,code\n7,AB\n"))
    ledger_df = make_dataframe(spark, "scan_ledger")
    rule = IdentifierRule("code", "[A-Z]{2}", ("code",), 10)
    classification.classify_zone(versions_df, ledger_df, lake)
    for n_findings in (1, 0):
        assert (
            classification.classify_zone(
                versions_df, ledger_df, lake, rule=rule
            ).count()
            == n_findings
        )
    rule_names_df = classification.read_findings(spark, lake).select("rule_name")
    assert to_multiset(rule_names_df) == to_multiset([("cik",), ("code",)])


def test_retry_after_missed_ledger_write_does_not_duplicate_findings(
    spark, inventory, lake, monkeypatch
):
    args = (
        inventory(make_object_version(1, "cik\n7\n")),
        make_dataframe(spark, "scan_ledger"),
        lake,
    )
    write_files = classification.write_files

    def write_unless_ledger(df, location, **options):
        return (
            0
            if location.endswith("scan_ledger")
            else write_files(df, location, **options)
        )

    with monkeypatch.context() as patch:
        patch.setattr(classification, "write_files", write_unless_ledger)
        classification.classify_zone(*args)
    classification.classify_zone(*args)

    assert classification.read_findings(spark, lake).count() == 1
    assert classification.read_ledger(spark, lake).count() == 1


def test_classification_accepts_custom_zone_and_rule(spark, inventory, lake):
    versions_df = inventory(
        make_object_version(1, "ticket T-17", lake_zone="results", object_path="a.log"),
        make_object_version(2, "ticket T-18", object_path="b.log"),
    )
    rule = IdentifierRule("ticket", "T-[0-9]+", ("ticket",), 10)
    ledger_df = make_dataframe(spark, "scan_ledger")
    findings_df = classification.classify_zone(
        versions_df, ledger_df, lake, "results", rule
    )
    assert findings_df.select("version_id", "rule_name").collect() == [(1, "ticket")]


def test_long_text_is_scanned_in_full(inventory):
    matches_df = scanning.find_text_matches(
        inventory(make_object_version(1, "📎 cik 7\n" * 50_000))
    )
    assert sorted(row["match_start"] for row in matches_df.collect()) == list(
        range(7, 400_000, 8)
    )


def test_sensitive_values_are_counted_per_live_object(inventory):
    # The card number and email addresses are synthetic.
    content = "card 4111 1111 1111 1111 of a@example.org and b@example.org"
    versions_df = inventory(
        make_object_version(1, content),
        make_object_version(2, content, object_path="cleaned.txt"),
        make_object_version(
            3, "report 0000000042-24-000001", object_path="cleaned.txt"
        ),
        make_object_version(4, None),
    )
    results_df = scanning.scan_sensitive_data(versions_df).drop(
        "lake_zone", "object_path"
    )
    assert to_multiset(results_df) == to_multiset(
        [(1, 1, 2, 0, "payment_card,email_address", True), (3, 0, 0, 0, "", False)]
    )


def test_storage_tiers_transition_exactly_at_age_thresholds(inventory):
    ages = (89, 90, 364, 365)
    versions = [
        make_object_version(age, modified_at=timestamp_at(days=-age), size_bytes=age)
        for age in ages
    ]
    report_df = objects.retention_report(inventory(*versions), as_of=date(2025, 1, 1))
    assert dict(report_df.select("tier", "total_bytes").collect()) == {
        "standard": 89,
        "infrequent": 90 + 364,
        "archive": 365,
    }


def test_ten_percent_sample_is_unbiased_and_deterministic(spark, large_tables):
    versions_df = read_table(spark, large_tables, "lake_objects")
    live_rows = objects.get_live_versions(versions_df).collect()
    sample_df = objects.sample_live_objects(versions_df)
    sampled_ids = {row["version_id"] for row in sample_df.collect()}

    assert sampled_ids <= {row["version_id"] for row in live_rows}
    key_funcs = (
        lambda _: 0,
        lambda row: row["lake_zone"],
        lambda row: f"{row['modified_at']:%Y%m}",
    )
    for key_func in key_funcs:
        sample_counts = Counter(
            key_func(row) for row in live_rows if row["version_id"] in sampled_ids
        )
        for key, n in Counter(map(key_func, live_rows)).items():
            assert abs(sample_counts[key] - n / 10) <= 1.5 * math.sqrt(n) + 1
    raw_sample_df = objects.sample_live_objects(
        objects.filter_by_zone(versions_df, "raw").repartition(3)
    )
    assert to_multiset(raw_sample_df) == to_multiset(
        objects.filter_by_zone(sample_df, "raw")
    )
