"""Tests for ordered or partly unspecified query results, where multiset equality is not enough."""

import hashlib
import hmac

import pytest

from docketlake.operators import summaries
from docketlake.queries import access, analytics, sensitive_data, sql, zones
from docketlake.queries.inputs import curated_filings
from tests.expected import to_multiset, fetch_sql_rows


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query", [analytics.company_year_form_counts, zones.refined_filings_by_year]
)
def test_row_order_matches_reference_sql(spark, odd_tables, query):
    assert query(spark, odd_tables).collect() == fetch_sql_rows(
        odd_tables, sql.statement(query.__name__)
    )


def test_preview_returns_up_to_ten_curated_rows(spark, tables):
    preview = to_multiset(access.director_preview(spark, tables))
    curated = to_multiset(fetch_sql_rows(tables, sql.statement("director_view")))
    assert preview <= curated and preview.total() == min(10, curated.total())


def test_filer_estimates_are_within_five_percent(spark, tables):
    exact_counts = fetch_sql_rows(
        tables,
        """
        SELECT
            ['month', 'year', 'all'][1 + grouping(year) + grouping(month)], year, month, count(*),
            count(DISTINCT company_standardised)
        FROM ${curated} GROUP BY ROLLUP (year, month) HAVING count(*) > 0
        """,
    )
    estimates = {
        row[:4]: row[4]
        for row in analytics.approx_unique_filers(spark, tables).collect()
    }
    assert estimates.keys() == {row[:4] for row in exact_counts}
    for row in exact_counts:
        assert abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4])


def test_filer_estimates_ignore_row_order_and_duplicates(spark, large_tables):
    def compute_estimates(df):
        sketches_df = summaries.build_monthly_filer_sketches(df)
        return to_multiset(
            summaries.estimate_unique_filers(sketches_df).drop("total_filings")
        )

    curated_df = curated_filings(spark, large_tables)
    assert compute_estimates(curated_df) == compute_estimates(
        curated_df.union(curated_df).repartition(7)
    )


def test_compaction_writes_one_file_per_small_month_partition(spark, tables):
    expected = fetch_sql_rows(
        tables,
        """
        SELECT year, month, count(*), count(DISTINCT accession_number), count(DISTINCT batch_id), 1
        FROM ${curated} JOIN (SELECT DISTINCT record_id, batch_id FROM filings) USING (record_id)
        GROUP BY year, month
        """,
    )
    assert to_multiset(zones.compact_curated(spark, tables)) == to_multiset(expected)


def test_mask_mapping_matches_python_sha256_and_hmac(spark, tables):
    cik_counts = fetch_sql_rows(
        tables,
        """
        SELECT encode(bare_cik), count(*)
        FROM ${dated} SEMI JOIN ${curated} USING (record_id) WHERE cik <> '' GROUP BY ALL
        """,
    )
    key = sensitive_data.EXAMPLE_MASK_KEY
    assert to_multiset(sensitive_data.rekey_cik_masks(spark, tables)) == to_multiset(
        (
            hashlib.sha256(cik).hexdigest(),
            hmac.new(key, cik, "sha256").hexdigest(),
            n_rows,
        )
        for cik, n_rows in cik_counts
    )


def test_sensitive_data_scan_has_no_false_positives_on_filings(spark, tables):
    results_df = sensitive_data.scan_builtin_sensitive_types(spark, tables)
    expected = fetch_sql_rows(
        tables, "SELECT version_id, false FROM ${live} WHERE content_text NOT NULL"
    )
    assert to_multiset(results_df.select("version_id", "is_sensitive")) == to_multiset(
        expected
    )


def test_reports_uploads_containing_access_keys_or_email_addresses(
    spark, sample_tables
):
    scan_results = sensitive_data.scan_uploaded_objects(spark, sample_tables).collect()
    patterns = {
        "access_key": "AKIA[A-Z0-9]{16}",
        "email_address": r"[a-z.]+@[a-z]+\.[a-z]+",
    }
    for type_name, pattern in patterns.items():
        expected = fetch_sql_rows(
            sample_tables,
            rf"""
            WITH lake_objects AS (FROM uploaded_objects)
            SELECT version_id FROM ${{live}} WHERE regexp_matches(content_text, '[ ,=]{pattern}\s')
            """,
        )
        detected = {
            (row["version_id"],)
            for row in scan_results
            if type_name in row["detected_types"]
        }
        assert expected and set(expected) <= detected
