"""Tests for model accuracy on held-out data, target leakage and edge-case input."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from docketlake.models import (
    access_habits,
    filing_volume,
    form_types,
    peer_groups,
    report_dates,
    triage,
)
from docketlake.queries import access, filers, forecasts, sensitive_data
from docketlake.queries.inputs import curated_filings
from docketlake.sources.tables import read_table, read_tables
from tests.expected import assert_equals_sql, to_multiset, fetch_sql_rows
from tests.rows import (
    timestamp_at,
    make_filing,
    make_finding,
    make_dataframe,
    make_grant_event,
    make_read_request,
    make_object_version,
)

REPORT_DATES_SQL = """
SELECT
    company_standardised,
    min(filing_date) FILTER (year = 2024) AS previous_date,
    min(filing_date) FILTER (year = 2025) AS actual_date
FROM ${curated} WHERE form_type = '10-K' GROUP BY 1 HAVING previous_date IS NOT NULL
"""
VOLUMES_SQL = """
SELECT form_type, month::INT AS month, count(DISTINCT accession_number) AS actual_filings
FROM (SELECT unnest(['10-K', '10-Q']) AS form_type, month FROM range(1, 13) AS months(month))
LEFT JOIN (SELECT *, month(filed_on) AS month FROM ${valid} WHERE year(filed_on) = 2025)
USING (form_type, month) GROUP BY ALL
"""
UNTRAINED_RECORDS_SQL = """
SELECT DISTINCT record_id, nullif(upper(trim(form_type, ' ')), '') AS known_form
FROM filings WHERE known_form IS NULL OR fetched_at >= '2025-01-01'
"""
RECENT_FINDINGS_SQL = """
SELECT DISTINCT finding_id, review_label FROM findings WHERE created_at >= '2025-07-01'
"""
FILER_SIZES_SQL = """
SELECT filer_id, count(DISTINCT (accession_number, form_type)) AS n_filings
FROM ${valid} WHERE filer_id > 0 GROUP BY 1
"""
FILER_PROFILES_SQL = """
SELECT
    avg((form_type = '10-K')::INT), avg((form_type = '10-Q')::INT), avg((form_type = '8-K')::INT),
    avg((form_type = '4')::INT), avg((form_type NOT IN ('10-K', '10-Q', '8-K', '4'))::INT)
FROM (SELECT DISTINCT filer_id, accession_number, form_type FROM ${valid} WHERE filer_id > 0)
GROUP BY filer_id ORDER BY filer_id
"""
REFERENCE_SQL_BY_QUERY = {
    forecasts.predict_annual_report_dates: REPORT_DATES_SQL,
    forecasts.forecast_monthly_filings: VOLUMES_SQL,
    forecasts.infer_form_types: UNTRAINED_RECORDS_SQL,
    sensitive_data.triage_findings: RECENT_FINDINGS_SQL,
    filers.filer_peer_groups: FILER_SIZES_SQL,
}


@pytest.fixture(params=["sample_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("folder", ["odd_tables", "empty_tables"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_every_row_gets_a_prediction(request, strained_spark, query, folder):
    tables = request.getfixturevalue(folder)
    result_df = query(strained_spark, tables)
    prediction_col = col(result_df.columns[-1])
    assert_equals_sql(
        result_df.drop(prediction_col), tables, REFERENCE_SQL_BY_QUERY[query]
    )
    assert result_df.filter(prediction_col.isNull()).isEmpty()


def test_report_date_predictions_beat_prior_year_baseline(spark, tables):
    rows = forecasts.predict_annual_report_dates(spark, tables).collect()
    assert {row["predicted_date"].year for row in rows} == {2025}
    previous, actual, predicted = np.array(
        [
            [day.timetuple().tm_yday for day in row[1:]]
            for row in rows
            if row["actual_date"]
        ]
    ).T
    errors = abs(predicted - actual)
    assert np.median(errors) <= 5
    assert errors.mean() < min(20, abs(previous - actual).mean())


def test_report_date_predictions_ignore_target_year_data(spark, sample_tables):
    curated_df = curated_filings(spark, sample_tables)
    with_target_year_df, without_target_year_df = (
        report_dates.predict_report_dates(df, 2025).drop("actual_date")
        for df in (curated_df, curated_df.filter("year < 2025"))
    )
    assert to_multiset(with_target_year_df) == to_multiset(without_target_year_df)


def test_volume_forecast_is_accurate_and_ignores_target_year_data(spark, tables):
    filings_df = read_table(spark, tables, "filings")
    forecast_df = filing_volume.forecast_monthly_filings(filings_df, 2025)
    actual, predicted = np.array(
        forecast_df.select("actual_filings", "forecast_filings").collect()
    ).T
    assert abs(predicted - actual).sum() <= 0.25 * actual.sum()
    without_target_year_df = filing_volume.forecast_monthly_filings(
        filings_df.filter("filing_date < '2025'"), 2025
    )
    assert to_multiset(without_target_year_df.drop("actual_filings")) == to_multiset(
        forecast_df.drop("actual_filings")
    )


def test_form_inference_meets_accuracy_threshold(spark, tables):
    is_correct = (col("known_form") == col("predicted_form")).cast("int")
    assert (
        forecasts.infer_form_types(spark, tables).agg(avg(is_correct)).first()[0]
        >= 0.85
    )


def test_unknown_document_name_gets_majority_form_or_null_without_training_data(spark):
    labelled = [make_filing(n, form_type=" 10-q" if n else "4") for n in range(4)]
    unlabelled = make_filing(
        9, form_type=None, primary_document=None, filing_date="n/a"
    )

    def predict_forms(*rows):
        filings_df = make_dataframe(spark, "filings", rows)
        return form_types.infer_form_types(filings_df, date(2026, 1, 1)).collect()

    assert predict_forms(*labelled, unlabelled) == [(9, None, "10-Q")]
    assert predict_forms(unlabelled) == [(9, None, None)]


def test_actionable_findings_rank_above_expected_findings(spark, tables):
    rows = sensitive_data.triage_findings(spark, tables).collect()
    positive_scores, negative_scores = (
        np.array([score for _, label, score in rows if label == target_label])
        for target_label in ("actionable", "expected")
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.8


def test_triage_scores_do_not_depend_on_held_out_labels(spark, sample_tables):
    findings_df, versions_df = read_tables(
        spark, sample_tables, "findings", "lake_objects"
    )
    cutoff = date(2025, 7, 1)
    training_label = when(col("created_at").cast("date") < cutoff, col("review_label"))
    masked_df = findings_df.withColumn("review_label", training_label).repartition(5)
    scores = [
        triage.score_findings(df, versions_df, cutoff)
        for df in (findings_df, masked_df)
    ]
    assert to_multiset(scores[0].drop("review_label")) == to_multiset(
        scores[1].drop("review_label")
    )


def test_rare_feature_affects_triage_score(spark):
    folders = [f"common{n // 3}" for n in range(3300)] + [
        "rare",
        "rare",
        "rare",
        "unseen",
    ]
    versions = [
        make_object_version(n, object_path=f"{folder}/a.txt")
        for n, folder in enumerate(folders)
    ]
    training_rows = [
        make_finding(
            n,
            version_id=n,
            review_label="actionable" if n % 3 or n == 3300 else "expected",
        )
        for n in range(3302)
    ]
    scoring_rows = [
        make_finding(n, version_id=n, created_at=datetime(2026, 1, 1))
        for n in (3302, 3303)
    ]
    inputs = make_dataframe(
        spark, "findings", training_rows + scoring_rows
    ), make_dataframe(spark, "lake_objects", versions)
    rare, unseen = sorted(triage.score_findings(*inputs, date(2026, 1, 1)).collect())
    assert rare["actionable_score"] > unseen["actionable_score"] + 0.1


def test_triage_trained_on_single_class_favours_that_class(spark):
    rows = [
        make_finding(1, review_label="expected"),
        make_finding(2, created_at=datetime(2026, 1, 1)),
    ]
    inputs = make_dataframe(spark, "findings", rows), make_dataframe(
        spark, "lake_objects"
    )
    (scored_row,) = triage.score_findings(*inputs, date(2026, 1, 1)).collect()
    assert 0 < scored_row["actionable_score"] < 0.5


def test_peer_groups_converge_with_low_within_cluster_variance(spark, tables):
    result_df = filers.filer_peer_groups(spark, tables).orderBy("filer_id")
    groups = np.array([row["peer_group"] for row in result_df.collect()])
    profiles = np.array(fetch_sql_rows(tables, FILER_PROFILES_SQL))
    centroids = np.array([profiles[groups == group].mean(axis=0) for group in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == groups).mean() >= 0.99
    assert ((profiles - centroids[groups]) ** 2).sum() <= 0.25 * len(
        profiles
    ) * profiles.var(0).sum()


def test_identical_profiles_share_a_group_despite_empty_clusters(spark):
    records = [
        make_filing(n, cik=str(n), form_type="4" if n > 2 else "10-K")
        for n in (1, 2, 3)
    ]
    rows = peer_groups.cluster_filers(
        make_dataframe(spark, "filings", records)
    ).collect()
    group_by_filer = {row["filer_id"]: row["peer_group"] for row in rows}
    assert group_by_filer[1] == group_by_filer[2] != group_by_filer[3]


def test_anomalous_requests_are_flagged_with_reasons(strained_spark):
    def make_request(request_id, day, hour=10, columns=("company",), **fields):
        return make_read_request(
            request_id,
            list(columns),
            requested_at=timestamp_at(days=day, hours=hour),
            **fields,
        )

    baseline_requests = [make_request(day, day) for day in range(600)]
    nightly_requests = [
        make_request(1000 + day, day, hour=3, principal_name="etl")
        for day in range(600)
    ]
    anomalous_requests = [
        make_request(2001, 299, hour=3),
        make_request(2002, 299, columns=["company", "cik_masked"]),
        make_request(2003, 299, columns=[], table_name="filings"),
        make_request(2006, 299, columns=["compnay"]),
    ]
    table_columns = [
        ("curated_filings", "company"),
        ("curated_filings", "cik_masked"),
        ("filings", "cik"),
    ]
    catalog = [
        {"table_name": table, "column_name": column} for table, column in table_columns
    ]
    benign_requests = [
        make_request(2004, 299, hour=11),
        make_request(2005, 299, principal_name="newcomer"),
    ]
    inputs = (
        make_dataframe(
            strained_spark,
            "query_requests",
            baseline_requests
            + nightly_requests
            + anomalous_requests * 2
            + benign_requests,
        ),
        make_dataframe(strained_spark, "grant_events", [make_grant_event(1)]),
        make_dataframe(strained_spark, "catalog_columns", catalog),
    )
    flagged_df = access_habits.detect_anomalous_requests(*inputs)
    assert flagged_df.filter("kind = 'unknown_name'").select(
        "request_id"
    ).collect() == [(2006,)]
    assert access_habits.detect_anomalous_requests(
        *inputs, since=timestamp_at(days=300).date()
    ).isEmpty()
    assert to_multiset(
        flagged_df.select("request_id", "reasons", "names_identifier", "had_grant")
    ) == to_multiset(
        [
            (2001, "hour 3", False, True),
            (2002, "column curated_filings.cik_masked", True, True),
            (2003, "table filings", False, False),
            (2006, "column curated_filings.compnay", False, True),
        ]
    )


@pytest.mark.parametrize("folder", ["sample_tables", "odd_tables", "empty_tables"])
def test_flagged_requests_are_rare_and_unique(request, spark, folder):
    tables = request.getfixturevalue(folder)
    flagged_ids = [
        row["request_id"] for row in access.unusual_access(spark, tables).collect()
    ]
    n_requests = read_table(spark, tables, "query_requests").count()
    assert len(set(flagged_ids)) == len(flagged_ids) <= n_requests / 20
