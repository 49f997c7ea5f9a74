"""Tests for role-based access control on SQL queries."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException

from docketlake.lake import Lake
from docketlake.operators.curate import create_tickers_df
from docketlake.operators.grants import (
    ANALYST_GRANT,
    DEFAULT_ROLE_GRANTS,
    AccessDenied,
    Grant,
)
from docketlake.plans import curated_zone, raw_zone, refined_zone
from docketlake.plans.role_sql import RoleSession, SavedResult, run_sql
from tests.rows import make_filing, make_dataframe, make_grant_event


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("governed")), "governed")
    raw_zone.land_filings(
        make_dataframe(spark, "filings", [make_filing(1), make_filing(2)]), lake
    )
    curated_zone.curate(spark, create_tickers_df(spark), lake)
    refined_zone.refine(spark, lake)
    spark.table("governed.filings").createOrReplaceGlobalTempView("curated_filings")
    return lake


@pytest.fixture(scope="module")
def analyst(spark, lake):
    return RoleSession(spark, lake, DEFAULT_ROLE_GRANTS["analyst"])


def test_same_statement_returns_granted_columns_per_role(spark, lake, analyst):
    statement = "-- it's the same text; for all\nSELECT * FROM governed.curated_filings LIMIT 10;"
    director = RoleSession(spark, lake, DEFAULT_ROLE_GRANTS["director"])
    all_columns = director.sql(statement).columns
    assert len(all_columns) == 10
    restricted_columns = set(all_columns) - set(analyst.sql(statement).columns)
    assert restricted_columns == {"cik_masked", "accession_number"}


@pytest.mark.parametrize(
    ("statement", "answer"),
    [
        ("SELECT count(*) FROM `governed`.`curated_filings` WHERE month = 2", 2),
        (
            "WITH c AS (SELECT company FROM curated_filings) SELECT max(company) FROM c",
            "Alder Bank",
        ),
        ("SELECT (SELECT sum(total_filings) FROM refined_filings_by_year)", 2),
        ("SELECT 'governed.filings;' FROM curated_filings", "governed.filings;"),
        (
            "SELECT max(rank) FROM (SELECT rank() OVER (ORDER BY year) rank FROM curated_filings)",
            1,
        ),
        (
            "SELECT /*+ REBALANCE */ count(*) FROM curated_filings GROUP BY CUBE (year)",
            2,
        ),
        (
            "SELECT month FROM curated_filings INTERSECT VALUES (2), (year(now())) OFFSET 0",
            2,
        ),
        (
            "FROM (SELECT month FROM curated_filings) PIVOT (count(*) FOR month IN (2))",
            2,
        ),
        ("FROM curated_filings |> WHERE month = 2 |> AGGREGATE count(*)", 2),
    ],
)
def test_allows_queries_on_granted_columns(analyst, statement, answer):
    assert analyst.sql(statement).first()[0] == answer


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT cik_masked FROM curated_filings",
        "SELECT company FROM curated_filings WHERE cik_masked IS NOT NULL",
        "SELECT company FROM curated_filings ORDER BY accession_number",
        "SELECT company FROM curated_filings GROUP BY company HAVING max(cik_masked) > ''",
        "SELECT 1 FROM curated_filings a JOIN curated_filings b USING (cik_masked)",
        "SELECT _metadata.file_path FROM curated_filings",
        "SELECT * FROM governed.filings",
        "SELECT * FROM spark_catalog.governed.curated_filings",
        "SELECT * FROM IDENTIFIER('governed' || '.filings')",
        "SELECT * FROM governed/**/.filings",
        "SELECT * FROM global_temp.curated_filings",
        "SELECT (SELECT max(cik) FROM spark_catalog.governed.filings) FROM curated_filings",
        "WITH curated_filings AS (FROM spark_catalog.governed.filings) FROM curated_filings",
        "SELECT * FROM parquet.`{curated}`",
    ],
)
def test_denies_access_to_restricted_data(analyst, lake, statement):
    with pytest.raises(AccessDenied):
        analyst.sql(statement.format(curated=lake.curated.location))


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE spark_catalog.governed.filings",
        "SELECT 1; DROP TABLE spark_catalog.governed.filings",
        "WITH c AS (SELECT 1) INSERT OVERWRITE DIRECTORY 'x' USING csv SELECT * FROM c",
        "SET spark.sql.runSQLOnFiles = true",
    ],
)
def test_rejects_non_query_statements(spark, analyst, statement):
    with pytest.raises(ParseException):
        analyst.sql(statement)
    assert spark.catalog.tableExists("governed.filings")


@pytest.mark.parametrize(
    "script", ["SELECT TRANSFORM(company)", "MAP company", "REDUCE company"]
)
@pytest.mark.parametrize(
    "around",
    [
        "{}",
        "WITH c AS ({}) SELECT * FROM c",
        "SELECT (SELECT max(line) FROM ({}))",
        "SELECT 1 FROM curated_filings WHERE company IN (FROM ({}))",
        "SELECT * FROM curated_filings, LATERAL ({})",
    ],
)
def test_sql_cannot_run_a_shell_command(analyst, tmp_path, script, around):
    statement = f"{script} USING 'touch {tmp_path}/ran' AS (line) FROM curated_filings"
    with pytest.raises(AccessDenied):
        analyst.sql(around.format(statement)).collect()
    assert not (tmp_path / "ran").exists()


def test_sql_cannot_call_into_the_jvm(spark, analyst):
    statement = "SELECT reflect('java.lang.System', 'getProperty', 'java.version')"
    with pytest.raises(AnalysisException):
        analyst.sql(statement)
    assert spark.sql(statement).first()[0]


def test_view_hides_restricted_columns_from_dataframe_api(spark, lake):
    view_df = ANALYST_GRANT.view(lake.curated.read(spark), lake.curated.partition_keys)
    for operation in (
        view_df.select,
        view_df.orderBy,
        lambda column: view_df.filter(f"{column} > ''"),
    ):
        with pytest.raises(AnalysisException):
            operation("cik_masked")


def test_empty_include_list_exposes_only_partition_keys(spark, lake):
    session = RoleSession(spark, lake, [Grant(name, ()) for name in lake.tables])
    assert session.sql("TABLE curated_filings").columns == ["year", "month"]
    with pytest.raises(AccessDenied):
        session.sql("SELECT count(*) FROM refined_filings_by_year")


@pytest.mark.parametrize(
    "events",
    [
        [make_grant_event(1, permission="DESCRIBE")],
        [make_grant_event(1), make_grant_event(2, event_kind="revoke")],
    ],
)
def test_denies_query_without_select_grant(spark, lake, events):
    grant_events_df = make_dataframe(spark, "grant_events", events)
    location = lake.path("results", "denied")
    with pytest.raises(AccessDenied):
        run_sql(
            "SELECT count(*) FROM curated_filings",
            "analyst",
            location,
            grant_events_df,
            lake,
        )
    assert not Path(location).exists()


def test_save_writes_csv_and_refuses_to_overwrite(analyst, lake):
    statement = "SELECT DISTINCT company, year FROM curated_filings"
    location = lake.path("results", "a")
    assert analyst.save(statement, location) == SavedResult(n_columns=2, n_rows=1)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        analyst.save(statement, location)
    (csv_path,) = Path(location).glob("*.csv")
    assert csv_path.read_text() == "company,year\nAlder Bank,2024\n"


def test_save_preserves_empty_rows_in_single_column_result(analyst, lake):
    location = lake.path("results", "blanks")
    assert (
        analyst.save("SELECT explode(array('', NULL, 'a')) AS name", location).n_rows
        == 3
    )
    (csv_path,) = Path(location).glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["name"],
        [""],
        [""],
        ["a"],
    ]


@pytest.mark.parametrize(
    "location",
    [
        "{root}/raw/out",
        "file:{root}/refined",
        "{root}/results/../curated//out",
        "{root}",
    ],
)
def test_save_rejects_locations_overlapping_data_zones(analyst, lake, location):
    with pytest.raises(ValueError, match="zone"):
        analyst.save("TABLE curated_filings", location.format(root=lake.root))
