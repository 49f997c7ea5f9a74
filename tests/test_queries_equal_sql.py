"""Tests that every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docketlake.queries import sql
from docketlake.queries.index import all_queries
from tests.expected import assert_equals_sql


@pytest.fixture(scope="module")
def comparisons(
    request, spark, strained_spark, sample_tables, odd_tables, empty_tables
):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    cases = {
        "sample": (spark, sample_tables),
        "odd": (strained_spark, odd_tables),
        "empty": (spark, empty_tables),
    }

    def run_comparison(case, name):
        session, tables = cases[case]
        assert_equals_sql(
            all_queries()[name](session, tables), tables, sql.statement(name)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.name: pool.submit(run_comparison, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.query_names())
@pytest.mark.parametrize("case", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, comparisons, case, name):
    comparisons[request.node.name].result()
