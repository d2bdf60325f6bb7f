"""Test that each query with a SQL definition matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tillcast.queries.catalog import get_all_queries, load_sql_definitions

QUERIES = get_all_queries()
SQL = load_sql_definitions()

# For queries without a SQL definition, only check that empty input produces empty output.
CASES = [
    (name, folder)
    for name in QUERIES
    if name in SQL
    for folder in ("medium", "awkward", "empty")
]
CASES += [
    (name, "empty")
    for name in QUERIES
    if name not in SQL and name != "approx_column_cardinality"
]


@pytest.fixture(scope="class")
def outcomes(request, spark, folders):
    """Yield a future per selected case. Cases run concurrently because each is too small to use all cores."""

    def check_query(name, folder):
        result = QUERIES[name](spark.newSession(), folders[folder])
        if name in SQL:
            assert_matches_sql(result, SQL[name], folders[folder])
        else:
            assert result.collect() == []

    selected_items = [item for item in request.session.items if item.cls is request.cls]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item.nodeid: pool.submit(check_query, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize(("name", "folder"), CASES)
    def test_returns_expected_rows(self, request, outcomes, name, folder):
        outcomes[request.node.nodeid].result()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "customer_forecast_allocation",
        "customer_revenue_concentration",
        "customer_trailing_revenue",
        "distinct_values_first_seen",
        "line_version_history",
        "merge_line_changes",
        "order_value_summary",
        "refresh_reports_after_changes",
        "rejected_lines",
        "sales_cube",
        "sales_distribution",
        "stream_early_corrections",
    ],
)
def test_query_matches_sql_on_large_data_path(spark, folders, name):
    assert_matches_sql(
        QUERIES[name](spark, folders["awkward"]), SQL[name], folders["awkward"]
    )
