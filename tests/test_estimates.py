"""Test that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.datasets import read_rows
from tillcast.functions.raw_text import MISSING_MARKERS
from tillcast.operators.sampling import stratified_sample
from tillcast.queries import estimates
from tillcast.schemas import RAW_LINES
from tillcast.sources.tables import load

TRAILING_COUNTS_SQL = """
    SELECT region, date, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
    FROM (SELECT DISTINCT region, order_date AS date FROM order_lines)
    JOIN order_lines USING (region)
    WHERE order_date BETWEEN date - INTERVAL 6 MONTH AND date
    GROUP BY ALL
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request, folders):
    return folders[request.param]


def get_non_missing_values(rows, column):
    missing_values = {None, *MISSING_MARKERS}
    return [row[column] for row in rows if row[column] not in missing_values]


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_quantiles(spark, data):
    lines_with_sales = [
        line for line in read_rows(data, "order_lines") if line["sales"] is not None
    ]
    groups = plain.group_rows(lines_with_sales, "region") | (
        {(None,): lines_with_sales} if lines_with_sales else {}
    )
    rows = estimates.approx_sales_quartiles(spark, data).collect()
    assert len(rows) == len(groups)
    for row in rows:
        sales = np.array([float(line["sales"]) for line in groups[(row.region,)]])
        assert (row.n, float(row["min"]), float(row["max"])) == (
            len(sales),
            sales.min(),
            sales.max(),
        )
        assert sales.min() <= row.p25 <= row.p50 <= row.p75 <= row.p99 <= sales.max()
        for probability, value in zip((0.25, 0.5, 0.75, 0.99), row[-4:]):
            assert (sales < value).sum() <= (probability + 0.002) * row.n + 1
            assert (sales <= value).sum() >= (probability - 0.002) * row.n - 1


def test_approx_cardinality(spark, data):
    raw_rows = read_rows(data, "raw_lines")
    rows = estimates.approx_column_cardinality(spark, data).collect()
    assert sorted(row.column_name for row in rows) == sorted(RAW_LINES.names)
    for row in rows:
        values = get_non_missing_values(raw_rows, row.column_name)
        assert row.n_present == len(values)
        assert is_within_tolerance(row.approx_distinct, len(set(values))) and (
            values or row.approx_distinct == 0
        )


def test_approx_frequent_values(spark, data):
    raw_rows = read_rows(data, "raw_lines")
    rows = estimates.approx_frequent_values(spark, data).collect()
    for column in ("order_id", "customer_id", "product_id"):
        counts = Counter(get_non_missing_values(raw_rows, column))
        n, estimates_by_value = counts.total(), {
            row.value: row for row in rows if row.column_name == column
        }
        assert {value for value, count in counts.items() if count >= 0.002 * n} <= set(
            estimates_by_value
        )
        for value, row in estimates_by_value.items():
            assert row.n_present == n
            assert abs(row.approx_rows - counts[value]) <= 0.001 * n <= counts[value]


def test_approx_trailing_orders(spark, data):
    with connect_duckdb(data) as connection:
        exact_counts = {
            row[:2]: row[2:]
            for row in connection.execute(TRAILING_COUNTS_SQL).fetchall()
        }
    rows = estimates.approx_trailing_orders(spark, data).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        n_lines, n_orders, n_customers = exact_counts[row.region, row.date]
        assert row.n_lines == n_lines
        assert is_within_tolerance(row.approx_orders, n_orders) and is_within_tolerance(
            row.approx_customers, n_customers
        )


def test_sample_matches_quota_and_distribution_per_stratum(spark, data):
    strata = plain.group_rows(read_rows(data, "order_lines"), "region", "category")
    samples = plain.group_rows(
        estimates.stratified_line_sample(spark, data).collect(), "region", "category"
    )
    assert samples.keys() == strata.keys()
    for stratum, lines in strata.items():
        n, sample_rows = len(lines), samples[stratum]
        k = min(n, max(30, math.ceil(n / 100)))
        assert len(sample_rows) == len({row.line_id for row in sample_rows}) == k
        assert {row.weight for row in sample_rows} == {n / k}
        stratum_rows = {
            (line["line_id"], line["order_date"], line["sales"]) for line in lines
        }
        assert {
            (row.line_id, row.order_date, row.sales) for row in sample_rows
        } <= stratum_rows
        for column in ("order_date", "sales"):
            population = sorted(get_non_missing_values(lines, column))
            sample = sorted(get_non_missing_values(sample_rows, column))
            for value in set(population):
                assert abs(
                    bisect(population, value) / n - bisect(sample, value) / k
                ) <= 3 / math.sqrt(k)


def test_sample_depends_only_on_seed(spark, folders, request):
    lines_df = load(spark, folders["awkward"], "order_lines")
    sample_rows = stratified_sample(lines_df).collect()
    assert set(stratified_sample(lines_df, seed=1).collect()) != set(sample_rows)
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        stratified_sample(lines_df.orderBy(F.desc("sales")).repartition(5)), sample_rows
    )
