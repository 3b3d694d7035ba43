"""Tests that the approximate reports are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tallyhouse.quality import bronze, bronze_sql
from tallyhouse.reports import customers, customers_sql, sales, sales_sql
from tallyhouse.sources.specs import SALES
from tests.support.compare import to_multiset, run_sql
from tests.support.tables import add_bronze, make_sales_row


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact, exact_columns: int) -> None:
    """Assert that the first `exact_columns` columns are equal and the rest are within 5% or 2."""
    for estimated_row, exact_row in zip(
        sorted(to_multiset(estimated)), sorted(to_multiset(exact)), strict=True
    ):
        assert estimated_row[:exact_columns] == exact_row[:exact_columns]
        assert estimated_row[exact_columns:] == pytest.approx(
            exact_row[exact_columns:], rel=0.05, abs=2
        )


def test_column_profile(spark, tables_dir):
    exact = run_sql(bronze_sql.EXACT_COLUMN_PROFILE, tables_dir)
    assert_close(
        bronze.approx_column_profile(spark, tables_dir), exact, exact_columns=4
    )


def test_active_customers(spark, tables_dir):
    exact = run_sql(customers_sql.EXACT_ACTIVE_CUSTOMERS, tables_dir)
    assert_close(
        customers.approx_active_customers(spark, tables_dir), exact, exact_columns=4
    )


def test_order_value_quantiles(spark, tables_dir):
    estimated = sorted(sales.approx_order_value_quantiles(spark, tables_dir).collect())
    exact = sorted(to_multiset(run_sql(sales_sql.ORDER_VALUES, tables_dir)))
    for row, (*group, values) in zip(estimated, exact, strict=True):
        assert row[:3] == (*group, len(values))
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sales.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark, data_dir):
    value = "1234567890123456.7891"
    add_bronze(
        data_dir, SALES, [make_sales_row("O1", "2024-01-01", value, channel="Online")]
    )
    assert sales.approx_order_value_quantiles(spark, data_dir).first().p50 == Decimal(
        value
    )
