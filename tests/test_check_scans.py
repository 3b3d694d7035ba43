"""Test that data quality checks using the same sales table metrics share a single scan."""

import pytest

from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans.facts import SALES_DIMENSIONS
from tallyhouse.plans.models import Models
from tallyhouse.quality.checks import SALES_KEY_CHECKS, record_checks
from tallyhouse.sources.specs import SALES
from tests.support.compare import assert_same_rows
from tests.support.tables import add_bronze, make_sales_row
from tests.support.writes import scans_of_writes

DIMENSION_SCHEMAS = {
    name: f"{id_col} string, {sk_col} bigint"
    for name, (id_col, sk_col) in SALES_DIMENSIONS.items()
}
MATCHED_LINE = {
    name: value
    for key_cols in SALES_DIMENSIONS.values()
    for name, value in zip(key_cols, ("A", 1))
}

# Synthetic sales lines, most with intentionally null or invalid foreign keys.
SALES_LINES = [
    MATCHED_LINE,
    *[MATCHED_LINE | {"customer_sk": None}] * 2,
    MATCHED_LINE | {"customer_id": "B", "customer_sk": None, "product_sk": None},
    *[MATCHED_LINE | {"product_sk": 7, "employee_id": None}] * 3,
    {},
]


@pytest.fixture
def models(spark, data_dir, warehouse_dir):
    return Models.for_update(spark, data_dir, warehouse_dir)


@pytest.mark.parametrize(
    ("lines", "expected"), [(SALES_LINES, [4, 2, 1, 6]), ([], [0, 0, 0, 0])]
)
def test_key_checks_scan_fact_table_once(spark, models, lines, expected):
    for name, schema in DIMENSION_SCHEMAS.items():
        models.table(name).replace(create_small_df(spark, [MATCHED_LINE], schema))
    schema = ", ".join([*DIMENSION_SCHEMAS.values(), "date_key date"])
    models.table("fact_sales").replace(create_small_df(spark, lines, schema))
    with scans_of_writes() as scans_by_path:
        results_df = record_checks(models, "fact_sales", SALES_KEY_CHECKS)
    check_names = [check.name for check in SALES_KEY_CHECKS]
    assert_same_rows(
        results_df.select("check_name", "violations"), zip(check_names, expected)
    )
    assert (
        sum(
            "/fact_sales/" in scan for scans in scans_by_path.values() for scan in scans
        )
        == 1
    )


def test_silver_sales_checks_reuse_bronze_row_count(models, data_dir):
    bronze_rows = [make_sales_row("1", "2024-01-05", "1")] * 2 + [
        make_sales_row("2", None, None)
    ]
    add_bronze(data_dir, SALES, bronze_rows)
    models.build(SALES.silver_name)
    with scans_of_writes() as scans_by_path:
        results_df = record_checks(models, SALES.silver_name)
    failed_df = results_df.filter("NOT passed").select("check_name", "violations")
    assert_same_rows(failed_df, [("fewer_than_bronze", 2)])
    assert not any(
        f"/{SALES.name}." in scan for scans in scans_by_path.values() for scan in scans
    )
