"""Test that sales jobs shuffle full rows only for reloaded or changed sales lines."""

import random
from pathlib import Path

import pytest

from tallyhouse.cli import JOBS
from tallyhouse.operators import sieve
from tallyhouse.sources.specs import CUSTOMERS, PROMOTIONS, SALES
from tallyhouse.storage import table
from tests.support.tables import add_bronze, make_sales_row

LINES, WIDTH = 1000, 2000

# Per job: the column to pad, and how many full shuffles of it the table layout requires.
LAYOUT_SHUFFLES = {
    "merge_star_increment": ("region", 1),
    "sales_reload_conflicts": ("product_category", 0),
    "stream_upsert_sales": ("product_category", 0),
    "rebuild_fiscal_calendar": ("product_category", 0),
    "sales_by_calendar_day": ("product_category", 0),
    "daily_sales_series": ("product_category", 0),
    "run_warehouse_checks": ("product_category", 0),
    "rebuild_warehouse": ("product_category", 0),
    "monthly_sales_forecast": ("product_category", 0),
    "approx_order_value_quantiles": ("product_category", 0),
    "customer_segments": ("product_category", 0),
    "stream_sales_vs_target": ("product_category", 0),
    "fact_sales": ("region", 1),
    "merge_sales_increment": ("product_category", 1),
    "stg_sales_transactions": ("product_category", 0),
    "sales_by_team_as_of": ("product_category", 0),
    "promotion_sales": ("product_category", 0),
    "sales_fiscal_rollup": ("product_category", 0),
    "fact_sales_orphans": ("product_category", 0),
}


def add_wide_lines(data_dir: str, column: str) -> None:
    """Write five files of sales lines with `column` padded; 2% of lines get a later correction."""
    # Random padding does not compress, so shuffle bytes reflect the number of rows shuffled.
    rng = random.Random(0)

    def make_row(i: int, net_amount: str, ingested_at: str) -> dict:
        order_date = f"{2023 + i % 3}-{1 + i // 3 % 12:02d}-15"
        values = {"customer_id": "C1", column: rng.randbytes(WIDTH // 2).hex()}
        return make_sales_row(f"O{i}", order_date, net_amount, ingested_at, **values)

    for file_index in range(5):
        initial_rows = [
            make_row(i, "1", "2025-01-01") for i in range(file_index, LINES, 5)
        ]
        corrections = [
            make_row(i, "2", "2025-08-01") for i in range(2 * file_index, LINES, 250)
        ]
        add_bronze(data_dir, SALES, initial_rows + corrections)
    add_bronze(data_dir, CUSTOMERS, [{"customer_id": "C1"}])
    period = {"start_date": "2024-01-01", "end_date": "2024-01-31"}
    scope = {
        "applicable_products": "P1",
        "target_channel": "Retail",
        "target_region": "North",
    }
    add_bronze(data_dir, PROMOTIONS, [{"promotion_id": "PM1", **period, **scope}])


def get_shuffle_bytes_written(spark) -> int:
    metric_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return (
        metric_sources.head().metricRegistry().counter("shuffleBytesWritten").getCount()
    )


@pytest.mark.parametrize("job", LAYOUT_SHUFFLES)
def test_non_duplicate_lines_are_shuffled_only_for_table_layout(
    spark, data_dir, monkeypatch, request, job
):
    column, shuffle_count = LAYOUT_SHUFFLES[job]
    if column != "region":
        # The fact table includes region, so a non-broadcast lookup join would also shuffle it.
        request.getfixturevalue("as_on_a_cluster")
    monkeypatch.setattr(sieve, "SIFT_FROM_ROWS", 100)
    add_wide_lines(data_dir, column)
    bytes_before = get_shuffle_bytes_written(spark)
    JOBS[job](spark, data_dir).collect()
    assert (
        get_shuffle_bytes_written(spark) - bytes_before
        < (shuffle_count + 0.5) * LINES * WIDTH
    )


def test_bucket_count_scales_with_table_size(spark, warehouse_dir, monkeypatch):
    monkeypatch.setattr(table, "BUCKET_ROWS", 50)
    bucketed_table = table.Table(spark, warehouse_dir, key=["id"], bucketed=True)
    bucketed_table.replace(spark.range(1000))
    assert len(list(Path(bucketed_table.newest_folder()).glob("part-*"))) == 20
    bucketed_table.upsert(spark.range(990, 1010))
    assert sorted(row.id for row in bucketed_table.read().collect()) == list(
        range(1010)
    )
