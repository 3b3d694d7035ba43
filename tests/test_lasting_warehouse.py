"""Tests that a persistent warehouse stays consistent as different jobs run in sequence."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.cli import main
from tallyhouse.plans import calendar, loaders, merge, rebuild, tables, upkeep
from tallyhouse.plans.models import Models
from tallyhouse.quality import files, reconcile
from tallyhouse.quality.checks import CHECKS, SALES_KEY_CHECKS, record_checks
from tallyhouse.reports import distributors, sales
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import specs
from tallyhouse.storage.warehouse import AUDIT
from tallyhouse.streaming.marts import (
    stream_distributor_performance,
    stream_sales_vs_target,
)
from tallyhouse.streaming.upserts import stream_employee_history
from tests.support.compare import assert_same_rows
from tests.support.examples import parse_rows
from tests.support.failures import stopped_before_writing
from tests.support.files import add_landing_files, xlsb, xlsx
from tests.support.legacy_files import xls
from tests.support.tables import add_bronze, make_sales_row, target

LATER = datetime(2025, 8, 1)
LATEST = datetime(2026, 1, 1)


@pytest.fixture
def stored(spark, warehouse_dir):
    return lambda: Models.open(spark, warehouse_dir)


def test_sales_customer_keys_stay_consistent_across_rebuilds(run, data_dir, stored):
    def assert_keys_consistent():
        customers_df = stored().read("dim_customers", "customer_sk", "customer_id")
        joined_df = (
            stored()
            .read("fact_sales", "customer_sk", "order_id")
            .join(customers_df, "customer_sk")
        )
        assert_same_rows(joined_df.drop("customer_sk"), ["aa", "mm", "zz"])

    add_bronze(data_dir, specs.CUSTOMERS, [{"customer_id": "m"}, {"customer_id": "z"}])
    add_bronze(data_dir, specs.CUSTOMERS, [{"customer_id": "a", "_ingested_at": LATER}])
    add_bronze(
        data_dir,
        specs.SALES,
        [make_sales_row(n, "2024-01-01", "1", customer_id=n) for n in "amz"],
    )
    run(merge.merge_customer_dimension)
    run(tables.fact_sales)
    assert_keys_consistent()
    add_bronze(data_dir, specs.CUSTOMERS, [{"customer_id": "b"}])
    run(tables.dim_customers)
    assert_keys_consistent()


def test_star_merge_updates_existing_rows_and_recovers_from_interruption(
    run, data_dir, stored
):
    bronze_tables = {
        specs.CUSTOMERS: "customer_id _ingested_at \n m 2025-01-01 \n a 2025-08-01",
        specs.EMPLOYEES: """
            employee_id version effective_date _ingested_at
            E1          v1      2024-01-01     2025-01-01
            E1          v2      2024-06-01     2025-01-01
            E1          v3      2024-03-01     2025-08-01
            E1          v4      2024-06-01     2025-08-01
        """,
        specs.SALES: """
            order_id  product_id customer_id employee_id order_date _ingested_at
            same      P          m           E1          2024-02-01 2025-01-01
            late      P          a           E1          2024-02-01 2025-01-01
            split     P          m           E1          2024-04-01 2025-01-01
            overruled P          m           E1          2024-07-01 2025-01-01
            moved     P          m           E1          2024-02-01 2025-01-01
            moved     P          m           E1          2023-02-01 2025-08-01
            new       P          a           -           2024-02-01 2025-08-01
        """,
    }
    for source, text in bronze_tables.items():
        add_bronze(data_dir, source, parse_rows(text))
    expected = [
        ("same", 1, "v1", "unchanged"),
        ("late", 2, "v1", "updated"),
        ("split", 1, "v3", "updated"),
        ("overruled", 1, "v4", "updated"),
        ("moved", 1, None, "updated"),
        ("new", 2, None, "inserted"),
    ]
    columns = ["order_id", "customer_sk", "employee_version", "action"]
    assert_same_rows(run(merge.merge_star_increment).select(*columns), expected)

    employees_df = stored().read("dim_employees")
    add_bronze(data_dir, specs.PRODUCTS, [{"product_id": "P", "_ingested_at": LATEST}])
    with stopped_before_writing("fact_sales"):
        run(merge.merge_star_increment)
    rerun_df = run(merge.merge_star_increment).select("product_sk", *columns)
    assert_same_rows(rerun_df, [(1, *row[:3], "updated") for row in expected])
    assert_same_rows(stored().read("dim_employees"), employees_df)


def test_merge_resumes_from_last_merged_load(spark, run, data_dir, stored):
    for order_id, ingested_at in {
        "a": "2025-08-01",
        "b": "2025-09-01",
        "c": "2025-10-01",
    }.items():
        add_bronze(
            data_dir,
            specs.SALES,
            [make_sales_row(order_id, "2024-01-01", "1", ingested_at)],
        )
        run(merge.merge_sales_increment)
    silver = stored().table(specs.SALES.silver_name)
    assert_same_rows(
        spark.read.parquet(silver.newest_folder()).select("order_id"), ["b", "c"]
    )
    assert_same_rows(silver.read(["order_id"]), ["a", "b", "c"])


def test_streams_update_marts_built_in_batch(run, data_dir):
    for month in ("01", "03"):
        add_bronze(
            data_dir,
            specs.SALES,
            [make_sales_row("a", f"2024-{month}-05", "9", f"2025-{month}-01")],
        )
        run(tables.mart_sales_vs_target)
        add_bronze(
            data_dir,
            specs.SALES,
            [make_sales_row("a", "2024-02-05", "120", f"2025-{month}-02")],
        )
        assert_same_rows(
            run(stream_sales_vs_target).select("month", "actual_sales"), [(2, 120)]
        )

    add_bronze(
        data_dir,
        specs.DISTRIBUTORS,
        [{"distributor_id": "D1"}, {"distributor_id": "D2"}],
    )
    add_bronze(
        data_dir, specs.DISTRIBUTOR_ORDERS, [{"order_id": "1", "distributor_id": "D1"}]
    )
    run(tables.mart_distributor_performance)
    reassigned_order = {"order_id": "1", "distributor_id": "D2", "_ingested_at": LATER}
    add_bronze(data_dir, specs.DISTRIBUTOR_ORDERS, [reassigned_order])
    assert_same_rows(
        run(stream_distributor_performance).select("distributor_id"), [("D2",)]
    )


def test_stream_reads_only_committed_loads(run, data_dir, stored):
    workbook = xlsx({"s": [["employee_id", "effective_date"], ["E1", "2024-01-01"]]})
    add_landing_files(data_dir, {"onedrive/employees/e.xlsx": workbook})
    run(loaders.load_employee_workbook)
    marker = Path(
        stored().warehouse.bronze_table(specs.EMPLOYEES).newest_folder(), "_SUCCESS"
    )
    marker.unlink()
    run(loaders.load_employee_workbook)
    assert run(stream_employee_history).count() == 1
    marker.touch()
    assert run(stream_employee_history).count() == 2


def test_unprocessed_rows_are_not_counted_as_superseded(spark, data_dir):
    add_bronze(data_dir, specs.CUSTOMERS, [{"customer_id": "a"}] * 2)
    tables.stg_customers(spark, data_dir, data_dir)
    add_bronze(data_dir, specs.CUSTOMERS, [{"customer_id": "b"}, {"customer_id": "c"}])
    counts_df = reconcile.reconcile_layer_counts(spark, data_dir).filter(
        "bronze_rows > 0"
    )
    assert_same_rows(counts_df, [("customer_master", 0, 4, 0, 1, 1, 1)])


def test_refresh_loads_all_order_formats_into_mart_and_history(spark, data_dir):
    def make_order_sheets(*rows):
        return {
            "s": [["order_id", "distributor_id", "gross_amount", "order_date"], *rows]
        }

    add_bronze(data_dir, specs.DISTRIBUTORS, [{"distributor_id": "D1", "tier": "A"}])
    add_bronze(
        data_dir, specs.DISTRIBUTOR_ORDERS, [{"order_id": "1", "distributor_id": "D2"}]
    )
    tables.distributor_history(spark, data_dir, data_dir)
    folder = "google_drive/distributor_orders"
    order_date = date(2999, 1, 1)
    pending_files = {
        f"{folder}/a.xlsx": xlsx(make_order_sheets([1, "D1", 500, order_date])),
        "google_drive/distributors/d.csv": b"distributor_id,tier\nD1,B",
    }
    binary_files = {
        f"{folder}/b.xlsb": xlsb(make_order_sheets([1, "D1", 10, order_date])),
        f"{folder}/c.XLS": xls(make_order_sheets([2, "D1", 5, order_date])),
    }
    add_landing_files(data_dir, pending_files)
    add_landing_files(data_dir, binary_files, table="landing_workbooks")

    mart_df = rebuild.refresh_distributor_mart(spark, data_dir, data_dir)
    assert_same_rows(
        mart_df.select("tier", "order_count", "total_gross_amount"), [("B", 2, 15)]
    )
    by_tier_df = distributors.delivery_by_tier_as_of(spark, data_dir)
    assert_same_rows(by_tier_df.select("tier", "order_count"), [("B", 2)])


def test_refresh_preserves_calendar_settings_and_loads_binary_orders(
    spark, data_dir, warehouse_dir, stored
):
    dir_args = ["--data-dir", data_dir, "--warehouse-dir", warehouse_dir]
    add_bronze(
        data_dir,
        specs.SALES,
        [
            make_sales_row("a", "2027-03-01", "5"),
            make_sales_row("b", "2027-04-01", "7"),
        ],
    )
    workbook = xlsb({"s": [["order_id"], ["1"]]})
    add_landing_files(data_dir, {"google_drive/distributor_orders/a.xlsb": workbook})
    main(["dim_date", *dir_args, "--end", "2027-03-31", "--fiscal-start-month", "3"])
    main(["refresh_from_files", *dir_args, "--binary-orders"])

    assert stored().silver(specs.DISTRIBUTOR_ORDERS).count() == 1
    yearly_df = sales.sales_fiscal_rollup(spark, warehouse_dir).filter("depth = 1")
    assert_same_rows(yearly_df.select("fiscal_year", "net_amount"), [(2027, 5)])
    april_df = upkeep.sales_of_months(spark, warehouse_dir, 202704, 202704)
    assert_same_rows(april_df.select("order_id"), ["b"])

    calendar.rebuild_fiscal_calendar(
        spark, data_dir, warehouse_dir, end=date(2027, 3, 1)
    )
    failures_df = (
        stored().warehouse.table(AUDIT, "check_results").read().filter("NOT passed")
    )
    date_failures_df = failures_df.filter("table_name = 'dim_date'").select(
        "check_name", "violations"
    )
    assert_same_rows(date_failures_df, [("uncovered_days", 1)])


def test_load_plan_assigns_action_to_every_file(spark, data_dir):
    actions = {
        "google_drive/customers/a.csv": "load",
        "google_drive/customers/b.csv": "superseded",
        "local/SRC01_a.json": "unsupported",
        "google_drive/sales/archive/a.csv": "ignored",
    }
    add_landing_files(data_dir, dict.fromkeys(actions, b""))
    assert_same_rows(
        files.landing_load_plan(spark, data_dir).drop("source_name"), actions.items()
    )


def test_all_acceptance_checks_detect_injected_defects(spark, run, data_dir, stored):
    ids = {
        name: "1"
        for source in specs.SOURCES
        for name in source.columns
        if name.endswith("_id")
    }
    row = {
        **make_sales_row("1", "2024-01-05", "1"),
        **target(1, "1"),
        "effective_date": "2024-01-01",
        **ids,
    }
    for source in specs.SOURCES:
        add_bronze(data_dir, source, [row])
    assert_same_rows(run(rebuild.run_warehouse_checks).select("passed"), [(True,)] * 24)

    def inject_defects(table_name: str) -> None:
        """Add duplicates and an all-null row, drop early calendar years and add orphaned sales."""
        table = stored().table(table_name)
        df = table.read()
        if table_name == "dim_date":
            df = df.filter("year > 2023")
        if table_name == "fact_sales":
            df = df.union(df.withColumn("customer_sk", lit(7)))
        null_row_df = df.limit(1).select(
            *[when(lit(False), col(c)) for c in df.columns]
        )
        table.replace(df.union(df).union(null_row_df))

    run_in_parallel(spark, inject_defects, filter(stored().is_stored, CHECKS))
    results = (
        run(rebuild.run_warehouse_checks).select("check_name", "violations").collect()
    )
    expected_counts = {
        "checkpoints": 2,
        "row_count": 2,
        "one_latest": 2,
        "one_current": 2,
    }
    assert len(results) == 24 and all(
        count == expected_counts.get(name, 1) for name, count in results
    )
    assert (
        record_checks(stored(), "fact_sales", SALES_KEY_CHECKS[-1:]).first().violations
        == 2
    )
