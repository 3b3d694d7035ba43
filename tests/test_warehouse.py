"""Tests for rebuilding, merging and publishing a warehouse that persists across runs."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.cli import JOBS, main
from tallyhouse.plans import calendar, rebuild, silver_sql, tables, upkeep
from tallyhouse.plans.merge import merge_customer_dimension, merge_sales_increment
from tallyhouse.plans.models import Models
from tallyhouse.plans.rebuild_sql import GOLD_TABLES
from tallyhouse.quality import bronze, structure, structure_sql
from tallyhouse.reports import targets, targets_sql
from tallyhouse.sources import specs
from tallyhouse.storage.warehouse import AUDIT, Warehouse
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.failures import stopped_before_writing
from tests.support.files import add_landing_files
from tests.support.tables import add_bronze, add_part, make_sales_row, target


@pytest.fixture(scope="module")
def built_dir(spark, awkward_dir, tmp_path_factory):
    """Return the path of a warehouse rebuilt after an interrupted first attempt."""
    warehouse_path = str(tmp_path_factory.mktemp("built"))
    with stopped_before_writing("dim_products"):
        rebuild.rebuild_warehouse(spark, awkward_dir, warehouse_path)
    rebuild.rebuild_warehouse(spark, awkward_dir, warehouse_path)
    return warehouse_path


@pytest.mark.parametrize("name", [*silver_sql.SILVER_TABLES, *GOLD_TABLES])
def test_rebuild_persists_each_table(spark, awkward_dir, built_dir, name):
    expected = (silver_sql.SILVER_TABLES | GOLD_TABLES)[name]
    assert_matches_sql(Models.open(spark, built_dir).read(name), expected, awkward_dir)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (targets.full_target_scorecard, targets_sql.FULL_TARGET_SCORECARD),
        (structure.fact_sales_orphans, structure_sql.FACT_SALES_ORPHANS),
    ],
    ids=["scorecard", "orphans"],
)
def test_reports_read_stored_tables_without_bronze(
    spark, awkward_dir, built_dir, report, expected
):
    assert_matches_sql(report(spark, built_dir), expected, awkward_dir)


def test_only_superseded_folders_are_listed_as_obsolete(spark, built_dir):
    rebuilt_tables = {*rebuild.BUILD_STAGES[0], *rebuild.BUILD_STAGES[1]} - {
        "dim_products"
    }
    folders = [
        Path(row.folder) for row in upkeep.obsolete_folders(spark, built_dir).collect()
    ]
    assert {folder.parent.name for folder in folders} == rebuilt_tables
    assert all(folder.name.startswith("000001-full-") for folder in folders)


def test_dim_date_row_count_and_attributes(spark, data_dir):
    rows_by_date = {
        row.date_key: row for row in calendar.dim_date(spark, data_dir).collect()
    }
    assert len(rows_by_date) == 1826
    assert rows_by_date[date(2022, 1, 1)][1:] == (
        2022,
        1,
        1,
        "January  ",
        52,
        1,
        6,
        "Saturday ",
        2021,
    )
    assert [
        rows_by_date[date(2023, *month_day)].fiscal_year
        for month_day in [(8, 31), (9, 1)]
    ] == [2022, 2023]


def test_fact_sales_uses_employee_version_effective_on_order_date(
    spark, run, data_dir, warehouse_dir
):
    employee_versions = [
        {
            "employee_id": "E1",
            "effective_date": "2023-01-01",
            "resign_date": "2023-06-30",
        },
        {
            "employee_id": "E1",
            "effective_date": "2024-03-01",
            "resign_date": "2024-06-30",
        },
    ]
    add_bronze(data_dir, specs.EMPLOYEES, employee_versions)
    expected_sk_by_date = {
        "2022-12-31": None,
        "2024-02-29": 1,
        "2024-03-01": 2,
        "2024-06-30": 2,
        "2024-07-01": None,
    }
    add_bronze(
        data_dir,
        specs.SALES,
        [make_sales_row(day, day, "1") for day in expected_sk_by_date],
    )

    assert_same_rows(
        run(tables.fact_sales).select("order_id", "employee_sk"),
        expected_sk_by_date.items(),
    )
    check_results_df = (
        Warehouse(spark, warehouse_dir).table(AUDIT, "check_results").read()
    )
    assert_same_rows(
        check_results_df.select("check_name", "violations"),
        [
            *[("orphan_customer", 5), ("orphan_product", 5), ("orphan_employee", 2)],
            *[("misdirected_key", 0), ("row_count", 0)],
        ],
    )


def test_mart_uses_latest_target_revision_even_if_expired(run, data_dir):
    target_rows = [
        target(8, "1", effective_from="2024-01-01"),
        target(8, "400", effective_from="2024-07-01", effective_to="2024-07-02"),
        target(8, "3", _ingested_at=datetime(2026, 1, 1)),
        target(9, "4"),
    ]
    add_bronze(data_dir, specs.TARGETS, target_rows)
    add_bronze(
        data_dir,
        specs.SALES,
        [make_sales_row("a", "2024-08-01", "49", order_month="9")],
    )
    mart_df = run(tables.mart_sales_vs_target)
    assert_same_rows(mart_df, [("E1", 2024, 8, 49, 400, -351, Decimal("12.3"))])


def test_refresh_applies_file_corrections_and_is_safe_to_retry(run, data_dir):
    existing_rows = [
        make_sales_row(order_id, "2024-01-05", "1", loaded="2999-01-01")
        for order_id in ("kept", "corrected")
    ]
    add_bronze(data_dir, specs.SALES, existing_rows)
    csv_prefix = b"order_id,product_id,employee_id,order_date,net_amount\ncorrected,P1,E1,2024-02-05,"
    # Synthetic files; the third is intentionally malformed.
    files = {
        "google_drive/sales/a.csv": csv_prefix + b"70",
        "google_drive/sales/b.csv": csv_prefix + b"50",
        "google_drive/sales/c.csv": csv_prefix + b"90,one field too many",
        "local/SRC02_plan.csv": b"employee_id,year,month,target_revenue\nE1,2024,2,200",
    }
    add_landing_files(data_dir, files)
    with stopped_before_writing("ingest_log"):
        run(rebuild.refresh_from_files)
    assert_same_rows(
        run(rebuild.refresh_from_files),
        [("E1", 2024, 1, 1, None, 1, None), ("E1", 2024, 2, 50, 200, -150, 25)],
    )


def test_refresh_builds_mart_from_existing_and_new_bronze_rows(
    spark, sample_dir, data_dir, warehouse_dir
):
    mart_df = rebuild.refresh_from_files(spark, sample_dir, warehouse_dir)
    for source in (specs.SALES, specs.TARGETS):
        ingested_table = Warehouse(spark, warehouse_dir).bronze(source).toArrow()
        assert len(ingested_table["_ingested_at"].unique()) == 1
        add_part(data_dir, source.name, ingested_table)
        add_part(data_dir, source.name, run_sql(f"FROM {source.name}", sample_dir))
    assert_matches_sql(mart_df, GOLD_TABLES["mart_sales_vs_target"], data_dir)


def test_strict_rebuild_leaves_table_unchanged_on_validation_failure(
    spark, run, data_dir, warehouse_dir
):
    add_bronze(data_dir, specs.CUSTOMERS, [{"customer_id": "old"}])
    run(tables.stg_customers)
    # Synthetic unparseable values. The invalid product price is in a row that Silver drops anyway.
    add_bronze(
        data_dir, specs.CUSTOMERS, [{"customer_id": "new", "credit_limit": "1,250"}]
    )
    products = [{"product_id": "P", "unit_price": "nan"}, {"unit_price": "x"}]
    add_bronze(data_dir, specs.PRODUCTS, products)

    report = {
        row.source_name: row[1:] for row in run(rebuild.rebuild_silver_strict).collect()
    }

    assert report["customer_master"] == ("REFUSED", 2, 1, "credit_limit", 0)
    assert report["product_master"] == ("BUILT", 1, 0, None, 1)
    models = Models.open(spark, warehouse_dir)
    assert models.silver(specs.CUSTOMERS, "customer_id").collect() == [("old",)]
    assert models.silver(specs.PRODUCTS, "product_id").collect() == [("P",)]


def test_quarantine_preserves_full_rows_and_lineage(
    spark, run, data_dir, warehouse_dir
):
    add_bronze(
        data_dir,
        specs.SALES,
        [make_sales_row("bad", "45292", "#REF!"), make_sales_row("missing", "NaT", "")],
    )
    run(bronze.quarantine_bad_values)
    (row,) = Warehouse(spark, warehouse_dir).table(AUDIT, "quarantine").read().collect()
    assert row.unreadable_columns == ["order_date", "net_amount"]
    assert row.payload.keys() == specs.SALES.columns.keys()
    assert (row.payload["order_id"], row["_source_file"]) == ("bad", "extract.csv")


def test_retried_sales_merge_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, warehouse_dir
):
    initial_watermark = datetime(2024, 1, 1)
    merge_sales_increment(spark, awkward_dir, warehouse_dir, since=initial_watermark)
    with stopped_before_writing("stg_sales_transactions"):
        merge_sales_increment(spark, awkward_dir, warehouse_dir)
    retry_df = merge_sales_increment(spark, awkward_dir, warehouse_dir)

    assert retry_df.select("action").distinct().collect() == [("untouched",)]
    merged_df = Models.open(spark, warehouse_dir).silver(specs.SALES)
    assert_matches_sql(merged_df, silver_sql.STG_SALES_TRANSACTIONS, awkward_dir)


def test_customer_merge_preserves_surrogate_keys(run, data_dir):
    add_bronze(data_dir, specs.CUSTOMERS, [{"customer_id": "m"}, {"customer_id": "z"}])
    update_fields = {"status": "new", "_ingested_at": datetime(2025, 7, 1)}
    add_bronze(
        data_dir,
        specs.CUSTOMERS,
        [{"customer_id": customer_id, **update_fields} for customer_id in "zba"],
    )
    expected_customers = [
        (1, "m", None),
        (2, "z", "new"),
        (3, "a", "new"),
        (4, "b", "new"),
    ]
    for expected_actions in (
        ["unchanged", "updated", "inserted", "inserted"],
        ["unchanged"] * 4,
    ):
        assert_same_rows(
            run(merge_customer_dimension).select(
                "customer_sk", "customer_id", "status", "action"
            ),
            [
                (*row, action)
                for row, action in zip(expected_customers, expected_actions)
            ],
        )


def test_cli_passes_typed_options(spark, built_dir, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    main(
        [
            "top_version_counts",
            "--data-dir",
            built_dir,
            "--top",
            "3",
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 3
    main(
        [
            "ad_hoc_query",
            "--data-dir",
            built_dir,
            "--sql",
            "SELECT count(*) FROM dim_date",
        ]
    )
    assert "1826" in capsys.readouterr().out


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
