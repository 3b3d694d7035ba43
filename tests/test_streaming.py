"""Test streaming jobs across restarts: late-arriving data, corrections and mid-batch failures."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.plans import loaders, tables
from tallyhouse.sources import specs
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.arrivals import (
    stream_load_sales_files,
    stream_returns_to_fact,
)
from tallyhouse.streaming.marts import (
    stream_distributor_performance,
    stream_sales_vs_target,
)
from tallyhouse.streaming.upserts import stream_employee_history, stream_upsert_sales
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_before_writing
from tests.support.files import add_landing_files
from tests.support.tables import add_bronze, make_sales_row, target


def test_streaming_load_matches_batch_load_and_is_idempotent(
    spark, sample_dir, warehouse_dir
):
    expected_df = loaders.load_sales_files(spark, sample_dir)
    for _ in range(2):
        assert_same_rows(
            stream_load_sales_files(spark, sample_dir, warehouse_dir), expected_df
        )
    log_entries = Warehouse(spark, warehouse_dir).ingest_log().collect()
    assert len({entry.batch_id for entry in log_entries}) > 1
    assert len({entry.source_file for entry in log_entries}) == len(log_entries)
    assert sorted(entry.log_id for entry in log_entries) == list(
        range(1, len(log_entries) + 1)
    )


def test_directory_stream_recovers_from_failure_between_data_and_log_writes(
    spark, run, data_dir, warehouse_dir
):
    folder = Path(data_dir, "landing/google_drive/sales")
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("order_id\n1\n1\n")
    with stopped_before_writing("ingest_log"):
        run(stream_load_sales_files)
    # This synthetic file is deliberately truncated.
    (folder / "b.csv").write_text('order_id\n"2')
    (folder / "c.csv").write_text("order_id\n3\n")

    assert_same_rows(run(stream_load_sales_files).select("order_id"), ["1", "1", "3"])
    log_df = (
        Warehouse(spark, warehouse_dir).ingest_log().select("source_file", "status")
    )
    assert_same_rows(
        log_df, [("a.csv", "SUCCESS"), ("b.csv", "FAILED"), ("c.csv", "SUCCESS")]
    )


def test_late_file_with_old_modification_time_is_loaded(run, data_dir):
    folder = Path(data_dir, "landing/google_drive/sales")
    folder.mkdir(parents=True)
    for name, mtime in {"a": 1.7e9, "b": 1e9}.items():
        (folder / f"{name}.csv").write_text(f"order_id\n{name}\n")
        os.utime(folder / f"{name}.csv", (mtime, mtime))
        loaded_df = run(stream_load_sales_files)
    assert_same_rows(loaded_df.select("order_id"), ["a", "b"])


def test_directory_stream_processes_all_files_in_bounded_batches(
    spark, data_dir, warehouse_dir
):
    folder = Path(data_dir, "landing/google_drive/sales")
    folder.mkdir(parents=True)
    for name, text in {"_late": "order_id\n1", "b": "order_id\n2", "empty": ""}.items():
        (folder / f"{name}.csv").write_text(text)
    assert (
        stream_load_sales_files(spark, data_dir, warehouse_dir, batch_bytes=10).count()
        == 2
    )
    log_df = Warehouse(spark, warehouse_dir).ingest_log()
    assert log_df.count() == 3
    assert (
        log_df.filter("status = 'SUCCESS'").select("batch_id").distinct().count() == 2
    )


def test_stream_without_input_returns_empty_table(run):
    assert run(stream_upsert_sales).isEmpty()


def test_streamed_returns_fact_matches_batch_rebuild(spark, sample_dir, warehouse_dir):
    streamed_df = stream_returns_to_fact(spark, sample_dir, warehouse_dir)
    bronze_df = (
        Warehouse(spark, warehouse_dir)
        .bronze(specs.RETURNS)
        .drop("_ingested_at", "_batch_id")
    )
    assert_same_rows(bronze_df, loaders.load_return_files(spark, sample_dir))
    assert_same_rows(streamed_df, tables.fact_returns(spark, sample_dir, warehouse_dir))


def test_returns_are_deduplicated_by_max_file_name_regardless_of_arrival_order(
    run, data_dir
):
    existing = {
        "status": "stored",
        "_source_file": "z.csv",
        "_ingested_at": datetime(2999, 1, 1),
    }
    add_bronze(
        data_dir, specs.RETURNS, [{"return_id": key, **existing} for key in "123"]
    )
    add_landing_files(
        data_dir, {"google_drive/returns/b.csv": b"return_id,status\n1,from b"}
    )
    run(stream_returns_to_fact)
    late_csv = b"return_id,status\n1,late\n2,late\n4,late"
    add_landing_files(data_dir, {"google_drive/returns/a.csv": late_csv})
    with stopped_before_writing("fact_returns"):
        run(stream_returns_to_fact)

    fact_df = run(stream_returns_to_fact).select("return_id", "status")
    assert_same_rows(
        fact_df, [("1", "from b"), ("2", "late"), ("3", "stored"), ("4", "late")]
    )


def test_sales_upsert_ignores_stale_rows_and_null_order_dates(run, data_dir):
    initial_rows = [
        make_sales_row(key, "2024-01-01", "1", loaded="2025-02-01") for key in "abc"
    ]
    add_bronze(data_dir, specs.SALES, initial_rows)
    run(stream_upsert_sales)
    updates = [
        make_sales_row("a", "2024-01-01", "2", loaded="2025-01-01"),
        make_sales_row("b", None, "2", loaded="2025-03-01"),
        make_sales_row("c", "2020-01-01", "2", loaded="2025-03-01"),
    ]
    add_bronze(data_dir, specs.SALES, updates)
    sales_df = run(stream_upsert_sales).select("order_id", "net_amount")
    assert_same_rows(sales_df, [("a", 1), ("b", 1), ("c", 2)])


def test_streams_can_be_chained_in_same_warehouse(run, data_dir):
    for name in "ab":
        content = f"order_id,product_id,order_date\n{name},P1,2024-01-01".encode()
        add_landing_files(data_dir, {f"google_drive/sales/{name}.csv": content})
        run(stream_load_sales_files)
        sales_df = run(stream_upsert_sales)
    assert_same_rows(sales_df.select("order_id"), ["a", "b"])


@pytest.mark.parametrize("stop_at", ["months", "mart_sales_vs_target"])
def test_sales_mart_applies_corrections_and_target_revisions_exactly_once(
    run, data_dir, stop_at
):
    initial_rows = [
        make_sales_row("moves", "2024-01-05", "100"),
        make_sales_row("stays", "2024-02-05", "30"),
    ]
    add_bronze(
        data_dir,
        specs.SALES,
        [*initial_rows, make_sales_row("blanked", "2024-03-05", "7")],
    )
    add_bronze(data_dir, specs.TARGETS, [target(2, "200", effective_from="2024-01-01")])
    run(stream_sales_vs_target)
    corrections = [
        make_sales_row("moves", "2024-02-06", "120", loaded="2025-02-01"),
        make_sales_row("stays", "2024-02-05", "999", loaded="2024-12-01"),
        make_sales_row("blanked", "2024-03-05", None, loaded="2025-02-01"),
    ]
    add_bronze(data_dir, specs.SALES, corrections)
    add_bronze(data_dir, specs.TARGETS, [target(2, "300", effective_from="2024-02-01")])
    with stopped_before_writing(stop_at):
        run(stream_sales_vs_target)

    assert_same_rows(
        run(stream_sales_vs_target),
        [("E1", 2024, 2, 150, 300, -150, 50), ("E1", 2024, 3, None, None, None, None)],
    )


def test_sales_mart_matches_batch_result_across_compactions(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("tallyhouse.storage.table._COMPACT_AFTER_CHANGES", 1)
    streamed_df = stream_sales_vs_target(spark, sample_dir)
    assert_same_rows(streamed_df, tables.mart_sales_vs_target(spark, sample_dir))


def test_delivery_update_can_reassign_order_to_another_distributor(run, data_dir):
    add_bronze(
        data_dir,
        specs.DISTRIBUTORS,
        [{"distributor_id": "D1"}, {"distributor_id": "D2"}],
    )
    pending_order = {"order_id": "1", "distributor_id": "D1", "gross_amount": "10"}
    add_bronze(data_dir, specs.DISTRIBUTOR_ORDERS, [pending_order, {"order_id": "2"}])
    mart_df = run(stream_distributor_performance)
    assert_same_rows(mart_df, [("D1", None, None, None, 1, 10, None, None, 0.0)])

    update = {"distributor_id": "D2", "fill_rate_pct": "90", "ontime_delivery": "Y"}
    update["_ingested_at"] = datetime(2025, 2, 1)
    add_bronze(
        data_dir, specs.DISTRIBUTOR_ORDERS, [pending_order | update, {"order_id": "3"}]
    )
    mart_df = run(stream_distributor_performance)
    assert_same_rows(mart_df, [("D2", None, None, None, 1, 10, None, 90.0, 1.0)])


def test_backdated_version_shortens_overlapping_scd2_period(run, data_dir):
    def make_versions(*months: int) -> list[dict]:
        return [
            {"employee_id": "E1", "effective_date": f"2024-0{month}-01"}
            for month in months
        ]

    add_bronze(data_dir, specs.EMPLOYEES, make_versions(1, 6))
    run(stream_employee_history)
    add_bronze(data_dir, specs.EMPLOYEES, make_versions(3, 6, 9))
    assert_same_rows(
        run(stream_employee_history).select(
            "effective_from", "effective_to", "is_current"
        ),
        [
            (date(2024, 1, 1), date(2024, 2, 29), False),
            (date(2024, 3, 1), date(2024, 5, 31), False),
            (date(2024, 6, 1), date(2024, 5, 31), False),
            (date(2024, 6, 1), date(2024, 8, 31), False),
            (date(2024, 9, 1), None, True),
        ],
    )


def test_replaying_fully_written_batch_is_idempotent(run, data_dir, warehouse_dir):
    add_bronze(
        data_dir,
        specs.EMPLOYEES,
        [{"employee_id": "E1", "effective_date": "2024-01-01"}],
    )
    run(stream_employee_history)
    for commit_file in Path(
        warehouse_dir, "streams/employee_history/checkpoint/commits"
    ).iterdir():
        commit_file.unlink()
    assert run(stream_employee_history).count() == 1
