"""Tests that a load scans its decoded files once per table. Files are synthetic, some corrupt."""

from tallyhouse.plans import loaders
from tallyhouse.sources.feeds import REPARTITION_THRESHOLD_ROWS
from tallyhouse.storage.warehouse import LONG_TARGETS, Warehouse
from tests.support.compare import assert_same_rows
from tests.support.files import add_landing_files, xlsx
from tests.support.writes import scans_of_writes

WIDE_TARGET_ROWS = [
    ["T2", "employee_code", "T10", "note", "T1"],
    ["2", "E1", "10", "x", "1"],
    ["9", "TOTAL", "9", None, "9"],
    [None, None, "5", None, None],
]


def test_load_scans_twice_only_to_repartition_large_sheet(run, data_dir):
    def count_cache_scans(files: dict[str, bytes], expected_rows: int) -> int:
        add_landing_files(
            data_dir,
            {f"google_drive/sales/{name}": content for name, content in files.items()},
        )
        with scans_of_writes() as writes:
            assert run(loaders.load_sales_files).count() == expected_rows
        (scans,) = [
            scans for path, scans in writes.items() if "/sales_transactions/" in path
        ]
        return scans.count("InMemoryTableScanExec")

    small_files = {
        "a.csv": b"order_id,region\n1,N\n1,N\n,S\n",
        "bad.csv": b"order_id\n1\n2,3\n",
    }
    assert count_cache_scans(small_files | {"empty.csv": b""}, 3) == 1
    large_files = {"b.csv": b"order_id\n" + b"1\n" * (REPARTITION_THRESHOLD_ROWS + 1)}
    assert count_cache_scans(large_files, REPARTITION_THRESHOLD_ROWS + 4) == 2


def test_unpivoted_target_ids_are_ordered_by_file_row_and_month_name(
    spark, run, data_dir, warehouse_dir
):
    sheets = {
        "a.xlsx": WIDE_TARGET_ROWS,
        "b.xlsx": [["employee_code"], ["E2"]],
        "c.xlsx": [],
        "d.xlsx": [["employee_code", "T3"], ["E1", "3"], ["E1", "3"]],
    }
    files = {
        f"onedrive/sales_targets/{name}": xlsx({"Plan": rows})
        for name, rows in sheets.items()
    }
    add_landing_files(data_dir, files)
    for _ in range(2):
        registry_df = run(loaders.register_plan_versions).select(
            "source_file", "long_rows"
        )
        assert_same_rows(registry_df, zip(sheets, [6, 0, 0, 2]))

    employee_rows = [("E1", "T1", "1"), ("E1", "T10", "10"), ("E1", "T2", "2")]
    null_employee_rows = [(None, "T1", None), (None, "T10", "5"), (None, "T2", None)]
    expected = [
        *employee_rows,
        *null_employee_rows,
        ("E1", "T3", "3"),
        ("E1", "T3", "3"),
    ] * 2
    targets_df = Warehouse(spark, warehouse_dir).control_table(LONG_TARGETS).read()
    assert_same_rows(
        targets_df.select("id", "employee_code", "month_col", "target_value"),
        [(row_id, *row) for row_id, row in enumerate(expected, 1)],
    )


def test_plan_listed_twice_loads_twice_with_distinct_ids(
    spark, run, data_dir, warehouse_dir
):
    for _ in range(2):
        add_landing_files(
            data_dir,
            {"onedrive/sales_targets/a.xlsx": xlsx({"Plan": WIDE_TARGET_ROWS})},
        )
    assert_same_rows(
        run(loaders.register_plan_versions).select("long_rows"), [(12,), (12,)]
    )
    targets_df = Warehouse(spark, warehouse_dir).control_table(LONG_TARGETS).read()
    assert sorted(row.id for row in targets_df.collect()) == list(range(1, 13))
