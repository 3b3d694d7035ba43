"""Tests for the file loaders. Files are synthetic, some deliberately corrupt."""

import os
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.plans import loaders
from tallyhouse.quality.files import file_manifest
from tallyhouse.sources import specs
from tallyhouse.sources.decode import BLOCK_ROWS
from tallyhouse.sources.feeds import REPARTITION_THRESHOLD_ROWS
from tallyhouse.storage.warehouse import LONG_TARGETS, Warehouse
from tests.support.compare import assert_same_rows
from tests.support.files import add_landing_files, xlsb, xlsx
from tests.support.legacy_files import xls


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


def get_load_results(log_df):
    assert log_df.filter("(status = 'SUCCESS') != (error_message IS NULL)").isEmpty()
    return {row.source_file: (row.status, row.rows_loaded) for row in log_df.collect()}


def prefix_with_folder(folder: str, files: dict[str, bytes]) -> dict[str, bytes]:
    return {f"{folder}/{name}": content for name, content in files.items()}


def test_loads_valid_csv_files_by_column_name_and_only_logs_invalid_ones(
    spark, data_dir, warehouse
):
    valid_files = {
        "plain.csv": b"order_id,region,quantity\n007,North,1\n007,North,1\n",
        "reordered.CSV": b'quantity,order_id,region\r\n"",8,T\xf4\xd2ng\r\n2\r\n',
        "header_only.csv": b"\xef\xbb\xbforder_id",
    }
    invalid_files = {
        "empty.csv": b"",
        "unknown.csv": b"order_id,Region\n1,x\n",
        "unnamed.csv": b"order_id,\n1\n",
        "repeated.csv": b"order_id,order_id\n1,2\n",
        "long.csv": b"order_id\n" + b"1\n" * (BLOCK_ROWS + 1) + b"2,\n",
        "cut_off.csv": b'order_id,region\n1,ok\n2,"Nor',
    }
    ignored_files = dict.fromkeys(
        ["upload.csv.tmp", "archive/old.csv"], valid_files["plain.csv"]
    )
    add_landing_files(
        data_dir,
        prefix_with_folder(
            "google_drive/sales", valid_files | invalid_files | ignored_files
        ),
    )

    loaded_df = loaders.load_sales_files(spark, data_dir, warehouse.root)

    assert_same_rows(
        loaded_df.select("order_id", "region", "quantity", "channel", "_source_file"),
        [
            ("007", "North", "1", None, "plain.csv"),
            ("007", "North", "1", None, "plain.csv"),
            ("8", "Tổng", None, None, "reordered.CSV"),
            (None, None, "2", None, "reordered.CSV"),
        ],
    )
    assert get_load_results(warehouse.ingest_log()) == {
        "plain.csv": ("SUCCESS", 2),
        "reordered.CSV": ("SUCCESS", 2),
        "header_only.csv": ("SUCCESS", 0),
        **dict.fromkeys(invalid_files, ("FAILED", 0)),
    }


def test_rerun_appends_rows_with_new_batch_id(spark, data_dir, warehouse):
    row_count = REPARTITION_THRESHOLD_ROWS + BLOCK_ROWS + 1
    content = "\n".join(["return_id", *map(str, range(row_count))]).encode()
    add_landing_files(data_dir, {"google_drive/returns/a.csv": content})
    for _ in range(2):
        loaded_df = loaders.load_return_files(spark, data_dir, warehouse.root)
        assert_same_rows(
            loaded_df.select("return_id"), [(str(n),) for n in range(row_count)]
        )

    log_df = warehouse.ingest_log()
    batch_counts_df = (
        warehouse.bronze(specs.RETURNS).groupBy("_batch_id", "_ingested_at").count()
    )
    assert_same_rows(
        batch_counts_df, log_df.select("batch_id", "started_at", "rows_loaded")
    )
    assert sorted(row.log_id for row in log_df.collect()) == [1, 2]


def test_uses_only_latest_snapshot_even_if_it_fails(spark, data_dir, warehouse):
    folder = "google_drive/customers"
    add_landing_files(
        data_dir, {f"{folder}/0_old.csv": b"customer_id\nold"}, "2026-01-01"
    )
    tied_files = {"a.csv": b"customer_id\na", "b.csv": b"customer_id\nb"}
    add_landing_files(data_dir, prefix_with_folder(folder, tied_files), "2026-02-01")
    add_landing_files(data_dir, {f"{folder}/notes.txt": b""}, "2026-03-01")
    loaded_df = loaders.load_customer_snapshot(spark, data_dir, warehouse.root)
    assert [row.customer_id for row in loaded_df.collect()] == ["a"]

    add_landing_files(data_dir, {f"{folder}/broken.csv": b"nonsense\n1"}, "2026-04-01")
    assert loaders.load_customer_snapshot(spark, data_dir, warehouse.root).isEmpty()
    load_results = get_load_results(warehouse.ingest_log())
    assert load_results == {"a.csv": ("SUCCESS", 1), "broken.csv": ("FAILED", 0)}


@pytest.mark.parametrize(
    ("load", "write", "suffix"),
    [
        (loaders.load_distributor_order_workbooks, xlsx, "xlsm"),
        (loaders.load_binary_workbooks, xlsb, "xlsb"),
        (loaders.load_binary_workbooks, xls, "xls"),
    ],
)
def test_loads_first_sheet_of_order_workbooks(
    spark, data_dir, warehouse, load, write, suffix
):
    header = [None, "order_date", "order_id"]
    sheet_rows = [[], [""], header, [None, date(2026, 1, 2)], [], [None, None, 7]]
    files = {
        "good": write({"Orders": sheet_rows, "Data": [["anything"], [1]]}),
        "empty": write({"Orders": []}),
        "unnamed": write({"Orders": [["order_id", None, "region"], [1, "stray"]]}),
        "cut_off": write({"Orders": sheet_rows})[:-40],
        "fake": b"<html>Sign in</html>",
    }
    files = {f"{name}.{suffix}": content for name, content in files.items()}
    add_landing_files(
        data_dir, prefix_with_folder("google_drive/distributor_orders", files)
    )

    loaded_df = load(spark, data_dir, warehouse.root)

    assert_same_rows(
        loaded_df.select("order_id", "order_date"), [(None, "2026-01-02"), ("7", None)]
    )
    expected = [
        ("SUCCESS", 2),
        ("SUCCESS", 0),
        ("FAILED", 0),
        ("FAILED", 0),
        ("FAILED", 0),
    ]
    assert get_load_results(warehouse.ingest_log()) == dict(zip(files, expected))


@pytest.mark.parametrize(("name", "expected"), [("Data", "second"), ("data", "first")])
def test_product_loader_uses_data_sheet_or_falls_back_to_first(
    spark, data_dir, name, expected
):
    workbook = xlsx(
        {"Main": [["product_id"], ["first"]], name: [["product_id"], ["second"]]}
    )
    add_landing_files(data_dir, {"onedrive/products/p.xlsm": workbook})
    loaded_df = loaders.load_product_workbook(spark, data_dir)
    assert [row.product_id for row in loaded_df.collect()] == [expected]


def test_unpivots_target_plans_and_drops_total_rows(spark, data_dir):
    plan = [
        ["note", "T2", "employee_code", "T1", "T1", "T13"],
        [None, None, " E1", 10, 99, 99],
        ["Total", 5, "E2"],
        [None, 1, "\u00a0TOTAL\t"],
        ["Tổng", 1, "E3"],
        [None, 1, "E4", None, None, None, "TONG"],
    ]
    add_landing_files(
        data_dir, {"onedrive/sales_targets/plan_V2.xlsx": xlsx({"Plan": plan})}
    )
    assert_same_rows(
        loaders.load_target_workbooks(spark, data_dir).drop("source_file"),
        [
            ("v2", " E1", "T1", "10"),
            ("v2", " E1", "T2", None),
            ("v2", "E2", "T1", None),
            ("v2", "E2", "T2", "5"),
        ],
    )


def test_registry_lists_every_sheet_and_increments_ids_across_runs(
    spark, data_dir, warehouse
):
    plan = [["T1", "T2"], [1, 2]]
    files = {
        "a.xlsx": xlsx({"revised": plan, "empty": []}),
        **dict.fromkeys(
            ["b_v1_v3.xlsx", "c_v10.xlsx", "d_v4.xlsx"], xlsx({"Plan": plan})
        ),
        "e_fake.xlsx": b"not a workbook",
    }
    add_landing_files(data_dir, prefix_with_folder("onedrive/sales_targets", files))
    entries = [
        ("a.xlsx", "revised", "revised", 2),
        ("a.xlsx", "empty", "empty", 0),
        ("b_v1_v3.xlsx", "Plan", "v3", 2),
        ("c_v10.xlsx", "Plan", "v1", 2),
        ("d_v4.xlsx", "Plan", "v1", 2),
    ]
    for first_id in (1, 6):
        registry_df = loaders.register_plan_versions(spark, data_dir, warehouse.root)
        assert_same_rows(
            registry_df, [(n, *entry) for n, entry in enumerate(entries, first_id)]
        )
    long_rows = warehouse.control_table(LONG_TARGETS).read().collect()
    assert sorted(row.id for row in long_rows) == list(range(1, 17))


def test_routes_local_files_by_prefix(spark, data_dir, warehouse):
    promotions = [["promotion_id", "program_name"], ["M1", "overwritten"]]
    files = {
        "SRC01_a.csv": b"order_id\n1",
        "SRC03_b.XLSX": xlsx({"s": [["phone"], ["0901"]]}),
        "SRC10_c.xlsx": xlsx({"Spring": promotions, "Autumn": promotions}),
        "SRC10_one_bad_sheet.xlsx": xlsx({"Spring": promotions, "Notes": [["remark"]]}),
        "SRC10_d.csv": b"promotion_id\nM2",
        "SRC01_e.json": b"{}",
    }
    ignored_files = dict.fromkeys(
        ["SRC11_f.csv", "src01_g.csv", "SRC01.csv", "old/SRC01_h.csv"], b""
    )
    add_landing_files(data_dir, prefix_with_folder("local", files | ignored_files))

    log_df = loaders.load_local_folder(spark, data_dir, warehouse.root)

    expected = [("SUCCESS", 1), ("SUCCESS", 1), ("SUCCESS", 2), *[("FAILED", 0)] * 3]
    assert get_load_results(log_df) == dict(zip(files, expected))
    customers_df = warehouse.bronze(specs.CUSTOMERS).select("phone", "_source_platform")
    assert_same_rows(customers_df, [("0901", "local")])
    programs_df = warehouse.bronze(specs.PROMOTIONS).select("program_name")
    assert_same_rows(programs_df, [("Spring",), ("Autumn",)])


def test_ingests_from_landing_directory_tree(spark, tmp_path):
    data_dir = tmp_path / "with space+plus"
    paths = [
        "sales/Tổng 100%+.csv",
        "sales/b.csv",
        "customers/z_old.csv",
        "customers/new.csv",
    ]
    for mtime_offset, name in enumerate(paths):
        path = Path(data_dir, "landing", "google_drive", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("customer_id\nC1\n")
        os.utime(path, (1e9 + mtime_offset, 1e9 + mtime_offset))

    log_df = loaders.ingest_all_sources(spark, str(data_dir))

    assert get_load_results(log_df) == dict.fromkeys(
        ["Tổng 100%+.csv", "b.csv", "new.csv"], ("SUCCESS", 1)
    )


def test_directory_listing_includes_hidden_and_empty_files(spark, data_dir):
    folder = Path(data_dir, "landing/google_drive/sales")
    (folder / "_archive").mkdir(parents=True)
    files = {"_late.csv": "order_id\n1\n", ".odd.csv": "order_id\n", "empty.csv": ""}
    for name, text in {**files, "_archive/old.csv": "x"}.items():
        (folder / name).write_text(text)
    log_df = loaders.ingest_all_sources(spark, data_dir, source="sales_transactions")
    assert get_load_results(log_df) == dict(
        zip(files, [("SUCCESS", 1), ("SUCCESS", 0), ("FAILED", 0)])
    )
    sizes = [*((name, len(text)) for name, text in files.items()), ("old.csv", 1)]
    assert_same_rows(
        file_manifest(spark, data_dir).select("file_name", "size_bytes"), sizes
    )


def test_reports_are_read_by_sheet_and_header_row(spark, data_dir, warehouse):
    orders = [
        ["Orders of the month"],
        [],
        [None, None, "page 1"],
        ["order_id"],
        [],
        [7],
    ]
    report = {"Cover": [], "Orders": orders, "Notes": [["order_id"], [8]]}
    valid_files = {f"a.{write.__name__}": write(report) for write in (xlsx, xlsb, xls)}
    invalid_files = {
        "one_sheet.xlsx": xlsx({"Orders": orders}),
        "too_high.xlsx": xlsx({"Cover": [], "Orders": orders[3:]}),
        "too_low.xlsx": xlsx({"Cover": [], "Orders": [[], [], *orders]}),
    }
    empty_files = {"empty.xlsx": xlsx({"Cover": [["Title"]], "Orders": []})}
    files = prefix_with_folder(
        "google_drive/order_reports", valid_files | invalid_files | empty_files
    )
    add_landing_files(data_dir, files, table="landing_workbooks")

    loaded_df = loaders.load_titled_workbooks(spark, data_dir, warehouse.root)

    assert_same_rows(
        loaded_df.select("order_id", "_source_file"),
        [("7", name) for name in valid_files],
    )
    expected = [*[("SUCCESS", 1)] * 3, *[("FAILED", 0)] * 3, ("SUCCESS", 0)]
    assert get_load_results(warehouse.ingest_log()) == dict(
        zip(valid_files | invalid_files | empty_files, expected)
    )
    named_sheet_df = loaders.load_titled_workbooks(
        spark, data_dir, sheet="Notes", header_row=0
    )
    assert_same_rows(named_sheet_df.select("order_id"), ["8"] * 3)


def test_ingests_only_selected_source(spark, data_dir):
    files = {"sales/a.csv": b"order_id\n1", "returns/b.csv": b"return_id\n1"}
    add_landing_files(data_dir, prefix_with_folder("google_drive", files))
    log_df = loaders.ingest_all_sources(spark, data_dir, source="return_transactions")
    assert get_load_results(log_df) == {"b.csv": ("SUCCESS", 1)}
    assert loaders.ingest_all_sources(
        spark, data_dir, source="product_master"
    ).isEmpty()
    with pytest.raises(ValueError, match="sales_transactions"):
        loaders.ingest_all_sources(spark, data_dir, source="sales")
