"""Compare loaders and file audits with reference readers on a full, realistic landing zone."""

from collections import defaultdict
from pathlib import PurePosixPath

import pytest

from tallyhouse.plans import loaders
from tallyhouse.quality import files
from tallyhouse.sources import feeds, specs
from tallyhouse.storage.warehouse import LONG_TARGETS, Warehouse
from tests.support import slow_readers
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def waiting(large_sample_dir) -> dict[PurePosixPath, bytes]:
    """Return the contents of all landing files keyed by path, newest first."""
    listing = run_sql(
        "FROM landing_files ORDER BY modified_at DESC, file_path", large_sample_dir
    )
    return {
        PurePosixPath(row["file_path"]): row["file_bytes"]
        for row in listing.to_pylist()
    }


def suffix(path: PurePosixPath) -> str:
    return path.suffix[1:].lower()


def read_sheets(path: PurePosixPath, content: bytes) -> dict[str, list[dict]] | None:
    if suffix(path) != "csv":
        return slow_readers.parse_workbook_sheets(content)
    records = slow_readers.parse_csv_records(slow_readers.decode(content)[0])
    return {"": [dict(enumerate(record)) for record in records]} if records else None


def bronze_rows(feed: feeds.Feed, sheets: dict[str, list[dict]]) -> list[list] | None:
    sheet_names = [feed.sheet if feed.sheet in sheets else next(iter(sheets))]
    rows = []
    for name in sheets if feed.source is specs.PROMOTIONS else sheet_names:
        header, *records = sheets[name] or [{}]
        known_columns = set(header.values()) & set(feed.source.columns)
        if len(known_columns) < len(header) or any(
            record.keys() - header for record in records
        ):
            return None
        for record in records:
            fields = {header[idx]: text for idx, text in record.items()} | {
                "program_name": name
            }
            rows.append([fields.get(column) or None for column in feed.source.columns])
    return rows


def unpivot_target_rows(file_name: str, sheets: dict[str, list[dict]]) -> list[list]:
    file_version = max(
        token for token in ("v1", "v2", "v3") if token in f"v1 {file_name.lower()}"
    )
    rows = []
    for name, sheet in sheets.items():
        header, *records = sheet or [{}]
        indexes = {column: idx for idx, column in reversed(header.items())}
        version = name if len(sheets) > 1 else file_version
        rows += [
            [
                version,
                record.get(indexes.get("employee_code")),
                month,
                record.get(indexes[month]),
            ]
            for record in records
            if not {text.strip() for text in record.values()}
            & {"Tổng", "TONG", "TOTAL"}
            for month in indexes.keys() & {f"T{number}" for number in range(1, 13)}
        ]
    return rows


def get_expected_loads(
    feed: feeds.Feed, contents: dict
) -> dict[PurePosixPath, list[list] | None]:
    def matches_feed(path: PurePosixPath) -> bool:
        has_prefix = path.name.startswith(f"{feed.prefix}_")
        return has_prefix if feed.prefix else suffix(path) in feed.suffixes

    def parse_rows(path: PurePosixPath) -> list[list] | None:
        if (
            suffix(path) not in feed.suffixes
            or (sheets := read_sheets(path, contents[path])) is None
        ):
            return None
        return (
            bronze_rows(feed, sheets)
            if feed.source
            else unpivot_target_rows(path.name, sheets)
        )

    feed_paths = [
        path
        for path in contents
        if str(path.parent) == feed.folder and matches_feed(path)
    ]
    return {
        path: parse_rows(path)
        for path in (feed_paths[:1] if feed.newest_only else feed_paths)
    }


@pytest.mark.parametrize(
    ("job", "job_feeds"),
    [
        (loaders.ingest_all_sources, set(feeds.DRIVE_FEEDS) - {feeds.BINARY_ORDERS}),
        (loaders.load_local_folder, feeds.DROP_FOLDER_FEEDS),
    ],
)
def test_stored_rows_and_ingest_log_match_reference(
    spark, large_sample_dir, warehouse_dir, waiting, job, job_feeds
):
    expected_log, expected_rows = [], defaultdict(list)
    for feed in job_feeds:
        for path, rows in get_expected_loads(feed, waiting).items():
            status = "FAILED" if rows is None else "SUCCESS"
            expected_log.append(
                (feed.source_name, path.name, path.parts[0], status, len(rows or []))
            )
            expected_rows[feed.source] += [(*row, path.name) for row in rows or []]

    if job is loaders.ingest_all_sources:
        binary_warehouse = Warehouse(spark)
        orders_df = loaders.load_binary_workbooks(
            spark, large_sample_dir, binary_warehouse.root
        )
        expected_rows[specs.DISTRIBUTOR_ORDERS] += orders_df.drop(
            "_source_platform"
        ).collect()
        expected_log += (
            binary_warehouse.ingest_log()
            .select(*loaders.OUTCOME_COLUMNS[:-1])
            .collect()
        )

    log_df = job(spark, large_sample_dir, warehouse_dir)

    assert {entry[3] for entry in expected_log} == {"SUCCESS", "FAILED"}
    assert_same_rows(log_df.drop("log_id", "error_message"), expected_log)
    warehouse = Warehouse(spark, warehouse_dir)
    for source, rows in expected_rows.items():
        df = (
            warehouse.bronze(source)
            if source
            else warehouse.control_table(LONG_TARGETS).read()
        )
        assert_same_rows(
            df.drop("id", "_source_platform", "_ingested_at", "_batch_id"), rows
        )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (loaders.load_distributor_snapshot, feeds.DISTRIBUTORS),
        (loaders.load_employee_workbook, feeds.EMPLOYEES),
        (loaders.load_territory_workbook, feeds.TERRITORIES),
        (loaders.load_promotion_workbook, feeds.PROMOTIONS),
    ],
)
def test_snapshot_loaders_return_loaded_rows(
    spark, large_sample_dir, waiting, job, feed
):
    ((path, rows),) = get_expected_loads(feed, waiting).items()
    expected = [(*row, path.name, path.parts[0]) for row in rows]
    assert_same_rows(job(spark, large_sample_dir), expected)


def test_binary_workbook_orders_have_consistent_amounts_and_dates(
    spark, large_sample_dir
):
    to_double = "try_cast({} AS double)".format
    gross_expr = f"{to_double('qty_ordered')} * {to_double('distributor_price')}"
    pass_rates = (
        loaders.load_binary_workbooks(spark, large_sample_dir)
        .selectExpr(
            "lower(substring_index(_source_file, '.', -1)) AS format",
            f"int(abs({gross_expr} - {to_double('gross_amount')}) < 1) AS adds_up",
            "int(order_date LIKE '20__-__-__') AS is_dated",
        )
        .groupBy("format")
        .avg()
        .collect()
    )
    assert sorted(row.format for row in pass_rates) == ["xls", "xlsb"]
    assert all(min(row[1:]) > 0.9 for row in pass_rates)


def test_csv_format_audit(spark, large_sample_dir, waiting):
    def audit_csv(content: bytes) -> tuple:
        text, encoding = slow_readers.decode(content)
        if (records := slow_readers.parse_csv_records(text)) is None:
            return encoding, None, None, None, None, True
        header, *records = records or [[]]
        short_row_count = sum(len(record) < len(header) for record in records)
        long_row_count = sum(len(record) > len(header) for record in records)
        return encoding, header, len(records), short_row_count, long_row_count, False

    expected = [
        (str(path), *audit_csv(waiting[path]))
        for path in waiting
        if suffix(path) == "csv"
    ]
    assert_same_rows(files.csv_format_audit(spark, large_sample_dir), expected)


def test_workbook_sheet_inventory(spark, large_sample_dir, waiting):
    expected = []
    for path, content in waiting.items():
        sheets = (
            suffix(path) in ("xlsx", "xlsm")
            and slow_readers.parse_workbook_sheets(content)
            or {}
        )
        for index, (name, sheet) in enumerate(sheets.items()):
            header, *rows = sheet or [{}]
            is_preferred = name == "Data" if "Data" in sheets else index == 0
            column_names = list(header.values())
            expected.append(
                (str(path), index, name, column_names, len(rows), is_preferred)
            )
    assert_same_rows(files.workbook_sheet_inventory(spark, large_sample_dir), expected)
