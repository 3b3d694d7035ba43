"""Bronze ingestion jobs.

Each reads the landing area in `data_dir` and appends to the warehouse in `warehouse_dir`. Bronze is
append-only, so a rerun loads the same files again under a new batch id.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.bronze import load_feeds
from tallyhouse.sources import feeds
from tallyhouse.storage.warehouse import (
    INGEST_LOG,
    LONG_TARGETS,
    PLAN_REGISTRY,
    Warehouse,
)

OUTCOME_COLUMNS = (
    "source_name",
    "source_file",
    "source_platform",
    "status",
    "rows_loaded",
    "error_message",
)


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Load all ten sources from their folders, or only `source`, and return the run's log."""
    selected_feeds = [
        feed for feed in feeds.DRIVE_FEEDS if source in (None, feed.source_name)
    ]
    if not selected_feeds:
        known_sources = ", ".join(
            dict.fromkeys(feed.source_name for feed in feeds.DRIVE_FEEDS)
        )
        raise ValueError(f"Unknown source {source!r}; choose one of {known_sources}")
    log = _load(spark, data_dir, warehouse_dir, selected_feeds)[INGEST_LOG]
    return log.select("log_id", *OUTCOME_COLUMNS)


def load_local_folder(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the mixed drop folder, routing files by name prefix, and return the run's log."""
    log = _load(spark, data_dir, warehouse_dir, feeds.DROP_FOLDER_FEEDS)[INGEST_LOG]
    return log.select(*OUTCOME_COLUMNS)


def load_sales_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the daily sales CSV extracts and return the loaded rows."""
    return _load_feed_rows(spark, data_dir, warehouse_dir, feeds.SALES)


def load_return_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the daily return CSV extracts and return the loaded rows."""
    return _load_feed_rows(spark, data_dir, warehouse_dir, feeds.RETURNS)


def load_customer_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest customer CSV and return the loaded rows."""
    return _load_feed_rows(spark, data_dir, warehouse_dir, feeds.CUSTOMERS)


def load_distributor_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest distributor CSV and return the loaded rows."""
    return _load_feed_rows(spark, data_dir, warehouse_dir, feeds.DISTRIBUTORS)


def load_distributor_order_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sheet: int | str = 0,
    header_row: int | None = None,
) -> DataFrame:
    """Load the .xlsx and .xlsm order workbooks and return the loaded rows.

    `sheet` is an index or a name. The sheet index and `header_row` are zero-based, and the header
    defaults to the first non-empty row.
    """
    feed = _with_sheet_layout(feeds.ORDERS, sheet, header_row)
    return _load_feed_rows(spark, data_dir, warehouse_dir, feed)


def load_binary_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sheet: int | str = 0,
    header_row: int | None = None,
) -> DataFrame:
    """Load the .xlsb and .xls order workbooks and return the loaded rows.

    Numbers become their shortest round-trip string. Options are the same as for .xlsx and .xlsm.
    """
    feed = _with_sheet_layout(feeds.BINARY_ORDERS, sheet, header_row)
    return _load_feed_rows(spark, data_dir, warehouse_dir, feed)


def load_titled_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sheet: int | str = 1,
    header_row: int = 3,
) -> DataFrame:
    """Load the order reports, which have a cover sheet and title rows, and return the loaded rows.

    Blank rows count towards `header_row`, and rows above it are skipped. A report fails to load if
    the sheet is missing, or if the sheet has data but its header row is empty.
    """
    feed = _with_sheet_layout(feeds.ORDER_REPORTS, sheet, header_row)
    return _load_feed_rows(spark, data_dir, warehouse_dir, feed)


def load_product_workbook(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the data sheet of the latest product workbook and return the loaded rows."""
    return _load_feed_rows(spark, data_dir, warehouse_dir, feeds.PRODUCTS)


def load_employee_workbook(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest employee history workbook and return the loaded rows."""
    return _load_feed_rows(spark, data_dir, warehouse_dir, feeds.EMPLOYEES)


def load_territory_workbook(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest territory assignment workbook and return the loaded rows."""
    return _load_feed_rows(spark, data_dir, warehouse_dir, feeds.TERRITORIES)


def load_promotion_workbook(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all sheets of the latest promotion workbook and return the rows, tagged by sheet."""
    return _load_feed_rows(spark, data_dir, warehouse_dir, feeds.PROMOTIONS)


def load_target_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every version of the wide target plans and return one row per employee and month."""
    long_targets = _load(spark, data_dir, warehouse_dir, [feeds.TARGET_PLANS])[
        LONG_TARGETS
    ]
    return long_targets.drop("id", "_ingested_at", "_batch_id")


def register_plan_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the wide target plans and return their registry entries, one per file and sheet."""
    entries = _load(spark, data_dir, warehouse_dir, [feeds.TARGET_PLANS])[PLAN_REGISTRY]
    return entries.drop("ingested_at", "batch_id")


def _with_sheet_layout(
    feed: feeds.Feed, sheet: int | str, header_row: int | None
) -> feeds.Feed:
    name, index = (sheet, None) if isinstance(sheet, str) else (None, sheet)
    return replace(feed, sheet=name, sheet_index=index, header_row=header_row)


def _load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    chosen: Sequence[feeds.Feed],
) -> dict[str, DataFrame]:
    files = feeds.read_pending_files(spark, data_dir, chosen)
    return load_feeds(Warehouse(spark, warehouse_dir), files, chosen)


def _load_feed_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, feed: feeds.Feed
) -> DataFrame:
    df = _load(spark, data_dir, warehouse_dir, [feed])[feed.source_name]
    return df.drop("_ingested_at", "_batch_id")
