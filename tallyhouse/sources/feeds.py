"""Route pending files to their target tables and validate them before loading."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    substring_index,
    to_json,
    transform,
    when,
)

from tallyhouse.functions.casts import blank_to_null
from tallyhouse.functions.logic import any_of
from tallyhouse.functions.text import file_name_of, folder_of, prefix_of, suffix_of
from tallyhouse.operators.frames import create_small_df, union_all
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.sources import specs
from tallyhouse.sources.decode import (
    BINARY_WORKBOOK_SUFFIXES,
    CSV_SUFFIXES,
    XML_WORKBOOK_SUFFIXES,
    decode_files,
)
from tallyhouse.sources.landing import (
    LANDING_FILES,
    LANDING_WORKBOOKS,
    list_tree,
    select_latest_files,
    read_table,
    repartition_files,
    resolve_table_path,
)
from tallyhouse.storage.scratch import materialize

# Source name logged for the wide-format sales target workbooks, which have no Bronze schema.
TARGET_PLAN = "sales_target_plan"

DATA_SHEET = "Data"

REPARTITION_THRESHOLD_ROWS = 10_000

# Sources that load every sheet of a workbook, mapped to the column that stores the sheet name.
SHEET_NAME_COLUMNS = {specs.PROMOTIONS: "program_name"}


@dataclass(frozen=True)
class Feed:
    """Configuration for loading files from one folder (excluding subfolders) into one table.

    Attributes:
        source: The table spec. None for the wide-format sales target workbooks, which may have
            any columns.
        suffixes: Supported file extensions, in lower case.
        prefix: If set, files are matched on the part of their name before the first underscore,
            and matches with an unsupported format fail. Otherwise files are matched by suffix.
        newest_only: Whether to treat the files as snapshots and load only the latest.
        sheet: Name of the sheet to read, if present in the workbook.
        sheet_index: Zero-based index of the fallback sheet. A workbook with neither sheet fails.
        header_row: Zero-based index of the header row. Defaults to the first non-empty row.
        table: The landing table to read when the landing area is stored as tables.
    """

    source: specs.Source | None
    folder: str
    suffixes: tuple[str, ...]
    prefix: str | None = None
    newest_only: bool = False
    sheet: str | None = None
    sheet_index: int | None = 0
    header_row: int | None = None
    table: str = LANDING_FILES

    @property
    def source_name(self) -> str:
        return self.source.name if self.source else TARGET_PLAN


SALES = Feed(specs.SALES, "google_drive/sales", CSV_SUFFIXES)
RETURNS = Feed(specs.RETURNS, "google_drive/returns", CSV_SUFFIXES)
CUSTOMERS = Feed(
    specs.CUSTOMERS, "google_drive/customers", CSV_SUFFIXES, newest_only=True
)
DISTRIBUTORS = Feed(
    specs.DISTRIBUTORS, "google_drive/distributors", CSV_SUFFIXES, newest_only=True
)
ORDERS = Feed(
    specs.DISTRIBUTOR_ORDERS, "google_drive/distributor_orders", XML_WORKBOOK_SUFFIXES
)
BINARY_ORDERS = replace(
    ORDERS, suffixes=BINARY_WORKBOOK_SUFFIXES, table=LANDING_WORKBOOKS
)
ORDER_REPORTS = Feed(
    specs.DISTRIBUTOR_ORDERS,
    "google_drive/order_reports",
    XML_WORKBOOK_SUFFIXES + BINARY_WORKBOOK_SUFFIXES,
    table=LANDING_WORKBOOKS,
)
PRODUCTS = Feed(
    specs.PRODUCTS, "onedrive/products", ("xlsm",), newest_only=True, sheet=DATA_SHEET
)
EMPLOYEES = Feed(specs.EMPLOYEES, "onedrive/employees", ("xlsx",), newest_only=True)
TERRITORIES = Feed(
    specs.TERRITORIES, "onedrive/territories", ("xlsx",), newest_only=True
)
PROMOTIONS = Feed(specs.PROMOTIONS, "onedrive/promotions", ("xlsx",), newest_only=True)
TARGET_PLANS = Feed(None, "onedrive/sales_targets", ("xlsx",))

DRIVE_FEEDS = (
    SALES,
    RETURNS,
    CUSTOMERS,
    DISTRIBUTORS,
    ORDERS,
    BINARY_ORDERS,
    PRODUCTS,
    EMPLOYEES,
    TERRITORIES,
    PROMOTIONS,
    TARGET_PLANS,
)

# Maps file name prefixes in the drop folder to their sources.
DROP_FOLDER_PREFIXES = {
    "SRC01": specs.SALES,
    "SRC02": specs.TARGETS,
    "SRC03": specs.CUSTOMERS,
    "SRC04": specs.PRODUCTS,
    "SRC05": specs.DISTRIBUTOR_ORDERS,
    "SRC06": specs.DISTRIBUTORS,
    "SRC07": specs.EMPLOYEES,
    "SRC08": specs.TERRITORIES,
    "SRC09": specs.RETURNS,
    "SRC10": specs.PROMOTIONS,
}

# CSV files have no sheet name, so sources that need one accept only workbooks.
DROP_FOLDER_FEEDS = tuple(
    Feed(
        source,
        "local",
        XML_WORKBOOK_SUFFIXES + (() if source in SHEET_NAME_COLUMNS else CSV_SUFFIXES),
        prefix,
    )
    for prefix, source in DROP_FOLDER_PREFIXES.items()
)

# Default feeds for a refresh. Binary order workbooks are opt-in.
REFRESH_FEEDS = tuple(
    feed for feed in DRIVE_FEEDS + DROP_FOLDER_FEEDS if feed != BINARY_ORDERS
)

_ROUTE_SCHEMA = (
    "feed int, folder string, prefix string, suffixes array<string>, newest_only boolean, "
    "source_name string, known_columns array<string>, wanted_name string, wanted_index int, "
    "header_row int"
)


def read_pending_files(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the candidate files for the given feeds from the landing area in `data_dir`."""
    path = col("file_path")

    def build_feed_filter(feed: Feed) -> Column:
        in_folder = path.startswith(f"{feed.folder}/")
        return (
            in_folder
            if feed.prefix
            else in_folder & suffix_of(path).isin(*feed.suffixes)
        )

    def read_files(table_path: str | None) -> DataFrame:
        table_feeds = [feed for feed in feeds if table_paths[feed.table] == table_path]
        if table_path is None:
            return list_tree(spark, data_dir, {feed.folder for feed in table_feeds})
        return read_table(spark, table_path).filter(
            any_of(map(build_feed_filter, table_feeds))
        )

    table_paths = {
        name: resolve_table_path(spark, data_dir, name)
        for name in {feed.table for feed in feeds}
    }
    return union_all(map(read_files, set(table_paths.values())))


def route_files(landing_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Join files, including older snapshots, to their feed's rules and drop unmatched files."""
    path = col("file_path")
    routes = [_build_route(feed_index, feed) for feed_index, feed in enumerate(feeds)]
    routes_df = create_small_df(landing_df.sparkSession, routes, _ROUTE_SCHEMA)
    is_supported = array_contains("suffixes", suffix_of(path))
    matches_feed = coalesce(col("prefix") == prefix_of(path), is_supported)
    # Unlike the join, this filter is pushed down to the scan and avoids reading other folders.
    folder_filters = [
        path.startswith(f"{folder}/") for folder in sorted({f.folder for f in feeds})
    ]
    return (
        landing_df.filter(any_of(folder_filters))
        .join(broadcast(routes_df), (folder_of(path) == col("folder")) & matches_feed)
        .withColumns(
            {
                "source_file": file_name_of(path),
                "source_platform": substring_index(path, "/", 1),
                "format": when(is_supported, suffix_of(path)),
            }
        )
        .drop("folder", "prefix", "suffixes")
    )


def read_feeds(landing_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Decode the feeds' files with `decode_files` and apply file-level validation.

    Adds ``error_message`` (null for valid files) and the ``data_rows`` count to each summary row.
    """
    files_df = route_files(landing_df, feeds)
    if any(feed.newest_only for feed in feeds):
        latest_files = select_latest_files(
            files_df.filter("newest_only"), ["feed"]
        ).collect()
        is_latest = col("file_path").isin([row.file_path for row in latest_files])
        files_df = files_df.filter(~col("newest_only") | is_latest)
    sheet_error = get(array_compact(transform("sheets", _sheet_error_message)), 0)
    row_count = aggregate(
        "sheets", lit(0).cast("bigint"), lambda acc, sheet: acc + sheet.row_count
    )
    selected_df = files_df.drop("feed", "newest_only", "modified_at", "size_bytes")
    return (
        decode_files(repartition_files(selected_df, landing_df))
        .withColumns(
            {
                "error_message": coalesce("read_error", sheet_error),
                "data_rows": row_count,
            }
        )
        .drop(
            "known_columns",
            "wanted_name",
            "wanted_index",
            "header_row",
            "format",
            "read_error",
        )
    )


def filter_valid_blocks(decoded_df: DataFrame) -> DataFrame:
    """Return the blocks from `read_feeds` whose files were fully decoded and passed validation."""
    # Materialize to avoid rescanning all decoded files for failures on each use of the blocks.
    failed_df = materialize(
        decoded_df.filter(col("error_message").isNotNull()).select("file_path")
    )
    if fits_broadcast(failed_df):
        failed_df = broadcast(failed_df)
    return decoded_df.filter(col("sheet_index").isNotNull()).join(
        failed_df, "file_path", "left_anti"
    )


def find_sources_with_large_sheets(decoded_df: DataFrame) -> set[str]:
    """Return the names of sources from `read_feeds` with a sheet too large for a single task."""
    overflow_df = decoded_df.filter(col("first_row") >= REPARTITION_THRESHOLD_ROWS)
    return {
        row.source_name
        for row in overflow_df.select("source_name").distinct().collect()
    }


def data_rows(
    blocks_df: DataFrame, columns: Sequence[str], has_large_sheets: bool = True
) -> DataFrame:
    """Explode blocks into one output row per data row.

    `columns` are resolved by name against each sheet's header and are null if missing or empty.
    Each row also includes file and sheet metadata, ``row_index``, ``header`` and all ``cells``.
    Set `has_large_sheets` to False to skip the second scan that repartitions large sheets.
    """
    file_columns = ["file_path", "source_file", "source_platform"]
    sheet_columns = ["sheet_index", "sheet_name", "sheet_count", "header"]
    positions = {
        f"_place_{c}": array_position("header", c).cast("int") - 1 for c in columns
    }
    cell_values = [blank_to_null(get("cells", position)) for position in positions]
    projected_df = blocks_df.select(*file_columns, *sheet_columns, "first_row", "rows")
    return (
        (_repartition_large_sheets(projected_df) if has_large_sheets else projected_df)
        .withColumns(positions)
        .select("*", posexplode("rows").alias("row_index", "cells"))
        .withColumn("row_index", col("first_row") + col("row_index"))
        .withColumns(dict(zip(columns, cell_values)))
        .drop("first_row", "rows", *positions)
    )


def _repartition_large_sheets(blocks_df: DataFrame) -> DataFrame:
    """Repartition only blocks past the row threshold, reducing skew without a full shuffle."""
    below_threshold = col("first_row") < REPARTITION_THRESHOLD_ROWS
    overflow_df = blocks_df.filter(~below_threshold).repartition(
        "file_path", "sheet_index", "first_row"
    )
    return blocks_df.filter(below_threshold).union(overflow_df)


def _build_route(feed_index: int, feed: Feed) -> dict:
    read_all_sheets = feed.source is None or feed.source in SHEET_NAME_COLUMNS
    return {
        "feed": feed_index,
        "folder": feed.folder,
        "prefix": feed.prefix,
        "suffixes": feed.suffixes,
        "newest_only": feed.newest_only,
        "source_name": feed.source_name,
        "known_columns": list(feed.source.columns) if feed.source else None,
        "wanted_name": None if read_all_sheets else feed.sheet,
        "wanted_index": None if read_all_sheets else feed.sheet_index,
        "header_row": feed.header_row,
    }


def _sheet_error_message(sheet: Column) -> Column:
    unknown_columns = array_except(sheet.header, col("known_columns"))
    return (
        when(col("known_columns").isNull(), None)
        .when(
            col("format").isin(*CSV_SUFFIXES) & (size(sheet.header) == 0), "no header"
        )
        .when(
            size(unknown_columns) > 0,
            concat(lit("unknown columns: "), to_json(unknown_columns)),
        )
        .when(
            size(array_distinct(sheet.header)) < size(sheet.header),
            "a column is repeated",
        )
        .when(sheet.long_rows > 0, "there are values outside the named columns")
    )
