"""Inspect landing files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    lit,
    posexplode,
    substring_index,
    when,
)

from tallyhouse.functions.text import file_name_of, folder_of, suffix_of
from tallyhouse.sources.csv_text import UnclosedQuote
from tallyhouse.sources.decode import (
    BINARY_WORKBOOK_SUFFIXES,
    CSV_SUFFIXES,
    XML_WORKBOOK_SUFFIXES,
    decode_files,
)
from tallyhouse.sources.feeds import DATA_SHEET, REFRESH_FEEDS, route_files
from tallyhouse.sources.landing import (
    select_latest_files,
    read_landing,
    repartition_files,
)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing files with their size and reader, flagging the latest per folder and suffix."""
    path, suffix = col("file_path"), col("suffix")
    reader = (
        when(suffix.isin(*CSV_SUFFIXES), "csv")
        .when(
            suffix.isin(*XML_WORKBOOK_SUFFIXES, *BINARY_WORKBOOK_SUFFIXES), "workbook"
        )
        .otherwise("unsupported")
    )
    files = read_landing(spark, data_dir).select(
        path,
        folder_of(path).alias("folder"),
        file_name_of(path).alias("file_name"),
        suffix_of(path).alias("suffix"),
        "size_bytes",
        "modified_at",
    )
    latest_files = select_latest_files(files, ["folder", "suffix"]).withColumn(
        "is_newest", lit(True)
    )
    manifest = files.withColumn("reader", reader).join(
        latest_files, "file_path", "left"
    )
    return manifest.fillna({"is_newest": False})


def landing_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action a refresh would take for each landing file, without reading its contents.

    ``action`` is ``load``; ``superseded`` for an older snapshot; ``unsupported`` for a file that
    matches a source but will fail due to its format; or ``ignored`` for one that matches no source.
    """
    landing = read_landing(spark, data_dir).select("file_path", "modified_at")
    routed = route_files(landing, REFRESH_FEEDS)
    latest_files = select_latest_files(
        routed.filter("newest_only"), ["feed"]
    ).withColumn("newest", lit(True))
    action = (
        when(col("format").isNull(), "unsupported")
        .when(col("newest_only") & col("newest").isNull(), "superseded")
        .otherwise("load")
    )
    load_plan = routed.join(latest_files, "file_path", "left").select(
        "file_path", "source_name", action.alias("action")
    )
    files = landing.select("file_path").join(load_plan, "file_path", "left")
    return files.fillna({"action": "ignored"})


def csv_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding, header and ragged record counts of each landing CSV file.

    If a file ends inside a quoted field, only its encoding is available.
    """
    sheet = get("sheets", 0)
    error_type = substring_index("read_error", ":", 1)
    return _read_file_summaries(spark, data_dir, CSV_SUFFIXES).select(
        "file_path",
        "encoding",
        sheet["header"].alias("header"),
        sheet["row_count"].alias("record_count"),
        sheet["short_rows"].alias("short_records"),
        sheet["long_rows"].alias("long_records"),
        error_type.eqNullSafe(UnclosedQuote.__name__).alias("unclosed_quote"),
    )


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets of each readable .xlsx and .xlsm file, flagging the preferred data sheet."""
    preferred_index = greatest(array_position("sheets.name", DATA_SHEET) - 1, lit(0))
    sheets = _read_file_summaries(spark, data_dir, XML_WORKBOOK_SUFFIXES).select(
        "file_path",
        preferred_index.alias("preferred"),
        posexplode("sheets").alias("sheet_index", "sheet"),
    )
    return sheets.select(
        "file_path",
        "sheet_index",
        col("sheet.name").alias("sheet_name"),
        "sheet.header",
        col("sheet.row_count").alias("data_rows"),
        (col("sheet_index") == col("preferred")).alias("is_preferred"),
    )


def _read_file_summaries(
    spark: SparkSession, data_dir: str, suffixes: tuple[str, ...]
) -> DataFrame:
    landing = read_landing(spark, data_dir)
    file_format = suffix_of(col("file_path")).alias("format")
    files = landing.select("file_path", "file_bytes", "location", file_format)
    decoded = decode_files(
        repartition_files(files.filter(col("format").isin(*suffixes)), landing)
    )
    return decoded.filter(col("sheet_index").isNull())
