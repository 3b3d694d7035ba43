"""Ingest landing files into Bronze, with lineage columns and one log entry per file.

Each file is loaded in full or not at all, and a failed file does not block the others. All feeds
in a run are decoded in one pass and share a batch id and load timestamp.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    col,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.money import AMOUNT, coalesce_zero
from tallyhouse.operators.numbering import (
    get_max_row_number,
    number_rows,
    add_prefix_sum,
)
from tallyhouse.operators.reshape import drop_total_rows, unpivot_present
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.feeds import (
    SHEET_NAME_COLUMNS,
    TARGET_PLAN,
    Feed,
    data_rows,
    filter_valid_blocks,
    read_feeds,
    find_sources_with_large_sheets,
)
from tallyhouse.sources.specs import Source
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import (
    INGEST_LOG,
    LONG_TARGETS,
    PLAN_REGISTRY,
    Warehouse,
)

SUCCESS, FAILED = "SUCCESS", "FAILED"

# Target workbook layout: month columns, cell values that mark a total row, and version labels to
# match in the file name, in order of precedence.
MONTH_COLUMNS = tuple(f"T{month}" for month in range(1, 13))
TOTAL_MARKERS = ("Tổng", "TONG", "TOTAL")
VERSION_TOKENS = ("v3", "v2", "v1")


@dataclass(frozen=True)
class Batch:
    """One ingestion run. Reruns with the same id are idempotent and write only what is missing."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    loaded_at: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None)
    )


def load_feeds(
    warehouse: Warehouse,
    landing: DataFrame,
    feeds: Sequence[Feed],
    batch: Batch | None = None,
) -> dict[str, DataFrame]:
    """Load the `landing` files that match the feeds and return the appended rows by table name.

    The log is written last, so a success entry guarantees that the rows were committed.
    """
    warehouse.set_up()
    decoded = read_feeds(landing, feeds).persist()
    try:
        files = decoded.filter(col("sheet_index").isNull())
        blocks = filter_valid_blocks(decoded)
        large_sources = find_sources_with_large_sheets(decoded)
        loader = _BatchLoader(warehouse, files, blocks, large_sources, batch or Batch())
        appended = {}
        sources = dict.fromkeys(feed.source for feed in feeds)
        for tables in run_in_parallel(warehouse.spark, loader.append_source, sources):
            appended.update(tables)
        return {**appended, INGEST_LOG: loader.append_log(appended.get(PLAN_REGISTRY))}
    finally:
        decoded.unpersist()


def version_label(file_name: Column, sheet_name: Column, sheet_count: Column) -> Column:
    """Derive the plan version from the sheet name for multi-sheet files, else the file name."""
    token_matches = [
        when(lower(file_name).contains(token), token) for token in VERSION_TOKENS
    ]
    file_version = coalesce(*token_matches, lit(VERSION_TOKENS[-1]))
    return when(sheet_count > 1, sheet_name).otherwise(file_version)


def _get_max_id(table: Table) -> int:
    """Return the maximum id in a control table's first column, or 0 if there is none."""
    existing = table.read()
    return (
        get_max_row_number(existing, existing.columns[0]) if table.is_written() else 0
    )


@dataclass(frozen=True)
class _BatchLoader:
    """Appends one batch to its tables from a shared set of file summaries and blocks."""

    warehouse: Warehouse
    files: DataFrame
    blocks: DataFrame
    long_sources: set[str]
    batch: Batch

    def append_source(self, source: Source | None) -> dict[str, DataFrame]:
        return self._append_bronze(source) if source else self._append_target_plans()

    def append_log(self, registry: DataFrame | None) -> DataFrame:
        files, row_count = self.files, col("data_rows")
        if registry is not None:
            counts_by_file = registry.groupBy("source_file").agg(
                F.sum("long_rows").alias("long_rows")
            )
            files = files.join(counts_by_file, "source_file", "left")
            row_count = when(
                col("source_name") == TARGET_PLAN, coalesce_zero("long_rows")
            ).otherwise(row_count)
        succeeded = col("error_message").isNull()
        entries = files.select(
            lit(self.batch.id).alias("batch_id"),
            "source_name",
            "source_file",
            "source_platform",
            when(succeeded, row_count).otherwise(0).cast("int").alias("rows_loaded"),
            when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
            "error_message",
            col("seconds").cast(AMOUNT).alias("duration_sec"),
            timestamp_literal(self.batch.loaded_at).alias("started_at"),
        )
        return self._append_numbered(
            INGEST_LOG, entries, ["source_name", "source_file"]
        )

    def _append_bronze(self, source: Source) -> dict[str, DataFrame]:
        df = self._rows_of(source.name, list(source.columns))
        if source in SHEET_NAME_COLUMNS:
            df = df.withColumn(SHEET_NAME_COLUMNS[source], col("sheet_name"))
        with_lineage = df.select(
            *source.columns,
            col("source_file").alias("_source_file"),
            col("source_platform").alias("_source_platform"),
            *self._stamp("_ingested_at", "_batch_id"),
        )
        table = self.warehouse.bronze_table(source)
        return {source.name: table.append(with_lineage, self.batch.id)}

    def _append_target_plans(self) -> dict[str, DataFrame]:
        """Append every plan version in long format and register each sheet, even if empty."""
        label = version_label(col("source_file"), col("sheet_name"), col("sheet_count"))
        sheet_key = ["source_file", "sheet_index"]
        df = self._rows_of(TARGET_PLAN, ["employee_code", *MONTH_COLUMNS])
        months = sort_array(array_intersect(lit(list(MONTH_COLUMNS)), "header"))
        wide_df = drop_total_rows(df, "cells", TOTAL_MARKERS).select(
            *sheet_key,
            "row_index",
            label.alias("version_label"),
            "employee_code",
            months.alias("months"),
            size(months).alias("long_rows"),
            *MONTH_COLUMNS,
        )
        # Sort and materialize before the unpivot multiplies the rows. Both tables reuse the result.
        wide_df = add_prefix_sum(
            wide_df, [*sheet_key, "row_index"], "long_rows", "long_rows_before"
        )
        counts_by_sheet = wide_df.groupBy(*sheet_key).agg(
            F.sum("long_rows").alias("long_rows")
        )
        sheets = (
            self.files.filter(col("source_name") == TARGET_PLAN)
            .select(
                "source_file",
                size("sheets").alias("sheet_count"),
                posexplode("sheets.name").alias("sheet_index", "sheet_name"),
            )
            .join(counts_by_sheet, sheet_key, "left")
            .select(
                *sheet_key,
                "sheet_name",
                label.alias("version_label"),
                coalesce_zero("long_rows").alias("long_rows"),
                *self._stamp("ingested_at", "batch_id"),
            )
        )
        return {
            LONG_TARGETS: self._append_long_targets(wide_df),
            PLAN_REGISTRY: self._append_numbered(PLAN_REGISTRY, sheets, sheet_key),
        }

    def _append_long_targets(self, wide_df: DataFrame) -> DataFrame:
        """Unpivot the months and append, continuing the id sequence by row, then by month name."""
        table = self.warehouse.control_table(LONG_TARGETS)
        with_header = wide_df.withColumn("header", col("months"))
        long_df = unpivot_present(
            with_header, MONTH_COLUMNS, "header", "month_col", "target_value"
        )
        row_number = col("long_rows_before") + array_position(
            "months", col("month_col")
        )
        audit_cols = self._stamp("_ingested_at", "_batch_id")
        numbered = long_df.select(
            "*", (row_number + _get_max_id(table)).alias("id"), *audit_cols
        )
        return table.append(numbered.select(*table.read().columns), self.batch.id)

    def _append_numbered(
        self, table_name: str, df: DataFrame, order_by: list[str]
    ) -> DataFrame:
        """Append to a control table, continuing the id sequence in its first column."""
        table = self.warehouse.control_table(table_name)
        columns = table.read().columns
        numbered = number_rows(df, order_by, columns[0], _get_max_id(table))
        return table.append(numbered.select(*columns), self.batch.id)

    def _rows_of(self, source_name: str, columns: list[str]) -> DataFrame:
        return data_rows(
            self._blocks_of(source_name), columns, source_name in self.long_sources
        )

    def _blocks_of(self, source_name: str) -> DataFrame:
        return self.blocks.filter(col("source_name") == source_name)

    def _stamp(self, timestamp_col: str, batch_id_col: str) -> list[Column]:
        return [
            timestamp_literal(self.batch.loaded_at).alias(timestamp_col),
            lit(self.batch.id).alias(batch_id_col),
        ]
