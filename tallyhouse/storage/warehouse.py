"""Warehouse folder layout: the Bronze, Silver and Gold layers and the control tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.frames import create_small_df, union_all
from tallyhouse.sources.specs import Source
from tallyhouse.storage.paths import StoragePath
from tallyhouse.storage.scratch import scratch_folder
from tallyhouse.storage.table import Table

BRONZE, SILVER, GOLD = "raw", "staging", "dwh"

# Stored alongside the layers: audit data (check results and quarantined rows) and streaming state.
AUDIT, STREAMS = "audit", "streams"

INGEST_LOG = "ingest_log"
PLAN_REGISTRY = "sales_target_files"
LONG_TARGETS = "sales_targets_raw"

CONTROL_SCHEMAS = {
    INGEST_LOG: (
        "log_id bigint, batch_id string, source_name string, source_file string, "
        "source_platform string, rows_loaded int, status string, error_message string, "
        "duration_sec decimal(20,4), started_at timestamp_ntz"
    ),
    PLAN_REGISTRY: (
        "id bigint, source_file string, sheet_name string, version_label string, "
        "long_rows bigint, ingested_at timestamp_ntz, batch_id string"
    ),
    LONG_TARGETS: (
        "id bigint, version_label string, employee_code string, month_col string, "
        "target_value string, source_file string, _ingested_at timestamp_ntz, _batch_id string"
    ),
}


class Warehouse:
    """Provides access to the tables under `root`, with one folder per layer and table.

    Args:
        root: Output folder for tables. Defaults to a scratch folder that is deleted on application
            exit, which is useful for trial runs.
        data_dir: Read-only Bronze history that is unioned with this warehouse's Bronze data:
            exports named ``<table>.parquet``, or another warehouse. May be the same as `root`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, data_dir: str | None = None
    ):
        if data_dir and not StoragePath(spark, data_dir).exists():
            raise FileNotFoundError(data_dir)
        self.spark = spark
        self.root = (root or scratch_folder(spark)).rstrip("/")
        self.data_dir = (data_dir or self.root).rstrip("/")

    def set_up(self) -> None:
        """Create the layer folders and control tables if they do not exist."""
        for layer in (BRONZE, SILVER, GOLD):
            StoragePath(self.spark, f"{self.root}/{layer}").make_folder()
        for name in CONTROL_SCHEMAS:
            self.control_table(name).create()

    def table(self, layer: str, name: str, **table_options) -> Table:
        """Return a table in this warehouse. Keyword arguments are passed to `Table`."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", **table_options)

    def all_tables(self) -> list[Table]:
        """Return all tables under `root`, including streaming state tables."""

        def list_names(folder: str) -> list[str]:
            return StoragePath(self.spark, f"{self.root}/{folder}").names()

        layers = [
            BRONZE,
            SILVER,
            GOLD,
            AUDIT,
            *(f"{STREAMS}/{name}" for name in list_names(STREAMS)),
        ]
        return [
            self.table(layer, name) for layer in layers for name in list_names(layer)
        ]

    def control_table(self, name: str) -> Table:
        return self._raw_table(self.root, name, CONTROL_SCHEMAS[name])

    def bronze_table(self, source: Source) -> Table:
        """Return a source's Bronze table under `root`, excluding external history."""
        return self._raw_table(self.root, source.name, source.bronze_schema)

    def bronze(self, source: Source) -> DataFrame:
        """Read all Bronze rows for a source, from both the history and this warehouse."""
        return self._read_raw(source.name, source.bronze_schema)

    def bronze_since(self, source: Source, since: datetime) -> DataFrame:
        """Read the Bronze rows ingested at or after `since`, skipping older files.

        Parquet scans cannot push down ``timestamp_ntz`` predicates. Instead, a scan of that column
        alone finds the oldest file with a matching row, and files are pruned by modification time.
        """
        is_recent = col("_ingested_at") >= timestamp_literal(since)
        file_mtime = unix_micros("_metadata.file_modification_time")

        def filter_recent(df: DataFrame) -> DataFrame:
            min_mtime = df.filter(is_recent).select(F.min(file_mtime)).first()[0]
            return df.filter((file_mtime >= min_mtime) & is_recent)

        return self._read_raw(source.name, source.bronze_schema, filter_recent)

    def ingest_log(self) -> DataFrame:
        """Read all ingest log entries, from both the history and this warehouse."""
        return self._read_raw(INGEST_LOG, CONTROL_SCHEMAS[INGEST_LOG])

    def export_path(self, name: str) -> str | None:
        """Return the path of the table's export in `data_dir`, or None if it does not exist."""
        path = f"{self.data_dir}/{name}.parquet"
        return path if StoragePath(self.spark, path).exists() else None

    def raw_tables(self, name: str, schema: str) -> list[Table]:
        """Return the Bronze tables with this name that exist under `data_dir` or `root`."""
        roots = {
            StoragePath(self.spark, path).uri(): path
            for path in (self.data_dir, self.root)
        }
        tables = [self._raw_table(root, name, schema) for root in roots.values()]
        return [
            table for table in tables if StoragePath(self.spark, table.path).exists()
        ]

    def _read_raw(
        self,
        name: str,
        schema: str,
        filter_scan: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        scans = [
            table.read()
            for table in self.raw_tables(name, schema)
            if table.is_written()
        ]
        if export_path := self.export_path(name):
            scans.append(self.spark.read.schema(schema).parquet(export_path))
        return (
            union_all(map(filter_scan, scans))
            if scans
            else create_small_df(self.spark, [], schema)
        )

    def _raw_table(self, root: str, name: str, schema: str) -> Table:
        return Table(self.spark, f"{root}/{BRONZE}/{name}", schema)
