"""Inspect physical plans to find which sources a job scans when writing its tables."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_scan_sources(df: DataFrame) -> list[str]:
    """Return the root path of each scan in the plan, or its class name for non-Parquet scans."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        (
            scan.relation().location().rootPaths().head().toString()
            if scan.nodeName().startswith("Scan parquet")
            else scan.getClass().getSimpleName()
        )
        for scan in map(leaves.apply, range(leaves.size()))
    ]


@contextmanager
def scans_of_writes() -> Iterator[dict[str, list[str]]]:
    """Capture the scan sources of each Parquet write in the block, keyed by output path."""
    scans_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        scans_by_path[path] = get_scan_sources(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield scans_by_path
