"""Inject a failure at a specific write to simulate losing the cluster mid-job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_before_writing(table: str) -> Iterator[None]:
    """Fail on the first write to `table` and assert that the enclosed block raises that error."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        if f"/{table}/" in path:
            raise RuntimeError("stopped by the test")
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", write_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
