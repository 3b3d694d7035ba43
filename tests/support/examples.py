"""Example-based test cases with small synthetic Bronze inputs and hand-computed results."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_small_df
from tallyhouse.storage.warehouse import CONTROL_SCHEMAS, INGEST_LOG
from tests.support.compare import assert_same_rows
from tests.support.tables import add_bronze, add_part

_COLUMN_PARSERS = {
    **dict.fromkeys(["_ingested_at", "started_at"], datetime.fromisoformat),
    **dict.fromkeys(["log_id", "rows_loaded"], int),
    "duration_sec": Decimal,
}


@dataclass
class Example:
    """A job with its input tables and expected output.

    Tables are whitespace-delimited text with a header row, where ``-`` is null and ``''`` is the
    empty string. Only the columns in `expected` and the rows matching `where` are compared.
    """

    job: Callable[[SparkSession, str], DataFrame]
    tables: dict
    expected: str
    where: str = "true"

    def __str__(self) -> str:
        return self.job.__name__

    def check(self, spark: SparkSession, data_dir: str) -> None:
        for source, text in self.tables.items():
            if source == INGEST_LOG:
                log_df = create_small_df(
                    spark, parse_rows(text), CONTROL_SCHEMAS[INGEST_LOG]
                )
                add_part(data_dir, INGEST_LOG, log_df.toArrow())
            else:
                add_bronze(data_dir, source, parse_rows(text))
        header, *expected = _parse_cells(self.expected)
        actual = self.job(spark, data_dir).filter(self.where).select(*header).collect()
        assert_same_rows([map(_as_text, row) for row in actual], expected)


def check_all(
    spark: SparkSession, examples: Sequence[Example], tmp_path_factory
) -> dict[str, Future]:
    """Check the examples concurrently, since a single small job leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            str(e): pool.submit(e.check, spark, str(tmp_path_factory.mktemp(str(e))))
            for e in examples
        }


def parse_rows(text: str) -> list[dict]:
    header, *lines = _parse_cells(text)
    rows = [zip(header, line, strict=True) for line in lines]
    return [
        {name: cell and _COLUMN_PARSERS.get(name, str)(cell) for name, cell in row}
        for row in rows
    ]


def _parse_cells(text: str) -> list[list[str | None]]:
    placeholders = {"-": None, "''": ""}
    lines = text.strip().splitlines()
    return [[placeholders.get(cell, cell) for cell in line.split()] for line in lines]


def _as_text(value: object) -> str | None:
    if isinstance(value, datetime):
        return value.isoformat().removesuffix("T00:00:00")
    if isinstance(value, Decimal):
        return f"{value.normalize():f}"
    if isinstance(value, float):
        return f"{value:.10g}"
    return None if value is None else str(value)
