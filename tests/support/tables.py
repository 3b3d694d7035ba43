"""Write small Bronze tables."""

import uuid
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.specs import Source

_DEFAULT_LINEAGE = {
    "_source_file": "extract.csv",
    "_source_platform": "local",
    "_ingested_at": datetime(2025, 1, 1),
    "_batch_id": "batch",
}


def add_bronze(data_dir: str | Path, source: Source, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a source's Bronze export.

    Payload columns default to null and lineage columns to `_DEFAULT_LINEAGE`.
    """
    types = dict.fromkeys([*source.columns, *_DEFAULT_LINEAGE], pa.string())
    schema = pa.schema({**types, "_ingested_at": pa.timestamp("us")})
    add_part(
        data_dir,
        source.name,
        pa.Table.from_pylist([_DEFAULT_LINEAGE | row for row in rows], schema),
    )


def add_part(data_dir: str | Path, table_name: str, table: pa.Table) -> None:
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(table, table_dir / f"{uuid.uuid4()}.parquet")


def make_sales_row(
    order: str,
    day: str | None,
    net: str | None,
    loaded: str = "2025-01-01",
    **overrides,
) -> dict:
    """Build a Bronze row for a sales order line."""
    return {
        "order_id": order,
        "product_id": "P1",
        "employee_id": "E1",
        "order_date": day,
        "net_amount": net,
        "_ingested_at": datetime.fromisoformat(loaded),
        **overrides,
    }


def target(month: int, revenue: str | None, **overrides) -> dict:
    """Build a Bronze sales target row for the given month of 2024."""
    return {
        "employee_id": "E1",
        "year": "2024",
        "month": str(month),
        "target_revenue": revenue,
        **overrides,
    }
