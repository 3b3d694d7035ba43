"""Synthetic Bronze tables with a high density of edge cases.

Values are sampled from very small pools to produce duplicate keys, tied ingestion timestamps and
adjacent or overlapping periods. Keys are skewed: the first ID in each pool gets a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa

from tallyhouse.sources.specs import SALES, SOURCES, Kind, Source
from tests.support.files import add_landing_files
from tests.support.tables import add_bronze, add_part

_EDGE_CASE_IDS = [None, "", " ", "nan", "\uff21", "\U0001f600"]
_IDS = {
    "order_id": [f"O{n}" for n in range(150)],
    "original_order_id": [f"O{n}" for n in range(170)],
    "return_id": [f"R{n}" for n in range(200)],
    "customer_id": [f"C{n}" for n in range(90)] + ["c1"],
    "employee_id": [f"E{n}" for n in range(40)] + ["E1 "],
    "product_id": [f"P{n}" for n in range(8)] + ["ALL"],
    "distributor_id": [f"D{n}" for n in range(70)],
    "territory_id": [f"T{n}" for n in range(5)],
    "promotion_id": [f"M{n}" for n in range(150)],
}
_DAYS = [str(date(2023, 7, 30) + timedelta(days=n * n // 9)) for n in range(90)]
_VALUES_BY_KIND = {
    Kind.TEXT: ["a", "a", "A", "ả", "", None],
    Kind.LABEL: ["v1", "v2", "v10", "", None],
    Kind.INT: [
        "1",
        "2",
        "3.0",
        " +8 ",
        "2024",
        "3.5",
        "T3",
        "2147483648",
        "nan",
        "",
        None,
    ],
    Kind.DATE: [
        *_DAYS,
        *[
            "2021-12-31",
            "2022-01-01",
            "2026-12-31",
            "2027-01-01",
            "9999-12-31",
            "2023-08-31",
        ],
        *[
            " 2023-09-01T08:30",
            "2024-02-29 00:00:00",
            "2024-02-30",
            "2024",
            "45296",
            "45296.0",
        ],
        *["05/01/2024", "31/04/2024", "\t2024-01-05", "NaT", "", *[None] * 8],
    ],
    Kind.DECIMAL: [
        *[
            "0",
            "1",
            "3.0",
            "49",
            "400",
            "-49",
            " 12.5 ",
            ".5",
            "7.",
            "1e3",
            "0.00005",
            "-2.00005",
        ],
        *[
            "0.0707",
            "1224999999",
            "10000000000",
            "1e16",
            "1,250",
            "NaN",
            "N/A",
            "",
            None,
        ],
    ],
}
_VALUES_BY_COLUMN = {
    "year": ["2023", "2024", "2024.0", "2025", "0", "x", None],
    "month": [*map(str, range(14)), "9", "9.0", ""],
    "status": ["Approved", "Approved", "approved", "Pending", None],
    "ontime_delivery": ["Y", "true", "True", "1", "N", "Yes", "TRUE", "1.0", None],
    "target_channel": ["ALL", "ALL", "a", "", None],
    "target_region": ["ALL", "ALL", "a", "all", None],
    "applicable_products": ["ALL", "P0", "P1, P1;P2 ", "P3;ALL", "P4,,\tP5", "", None],
    "phone": [
        *(f"09-{n}" for n in range(50)),
        *(f"(09) {n}" for n in range(50)),
        "000",
        None,
    ],
    "tax_code": [*(f"09{n}" for n in range(90)), "91", "0-0", "nan", None],
}
_LOAD_TIMES = [
    datetime(2023, 8, 1),
    datetime(2023, 8, 1, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2025, 6, 30, 23, 59, 59),
    datetime(2025, 7, 1),
]
_FILES = ["a.csv", "b.csv"]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    for source in SOURCES:
        rows = _random_rows(rng, source, 1500 if source is SALES else 400)
        for part in range(3):
            add_bronze(data_dir, source, rows[part::3])
    add_part(data_dir, "ingest_log", _random_ingest_log(rng))
    paths = [
        "a.csv",
        "README",
        "x.y/z",
        "x/.CSV",
        "x/a.csv",
        "x/b.",
        "x/y/b.tar.XLS",
        "/c.xlsb",
    ]
    add_landing_files(data_dir, dict.fromkeys(paths, b""))
    return str(data_dir)


def _random_rows(rng: random.Random, source: Source, num_rows: int) -> list[dict]:
    rows = []
    while len(rows) < num_rows:
        row = {
            name: _random_value(rng, name, kind)
            for name, kind in source.columns.items()
        }
        row["_ingested_at"] = rng.choice(_LOAD_TIMES)
        row["_source_file"] = rng.choice(_FILES)
        row["_batch_id"] = f"B{rng.randrange(60)}"
        if rows and rng.random() < 0.4:
            changed_column = rng.choice(
                ["_ingested_at", "_batch_id", *rng.sample(list(row), 3)]
            )
            row = rng.choice(rows) | {changed_column: row[changed_column]}
        rows.append(row)
    return rows


def _random_value(rng: random.Random, column: str, kind: Kind) -> str | None:
    if column not in _IDS:
        return rng.choice(_VALUES_BY_COLUMN.get(column) or _VALUES_BY_KIND[kind])
    pools = [_IDS[column][:1], _IDS[column], _EDGE_CASE_IDS]
    return rng.choice(rng.choices(pools, weights=[33, 59, 8])[0])


def _random_ingest_log(rng: random.Random) -> pa.Table:
    pools = {
        "batch_id": (pa.string(), [f"B{n}" for n in range(55, 65)]),
        "source_name": (
            pa.string(),
            [source.name for source in SOURCES[:4]] + ["other"],
        ),
        "source_file": (pa.string(), [*_FILES, "", None]),
        "source_platform": (pa.string(), ["local", None]),
        "rows_loaded": (pa.int32(), [0, 1, 2, 3, 2**31 - 1, None]),
        "status": (pa.string(), ["SUCCESS", "FAILED", "success"]),
        "error_message": (pa.string(), [None]),
        "duration_sec": (pa.decimal128(20, 4), [Decimal("0.25"), Decimal(3), None]),
        "started_at": (pa.timestamp("us"), [*_LOAD_TIMES, None]),
    }
    num_rows = 150
    columns = {
        n: pa.array(rng.choices(pool, k=num_rows), t) for n, (t, pool) in pools.items()
    }
    return pa.table({"log_id": range(num_rows), **columns})
