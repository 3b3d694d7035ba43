"""The Python stage of ingestion: decode files into blocks of rows with string cells.

Files are streamed and blocks are emitted incrementally, so there is no limit on file size.
Header validation, column mapping, reshaping and all other interpretation of the cells happen
downstream in Spark.
"""

import io
import sys
import time
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import (
    cell_numbers,
    csv_text,
    landing_tree,
    legacy_workbook,
    workbook_cells,
)

CSV_SUFFIXES = ("csv",)
XML_WORKBOOK_SUFFIXES = ("xlsx", "xlsm")
BINARY_WORKBOOK_SUFFIXES = ("xlsb", "xls")

BLOCK_ROWS = 2000

_CONTENT_COLUMNS = ["file_bytes", "location"]

_STRING_LIST_TYPE = pa.list_(pa.string())
_SHEET_TYPE = pa.struct(
    {
        "name": pa.string(),
        "header": _STRING_LIST_TYPE,
        "row_count": pa.int64(),
        "short_rows": pa.int64(),
        "long_rows": pa.int64(),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "sheet_index": pa.int32(),
        "sheet_name": pa.string(),
        "sheet_count": pa.int32(),
        "header": _STRING_LIST_TYPE,
        "first_row": pa.int64(),
        "rows": pa.list_(_STRING_LIST_TYPE),
        "encoding": pa.string(),
        "read_error": pa.string(),
        "seconds": pa.float64(),
        "sheets": pa.list_(_SHEET_TYPE),
    }
)

# Pickle these modules by value so executors do not need the package installed.
for _module in (cell_numbers, csv_text, landing_tree, legacy_workbook, workbook_cells):
    cloudpickle.register_pickle_by_value(_module)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode landing files by their ``format``: a file extension, or null if unsupported.

    Optional columns control what is read. The sheet is selected by ``wanted_name``, falling back
    to ``wanted_index``; all sheets are read if both are null. The zero-based ``header_row``
    defaults to the first non-empty row. A CSV file is treated as a single unnamed sheet.

    Each file produces one row per block of a sheet's data ``rows``, then a summary row with a null
    ``sheet_index``. The other input columns are passed through. The summary contains:

    * ``encoding`` for CSV files, and the decoding time in ``seconds``;
    * ``read_error``, as ``type: message``, if the file is unreadable, which invalidates its blocks;
    * ``sheets``: the name, header and row counts of each sheet that was read, where short and
      long rows have fewer or more cells than the header.
    """
    schema = StructType(
        [*files_df.drop(*_CONTENT_COLUMNS).schema, *from_arrow_schema(_DECODED_SCHEMA)]
    )
    return files_df.mapInArrow(_decode_batches, schema)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns(_CONTENT_COLUMNS)
        column_names = metadata.schema.names + _DECODED_SCHEMA.names
        for index in range(batch.num_rows):
            (file,) = batch.slice(index, 1).to_pylist()
            for rows in batched(_decode_file(file), 2):
                decoded = pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)
                repeated_metadata = metadata.take([index] * len(rows))
                yield pa.record_batch(
                    repeated_metadata.columns + decoded.columns, column_names
                )


def _decode_file(file: dict) -> Iterator[dict]:
    start_time = time.perf_counter()
    summary = {"sheets": []}
    try:
        if file["format"] is None:
            raise ValueError("unsupported file type")
        location = file["location"]
        stream = (
            landing_tree.open_file(location)
            if location
            else io.BytesIO(file["file_bytes"])
        )
        with stream:
            yield from _blocks(stream, file, summary)
    except MemoryError:
        raise
    except Exception as exc:
        # A corrupt file can raise many exception types and must not block the other files.
        summary.update(sheets=[], read_error=f"{type(exc).__name__}: {exc}")
    yield {**summary, "seconds": time.perf_counter() - start_time}


def _blocks(stream: BinaryIO, file: dict, summary: dict) -> Iterator[dict]:
    """Yield row blocks from the selected sheets, adding encoding and sheet stats to `summary`."""
    if file["format"] in CSV_SUFFIXES:
        summary["encoding"] = csv_text.detect_encoding(stream)
        sheets = [(None, csv_text.read_records(stream, summary["encoding"]))]
    else:
        raw_sheets = workbook_cells.read_sheets(stream, file["format"])
        sheets = [
            (name, _align_to_header(rows, file.get("header_row")))
            for name, rows in raw_sheets
        ]
    names = [name for name, _ in sheets]
    for index in _select_sheet_indices(
        names, file.get("wanted_name"), file.get("wanted_index")
    ):
        name, records = sheets[index]
        header = next(records, [])
        width_counts = Counter()
        sheet_info = {
            "sheet_index": index,
            "sheet_name": name,
            "sheet_count": len(sheets),
        }
        for rows in batched(records, BLOCK_ROWS):
            yield {
                **sheet_info,
                "header": header,
                "first_row": width_counts.total(),
                "rows": rows,
            }
            width_counts.update(map(len, rows))
        summary["sheets"].append(_summarize_sheet(name, header, width_counts))


def _select_sheet_indices(
    names: list[str | None], name: str | None, index: int | None
) -> list[int]:
    if name is None and index is None:
        return list(range(len(names)))
    if name is not None and name in names:
        return [names.index(name)]
    if index not in range(len(names)):
        raise ValueError(f"there is no sheet {name or index!r}")
    return [index]


def _align_to_header(
    rows: workbook_cells.Rows, header_row: int | None
) -> Iterator[list[str | None]]:
    """Align cells with the header. Cells in unnamed columns are appended, producing a long row."""
    header_columns, has_values = None, False
    for row_index, row in rows:
        if cells := {column: text for column, text in row.items() if text}:
            has_values = True
            if not header_columns and header_row in (None, row_index):
                header_columns = sorted(cells)
            if header_columns:
                yield [
                    *(cells.pop(column, None) for column in header_columns),
                    *cells.values(),
                ]
    if has_values and not header_columns:
        raise ValueError("the header row is empty")


def _summarize_sheet(
    name: str | None, header: list[str], width_counts: Counter
) -> dict:
    return {
        "name": name,
        "header": header,
        "row_count": width_counts.total(),
        "short_rows": sum(
            count for width, count in width_counts.items() if width < len(header)
        ),
        "long_rows": sum(
            count for width, count in width_counts.items() if width > len(header)
        ),
    }
