"""Build synthetic CSV files and workbooks and add them to a landing zone."""

import io
import struct
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from itertools import starmap
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa

from tests.support.tables import add_part

Sheets = Mapping[str, Sequence[Sequence]]

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Number format IDs for cell styles 0 to 4: general, two date formats, currency and time.
_STYLE_FORMATS = (0, 14, 164, 165, 166)
_FORMAT_CODES = {164: "dd/mm/yyyy", 165: '[Red]#,##0" vnd"', 166: "h:mm"}


class RawCell(str):
    """Raw XML for a cell's attributes and content, e.g. ``t="b"><v>1</v>``."""


def add_landing_files(
    data_dir: str | Path,
    files: Mapping[str, bytes],
    modified: str = "2026-01-01",
    table: str = "landing_files",
) -> None:
    columns = {
        "file_path": pa.array(files.keys(), pa.string()),
        "modified_at": pa.repeat(datetime.fromisoformat(modified), len(files)),
        "file_bytes": pa.array(files.values(), pa.binary()),
    }
    add_part(data_dir, table, pa.table(columns))


def xlsx(sheets: Sheets, properties: str = "") -> bytes:
    """Build an ``.xlsx`` workbook with worksheet parts numbered in reverse sheet order."""
    strings: list[str] = []

    def encode_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            strings.append(value)
            return f't="s"><v>{len(strings) - 1}</v>'
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        return (
            f's="2"><v>{_to_serial_date(value)}</v>'
            if isinstance(value, date)
            else f"><v>{value}</v>"
        )

    def encode_row(row_number: int, values: Sequence) -> str:
        cells = [
            f'<c r="{_column_letters(column)}{row_number}" {encode_cell(value)}</c>'
            for column, value in enumerate(values)
            if value is not None
        ]
        return f"<row>{''.join(cells)}</row>"

    def encode_part(root: str, content: str) -> str:
        return f'<{root} xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{content}</{root}>'

    bodies = [
        "".join(starmap(encode_row, enumerate(rows, 1))) for rows in sheets.values()
    ]
    sheet_entries = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{n}"/>' for n, name in enumerate(sheets)
    )
    formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in _FORMAT_CODES.items()
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in _STYLE_FORMATS)
    return _build_package(
        "xml",
        [encode_part("worksheet", f"<sheetData>{body}</sheetData>") for body in bodies],
        workbook=encode_part(
            "workbook", f"<workbookPr {properties}/><sheets>{sheet_entries}</sheets>"
        ),
        styles=encode_part(
            "styleSheet", f"<numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs>"
        ),
        sharedStrings=encode_part(
            "sst", "".join(f"<si><t>{escape(text)}</t></si>" for text in strings)
        ),
    )


def xlsb(sheets: Sheets) -> bytes:
    """Build an ``.xlsb`` workbook. Pass a (record type, payload) tuple to write a raw cell."""
    strings: list[str] = []

    def encode_cell(column: int, value) -> bytes:
        if isinstance(value, tuple):
            record_type, payload = value
        elif isinstance(value, str):
            record_type = 7
            payload = struct.pack("<I", len(strings))
            strings.append(value)
        elif isinstance(value, bool):
            record_type, payload = 4, bytes([value])
        else:
            record_type = 5
            payload = struct.pack(
                "<d", _to_serial_date(value) if isinstance(value, date) else value
            )
        return _encode_record(
            record_type,
            struct.pack("<II", column, 2 * isinstance(value, date)) + payload,
        )

    def encode_sheet(rows: Sequence[Sequence]) -> bytes:
        return b"".join(
            _encode_record(0, struct.pack("<I13x", row_index))
            + b"".join(
                encode_cell(*cell) for cell in enumerate(values) if cell[1] is not None
            )
            for row_index, values in enumerate(rows)
        )

    bodies = [
        _encode_record(145) + encode_sheet(rows) + _encode_record(146)
        for rows in sheets.values()
    ]
    sheet_entries = [
        bytes(8) + encode_wide_string(f"s{n}") + encode_wide_string(name)
        for n, name in enumerate(sheets)
    ]
    formats = [
        _encode_record(44, struct.pack("<H", n) + encode_wide_string(code))
        for n, code in _FORMAT_CODES.items()
    ]
    styles = [
        _encode_record(47, struct.pack("<HH12x", 0, format_id))
        for format_id in _STYLE_FORMATS
    ]
    return _build_package(
        "bin",
        bodies,
        workbook=b"".join(_encode_record(156, entry) for entry in sheet_entries),
        styles=b"".join(
            [
                *formats,
                _encode_record(626),
                styles[0],
                _encode_record(627),
                _encode_record(617),
                *styles,
            ]
        ),
        sharedStrings=b"".join(
            _encode_record(19, b"\0" + encode_wide_string(text)) for text in strings
        ),
    )


def encode_wide_string(text: str) -> bytes:
    """Encode text as a length-prefixed UTF-16LE string, as used in ``.xlsb`` files."""
    encoded = text.encode("utf-16-le")
    return struct.pack("<I", len(encoded) // 2) + encoded


def _build_package(suffix: str, sheets: list, **parts) -> bytes:
    def encode_rels(*entries: tuple[str, str, str]) -> str:
        template = (
            '<Relationship Id="{}" Type="' + _RELATIONSHIPS_NS + '/{}" Target="{}"/>'
        )
        return f"<Relationships>{''.join(template.format(*entry) for entry in entries)}</Relationships>"

    sheet_paths = [
        f"xl/worksheets/sheet{len(sheets) - n}.{suffix}" for n in range(len(sheets))
    ]
    files = {
        "_rels/.rels": encode_rels(("book", "officeDocument", f"xl/workbook.{suffix}")),
        f"xl/_rels/workbook.{suffix}.rels": encode_rels(
            *[(f"s{n}", "worksheet", f"/{path}") for n, path in enumerate(sheet_paths)],
            *[
                (f"to_{name}", name, f"{name}.{suffix}")
                for name in ("styles", "sharedStrings")
            ],
        ),
        **{f"xl/{name}.{suffix}": content for name, content in parts.items()},
        **dict(zip(sheet_paths, sheets)),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _encode_record(record_type: int, payload: bytes = b"") -> bytes:
    def encode_varint(number: int) -> bytes:
        if number < 128:
            return bytes([number])
        return bytes([number & 127 | 128]) + encode_varint(number >> 7)

    return encode_varint(record_type) + encode_varint(len(payload)) + payload


def _to_serial_date(day: date) -> int:
    return (day - date(1899, 12, 30)).days


def _column_letters(column: int) -> str:
    return (_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        ord("A") + column % 26
    )
