"""Stream the cells of an Excel workbook as strings. Runs inside the tasks of `decode_files`.

Spark has no spreadsheet source. Only stored values are read: strings verbatim, numbers as stored,
date-formatted numbers as ``YYYY-MM-DD``, Booleans as ``True`` or ``False`` and formulas as their
cached result. Empty cells and error cells have no value, and macros are ignored.
"""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO
from xml.etree import ElementTree

from tallyhouse.sources.cell_numbers import NumberFormats
from tallyhouse.sources.legacy_workbook import LegacyWorkbook

# The zero-based index of each stored row, with its cell values keyed by column number.
Rows = Iterator[tuple[int, dict[int, str | None]]]
Sheet = tuple[str, Rows]

# Record types of the binary workbook format [MS-XLSB].
_ROW = 0
_RK = 2
_BOOL = 4
_REAL = 5
_STRING = 6
_SHARED = 7
_FORMULA_STRING = 8
_FORMULA_REAL = 9
_FORMULA_BOOL = 10
_SHARED_ITEM = 19
_FORMAT = 44
_STYLE = 47
_RICH_STRING = 62
_PROPERTIES = 153
_SHEET = 156
_BEGIN_CELL_STYLES = 617


def read_sheets(stream: BinaryIO, suffix: str) -> list[Sheet]:
    """Return the name and rows of every sheet, in workbook order. Rows are read lazily."""
    if suffix == "xls":
        return LegacyWorkbook(stream.read()).sheets()
    return (_BinaryWorkbook if suffix == "xlsb" else _XmlWorkbook)(stream).sheets()


class _Package:
    """Base class for the XML and binary formats, which are both ZIP packages of related parts."""

    def __init__(self, stream: BinaryIO):
        self.archive = zipfile.ZipFile(stream)
        self.main = self.links("")["officeDocument"]
        self.parts = self.links(self.main)

    def links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels_xml = self.archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        targets = {}
        for rel in ElementTree.fromstring(rels_xml):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = (
                target
            )
        return targets

    def optional_part(self, kind: str, default: bytes) -> BinaryIO:
        exists = self.parts.get(kind) in self.archive.namelist()
        return self.archive.open(self.parts[kind]) if exists else io.BytesIO(default)


class _XmlWorkbook(_Package):
    """Reader for ``.xlsx`` and ``.xlsm`` workbooks."""

    def sheets(self) -> list[Sheet]:
        workbook = ElementTree.fromstring(self.archive.read(self.main))
        self.namespace = workbook.tag.removesuffix("workbook")
        date1904_flags = [
            props.get("date1904") for props in workbook.iterfind("{*}workbookPr")
        ]
        shared_strings = ElementTree.parse(
            self.optional_part("sharedStrings", b"<none/>")
        )
        self.strings = [self.string(item) for item in shared_strings.iterfind("{*}si")]
        styles = ElementTree.parse(self.optional_part("styles", b"<none/>"))
        self.numbers = NumberFormats(
            [
                int(style.get("numFmtId", 0))
                for style in styles.iterfind("{*}cellXfs/*")
            ],
            {
                int(f.get("numFmtId")): f.get("formatCode")
                for f in styles.iterfind("{*}numFmts/*")
            },
            counts_from_1904=date1904_flags in (["1"], ["true"]),
        )
        return [
            (sheet.get("name"), self.rows(self.parts[rel_id]))
            for sheet in workbook.iterfind("{*}sheets/*")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        ]

    def rows(self, part: str) -> Rows:
        row_tag, row_number = f"{self.namespace}row", 0
        for _, element in ElementTree.iterparse(self.archive.open(part)):
            if element.tag == row_tag:
                cells, column = {}, 0
                for cell in element:
                    column = _column_number(cell.get("r", "")) or column + 1
                    cells[column] = self.value(cell)
                row_number = int(element.get("r", row_number + 1))
                yield row_number - 1, cells
                element.clear()

    def value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{self.namespace}v")
        if cell_type == "inlineStr":
            return "".join(map(self.string, cell.findall(f"{self.namespace}is")))
        if cell_type == "e" or not text:
            return None
        if cell_type == "s":
            return self.strings[int(text)]
        if cell_type == "n":
            return self.numbers.written(text, int(cell.get("s", 0)))
        if cell_type == "b":
            return str(text in ("1", "true"))
        return text.partition("T")[0] if cell_type == "d" else text

    def string(self, item: ElementTree.Element) -> str:
        runs = [item, *item.findall(f"{self.namespace}r")]
        return "".join(run.findtext(f"{self.namespace}t", "") for run in runs)


class _BinaryWorkbook(_Package):
    """Reader for ``.xlsb`` workbooks."""

    def sheets(self) -> list[Sheet]:
        records = _iter_records(self.optional_part("sharedStrings", b""))
        self.strings = [
            _read_wide_string(body, 1) for kind, body in records if kind == _SHARED_ITEM
        ]
        format_ids, format_codes = [], {}
        for kind, body in _iter_records(self.optional_part("styles", b"")):
            if kind == _FORMAT:
                format_codes[_read_uint(body[:2])] = _read_wide_string(body, 2)
            elif kind == _BEGIN_CELL_STYLES:
                format_ids.clear()
            elif kind == _STYLE:
                format_ids.append(_read_uint(body[2:4]))
        sheets, uses_1904_epoch = [], False
        for kind, body in _iter_records(self.archive.open(self.main)):
            if kind == _PROPERTIES:
                uses_1904_epoch = bool(body[0] & 1)
            elif kind == _SHEET:
                rel_id = _read_wide_string(body, 8)
                sheets.append(
                    (
                        _read_wide_string(body, 12 + 2 * len(rel_id)),
                        self.rows(self.parts[rel_id]),
                    )
                )
        self.numbers = NumberFormats(format_ids, format_codes, uses_1904_epoch)
        return sheets

    def rows(self, part: str) -> Rows:
        row_index, cells = 0, {}
        for kind, body in _iter_records(self.archive.open(part)):
            if kind == _ROW:
                yield row_index, cells
                row_index, cells = _read_uint(body[:4]), {}
            elif kind <= _FORMULA_BOOL or kind == _RICH_STRING:
                cells[_read_uint(body[:4])] = self.value(
                    kind, _read_uint(body[4:7]), body[8:]
                )
        yield row_index, cells

    def value(self, kind: int, style_index: int, data: bytes) -> str | None:
        if kind == _SHARED:
            return self.strings[_read_uint(data[:4])]
        if kind in (_STRING, _FORMULA_STRING, _RICH_STRING):
            return _read_wide_string(data, 1 if kind == _RICH_STRING else 0)
        if kind in (_BOOL, _FORMULA_BOOL):
            return str(bool(data[0]))
        if kind in (_REAL, _FORMULA_REAL):
            return self.numbers.double(data, style_index)
        return self.numbers.packed(data, style_index) if kind == _RK else None


def _column_number(address: str) -> int:
    letters = address.rstrip("0123456789").encode()
    return reduce(lambda acc, letter: acc * 26 + letter - ord("A") + 1, letters, 0)


def _iter_records(part: BinaryIO) -> Iterator[tuple[int, bytes]]:
    stream = io.BufferedReader(part)

    def read_varint(first_byte: bytes) -> int:
        (byte,) = first_byte
        return byte if byte < 0x80 else byte & 0x7F | read_varint(stream.read(1)) << 7

    while first_byte := stream.read(1):
        kind = read_varint(first_byte)
        size = read_varint(stream.read(1))
        if len(body := stream.read(size)) < size:
            raise ValueError("a record is cut off")
        yield kind, body


def _read_uint(data: bytes) -> int:
    return int.from_bytes(data, "little")


def _read_wide_string(data: bytes, offset: int) -> str:
    return data[
        offset + 4 : offset + 4 + 2 * _read_uint(data[offset : offset + 4])
    ].decode("utf-16-le")
