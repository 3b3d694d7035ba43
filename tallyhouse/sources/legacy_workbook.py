"""Read ``.xls`` cells as strings by parsing BIFF8 records [MS-XLS] in a compound file [MS-CFB].

The format has at most 65,536 rows per sheet, and the file is held in memory.
"""

import io
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence

from tallyhouse.sources.cell_numbers import NumberFormats

_SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")
_END_OF_CHAIN = 0xFFFFFFFE

# Record types.
_BEGIN = 0x809
_END = 0x0A
_CONTINUE = 0x3C
_PASSWORD = 0x2F
_DATE_SYSTEM = 0x22
_FORMAT = 0x41E
_STYLE = 0xE0
_SHEET = 0x85
_SHARED_STRINGS = 0xFC
_SHARED = 0xFD
_LABEL = 0x204
_REAL = 0x203
_RK = 0x27E
_RK_RUN = 0xBD
_BOOL = 0x205
_FORMULA, _FORMULA_STRING = 0x06, 0x207


class LegacyWorkbook:
    def __init__(self, content: bytes):
        self.stream = _extract_workbook_stream(content)
        self.strings: list[str] = []

    def sheets(self) -> list[tuple[str, Iterator]]:
        sheets = []
        format_ids = []
        format_codes = {}
        uses_1904_epoch = False
        for kind, record in self.records(0):
            if kind == _PASSWORD:
                raise ValueError("the workbook is encrypted")
            if kind == _DATE_SYSTEM:
                uses_1904_epoch = record.take("<H") == (1,)
            elif kind == _FORMAT:
                (format_id,) = record.take("<H")
                format_codes[format_id] = record.string()
            elif kind == _STYLE:
                format_ids += record.take("<2xH")
            elif kind == _SHEET:
                (start,) = record.take("<I2x")
                sheets.append((record.string("<B"), self.rows(start)))
            elif kind == _SHARED_STRINGS:
                self.strings = [record.string() for _ in range(*record.take("<4xI"))]
        self.numbers = NumberFormats(format_ids, format_codes, uses_1904_epoch)
        return sheets

    def rows(self, start: int) -> Iterator[tuple[int, dict]]:
        rows = defaultdict(dict)
        for kind, record in self.records(start):
            if kind == _RK_RUN:
                row, first_column = record.take("<HH")
                rk_cells = struct.iter_unpack("<H4s", record.rest()[:-2])
                for column, (style, data) in enumerate(rk_cells, start=first_column):
                    rows[row][column] = self.numbers.packed(data, style)
            elif kind in (_SHARED, _LABEL, _REAL, _RK, _BOOL, _FORMULA):
                row, column, style = record.take("<HHH")
                rows[row][column] = self.value(kind, style, record)
            elif kind == _FORMULA_STRING:
                rows[row][column] = record.string()
        yield from sorted(rows.items())

    def value(self, kind: int, style: int, record: "_Record") -> str | None:
        if kind == _SHARED:
            return self.strings[record.take("<I")[0]]
        if kind == _LABEL:
            return record.string()
        data = record.rest()
        if kind == _BOOL:
            return None if data[1] else str(bool(data[0]))
        if kind == _FORMULA and data[6:8] == b"\xff\xff":
            return str(bool(data[2])) if data[0] == 1 else None
        return (self.numbers.packed if kind == _RK else self.numbers.double)(
            data, style
        )

    def records(self, offset: int) -> Iterator[tuple[int, "_Record"]]:
        """Yield the records of one substream (BOF to EOF), skipping embedded charts."""
        depth = 0
        while True:
            (kind,), parts = struct.unpack_from("<H", self.stream, offset), []
            while not parts or self.stream[offset : offset + 2] == struct.pack(
                "<H", _CONTINUE
            ):
                (size,) = struct.unpack_from("<H", self.stream, offset + 2)
                parts.append(self.stream[offset + 4 : offset + 4 + size])
                offset += 4 + size
            depth += (kind == _BEGIN) - (kind == _END)
            if depth == 0 and kind == _END:
                return
            if depth < 1:
                raise ValueError("a record stands outside any sheet")
            if depth == 1:
                yield kind, _Record(parts)


class _Record:
    """Sequential reader for a BIFF record and its CONTINUE records."""

    def __init__(self, parts: list[bytes]):
        self.part = io.BytesIO(parts[0])
        self.later = parts[:0:-1]

    def rest(self) -> bytes:
        return self.part.read()

    def take(self, fmt: str) -> tuple:
        data = self.part.read(size := struct.calcsize(fmt))
        while len(data) < size:
            self.part = io.BytesIO(self.later.pop())
            data += self.part.read(size - len(data))
        return struct.unpack(fmt, data)

    def string(self, length_fmt: str = "<H") -> str:
        """Read a length-prefixed BIFF8 string.

        Bit 0 of the flags sets the character width and is read again in each CONTINUE record.
        """
        length, flags = self.take(f"{length_fmt}B")
        trailer_size = 4 * self.take("<H")[0] if flags & 8 else 0
        trailer_size += self.take("<I")[0] if flags & 4 else 0
        utf16_bytes = b""
        while True:
            data = self.part.read(length - len(utf16_bytes) // 2 << (flags & 1))
            utf16_bytes += (
                data if flags & 1 else data.decode("latin-1").encode("utf-16-le")
            )
            if len(utf16_bytes) >= 2 * length:
                self.take(f"{trailer_size}x")
                return utf16_bytes.decode("utf-16-le")
            (flags,) = self.take("B")


def _extract_workbook_stream(content: bytes) -> bytes:
    if not content.startswith(_SIGNATURE):
        raise ValueError("not a compound file")
    header = struct.unpack_from("<30xH12xII4xII4xII109I", content)
    (
        sector_shift,
        fat_count,
        dir_start,
        mini_cutoff,
        minifat_start,
        next_difat,
        difat_count,
        *difat,
    ) = header
    sector_size = 1 << sector_shift
    sectors = _pieces(content[sector_size:], sector_size)
    for _ in range(min(difat_count, len(sectors))):
        *difat_entries, next_difat = _unpack_uint32_array(sectors[next_difat])
        difat += difat_entries
    if max(difat[:fat_count]) >= len(sectors):
        raise ValueError("the file is cut off or damaged")
    fat = _unpack_uint32_array(
        b"".join(sectors[sector_id] for sector_id in difat[:fat_count])
    )

    root, *entries = _pieces(_read_sector_chain(sectors, fat, dir_start), 128)
    for entry in entries:
        if entry.startswith("Workbook\0".encode("utf-16-le")):
            first_sector, stream_size = _unpack_uint32_array(entry[116:124])
            if stream_size < mini_cutoff:
                mini_sectors = _pieces(
                    _read_sector_chain(
                        sectors, fat, *_unpack_uint32_array(root[116:120])
                    ),
                    64,
                )
                sectors, fat = mini_sectors, _unpack_uint32_array(
                    _read_sector_chain(sectors, fat, minifat_start)
                )
            return _read_sector_chain(sectors, fat, first_sector)[:stream_size]
    raise ValueError("the file holds no workbook")


def _read_sector_chain(
    sectors: list[bytes], table: Sequence[int], number: int
) -> bytes:
    parts = []
    while number != _END_OF_CHAIN:
        if number >= len(sectors) or len(parts) == len(sectors):
            raise ValueError("the file is cut off or damaged")
        parts.append(sectors[number])
        number = table[number]
    return b"".join(parts)


def _pieces(data: bytes, size: int) -> list[bytes]:
    return [data[end - size : end] for end in range(size, len(data) + 1, size)]


def _unpack_uint32_array(data: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(data) // 4}I", data)
