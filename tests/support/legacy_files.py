"""Build synthetic ``.xls`` workbooks."""

import struct
from collections.abc import Mapping, Sequence
from datetime import date

_END_OF_CHAIN, _FREE = 0xFFFFFFFE, 0xFFFFFFFF


def xls(sheets: Mapping[str, Sequence[Sequence]], shared_strings: bytes = b"") -> bytes:
    """Build a workbook of at most 60 kB. ``bytes`` values in a row are written as raw records."""

    def encode_cell(row: int, column: int, value) -> bytes:
        cell_header = struct.pack("<HHH", row, column, isinstance(value, date))
        if isinstance(value, bytes | None):
            return value or b""
        if isinstance(value, str):
            return encode_record(0x204, cell_header + _encode_string(value, "<H"))
        if isinstance(value, bool):
            return encode_record(0x205, cell_header + bytes([value, 0]))
        number = (value - date(1899, 12, 30)).days if isinstance(value, date) else value
        return encode_record(0x203, cell_header + struct.pack("<d", number))

    def encode_substream(*records: bytes) -> bytes:
        return encode_record(0x809, bytes(16)) + b"".join(records) + encode_record(0x0A)

    def encode_globals(offsets: Sequence[int]) -> bytes:
        styles = [
            encode_record(0xE0, struct.pack("<2xH16x", format_id))
            for format_id in (0, 14)
        ]
        sheet_entries = [
            struct.pack("<I2x", offset) + _encode_string(name, "<B")
            for offset, name in zip(offsets, sheets)
        ]
        return encode_substream(
            *styles,
            *(encode_record(0x85, entry) for entry in sheet_entries),
            shared_strings,
        )

    bodies = [
        encode_substream(
            *(
                encode_cell(r, c, v)
                for r, row in enumerate(rows)
                for c, v in enumerate(row)
            )
        )
        for rows in sheets.values()
    ]
    globals_size = len(encode_globals([0] * len(bodies)))
    offsets = [globals_size + sum(map(len, bodies[:n])) for n in range(len(bodies))]
    return _build_compound_file(encode_globals(offsets) + b"".join(bodies))


def encode_record(record_type: int, payload: bytes = b"") -> bytes:
    return struct.pack("<HH", record_type, len(payload)) + payload


def _encode_string(text: str, length_format: str) -> bytes:
    encoded = text.encode("utf-16-le")
    return struct.pack(length_format, len(encoded) // 2) + b"\1" + encoded


def _build_compound_file(stream: bytes) -> bytes:
    """Build an OLE compound file: the FAT in sector 0, the directory in sector 1, then the stream."""
    num_sectors = max(8, -(-len(stream) // 512))
    header = bytes.fromhex("D0CF11E0A1B11AE1") + struct.pack(
        "<22xH12xII4xII4xII109I",
        9,
        1,
        1,
        4096,
        *[_END_OF_CHAIN] * 2,
        0,
        0,
        *[_FREE] * 108,
    )
    fat_entries = [_FREE, _END_OF_CHAIN, *range(3, num_sectors + 2), _END_OF_CHAIN]
    fat = struct.pack(f"<{len(fat_entries)}I", *fat_entries).ljust(512, b"\xff")
    dir_entry = struct.pack(
        "<116sII4x", "Workbook".encode("utf-16-le"), 2, num_sectors * 512
    )
    return (
        header
        + fat
        + bytes(128)
        + dir_entry
        + bytes(256)
        + stream.ljust(num_sectors * 512, b"\0")
    )
