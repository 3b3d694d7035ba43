"""The decoders that run inside tasks. All files are made up, some damaged on purpose."""

import io
import struct
import tracemalloc
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.sources import csv_text, decode, workbook_cells
from tests.support import slow_readers
from tests.support.files import RawCell, encode_wide_string, xlsb, xlsx
from tests.support.legacy_files import encode_record, xls


def texts(content: bytes, suffix: str) -> dict[str, list[list[str | None]]]:
    sheets = workbook_cells.read_sheets(io.BytesIO(content), suffix)
    return {
        name: [list(row.values()) for _, row in rows if row] for name, rows in sheets
    }


def records_of(text: str) -> list[list[str]]:
    return list(csv_text.read_records(io.BytesIO(text.encode()), "utf-8"))


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"", ("", "utf-8")),
        ("Tổng".encode(), ("Tổng", "utf-8")),
        ("Tổng".encode("utf-8-sig"), ("Tổng", "utf-8-sig")),
        ("é".encode(), ("é", "utf-8")),
        (b"T\xf4\xd2ng", ("Tổng", "cp1258")),
        (b"caf\xe9\x81", ("café\x81", "latin-1")),
    ],
)
def test_the_first_encoding_that_fits_is_taken(content, expected):
    encoding = csv_text.detect_encoding(io.BytesIO(content))
    text = "".join(
        field for (field,) in csv_text.read_records(io.BytesIO(content), encoding)
    )
    assert (text, encoding) == expected


def test_csv_quoting_and_line_ends():
    text = 'a,b\r\n\r\n"1,""x""\r\n\n2",5" pipe\n""\n lone\rreturn ,'
    assert records_of(text) == [
        ["a", "b"],
        ['1,"x"\r\n\n2', '5" pipe'],
        [""],
        [" lone\rreturn ", ""],
    ]


def test_a_csv_field_may_be_of_any_length():
    assert records_of("x" * 1_000_000) == [["x" * 1_000_000]]


@settings(max_examples=3000, database=None, deadline=None)
@given(st.text('a ,"\r\n\0\x85\u2028', max_size=14))
def test_csv_records_equal_those_of_a_naive_reader(text):
    try:
        records = records_of(text)
    except csv_text.UnclosedQuote:
        records = None
    assert records == slow_readers.parse_csv_records(text)


@pytest.mark.parametrize(
    ("write", "suffix"), [(xlsx, "xlsx"), (xlsb, "xlsb"), (xls, "xls")]
)
def test_workbooks_round_trip_in_sheet_order(write, suffix):
    long_text = " Xuân & Hè \U0001f600\n" * 40
    sheets = {
        "z & <y>": [["0901", 12, 0.1, True, date(2024, 1, 1)], [], [long_text]],
        "a": [],
    }
    found = texts(write(sheets), suffix)
    assert list(found.items()) == [
        ("z & <y>", [["0901", "12", "0.1", "True", "2024-01-01"], [long_text]]),
        ("a", []),
    ]


def test_every_kind_of_xml_cell():
    cells = {
        't="inlineStr"><is><t>inline</t></is>': "inline",
        't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>': "rich",
        't="str"><f>A1</f><v>result</v>': "result",
        "><f>1+1</f><v>2.50</v>": "2.50",
        "><f>1+1</f>": None,
        't="e"><v>#REF!</v>': None,
        't="b"><v>0</v>': "False",
        't="d"><v>2024-01-05T08:30:00</v>': "2024-01-05",
        's="1"><v>45292.99</v>': "2024-01-01",
        's="1"><v>1e99</v>': "1e99",
        's="3"><v>45292</v>': "45292",
        's="4"><v>0.5</v>': "0.5",
    }
    assert texts(xlsx({"s": [list(map(RawCell, cells))]}), "xlsx") == {
        "s": [list(cells.values())]
    }


def test_dates_may_count_from_1904():
    content = xlsx({"s": [[RawCell('s="1"><v>1</v>')]]}, properties='date1904="1"')
    assert texts(content, "xlsx") == {"s": [["1904-01-02"]]}


def test_every_kind_of_binary_cell():
    cells = {
        (1, b""): None,
        (2, struct.pack("<i", -7 << 2 | 2)): "-7",
        (2, struct.pack("<i", 1234 << 2 | 3)): "12.34",
        (2, struct.pack("<d", 1.5)[4:]): "1.5",
        (3, b"\x17"): None,
        (5, struct.pack("<d", 1e-7)): "0.0000001",
        (5, struct.pack("<d", 2.5e16)): "25000000000000000",
        (6, encode_wide_string("inline")): "inline",
        (8, encode_wide_string("result") + bytes(10)): "result",
        (9, struct.pack("<d10x", 2.5)): "2.5",
        (10, bytes(11)): "False",
        (62, b"\0" + encode_wide_string("rich")): "rich",
    }
    assert texts(xlsb({"s": [list(cells)]}), "xlsb") == {"s": [list(cells.values())]}


def test_every_kind_of_legacy_cell():
    def cell(kind: int, column: int, data: bytes) -> bytes:
        return encode_record(kind, struct.pack("<HHH", 0, column, 0) + data)

    # A rich string that turns from narrow to wide characters where its record is continued.
    shared = encode_record(0xFC, struct.pack("<IIHBH", 2, 2, 4, 8, 1) + b"T")
    shared += encode_record(0x3C, b"\1" + "ổng".encode("utf-16-le") + bytes(2))
    shared += encode_record(0x3C, bytes(2) + struct.pack("<HB", 1, 0) + b"x")
    cells = [
        cell(0xFD, 0, struct.pack("<I", 0)),
        cell(0xFD, 1, struct.pack("<I", 1)),
        cell(0x27E, 2, struct.pack("<i", 1234 << 2 | 3)),
        cell(0xBD, 3, struct.pack("<iHiH", -7 << 2 | 2, 1, 45292 << 2 | 2, 4)),
        cell(0x205, 5, b"\x17\1"),
        cell(0x06, 6, struct.pack("<d8x", 2.5)),
        cell(0x06, 7, b"\1\0\1\0\0\0\xff\xff"),
        cell(0x06, 8, bytes(6) + b"\xff\xff") + encode_record(0x207, b"\2\0\0ok"),
    ]
    expected = ["Tổng", "x", "12.34", "-7", "2024-01-01", None, "2.5", "True", "ok"]
    assert texts(xls({"s": [cells]}, shared), "xls") == {"s": [expected]}


def test_memory_does_not_grow_with_a_csv_file(tmp_path):
    path = tmp_path / "large.csv"
    path.write_bytes(
        b"a,b\n" + (b'1,"' + b"x" * 500 + b'\n"\n') * 100_000 + b'2,"cut off'
    )
    tracemalloc.start()
    for part in decode._decode_file({"location": f"file:{path}", "format": "csv"}):
        error = part.get("read_error")
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert error.startswith("UnclosedQuote") and peak < path.stat().st_size / 3
