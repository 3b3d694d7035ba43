"""Stream records from a single CSV file. Runs on executors as part of `decode_files`.

Spark's CSV source uses one encoding per scan, maps columns by position and cannot identify
truncated files. Encoding, column order and truncation all vary between extract files.
"""

import codecs
import csv
import io
import re
import sys
import unicodedata
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

# A carriage return outside CRLF is data, but the csv module treats it as a line terminator.
# Temporarily replace it with a lone surrogate, which cannot occur in decoded text.
_BARE_CR = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = "\ud800"

_CHUNK_BYTES = 2**20


class UnclosedQuote(ValueError):
    """Raised when the file ends inside a quoted field."""


def detect_encoding(stream: BinaryIO) -> str:
    """Return the first of UTF-8, Vietnamese cp1258 and Latin-1 that decodes the whole file."""
    utf8 = "utf-8-sig" if stream.read(3) == codecs.BOM_UTF8 else "utf-8"
    for encoding in (utf8, "cp1258"):
        with suppress(UnicodeDecodeError):
            for _ in _iter_text_chunks(stream, encoding):
                pass
            return encoding
    return "latin-1"


def read_records(stream: BinaryIO, encoding: str) -> Iterator[list[str]]:
    """Yield the file's RFC 4180 records, header first, skipping empty lines."""
    csv.field_size_limit(sys.maxsize)
    escaped_cr_count = 0

    def iter_lines() -> Iterator[str]:
        nonlocal escaped_cr_count
        for text in _iter_text_chunks(stream, encoding):
            if encoding == "cp1258":
                # cp1258 stores tones as combining marks; compose them to match UTF-8 extracts.
                text = unicodedata.normalize("NFC", text)
            text, replacement_count = _BARE_CR.subn(_CR_PLACEHOLDER, text)
            escaped_cr_count += replacement_count
            yield from io.StringIO(text)
        yield "\n"

    record = []
    for record in csv.reader(iter_lines()):
        if escaped_cr_count:
            record = [field.replace(_CR_PLACEHOLDER, "\r") for field in record]
        if record:
            yield record
    # The appended blank line parses as an empty record unless a quoted field is still open.
    if record:
        raise UnclosedQuote("the file ends inside a quoted field")


def _iter_text_chunks(stream: BinaryIO, encoding: str) -> Iterator[str]:
    """Rewind the stream and yield decoded chunks that end on line boundaries."""
    stream.seek(len(codecs.BOM_UTF8) if encoding == "utf-8-sig" else 0)
    while chunk := stream.read(_CHUNK_BYTES) + stream.readline():
        yield chunk.decode(encoding.removesuffix("-sig"))
