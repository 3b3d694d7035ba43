"""Convert numeric workbook cells, including date serials, to strings."""

import math
import re
import struct
from datetime import date, timedelta
from decimal import Decimal

# Ids of the built-in ECMA-376 date formats.
_BUILT_IN_DATE_FORMATS = {
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    36,
    50,
    51,
    54,
    57,
    58,
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


class NumberFormats:
    """Format numeric cells using each style's format id and the workbook's custom format codes."""

    def __init__(
        self,
        format_ids: list[int],
        format_codes: dict[int, str],
        counts_from_1904: bool,
    ):
        def is_date_format(format_id: int) -> bool:
            if format_id not in format_codes:
                return format_id in _BUILT_IN_DATE_FORMATS
            letters = set(_FORMAT_LITERALS.sub("", format_codes[format_id]).lower())
            return bool(letters & set("dy")) or (
                "m" in letters and not letters & set("hs")
            )

        self.date_styles = {
            style for style, id_ in enumerate(format_ids) if is_date_format(id_)
        }
        self.epoch = date(1904, 1, 1) if counts_from_1904 else date(1899, 12, 30)

    def written(self, text: str, style: int) -> str:
        """Return ``YYYY-MM-DD`` for a valid serial in a date style, else ``text`` unchanged."""
        if style not in self.date_styles:
            return text
        try:
            return (self.epoch + timedelta(days=math.floor(float(text)))).isoformat()
        except (OverflowError, ValueError):
            return text

    def double(self, data: bytes, style: int) -> str:
        """Decode and format an 8-byte double, using its shortest round-trip fixed-point form."""
        value = Decimal(repr(struct.unpack_from("<d", data)[0]))
        return self.written(f"{value:f}".removesuffix(".0"), style)

    def packed(self, data: bytes, style: int) -> str:
        """Decode and format an RK number.

        The upper 30 bits hold an integer if bit 1 is set, otherwise a truncated double. The value
        is divided by 100 if bit 0 is set.
        """
        (bits,) = struct.unpack_from("<i", data)
        (float_value,) = struct.unpack("<d", struct.pack("<ii", 0, bits & ~3))
        number = bits >> 2 if bits & 2 else float_value
        return self.double(
            struct.pack("<d", number / 100 if bits & 1 else number), style
        )
