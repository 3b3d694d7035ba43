"""Parse Bronze string columns as dates, integers and decimals.

Spark's built-in casts are too permissive for source extracts: they parse the date serial ``45292``
as a year and ``2024`` as January 1. Each parser first validates the format with a regex, ignoring
surrounding spaces, and returns null if it does not match. This also keeps malformed values out of
the cast, whose failure path is slow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from tallyhouse.functions.money import AMOUNT

# Null placeholders written by spreadsheets and DataFrame exports.
MISSING_TOKENS = ("", "nan", "NaN", "NaT", "None", "NA", "N/A", "null", "NULL")

# Day 0 of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30"

_ISO_DATE = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"
_DAY_FIRST_DATE = r"^ *(\d\d)/(\d\d)/(\d{4}) *\z"
_DAY_SERIAL = r"^ *\d{5}(?:\.0)? *\z"
_INTEGER = r"^ *[+-]?\d+(?:\.0)? *\z"
_MANTISSA = r"(?:\d+(?:\.\d*)?|\.\d+)"
_DECIMAL = rf"^ *[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})? *\z"
# Matches zero with any exponent, or a negative exponent so large that rounding would stall a task.
_ZERO = rf"^ *[+-]?(?:(?=[0.]+[eE]){_MANTISSA}[eE][+-]?\d+|{_MANTISSA}[eE]-0*[1-9]\d{{4,}}) *\z"


def is_filled(text: Column) -> Column:
    """Return true if the string is non-null and non-empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def is_missing(text: Column) -> Column:
    """Return true if the string is null or a null placeholder."""
    return text.isNull() | trim(text).isin(*MISSING_TOKENS)


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def read_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, ignoring any suffix that starts with a space or ``T``."""
    return when(text.rlike(_ISO_DATE), ltrim(text).substr(1, 10).try_cast("date"))


def read_spreadsheet_date(text: Column) -> Column:
    """Parse a date like `read_date`, also accepting five-digit date serials and ``DD/MM/YYYY``."""
    serial_date = date_add(lit(SERIAL_EPOCH).cast("date"), read_int(text))
    iso_text = regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    return when(text.rlike(_DAY_SERIAL), serial_date).otherwise(read_date(iso_text))


def read_int(text: Column) -> Column:
    """Parse an optionally signed integer, allowing a trailing ``.0`` left by float conversion."""
    return when(text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast("int"))


def read_decimal(text: Column) -> Column:
    """Parse plain or scientific notation to four decimal places, rounding half away from zero."""
    parsed = when(text.rlike(_DECIMAL), text.try_cast(AMOUNT))
    return coalesce(parsed, when(text.rlike(_ZERO), 0))
