"""Parts of file paths, and tests on free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, regexp_replace, substring_index

_OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def folder_of(path: Column) -> Column:
    """The path before its last slash, empty if it has none."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def file_name_of(path: Column) -> Column:
    """The path after its last slash."""
    return substring_index(path, "/", -1)


def suffix_of(path: Column) -> Column:
    """The file name after its last dot in lower case, empty if it has none."""
    return lower(regexp_extract(path, r"\.([^./]*)\z", 1))


def prefix_of(path: Column) -> Column:
    """The file name before its first underscore."""
    return substring_index(file_name_of(path), "_", 1)


def strip(text: Column) -> Column:
    """The text without Unicode white space at its ends; `trim` would leave tabs and the like."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def extract_digits(text: Column) -> Column:
    """Only the digits 0 to 9 of the text, leading zeros included."""
    return regexp_replace(text, r"[^0-9]+", "")


def truthy_flag(text: Column, tokens: Sequence[str]) -> Column:
    """True if the text is exactly one of the tokens, and false otherwise, also for null."""
    return text.isNotNull() & text.isin(*tokens)
