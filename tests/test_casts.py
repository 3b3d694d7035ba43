"""Tests for casting strings to typed values. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col

from tallyhouse.functions import casts, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def apply(spark, request):
    """Yield a helper that applies a column function to a dict's keys and maps each to its result."""

    def evaluate(column_fn, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], "value string")
        return dict(df.select("value", column_fn(col("value"))).collect())

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield evaluate
    spark.conf.unset("spark.sql.ansi.enabled")


def test_read_date_accepts_only_valid_iso_dates(apply):
    valid = [
        "2024-01-05",
        "  2024-01-05 ",
        "2024-01-05 00:00:00",
        "2024-01-05Tlate\nat night",
    ]
    invalid = ["2024", "45292", "2024-1-5", "2023-02-29", "0000-01-01", "05/01/2024"]
    extra_chars_or_empty = ["\t2024-01-05", "2024-01-05\n", "2024-01-051", "", None]
    expected = {
        **dict.fromkeys(valid, date(2024, 1, 5)),
        **dict.fromkeys(invalid + extra_chars_or_empty),
        "9999-12-31": date.max,
        "0001-01-01": date.min,
    }
    assert apply(casts.read_date, expected) == expected


def test_read_spreadsheet_date_accepts_serial_and_day_first_dates(apply):
    expected = {
        **dict.fromkeys(
            ["2024-01-02", "45293", " 45293.0 ", " 02/01/2024"], date(2024, 1, 2)
        ),
        **dict.fromkeys(
            ["2024", "452930", "45293.5", "31/04/2024", "2/1/2024", "-45293", None]
        ),
    }
    assert apply(casts.read_spreadsheet_date, expected) == expected


def test_read_int_accepts_trailing_point_zero(apply):
    expected = {
        **dict.fromkeys(["3", " 3 ", "+3", "3.0", "000000000000003"], 3),
        **dict.fromkeys(
            ["3.5", "3.", "3.00", "3e0", "T3", "٣", "3\n", "2147483648", "", None]
        ),
        "-2147483648": -(2**31),
    }
    assert apply(casts.read_int, expected) == expected


def test_read_decimal_rounds_half_away_from_zero(apply):
    valid = {
        " +1.5 ": "1.5",
        ".5": "0.5",
        "5.": "5",
        "8.7500e+04": "87500",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049999999999999999999999999999999999999999": "0",
        "9999999999999999.9999": "9999999999999999.9999",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "1,250",
        "12,5",
        "#REF!",
        "NaN",
        "Infinity",
        "1d",
        ".",
        ".e1",
        "1e",
        "1\t",
        None,
    ]
    out_of_range = ["1e16", "9999999999999999.99995", "1e999999999"]
    expected = {raw: Decimal(value) for raw, value in valid.items()}
    expected |= dict.fromkeys(invalid + out_of_range)
    assert apply(casts.read_decimal, expected) == expected


def test_is_missing_matches_exactly_after_trimming_spaces(apply):
    expected = {
        **dict.fromkeys([None, "", "  ", " nan ", "NaT", "N/A", "NULL"], True),
        **dict.fromkeys(["NAN", "n/a", "\t", "0"], False),
    }
    assert apply(casts.is_missing, expected) == expected


def test_is_filled_treats_space_as_non_empty(apply):
    expected = {None: False, "": False, " ": True, "nan": True}
    assert apply(casts.is_filled, expected) == expected


def test_extracts_path_components(apply):
    def split_path(path):
        extractors = (text.folder_of, text.file_name_of, text.prefix_of, text.suffix_of)
        return array(*[extract(path) for extract in extractors])

    expected = {
        "a_b/c/SRC01_x_y.tar.CSV": ["a_b/c", "SRC01_x_y.tar.CSV", "SRC01", "csv"],
        "a.b/csv": ["a.b", "csv", "csv", ""],
        "top.": ["", "top.", "top.", ""],
    }
    assert apply(split_path, expected) == expected
