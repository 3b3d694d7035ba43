"""Reshape report-style spreadsheet layouts into queryable rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, exists

from tallyhouse.functions.text import strip, truthy_flag


def drop_total_rows(df: DataFrame, cells_col: str, markers: Sequence[str]) -> DataFrame:
    """Drop rows whose `cells_col` array contains a marker, ignoring surrounding whitespace."""
    return df.filter(~exists(cells_col, lambda cell: truthy_flag(strip(cell), markers)))


def unpivot_present(
    df: DataFrame,
    unpivot_cols: Sequence[str],
    header_col: str,
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the `unpivot_cols` listed in each row's `header_col` array, keeping null values."""
    id_cols = [column for column in df.columns if column not in unpivot_cols]
    long_df = df.unpivot(id_cols, list(unpivot_cols), variable_col, value_col)
    return long_df.filter(array_contains(header_col, col(variable_col))).drop(
        header_col
    )
