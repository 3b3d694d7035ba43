"""Data quality checks. Each returns the rows or keys that violate it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.logic import any_of


def null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of `columns`."""
    return rows.filter(any_of(col(name).isNull() for name in columns))


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls compare as equal."""
    return rows.groupBy(*key).agg(count("*").alias("row_count")).filter("row_count > 1")


def keys_without_one_flag(rows: DataFrame, key: Sequence[str], flag: str) -> DataFrame:
    """Return the keys that do not have exactly one flagged row, with their ``flagged`` count."""
    return (
        rows.groupBy(*key).agg(count_if(flag).alias("flagged")).filter("flagged != 1")
    )
