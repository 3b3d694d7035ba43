"""Helpers for referencing user-supplied columns safely and building small config DataFrames."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, inline, lit


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(named(name), lit(""))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it does not collide with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small config DataFrame from literal rows inside the JVM."""
    return spark.range(1, numPartitions=1).select(
        inline(literal(rows, f"array<struct<{schema}>>"))
    )
