"""Select or flag the latest row for each key.

The latest row is the greatest by the `order_by` columns, with nulls lowest. For a deterministic
result, these columns must break all ties between non-identical rows with the same key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    row_number,
    spark_partition_id,
    when,
)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row.

    Spark applies the window group limit before and after the shuffle, so a hot key shuffles at most
    one row per input partition.
    """
    return (
        df.withColumn("_place", _place(key_cols, order_by))
        .filter("_place = 1")
        .drop("_place")
    )


def flag_latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep every row and add `flag_col`, true for exactly one row per key: the latest.

    A single window per key would send all rows of a hot key to one task. Instead, rows are ranked
    within their input partition first, and only each partition's top row is ranked globally.
    """
    salted = df.withColumn("_heat", spark_partition_id())
    is_top_ranked = _place([*key_cols, "_heat"], order_by) == 1
    locally_ranked = salted.withColumn("_heat", when(~is_top_ranked, col("_heat")))
    return locally_ranked.withColumn(
        flag_col, col("_heat").isNull() & is_top_ranked
    ).drop("_heat")


def trim_order_columns(
    order_by: Sequence[str], columns: Sequence[str]
) -> Sequence[str]:
    """Return the prefix of `order_by` that can affect `columns` in the latest row.

    Rows still tied after the last requested column are equal in all requested columns, so the
    remaining sort columns need not be read, cast or shuffled.
    """
    last_index = max(
        (index for index, name in enumerate(order_by) if name in columns), default=0
    )
    return order_by[: last_index + 1]


def _place(key_cols: Sequence[str], order_by: Sequence[str]) -> Column:
    return row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(desc_nulls_last, order_by))
    )
