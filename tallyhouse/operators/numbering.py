"""Number and rank rows without moving them to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers from ``after + 1``, sorting nulls first.

    Rows are range-partitioned and numbered within each partition, then offset by the row counts of
    earlier partitions. Range bounds are sampled, so the sorted rows are materialized before they
    are counted. Identical rows may span several partitions.
    """
    partitioned = _range_partition(df, order_by)
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = {}
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = after + 1 - first_id
        after += row_count
    return partitioned.select(
        (col("_id") + _lookup_by_range(offsets)).alias(output_col), *df.columns
    )


def add_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of the non-null integer column `value_col`.

    Like `number_rows`, this accumulates within range partitions and then across them.
    """
    partitioned = _range_partition(df, order_by)
    offsets, total = {}, 0
    for partition_id, subtotal in sorted(
        partitioned.groupBy("_range").agg(F.sum(value_col)).collect()
    ):
        offsets[partition_id] = total
        total += subtotal
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_id")
    ) - col(value_col)
    return partitioned.select(
        *df.columns, (_lookup_by_range(offsets) + local_sum).alias(output_col)
    )


def get_max_row_number(df: DataFrame, column: str) -> int:
    """Return the highest row number assigned so far, or 0 if there is none."""
    return df.agg(F.max(column)).first()[0] or 0


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    bucket_width: int = 100,
) -> DataFrame:
    """Add `output_col`, the descending SQL ``RANK`` within each group, or null for a null value.

    A group may be too large for one window partition, so rows are first counted per value. The
    counts are then accumulated in two stages: within buckets of `bucket_width`, then across them.
    """
    df = materialize(df)
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(col(value_col) / bucket_width))
    )
    group_window = Window.partitionBy(*group_cols).orderBy(desc("_band"))
    bucket_offsets = (
        counts.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_above_band", F.sum("_rows").over(group_window) - col("_rows"))
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(desc(value_col))
    preceding_count = (
        col("_above_band") + F.sum("_rows").over(bucket_window) - col("_rows")
    )
    ranks = counts.join(bucket_offsets, [*group_cols, "_band"]).select(
        *group_cols, value_col, (preceding_count + 1).cast("int").alias(output_col)
    )
    return lookup_join(df, ranks, [*group_cols, value_col])


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return materialize(
        df.withColumn("_range", spark_partition_id())
        .orderBy(*order_by, "_range")
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )


def _lookup_by_range(values: dict[int, int]) -> Column:
    dense_values = [values.get(index, 0) for index in range(max(values, default=0) + 1)]
    return get(from_json(lit(str(dense_values)), "array<bigint>"), "_range")
