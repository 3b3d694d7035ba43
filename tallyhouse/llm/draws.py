"""Give every row its own sort key in a seeded random order, even when ids are duplicated.

A row's ``draw`` is a seeded hash of its id, so any task can recompute it. Rows with the same draw
would always stay together, however many there are. Only those rows are numbered, over sorted ranges
with the result materialized once, and then rehashed with their row number.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, to_json, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.storage.scratch import materialize


def find_duplicate_draws(df: DataFrame, more_than: int = 1) -> DataFrame:
    """Return each ``draw`` whose row count exceeds `more_than`, with that count as ``sharers``."""
    counts_df = df.groupBy("draw").agg(count("*").alias("sharers"))
    return materialize(counts_df.filter(col("sharers") > more_than))


def rehash_duplicate_draws(df: DataFrame, duplicate_draws_df: DataFrame) -> DataFrame:
    """Assign a new ``draw`` to each row whose current one appears in `duplicate_draws_df`.

    The result is deterministic and independent of row order and partitioning.
    """
    if duplicate_draws_df.isEmpty():
        return df
    joined_df = lookup_join(df, duplicate_draws_df, ["draw"])
    row_hash = xxhash64(to_json(struct(*df.columns))).alias("content")
    duplicates_df = joined_df.filter("sharers IS NOT NULL").select(
        *df.columns, row_hash
    )
    numbered_df = number_rows(duplicates_df, ["draw", "content"], "turn")
    rehashed_df = numbered_df.withColumn("draw", xxhash64("draw", "turn")).select(
        *df.columns
    )
    return joined_df.filter("sharers IS NULL").drop("sharers").unionByName(rehashed_df)
