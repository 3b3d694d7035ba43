"""Build SCD Type 2 history from versioned records and snapshots.

A period runs from ``effective_from`` to ``effective_to`` inclusive; a null end means open-ended.
Window partitions hold at most one row per key and day, regardless of how often it was loaded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.latest import flag_latest, latest_per_key

START = "effective_from"
END = "effective_to"
CURRENT = "is_current"


def close_periods(
    versions: DataFrame, key_cols: Sequence[str], close_date_col: str | None = None
) -> DataFrame:
    """End each version the day before the next starts. Key and start date must be unique together.

    The latest version is marked current and ends on its `close_date_col` value, if any.
    """
    next_start = lead(START).over(Window.partitionBy(*key_cols).orderBy(START))
    close_date = col(close_date_col) if close_date_col else lit(None)
    return versions.withColumns(
        {
            END: coalesce(date_sub(next_start, 1), close_date),
            CURRENT: next_start.isNull(),
        }
    )


def history_from_versions(
    versions: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    close_date_col: str | None = None,
) -> DataFrame:
    """Assign an effective period to every version, including versions that share a start date.

    The added ``stands`` column flags the latest version by `order_by` for each key and start date.
    Superseded versions are kept but end the day before they start, so periods never overlap.
    """
    is_effective = col("stands")
    flagged = flag_latest(versions, [*key_cols, START], order_by, "stands")
    salted = flagged.withColumn(
        "_overruled_in", when(~is_effective, spark_partition_id())
    )
    closed = close_periods(salted, [*key_cols, "_overruled_in"], close_date_col).drop(
        "_overruled_in"
    )
    return closed.withColumns(
        {
            END: when(is_effective, col(END)).otherwise(date_sub(START, 1)),
            CURRENT: is_effective & col(CURRENT),
        }
    )


def history_from_snapshots(
    snapshots: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Create a numbered version for each snapshot date on which a tracked column changed.

    ``effective_from`` holds the snapshot date. Rows with the same key and date are deduplicated to
    the latest by `order_by`. A key missing from a snapshot does not have its period closed.
    """
    date_window = Window.partitionBy(*key_cols).orderBy(START)
    tracked_values = struct(*tracked_cols)
    changes = (
        latest_per_key(snapshots, [*key_cols, START], order_by)
        .withColumn(
            "_unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(date_window)),
        )
        .filter("NOT _unchanged")
        .select(
            *key_cols,
            row_number().over(date_window).alias("version_no"),
            *tracked_cols,
            START
        )
    )
    return close_periods(changes, key_cols)


def snapshot_as_history(snapshot: DataFrame, start_col: str) -> DataFrame:
    """Add SCD Type 2 columns that mark every row as current and open-ended from `start_col`."""
    return snapshot.withColumns(
        {START: col(start_col), END: lit(None).cast("date"), CURRENT: lit(True)}
    )
