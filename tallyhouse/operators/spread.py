"""Scale shuffle partitions with row count, so task size stays bounded as a table grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Approximate maximum number of rows for one task to sort or aggregate.
TASK_ROWS = 500_000


def estimate_task_count(size: int) -> int:
    """Return the number of tasks needed to process `size` rows."""
    return max(1, math.ceil(size / TASK_ROWS))


def spread(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Repartition by `key` into enough partitions for about `size` rows, unless one is enough.

    A subsequent aggregation, window or join on these columns or a superset needs no extra shuffle.
    There is no map-side aggregation, so the key must not be skewed.
    """
    task_count = estimate_task_count(size)
    if task_count == 1:
        return rows
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(min_partitions, task_count), *key)
