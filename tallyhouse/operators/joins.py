"""Skew-tolerant joins between facts and dimensions of any size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.logic import all_of, any_of
from tallyhouse.operators.spread import spread, estimate_task_count
from tallyhouse.storage.scratch import materialize

# Maximum broadcast size, measured from the row data rather than the compressed files.
BROADCAST_BYTES = 64 * 2**20

# Salt buckets are sized so that this many add up to an average shuffle partition.
_SPLITS_PER_PARTITION = 16


class HotKeyCache:
    """Cache of hot keys in several id columns, for a series of joins that each use one column.

    Hot keys are computed lazily, in a single pass over the rows.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._ids = rows.select(*columns)

    def of(self, on: Sequence[str]) -> DataFrame:
        """Return the `find_hot_keys` result for the single cached column in `on`."""
        (column,) = set(on) & set(self._ids.columns)
        hot_keys = self._found.filter(col("column") == column)
        return broadcast(hot_keys.select(col("id").alias(column), "_pieces"))

    @cached_property
    def size(self) -> int:
        """The number of rows."""
        return self._ids.count()

    @cached_property
    def _found(self) -> DataFrame:
        unpivoted = self._ids.unpivot([], self._ids.columns, "column", "id")
        return materialize(_filter_hot_keys(unpivoted, self.size))


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    traffic: DataFrame | HotKeyCache | None = None,
) -> DataFrame:
    """Enrich the facts with the dimension's non-key columns, using `on` as the join key.

    A small dimension is broadcast. Otherwise, or if the session has broadcasts disabled, hot keys
    are salted and both sides are shuffled into enough partitions for the facts. The size check
    evaluates the dimension an extra time, so materialize it first if it is expensive to compute.

    Args:
        how: ``left`` or ``inner``.
        condition: Additional join predicate.
        traffic: Source for hot key detection, with the same key distribution as the facts but
            cheaper to read, such as the facts before earlier joins. A subset of `on` is enough.
    """
    if fits_broadcast(dimension):
        return _join(facts, broadcast(dimension), on, how, condition)
    traffic = facts if traffic is None else traffic
    if isinstance(traffic, HotKeyCache):
        row_count, hot_keys = traffic.size, traffic.of(on)
    else:
        row_count = traffic.count()
        hot_keys = find_hot_keys(
            traffic.select(*[name for name in on if name in traffic.columns]), row_count
        )
    join_key = [*on, "_salt"]
    salted_facts = _add_salt(facts, hot_keys)
    salted_dim = _replicate_per_salt(dimension, hot_keys)
    # Repartition only if the session default is too low, so AQE can otherwise coalesce and split.
    if estimate_task_count(row_count) > _get_shuffle_partitions(facts):
        salted_facts = spread(salted_facts, join_key, row_count)
        salted_dim = spread(salted_dim, join_key, row_count)
    return _join(salted_facts, salted_dim, join_key, how, condition).drop("_salt")


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    dim_aliases = {name: f"_dimension_{name}" for name in on}
    predicates = [col(name) == col(dim_aliases[name]) for name in on]
    if condition is not None:
        predicates.append(condition)
    joined = facts.join(
        dimension.withColumnsRenamed(dim_aliases), all_of(predicates), how
    )
    return joined.drop(*dim_aliases.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the estimated size is within `BROADCAST_BYTES`."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_text = concat_ws("", *[col(name).cast("string") for name in rows.columns])
    row_overhead = 16 + 8 * len(rows.columns)
    size_bytes = rows.agg(F.sum(octet_length(row_text) + row_overhead)).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(keys: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in ``_pieces``.

    The result is bounded by the total number of buckets, so it is safe to broadcast. Pass
    `row_count` to avoid an extra count.
    """
    return broadcast(
        _filter_hot_keys(keys, keys.count() if row_count is None else row_count)
    )


def _filter_hot_keys(keys: DataFrame, rows: int) -> DataFrame:
    bucket_size = max(
        1.0, rows / (_get_shuffle_partitions(keys) * _SPLITS_PER_PARTITION)
    )
    bucket_counts = keys.groupBy(*keys.columns).agg(
        ceil(count("*") / bucket_size).alias("_pieces")
    )
    return bucket_counts.filter("_pieces > 1")


def _add_salt(facts: DataFrame, hot_keys: DataFrame) -> DataFrame:
    key_cols = hot_keys.columns[:-1]
    has_null_key = any_of(col(name).isNull() for name in key_cols)
    null_key_buckets = when(
        has_null_key, _get_shuffle_partitions(facts) * _SPLITS_PER_PARTITION
    )
    hashable_cols = [
        name for name, data_type in facts.dtypes if "map<" not in data_type
    ]
    # Unlike a random salt, this is stable across task retries. The partition id spreads duplicates.
    row_hash = xxhash64(*hashable_cols, spark_partition_id())
    salt = pmod(row_hash, coalesce("_pieces", null_key_buckets, lit(1)))
    return facts.join(hot_keys, key_cols, "left").select(
        *facts.columns, salt.alias("_salt")
    )


def _replicate_per_salt(dimension: DataFrame, hot_keys: DataFrame) -> DataFrame:
    salts = explode(sequence(lit(0), coalesce("_pieces", lit(1)) - 1))
    with_bucket_counts = dimension.join(hot_keys, hot_keys.columns[:-1], "left")
    return with_bucket_counts.select(*dimension.columns, salts.alias("_salt"))
