"""Split a corpus into shards stratified by source.

Rows are ranked within each source by a seeded hash. Sorting all rows by fractional rank (rank
divided by source size) interleaves the sources evenly. Any contiguous range therefore has the
corpus's source distribution, including every shard and every batch read from a shard.

Both sorts are range-partitioned and carry only hashes, so a large source does not cause skew. The
documents themselves are shuffled once, to join them to their positions; rows with a hot id are also
sorted beforehand. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    element_at,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallyhouse.llm.columns import named, unique_column_name
from tallyhouse.llm.draws import rehash_duplicate_draws, find_duplicate_draws
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.storage.scratch import materialize

_NUM_PHASES = 2**20

# Up to this many rows with one id, such as copies in a mix, are joined to positions in one task.
_MAX_ROWS_PER_DRAW = 64


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one row, so some shards are empty if there are fewer rows than
    shards. The result depends on the rows and the seed, not on input order or partitioning. Null is
    treated as a separate source. Rows with the same id, including null, each get a distinct
    position, and texts of any length pass through unchanged.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    stratum = xxhash64(lit(seed), named(source))
    draw = xxhash64(stratum, named(key))
    hashed = docs.select(
        struct("*").alias("row"), stratum.alias("stratum"), draw.alias("draw")
    )
    rehashed = rehash_duplicate_draws(
        hashed, find_duplicate_draws(hashed, more_than=_MAX_ROWS_PER_DRAW)
    )
    interleaved = _interleave(rehashed.drop("row"))
    total_rows = max(1, interleaved.count())

    positions = interleaved.groupBy("draw").agg(
        sort_array(collect_list("place")).alias("places")
    )
    atomic_cols = [
        col("row")[f.name] for f in docs.schema if isinstance(f.dataType, AtomicType)
    ]
    rank_in_draw = row_number().over(
        Window.partitionBy("draw").orderBy(xxhash64("draw", *atomic_cols))
    )
    position_col = unique_column_name(docs, "place")
    positioned = (
        rehashed.withColumn("turn", rank_in_draw)
        .join(positions, "draw")
        .select("row.*", element_at("places", col("turn")).alias(position_col))
    )
    shard = _integer_divide(col(position_col) * num_shards, total_rows)
    slot = col(position_col) - _integer_divide(
        shard * total_rows + num_shards - 1, num_shards
    )
    return positioned.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        position_col
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as ``shard=N``.

    A large shard is written by several tasks. Reading its files in name order gives slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _interleave(draws: DataFrame) -> DataFrame:
    """Add ``place``, each row's zero-based position when sorted by fractional rank."""
    ranked = number_rows(draws, ["stratum", "draw"], "number")
    strata = materialize(
        ranked.groupBy("stratum").agg(
            F.min("number").alias("first"), count("*").alias("rows")
        )
    )
    # Give each source its own phase offset so small sources don't cluster in the middle shards.
    phase = pmod("stratum", lit(_NUM_PHASES)) / _NUM_PHASES
    fractional_rank = (col("number") - col("first") + phase) / col("rows")
    fractional_ranks = lookup_join(ranked, strata, ["stratum"]).select(
        fractional_rank.alias("fraction"), "draw"
    )
    return number_rows(fractional_ranks, ["fraction", "draw"], "place", after=-1)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
