"""Split off the rows that a keyed join or window cannot affect, so they can skip the shuffle.

A size-bounded Bloom filter is applied through a broadcast join. It has no false negatives but some
false positives, so matching rows must still go through the exact operation. Too many keys raise
the false positive rate, which affects performance but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.functions.logic import all_of
from tallyhouse.operators.checks import repeated_keys
from tallyhouse.operators.spread import spread, estimate_task_count
from tallyhouse.storage.scratch import materialize

# Below this row count, shuffling is faster than building a Bloom filter.
SIFT_FROM_ROWS = 400_000

# Each key sets one bit in each word of one block. At this load the false positive rate is under 1%,
# and the block limit caps the broadcast at about 50 MB.
_WORDS = [f"_word_{index}" for index in range(8)]
KEYS_PER_BLOCK = 40
MOST_BLOCKS = 2**19


class KeySplit(NamedTuple):
    """Disjoint split by key into possible matches (`caught`) and all other rows (`passed`)."""

    caught: DataFrame
    passed: DataFrame


class KeyBloomFilter:
    """Bloom filter for finding rows that may match a row of `keys` on all of its columns.

    With `only_repeated`, only duplicate keys are added. The keys and the rows to split are
    evaluated several times, so they must be deterministic and should be cheap to read.
    """

    def __init__(self, keys: DataFrame, only_repeated: bool = False):
        self._key, self._types = keys.columns, keys.dtypes
        hashes = keys.select(xxhash64(*self._key).alias("_hash"))
        if only_repeated:
            hashes = materialize(_find_duplicate_hashes(hashes).select("_hash"))
        block_count = min(MOST_BLOCKS, 1 + hashes.count() // KEYS_PER_BLOCK)
        self._address = {
            "_block": pmod("_hash", lit(block_count)),
            "_bits": xxhash64("_hash"),
        }
        one = lit(1).cast("bigint")
        words = [
            bit_or(call_function("shiftleft", one, _bit_position(w))).alias(w)
            for w in _WORDS
        ]
        self._blocks = materialize(
            hashes.withColumns(self._address).groupBy("_block").agg(*words)
        )

    def split(self, rows: DataFrame) -> KeySplit:
        if rows.select(*self._key).dtypes != self._types:
            raise ValueError(
                f"Keys only hash alike if they have the same types: {self._types}"
            )
        probed = (
            rows.withColumn("_hash", xxhash64(*self._key))
            .withColumns(self._address)
            .join(broadcast(self._blocks), "_block", "left")
        )
        might_match = coalesce(
            all_of(bit_get(w, _bit_position(w)) == 1 for w in _WORDS), lit(False)
        )
        candidates = probed.filter(might_match)
        unmatched = probed.filter(~might_match)
        return KeySplit(
            candidates.select(*rows.columns), unmatched.select(*rows.columns)
        )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> KeySplit:
    """Split off rows that may match `keys`: all rows if the input is small or key types differ."""
    if (
        rows.select(*keys.columns).dtypes != keys.dtypes
        or rows.count() < SIFT_FROM_ROWS
    ):
        return KeySplit(rows, rows.limit(0))
    return KeyBloomFilter(keys).split(rows)


def split_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> KeySplit:
    """Split off rows that may have a duplicate key. For small inputs, every row is a candidate."""
    if not key or rows.count() < SIFT_FROM_ROWS:
        return KeySplit(rows, rows.limit(0))
    return KeyBloomFilter(rows.select(*key), only_repeated=True).split(rows)


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return all duplicate hashes while keeping partitions balanced.

    Most hashes are unique, so map-side aggregation would use memory without shrinking the shuffle.
    Hot hashes already show up as duplicates in a sample, so they are excluded from the shuffle.
    """
    key, row_count = hashes.columns, hashes.count()
    if estimate_task_count(row_count) == 1:
        return repeated_keys(hashes, key)
    hot_hashes = materialize(
        repeated_keys(hashes.sample(1 / estimate_task_count(row_count), seed=0), key)
    )
    remaining = hashes.join(broadcast(hot_hashes), key, "left_anti")
    return repeated_keys(spread(remaining, key, row_count), key).unionByName(hot_hashes)


def _bit_position(word: str) -> Column:
    return shiftright("_bits", 6 * _WORDS.index(word)).bitwiseAND(63).cast("int")
