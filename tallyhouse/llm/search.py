"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are sparse rows of terms and integer weights. Candidates are partitioned into shards and
queries into blocks, both of bounded size, and each task searches one (block, shard) pair. It builds
an inverted index of the shard and scatter-adds each posting list, multiplied by the query weights,
into dense score arrays. It selects each query's top k with a partial sort, and Spark merges the
per-shard results. Neither side is broadcast, and only pairs in a shard's top k are emitted as rows.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import named
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.storage.scratch import materialize

# Queries scored per batch, chosen so that their score arrays fit in the CPU cache.
_QUERY_BATCH_SIZE = 16

# For terms in at least this fraction of a shard's rows, a dense add is faster than a scatter-add.
_DENSITY_THRESHOLD = 0.125

# A shard or block holds fewer rows if they average more terms than this.
_TERMS_PER_ROW = 256

_LONG_MAX = 2**63 - 1
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(
    vectors: DataFrame, scale: float, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Quantize dense vectors into sparse rows of ``id``, ``terms`` and ``weights``.

    Each weight is ``floor(scale * x)``. Terms are the indices of the nonzero weights, so vectors
    may differ in length. Rows with a null id, a null vector, or a null or non-finite component are
    dropped.
    """

    def is_finite(x: Column) -> Column:
        return F.abs(x) < math.inf

    def build_entry(x: Column, term: Column) -> Column:
        # Large doubles are already integral and may overflow the integer type `floor` returns.
        scaled = x * scale
        weight = when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled)
        return struct(term.alias("term"), weight.alias("weight"))

    dense = vectors.select(
        named(key).cast("bigint").alias("id"),
        named(vector).cast("array<double>").alias("vector"),
    )
    entries = F.filter(
        transform("vector", build_entry), lambda entry: entry["weight"] != 0
    )
    return (
        dense.filter(col("id").isNotNull() & forall("vector", is_finite))
        .select("id", entries.alias("entries"))
        .selectExpr("id", "entries.term AS terms", "entries.weight AS weights")
    )


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 4096,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` top candidates per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs use the output schema of `quantize`, with unique terms in each row. Candidates with
    the same id as the query are excluded. Ranks start at 1, and ties go to the smaller id. Empty
    vectors score 0, and scores are clamped to the 64-bit range. Candidates are not deduplicated;
    queries are deduplicated by id, keeping the greatest by ``terms`` and then ``weights``.

    Args:
        block_rows, shard_rows: The average number of queries and of candidates held in memory per
            task. Each candidate is shuffled once per block, and each query once per shard.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    columns = ["id", "terms", "weights"]
    queries = _with_partition_key(
        latest_per_key(queries.select(*columns), ["id"], ["terms", "weights"])
    )
    candidates = _with_partition_key(candidates.select(*columns))
    num_blocks = _count_partitions(queries, block_rows)
    num_shards = _count_partitions(candidates, shard_rows)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(block, shard.sort_by("id"), k), _HITS_SCHEMA
        )

    hits = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(search, "query_id bigint, id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _with_partition_key(vectors: DataFrame) -> DataFrame:
    """Materialize rows with a synthetic partition key, ``lot``, to avoid skew from hot ids."""
    return materialize(
        vectors.withColumn("lot", xxhash64(monotonically_increasing_id()))
    )


def _count_partitions(vectors: DataFrame, rows_per_partition: int) -> int:
    num_rows, num_terms = vectors.agg(count("*"), F.sum(size("terms"))).first()
    return math.ceil(
        max(1, num_rows, (num_terms or 0) / _TERMS_PER_ROW) / rows_per_partition
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    other: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row to one partition and replicate it for every partition of the other side."""
    return vectors.select(
        "*",
        pmod("lot", lit(num_partitions)).cast("int").alias(partition_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(other),
    ).drop("lot")


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    if not block.num_rows or not shard.num_rows:
        return
    ids = shard["id"].to_numpy()
    dtype = _choose_accumulator_type(block, shard)
    postings = {
        term: _build_posting_list(rows, weights, len(ids))
        for term, rows, weights in _group_by_term(shard, dtype)
    }
    for queries in block.to_batches(_QUERY_BATCH_SIZE):
        scores = np.zeros((queries.num_rows, len(ids)), dtype)
        for term, rows, weights in _group_by_term(queries, dtype):
            if term in postings:
                cols, candidate_weights = postings[term]
                indices = rows if cols is None else np.ix_(rows, cols)
                scores[indices] += weights[:, None] * candidate_weights
        if dtype is object:
            scores = scores.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
        query_ids = queries["id"].to_numpy()
        rows, cols = _select_top_k(scores, query_ids[:, None] == ids, k)
        yield pa.record_batch(
            [query_ids[rows], ids[cols], scores[rows, cols]], _HITS_SCHEMA
        )


def _choose_accumulator_type(block: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest integer type that can hold every score without overflow."""
    bound = max(1, pc.max(pc.list_value_length(block["terms"])).as_py())
    for side in (block, shard):
        bound *= int(pc.max(pc.abs(pc.list_flatten(side["weights"]))).as_py() or 1)
    return np.int32 if bound < 2**31 else np.int64 if bound <= _LONG_MAX else object


def _group_by_term(
    vectors: pa.Table | pa.RecordBatch, dtype: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each term with the indices of the rows containing it and their weights."""
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    rows = pc.list_parent_indices(vectors["terms"]).to_numpy()[order]
    weights = pc.list_flatten(vectors["weights"]).to_numpy()[order]
    weights = (
        np.frompyfunc(int, 1, 1)(weights) if dtype is object else weights.astype(dtype)
    )
    unique_terms, starts = np.unique(terms[order], return_index=True)
    for term, (start, end) in zip(
        unique_terms.tolist(), pairwise([*starts, len(terms)])
    ):
        yield term, rows[start:end], weights[start:end]


def _build_posting_list(
    rows: np.ndarray, weights: np.ndarray, shard_size: int
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return row indices and weights, or None and a dense weight array for a frequent term."""
    if len(rows) < _DENSITY_THRESHOLD * shard_size:
        return rows, weights
    dense_weights = np.zeros(shard_size, weights.dtype)
    dense_weights[rows] = weights
    return None, dense_weights


def _select_top_k(
    scores: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` scores; lower columns win ties."""
    scores[excluded] = np.iinfo(scores.dtype).min
    kth_index = max(0, scores.shape[1] - k)
    kth_score = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
    above = scores > kth_score
    tied = scores == kth_score
    max_ties = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        (above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties)) & ~excluded
    )
