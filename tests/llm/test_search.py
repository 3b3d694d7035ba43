import math

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import jobs, jobs_sql, search
from tallyhouse.llm.search import quantize, find_top_matches
from tests.llm.corpora import make_df
from tests.support.compare import assert_matches_sql, assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def test_job_matches_sql(spark, sample_dir):
    matches_df = jobs.top_k_search(spark, sample_dir)
    assert_matches_sql(matches_df, jobs_sql.TOP_INNER_PRODUCTS, sample_dir)


@pytest.mark.parametrize("density, size", [(0.05, 3), (1, 1), (0.5, 10**8)])
def test_blocked_and_sharded_search_matches_brute_force(spark, chance, density, size):
    def make_random_vector():
        length = chance.randint(30, 40)
        return [
            chance.uniform(-size, size) * (chance.random() < density)
            for _ in range(length)
        ]

    def quantized_inner_product(left, right):
        return sum(math.floor(2 * x) * math.floor(2 * y) for x, y in zip(left, right))

    rows = list(
        enumerate(
            [make_random_vector() for _ in range(200)] + [make_random_vector()] * 100,
            start=-50,
        )
    )
    expected = []
    for query_id, query in rows[::10]:
        ranked = sorted(
            (-quantized_inner_product(query, candidate), i)
            for i, candidate in rows
            if i != query_id
        )
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:7], 1)
        ]
    vectors_df = quantize(make_df(spark, rows, VECTOR_SCHEMA), 2)
    matches_df = find_top_matches(
        vectors_df.filter("id % 10 = 0"), vectors_df, 7, block_rows=20, shard_rows=70
    )
    assert_same_rows(matches_df, expected)


def test_duplicate_candidate_ids_do_not_skew_shards(spark, monkeypatch):
    original_search_shard = search._search_shard

    def search_with_size_limit(block, shard, k):
        if shard.num_rows > 100:
            raise MemoryError(f"A shard of {shard.num_rows} rows")
        return original_search_shard(block, shard, k)

    monkeypatch.setattr(search, "_search_shard", search_with_size_limit)
    rows = [(0, [1.0]), *((1, [float(x)]) for x in range(400))]
    vectors_df = quantize(make_df(spark, rows, VECTOR_SCHEMA), 1)
    matches_df = find_top_matches(
        vectors_df.filter("id = 0"), vectors_df, 2, shard_rows=50
    )
    assert_same_rows(matches_df, [(0, 1, 1, 399), (0, 2, 1, 398)])


def test_handles_edge_cases_and_empty_input(spark):
    invalid_rows = [
        (8, None),
        (None, [1.0]),
        *((9, [1.0, x]) for x in (None, math.nan, -math.inf)),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, []),
        (3, [-1.5]),
        (3, [-1.5]),
        (4, [1e30]),
    ]
    clashing_columns = {"id": lit(0), "terms": lit(0)}
    vectors_df = quantize(
        make_df(spark, invalid_rows + valid_rows, VECTOR_SCHEMA).withColumns(
            clashing_columns
        ),
        1,
    )
    assert_same_rows(
        find_top_matches(vectors_df.filter("id IN (1, 8, 9)"), vectors_df, 20),
        [(1, 1, 4, 2**63 - 1), (1, 2, 2, 0), (1, 3, 3, -2), (1, 4, 3, -2)],
    )
    assert find_top_matches(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert find_top_matches(vectors_df, vectors_df.limit(0), 3).isEmpty()
