"""Test that Bloom filtering rows before a shuffle does not change results."""

import pytest

from tallyhouse.operators import sieve
from tallyhouse.plans import facts_sql, marts_sql, merge, merge_sql, silver_sql, tables
from tallyhouse.session import run_in_parallel
from tallyhouse.storage.table import Table
from tallyhouse.streaming import marts, upserts
from tests.support.compare import assert_matches_sql, assert_same_rows

SQL_BY_TRANSFORM = {
    merge.merge_star_increment: merge_sql.MERGED_STAR,
    merge.merge_sales_increment: merge_sql.MERGED_SALES,
    tables.fact_sales: facts_sql.FACT_SALES,
    upserts.stream_upsert_sales: silver_sql.STG_SALES_TRANSACTIONS,
    marts.stream_sales_vs_target: marts_sql.MART_SALES_VS_TARGET,
}


@pytest.fixture(autouse=True)
def sifting_small_tables(monkeypatch):
    monkeypatch.setattr(sieve, "SIFT_FROM_ROWS", 0)


def test_bloom_filter_matches_all_keys_with_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    candidates_df, unmatched_df = sieve.split_by_keys(df, keys_df)
    assert unmatched_df.join(keys_df, "id").isEmpty() and candidates_df.count() < 10_900
    assert_same_rows(candidates_df.union(unmatched_df), df)


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_BLOCKS", 2)
    candidates_df, unmatched_df = sieve.split_by_keys(
        spark.range(1000), spark.range(300)
    )
    assert unmatched_df.filter("id < 300").isEmpty()
    assert_same_rows(candidates_df.union(unmatched_df), spark.range(1000))


def test_empty_bloom_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = sieve.split_by_keys(spark.range(5), spark.range(0))
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)


def test_key_type_mismatch_causes_no_false_negatives(spark):
    keys_df = spark.range(5).selectExpr("int(id) AS id")
    assert sieve.split_by_keys(spark.range(5), keys_df).passed.isEmpty()
    with pytest.raises(ValueError, match="same types"):
        sieve.KeyBloomFilter(keys_df).split(spark.range(5))


def test_detects_duplicates_with_null_keys(spark):
    duplicates = [("a", "b"), ("a", None), (None, None)] * 2
    unique_rows = [("c", "b"), ("c", None)]
    df = spark.createDataFrame(duplicates + unique_rows, "x string, y string")
    candidates_df, unique_df = sieve.split_duplicate_candidates(df, ["x", "y"])
    assert_same_rows(candidates_df, duplicates)
    assert_same_rows(unique_df, unique_rows)


@pytest.mark.parametrize("first_write", [Table.replace, Table.upsert])
def test_bloom_filtered_table_applies_updates_and_deletes(
    spark, warehouse_dir, first_write
):
    table = Table(spark, warehouse_dir, key=["id"])
    first_write(table, spark.range(3).selectExpr("id", "'old' AS state"))
    changes_df = spark.range(1, 5).selectExpr(
        "id", "'new' AS state", "id % 2 = 0 AS gone"
    )
    table.upsert(changes_df, delete_if="gone")
    assert_same_rows(table.read(), [(0, "old"), (1, "new"), (3, "new")])
    assert_same_rows(table.read_matching(spark.range(3)), [(0, "old"), (1, "new")])


def test_bloom_filtered_jobs_match_reference_sql(spark, awkward_dir):
    def check_job(job) -> None:
        assert_matches_sql(job(spark, awkward_dir), SQL_BY_TRANSFORM[job], awkward_dir)

    run_in_parallel(spark, check_job, SQL_BY_TRANSFORM)
