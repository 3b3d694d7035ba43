from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tallyhouse.llm import jobs, jobs_sql
from tallyhouse.llm.contents import digest_of
from tallyhouse.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, make_df
from tests.support.compare import assert_matches_sql, assert_same_rows


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_dedup(spark, sample_dir), jobs_sql.COPY_GROUPS, sample_dir
    )


@pytest.mark.parametrize("digest", [digest_of, length], ids=["sha256", "colliding"])
def test_handles_skewed_groups_and_hash_collisions(
    spark, chance, as_on_a_cluster, digest
):
    texts = (
        ["hot"] * 300 + ["Hot"] * 100 + [str(chance.randrange(400)) for _ in range(500)]
    )
    chance.shuffle(texts)
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text].append(doc_id)
    docs_df = make_df(spark, enumerate(texts))

    expected_groups = [
        (i, max(ids), len(ids), i == max(ids))
        for ids in ids_by_text.values()
        for i in ids
    ]
    assert_same_rows(
        find_duplicate_groups(docs_df, digest=digest).drop("digest"), expected_groups
    )
    expected_deduped = [(max(ids), text, None) for text, ids in ids_by_text.items()]
    assert_same_rows(drop_exact_duplicates(docs_df, digest=digest), expected_deduped)


def test_keeps_one_row_per_group_for_edge_cases(odd_docs):
    assert_same_rows(
        find_duplicate_groups(odd_docs).drop("digest"),
        [
            *[(1, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)],
            *[(None, 4, 3, False), (3, 4, 3, False), (4, 4, 3, True)],
            *[(doc_id, doc_id, 1, True) for doc_id in (1, None, 5, 6, 7)],
        ],
    )
    deduped_df = drop_exact_duplicates(odd_docs.union(odd_docs))
    assert deduped_df.columns == odd_docs.columns
    expected = [EDGE_CASE_ROWS[i] for i in (2, 3, 4, 7, 8, 9, 10)]
    assert_same_rows(deduped_df.select("doc_id", "text", "source"), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_duplicate_groups(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
