import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tallyhouse.llm.jaccard_tiles import screen_candidates
from tallyhouse.llm.minhash import min_required_matches, compute_minhashes
from tests.llm.corpora import EDGE_CASE_ROWS, mutate_words, make_df, prose, read_rows
from tests.support.compare import assert_same_rows


def brute_force_jaccard_join(rows):
    """Yield each row's ID, cluster ID and degree by comparing all pairs that share a shingle."""
    shingle_sets = []
    inverted_index = defaultdict(set)
    for row_index, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].add(row_index)
    candidate_sets = [
        set().union(*map(inverted_index.get, shingles)) for shingles in shingle_sets
    ]
    adjacency = [
        {
            j
            for j in candidates
            if 5 * len(shingles & shingle_sets[j])
            >= 4 * len(shingles | shingle_sets[j])
        }
        for shingles, candidates in zip(shingle_sets, candidate_sets)
    ]
    for (doc_id, _), component in zip(rows, adjacency):
        degree = len(component) - 1
        while (
            expanded := set().union(*(adjacency[j] for j in component))
        ) != component:
            component = expanded
        yield doc_id, max(
            {rows[j][0] for j in component} - {None}, default=None
        ), degree


def test_job_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(
        jobs.jaccard_join(spark, sample_dir), brute_force_jaccard_join(rows)
    )


def test_splitting_large_groups_and_chains_preserves_all_edges(
    spark, chance, as_on_a_cluster
):
    base_words = prose(chance, 120)
    shared_prefix = prose(chance, 60)
    chain = [prose(chance, 70)]
    for _ in range(25):
        chain.append(mutate_words(chance, chain[-1], 1))
    unique_words = [f"u{i}" for i in range(14)]
    texts = [
        *(mutate_words(chance, base_words, chance.randrange(4)) for _ in range(200)),
        *(shared_prefix + prose(chance, chance.randrange(40)) for _ in range(100)),
        *(prose(chance, chance.randrange(12)) for _ in range(100)),
        *chain,
        *(unique_words, unique_words[:12], unique_words[3:]),
    ]
    chance.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    clusters_df = find_near_duplicate_clusters(
        make_df(spark, rows), SimilarityConfig(block_rows=32)
    )
    assert_same_rows(clusters_df, brute_force_jaccard_join(rows))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        find_near_duplicate_clusters(odd_docs),
        brute_force_jaccard_join([row[:2] for row in EDGE_CASE_ROWS]),
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = [EDGE_CASE_ROWS[i] for i in (2, 3, 4, 8, 9, 10)]
    assert_same_rows(deduped_df.select("doc_id", "text", "source"), expected)
    assert find_near_duplicate_clusters(no_docs).isEmpty()


def test_minhash_match_counts_follow_binomial_distribution():
    word_lists = [[f"t{pair}w{i}" for i in range(50)] for pair in range(2000)]
    texts = [
        " ".join(subset) for words in word_lists for subset in (words[:45], words[5:])
    ]
    signatures, _ = compute_minhashes(pa.array(texts), 1, 160)
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(160 * 0.8, abs=0.5)
    assert match_counts.var() == pytest.approx(160 * 0.8 * 0.2, rel=0.1)


@pytest.mark.parametrize("compared", [32, 160])
def test_prunes_pairs_with_posterior_below_tolerance(compared):
    similarity = np.linspace(0, 1, 100_001)

    def posterior(matches):
        density = similarity**matches * (1 - similarity) ** (compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(compared, 0.8, 1e-6)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


def test_false_negative_rate_at_threshold_is_negligible():
    config = SimilarityConfig()
    false_negative_bound = (1 - 0.8**config.band_values) ** config.bands
    for signature_slice, min_matches in config.checkpoints():
        n = signature_slice.stop
        false_negative_bound += sum(
            math.comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(min_matches)
        )
    assert false_negative_bound < 1e-5


def test_screening_prunes_dissimilar_candidates():
    signatures = np.tile(np.arange(160, dtype="<u2"), (3, 1))
    signatures[1, 140:] += 1000
    signatures[2, 20:] += 2000
    tile = pa.table(
        {
            "node": [1, 2, 3],
            "block": [0] * 3,
            "signature": [row.tobytes() for row in signatures],
        }
    )
    assert screen_candidates(tile, 32, SimilarityConfig().checkpoints())[
        "node"
    ].to_pylist() == [1, 2]
