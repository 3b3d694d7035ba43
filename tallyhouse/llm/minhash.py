"""Word shingling, MinHash signatures and signature-based similarity filtering."""

import math
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.batches import hash_words, split_words, get_start_offsets

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_minhashes(
    texts: pa.Array, width: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's MinHash signature and its shingle count, including duplicates.

    A signature consists of `num_hashes` independent 32-bit values.
    """
    vocabulary, word_ids, word_counts = split_words(texts)
    columns, shingle_counts = _build_shingle_windows(
        hash_words(vocabulary)[word_ids], word_counts, width
    )
    hashes = np.zeros(shingle_counts.sum(), np.uint64)
    for column in columns:
        hashes = mix_bits(hashes + column)
    hashes = hashes.astype(np.uint32) | 1
    factors = (
        mix_bits(mix_bits(np.arange(1, num_hashes + 1, dtype=np.uint64))).astype(
            np.uint32
        )
        | 1
    )
    starts = get_start_offsets(shingle_counts)
    return (
        np.stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in factors], 1
        ),
        shingle_counts,
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Encode each text's distinct shingles as small, collision-free integer ids (not hashes)."""
    vocabulary, word_ids, word_counts = split_words(texts)
    (shingles, *other_columns), shingle_counts = _build_shingle_windows(
        word_ids.astype(np.int64) + 1, word_counts, width
    )
    for column in other_columns:
        shingles, _ = pd.factorize(shingles * (len(vocabulary) + 1) + column)
    return [
        pd.unique(part)
        for part in np.split(shingles, get_start_offsets(shingle_counts)[1:])
    ]


def min_required_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of matching MinHash values for a pair to remain a candidate.

    Each value matches with probability J, the Jaccard similarity. Under a uniform prior, m matches
    out of n give the posterior J ~ Beta(m + 1, n - m + 1), so P(J >= t) equals
    P(Binomial(n + 1, t) <= m). With fewer matches than returned, the probability that J reaches
    `threshold` is below `tolerance`.
    """
    trials = num_compared + 1
    probabilities = (
        math.comb(trials, matches)
        * threshold**matches
        * (1 - threshold) ** (trials - matches)
        for matches in range(num_compared)
    )
    return sum(posterior < tolerance for posterior in accumulate(probabilities))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * _ODD_MULTIPLIER
    return values ^ values >> np.uint64(32)


def _build_shingle_windows(
    words: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return all shingles as one array per word position, and the shingle count of each text.

    Texts shorter than `width` are zero-padded to produce one shingle.
    """
    padded = np.insert(
        words, np.repeat(np.cumsum(word_counts), np.maximum(width - word_counts, 0)), 0
    )
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    starts = np.arange(shingle_counts.sum()) + np.repeat(
        np.arange(len(shingle_counts)) * (width - 1), shingle_counts
    )
    return [padded[starts + offset] for offset in range(width)], shingle_counts
