"""A pair of interpolated Kneser-Ney bigram models, one for ordinary text and one for toxic text.

Independently estimated models would differ by chance on every rare n-gram, and that noise would
outweigh the few informative words. Each class therefore backs off to its share of the pooled
counts. Its own count of an n-gram is weighted by the posterior probability that the n-gram is a
toxicity marker.

Arrays with a class axis have the ordinary class first.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import hash_words, split_words, get_start_offsets

CLASSES = ("ordinary", "toxic")

# A bigram is packed into one integer: context hash in the high bits, token hash in the low bits.
TOKEN_BITS = 31
TOKEN_MASK = 2**TOKEN_BITS - 1

_STEM_LENGTH = 5
_DISCOUNT = 0.75

# The assumed toxic-to-ordinary likelihood ratio of a marker, and the prior odds that a token or a
# bigram is a marker.
_MARKER_RATIO = 1000
_TOKEN_ODDS, _BIGRAM_ODDS = 1e-3, 1e-4


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigrams of all texts in order, and the count per text (always at least one).

    Case and punctuation are ignored. A long word yields two tokens, its stem and then the full
    word, so that unseen forms of a known word still carry signal.
    """
    vocabulary, words, lengths = split_words(
        pc.replace_substring_regex(texts, r"[^\pL\pN\pM\s]+", " ")
    )
    forms = [pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH), vocabulary]
    hashes = np.stack(
        [hash_words(form).view(np.int64) & TOKEN_MASK for form in forms], 1
    )[words]
    is_long = hashes[:, 0] != hashes[:, 1]
    tokens = hashes[np.stack([is_long, np.ones_like(is_long)], 1)]
    counts = np.add.reduceat(1 + is_long, get_start_offsets(lengths))
    contexts = np.roll(tokens, 1)
    contexts[get_start_offsets(counts)] = 0
    return contexts << TOKEN_BITS | tokens, counts


@dataclass(frozen=True)
class ClassLanguageModels:
    """Per-class log-probabilities in backoff form. The last column is for out-of-vocabulary items.

    Attributes:
        token_logs: Unigram log-probability of each entry in `tokens`.
        backoff_logs: Log backoff weight of each entry in `tokens` when used as a context.
        bigram_logs: Log P(token | context) for each entry in `bigrams`.
    """

    tokens: pd.Index
    token_logs: np.ndarray
    backoff_logs: np.ndarray
    bigrams: pd.Index
    bigram_logs: np.ndarray

    def log_probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return log P(token | context) for each bigram, by class."""
        indices = self.bigrams.get_indexer(bigrams)
        log_probs = self.bigram_logs[:, indices]
        contexts, tokens = _get_token_indices(self.tokens, bigrams[indices < 0])
        log_probs[:, indices < 0] = (
            self.backoff_logs[:, contexts] + self.token_logs[:, tokens]
        )
        return log_probs

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood per token, by class."""
        bigrams, counts = extract_bigrams(texts)
        return (
            np.add.reduceat(
                self.log_probabilities(bigrams), get_start_offsets(counts), axis=1
            )
            / counts
        )


def estimate_language_models(
    tokens: pa.Table, bigrams: pa.Table, toxic_share: float, bigram_types: int
) -> ClassLanguageModels:
    """Estimate smoothed models from n-gram counts. Out-of-vocabulary mass is assigned to backoff.

    Args:
        tokens: Each ``token``, its continuation count (distinct preceding contexts) by class, and
            its number of ``uses`` as a context.
        bigrams: Each ``bigram`` and its count by class.
        toxic_share: Fraction of all bigram occurrences that come from toxic text.
        bigram_types: Number of distinct bigrams, including those not in `bigrams`.
    """
    shares = np.array([[1 - toxic_share], [toxic_share]])
    index = pd.Index(tokens["token"].to_numpy())
    continuations = _stack_class_counts(tokens)
    token_weights = _marker_probability(continuations, toxic_share, _TOKEN_ODDS)
    interpolated, discounted = _interpolate_counts(continuations, token_weights, shares)
    oov_mass = shares * max(1, bigram_types - continuations.sum())
    uniform_mass = (interpolated - discounted).sum(axis=1, keepdims=True) / max(
        1, len(index)
    )
    masses = np.hstack([discounted + uniform_mass, oov_mass])
    token_probs = masses / masses.sum(axis=1, keepdims=True)

    bigrams = bigrams.filter(
        np.minimum(*_get_token_indices(index, bigrams["bigram"].to_numpy())) >= 0
    )
    contexts, next_tokens = _get_token_indices(index, bigrams["bigram"].to_numpy())
    counts = _stack_class_counts(bigrams)
    bigram_weights = _marker_probability(counts, toxic_share, _BIGRAM_ODDS)
    interpolated, discounted = _interpolate_counts(
        counts, np.maximum(bigram_weights, token_weights[next_tokens]), shares
    )

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(contexts, row, len(index) + 1) for row in values])

    oov_counts = np.append(tokens["uses"].to_numpy(), 0) - sum_by_context(counts).sum(
        axis=0
    )
    totals = sum_by_context(interpolated) + shares * (oov_counts + 1)
    backoffs = 1 - sum_by_context(discounted) / totals
    bigram_probs = (
        discounted / totals[:, contexts]
        + backoffs[:, contexts] * token_probs[:, next_tokens]
    )
    return ClassLanguageModels(
        tokens=index,
        token_logs=np.log(token_probs),
        backoff_logs=np.log(backoffs),
        bigrams=pd.Index(bigrams["bigram"].to_numpy()),
        bigram_logs=np.pad(np.log(bigram_probs), [(0, 0), (0, 1)]),
    )


def _get_token_indices(
    tokens: pd.Index, bigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return tokens.get_indexer(bigrams >> TOKEN_BITS), tokens.get_indexer(
        bigrams & TOKEN_MASK
    )


def _stack_class_counts(table: pa.Table) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in CLASSES], float)


def _marker_probability(
    counts: np.ndarray, toxic_share: float, prior_odds: float
) -> np.ndarray:
    """Return the posterior probability that an n-gram is a toxicity marker rather than neutral."""
    ordinary, toxic = counts
    rate = 1 + toxic_share * (_MARKER_RATIO - 1)
    log_odds = (
        np.log(prior_odds)
        + toxic * np.log(_MARKER_RATIO / rate)
        - ordinary * np.log(rate)
    )
    return 1 / (1 + np.exp(-log_odds.clip(-30, 30)))


def _interpolate_counts(
    counts: np.ndarray, weights: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Interpolate per-class and pooled counts, returning them before and after discounting."""
    pooled = counts.sum(axis=0)
    interpolated = weights * counts + (1 - weights) * shares * pooled
    return interpolated, interpolated * (1 - _DISCOUNT / pooled.clip(min=1))
