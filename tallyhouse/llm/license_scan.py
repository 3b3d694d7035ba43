"""Detect license notices with an exact set-similarity join between text blocks and templates.

Text is split into blocks at blank lines and at lines that end a sentence, so a notice wrapped over
several lines stays in one block. Blocks and templates are tokenized into word bigrams. A block
matches a template if it contains a large enough fraction of the template's tokens.

Tokens are ordered by corpus frequency, rarest first. Prefix filtering generates candidate pairs,
length and positional filters prune them, and the rest are verified by exact overlap (Xiao, Wang,
Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008). The filters
produce no false negatives. Texts are read once and never shuffled, and only built-in Spark
functions are used.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions.logic import all_of
from tallyhouse.llm.columns import literal, create_literal_df, named, text_or_empty
from tallyhouse.llm.license_texts import PHRASES, TEMPLATES
from tallyhouse.storage.scratch import materialize

# Matches a run of ASCII letters, digits and non-ASCII characters. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A line containing only comment markers counts as blank.
_BLOCK_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r#*/;-]*\n)"

_PHRASES_TYPE = "array<struct<word bigint, label string>>"
_PREFIX_SCHEMA = (
    "token bigint, remaining int, needed int, label string, template array<bigint>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find the license phrases and notices in each document.

    Returns one row per input row, including duplicates and null ids, with `key`, ``n_words`` and:

    * ``phrases``: the ``label`` and starting ``word`` index of each occurrence of one of the
      `phrases` as consecutive words.
    * ``notices``: the ``block``, ``label`` and ``containment`` of each match between a block and
      one of the `templates`. Containment is the fraction of the template's tokens found in the
      block, and must be at least `threshold`.

    Word and block indices are zero-based, matching is case-insensitive, and both arrays are sorted
    by position, then label. Null or empty text yields zero words and empty arrays. `templates` and
    `phrases` are (label, text) pairs; a template should be one sentence and must have at least two
    words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    token_sets = [
        (label, _tokenize_template(template)) for label, template in templates
    ]
    vocabulary = sorted({token for _, tokens in token_sets for token in tokens})

    block_words = transform(
        split(lower(text_or_empty(text)), _BLOCK_END),
        lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
    )
    scanned = materialize(
        docs.select(named(key).alias("id"), block_words.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            monotonically_increasing_id().alias("row"),
            "id",
            size("words").cast("bigint").alias("n_words"),
            _find_phrase_positions(col("words"), phrases).alias("phrases"),
            transform(
                "blocks", lambda words: _filter_known_tokens(words, vocabulary)
            ).alias("blocks"),
        )
    )
    blocks = scanned.select("row", posexplode("blocks").alias("block", "tokens"))
    matches = _containment_join(
        blocks, token_sets, _sort_tokens_by_frequency(blocks, vocabulary), threshold
    )
    notices = matches.groupBy("row").agg(
        sort_array(collect_list(struct("block", "label", "containment"))).alias(
            "notices"
        )
    )
    return scanned.join(notices, "row", "left").select(
        col("id").alias(key),
        "n_words",
        "phrases",
        coalesce("notices", array()).alias("notices"),
    )


def _tokenize_template(template: str) -> set[str]:
    tokens = set(map(" ".join, pairwise(re.findall(WORD_PATTERN, template.lower()))))
    if not tokens:
        raise ValueError(f"The template {template!r} has fewer than two words")
    return tokens


def _filter_known_tokens(words: Column, vocabulary: list[str]) -> Column:
    """Return a block's distinct bigrams that are in `vocabulary`; others cannot affect overlap."""
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def build_bigram(word: Column, index: Column) -> Column:
        return when(
            word.isin(first_words), concat(word, lit(" "), get(words, index + 1))
        )

    return array_distinct(
        F.filter(transform(words, build_bigram), lambda bigram: bigram.isin(vocabulary))
    )


def _find_phrase_positions(words: Column, phrases: Sequence[tuple[str, str]]) -> Column:
    no_matches = literal([], _PHRASES_TYPE)

    def find_matches(label: str, phrase_words: list[str]) -> Column:
        def match_at(_: Column, index: Column) -> Column:
            is_match = all_of(
                get(words, index + offset) == word
                for offset, word in enumerate(phrase_words)
            )
            match = struct(
                index.cast("bigint").alias("word"), lit(label).alias("label")
            )
            return when(is_match, match)

        has_all_words = all_of(array_contains(words, word) for word in phrase_words)
        return when(has_all_words, array_compact(transform(words, match_at))).otherwise(
            no_matches
        )

    matches = [
        find_matches(label, re.findall(WORD_PATTERN, phrase.lower()))
        for label, phrase in phrases
    ]
    return sort_array(concat(no_matches, *matches))


def _sort_tokens_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort template tokens by descending block count. Collects one count per token."""
    counts = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    return sorted(vocabulary, key=lambda token: -counts.get(token, 0))


def _containment_join(
    blocks: DataFrame,
    token_sets: list[tuple[str, set[str]]],
    token_order: list[str],
    threshold: float,
) -> DataFrame:
    """Return each matching (block, template) pair once, encoding tokens by `token_order` rank."""
    prefixes = _build_template_prefixes(token_sets, token_order, threshold)
    min_overlap = min((prefix["needed"] for prefix in prefixes), default=1)
    prefix_index = broadcast(
        create_literal_df(blocks.sparkSession, prefixes, _PREFIX_SCHEMA)
    )

    ordered_tokens = literal(token_order, "array<string>")
    token_ranks = transform(
        "tokens", lambda token: array_position(ordered_tokens, token)
    )
    num_tokens = size("tokens")
    probes = (
        blocks.filter(num_tokens >= min_overlap)
        .withColumn("tokens", sort_array(token_ranks, asc=False))
        .select("*", posexplode(F.slice("tokens", 1, num_tokens - min_overlap + 1)))
        .withColumnsRenamed({"pos": "position", "col": "token"})
    )
    length_filter = num_tokens >= col("needed")
    positional_filter = least(num_tokens - col("position"), col("remaining")) >= col(
        "needed"
    )
    overlap = array_intersect("tokens", "template")
    is_first_common_token = array_max(overlap) == col("token")
    return (
        probes.join(prefix_index, "token")
        .filter(
            length_filter
            & positional_filter
            & (size(overlap) >= col("needed"))
            & is_first_common_token
        )
        .select(
            "row",
            "block",
            "label",
            (size(overlap) / size("template")).alias("containment"),
        )
    )


def _build_template_prefixes(
    token_sets: list[tuple[str, set[str]]], token_order: list[str], threshold: float
) -> list[dict]:
    """Build prefix index rows from each template's rarest tokens.

    Each prefix is long enough that any matching block must contain at least one of its tokens.
    """
    token_ranks = {token: rank for rank, token in enumerate(token_order, start=1)}
    prefixes = []
    for label, tokens in token_sets:
        template = sorted(map(token_ranks.get, tokens), reverse=True)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(template))
        template_fields = {"needed": min_overlap, "label": label, "template": template}
        for position, token in enumerate(template[: len(template) - min_overlap + 1]):
            prefixes.append(
                {
                    "token": token,
                    "remaining": len(template) - position,
                    **template_fields,
                }
            )
    return prefixes
