"""Mix sources to target weights when a document may belong to several of them.

Word counts are aggregated by membership pattern, the set of sources a document belongs to. A
min-cost flow over these totals allocates words from patterns to sources while minimizing
repetition. Each pattern's documents are then sampled in a seeded order over one or more passes, and
each copy is attributed to exactly one source.

The result is a few cutoffs per pattern, so documents can be selected without shuffling their text.
The seeded sort is range-partitioned, so a large source does not cause skew.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    regexp_count,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.llm.columns import named, text_or_empty
from tallyhouse.llm.draws import rehash_duplicate_draws, find_duplicate_draws
from tallyhouse.llm.quota_flow import compute_capped_targets, min_cost_flow
from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.numbering import add_prefix_sum
from tallyhouse.storage.scratch import materialize

Weights = Mapping[str | None, float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SEGMENT_SCHEMA = (
    "pattern string, number int, source string, source_size bigint, target double, "
    "passes int, boundary bigint"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: The weight of each source (0 if omitted), or a callable that returns the weights.
            The callable receives the sources found, sorted by code point with None last.
        share: The size of the mix relative to the corpus's total word count.
        max_passes: The maximum number of copies of a document. A source's target is capped at this
            multiple of its size, and the excess is redistributed to the others by weight.
            Overlapping sources can still fall short, since their shared documents have one limit.
        max_patterns: The maximum number of membership patterns whose totals may be collected and
            broadcast. Exceeding it raises an error rather than dropping data.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights]
    share: float = 1.0
    max_passes: int = 3
    seed: int = 0
    max_patterns: int = 200_000


def build_mix_report(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    sources: str = "source",
) -> DataFrame:
    """Return the `key`, ``size`` in words, ``copies`` and ``quotas`` of each input row.

    ``quotas`` holds the ``source``, ``source_size`` and ``target`` of each of the row's sources,
    and the ``copies`` attributed to it. Documents are never split, so a non-overlapping source
    misses its target by at most half a document.

    The `sources` column holds one source or an array of them. Null is treated as a separate source,
    and rows with an empty array are not sampled. Null or blank text has size 0 and is sampled as
    often as its neighbours in the seeded order. Duplicate rows are treated as separate documents.
    """
    profile, _ = _profile_documents(docs, config, key, text, sources)
    quotas = _source_quotas(col("segments"), col("draw"))
    return profile.join(_compute_cutoffs(profile, config), "pattern", "left").select(
        col("id").alias(key),
        "size",
        _total_copies(col("segments"), col("draw")).alias("copies"),
        coalesce(quotas, array()).alias("quotas"),
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    sources: str = "source",
) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by `build_mix_report`."""
    profile, duplicate_draws = _profile_documents(docs, config, key, text, sources)
    pattern = _source_pattern(docs, sources)
    rows = docs.select(
        struct("*").alias("row"),
        pattern.alias("pattern"),
        _hash_draw(config, key, text, pattern),
    )
    copies = _total_copies(col("segments"), col("draw"))
    return (
        rehash_duplicate_draws(rows, duplicate_draws)
        .join(_compute_cutoffs(profile, config), "pattern")
        .withColumn("copy", explode(array_repeat(lit(0), copies)))
        .select("row.*")
    )


def _source_pattern(docs: DataFrame, sources: str) -> Column:
    memberships = named(sources)
    if not isinstance(docs.select(memberships).schema[0].dataType, ArrayType):
        memberships = array(memberships)
    pattern_json = to_json(
        array_sort(array_distinct(memberships.cast("array<string>")))
    )
    return coalesce(pattern_json, lit("[null]"))


def _hash_draw(config: MixConfig, key: str, text: str, pattern: Column) -> Column:
    return xxhash64(lit(config.seed), named(key), text_or_empty(text), pattern).alias(
        "draw"
    )


def _profile_documents(
    docs: DataFrame, config: MixConfig, key: str, text: str, sources: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id``, ``pattern``, ``size`` and final ``draw``, plus duplicate draws."""
    pattern = _source_pattern(docs, sources)
    profile = materialize(
        docs.select(
            named(key).alias("id"),
            pattern.alias("pattern"),
            regexp_count(text_or_empty(text), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            _hash_draw(config, key, text, pattern),
        )
    )
    duplicate_draws = find_duplicate_draws(profile)
    return rehash_duplicate_draws(profile, duplicate_draws), duplicate_draws


def _compute_cutoffs(profile: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``segments`` of each ``pattern``, marking where each source's allocation ends.

    An allocation ends after a number of full ``passes`` plus the documents up to ``last_draw``,
    which are those whose midpoint falls before the segment boundary.
    """
    totals = (
        profile.groupBy("pattern")
        .agg(F.sum("size"))
        .limit(config.max_patterns + 1)
        .collect()
    )
    if len(totals) > config.max_patterns:
        raise ValueError(
            f"More than {config.max_patterns} membership patterns; group the sources"
        )
    segments = create_small_df(
        profile.sparkSession,
        _allocate_segments(sorted(totals), config),
        _SEGMENT_SCHEMA,
    )
    draws = profile.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
    last_draws = (
        add_prefix_sum(draws, ["pattern", "draw"], "size", "before")
        .join(broadcast(segments), "pattern")
        .filter(2 * col("before") + col("size") < 2 * col("boundary"))
        .groupBy("pattern", "number")
        .agg(F.max("draw").alias("last_draw"))
    )
    segment = struct("number", "source", "source_size", "target", "passes", "last_draw")
    cutoffs = (
        segments.join(last_draws, ["pattern", "number"], "left")
        .groupBy("pattern")
        .agg(sort_array(collect_list(segment)).alias("segments"))
    )
    return broadcast(materialize(cutoffs))


def _allocate_segments(totals: list[tuple[str, int]], config: MixConfig) -> list[dict]:
    """Solve the min-cost flow for the sorted pattern totals and return the segments.

    ``boundary`` is a global word offset across all patterns in sorted order.
    """
    pattern_sizes = {
        tuple(json.loads(pattern_json)): size for pattern_json, size in totals
    }
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    weights = config.weights
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    budget = config.share * sum(pattern_sizes.values())
    targets = compute_capped_targets(source_sizes, weights, budget, config.max_passes)
    quotas = {source: round(target) for source, target in targets.items()}
    flow = min_cost_flow(pattern_sizes, quotas, config.max_passes)

    segments, start = [], 0
    for (pattern_json, size), allocation in zip(totals, flow.values()):
        for index, (source, end) in enumerate(
            zip(allocation, accumulate(allocation.values()))
        ):
            passes, remainder = divmod(end, size or 1)
            segments.append(
                {
                    "pattern": pattern_json,
                    "number": index,
                    "source": source,
                    "source_size": source_sizes[source],
                    "target": float(targets[source]),
                    "passes": passes,
                    "boundary": start + remainder,
                }
            )
        start += size
    return segments


def _cumulative_copies(segment: Column, draw: Column) -> Column:
    """Count a document's copies up to and including this segment, or 0 if the segment is null."""
    extra_copy = when(draw <= segment["last_draw"], 1).otherwise(0)
    return coalesce(segment["passes"], lit(0)) + extra_copy


def _total_copies(segments: Column, draw: Column) -> Column:
    return _cumulative_copies(try_element_at(segments, lit(-1)), draw)


def _source_quotas(segments: Column, draw: Column) -> Column:
    def build_quota(segment: Column, index: Column) -> Column:
        copies = _cumulative_copies(segment, draw) - _cumulative_copies(
            get(segments, index - 1), draw
        )
        source_fields = [
            segment[name].alias(name) for name in ("source", "source_size", "target")
        ]
        return struct(*source_fields, copies.alias("copies"))

    return transform(segments, build_quota)
