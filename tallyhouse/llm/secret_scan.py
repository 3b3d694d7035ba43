"""Incrementally scan all file versions for secrets, applying each rule once per distinct content.

Most file versions duplicate content from another path or an earlier run. A ledger keyed by content
digest therefore records which rule versions have been applied and what they found. Each run scans
only the (content, rule version) pairs missing from the ledger, appends the results, and joins the
ledger's findings back to all paths.

The ledger stores offsets, never the secrets themselves. A run writes its scan records and findings
in a single append, so an interrupted run leaves no partial state. Only built-in Spark functions are
used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    first,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.columns import literal, named, text_or_empty
from tallyhouse.llm.contents import digest_of, with_contents
from tallyhouse.llm.secret_rules import RULES, Rule
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize, scratch_folder
from tallyhouse.storage.table import Table

LEDGER_SCHEMA = (
    "digest binary, rule_versions array<string>, "
    "findings array<struct<rule_version string, start bigint, end bigint>>"
)


def scan_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return the `keys` and secret ``spans`` of each input row, including duplicates and null keys.

    A span holds the ``kind``, ``start`` and exclusive ``end`` of a rule's full match, with offsets
    in code points. Spans are sorted by start, then by position in `rules`. Spans from different
    rules may overlap. Null or empty text has no spans.

    Args:
        file_versions: One row per file version, identified by `keys`, such as path and commit.
        ledger_dir: The ledger directory, created if missing. If omitted, no state is kept between
            runs.
    """
    if not rules:
        raise ValueError("There must be at least one rule")
    spark = file_versions.sparkSession
    rules = list(dict.fromkeys(rules))
    ledger = Table(spark, ledger_dir or scratch_folder(spark), LEDGER_SCHEMA)
    paths = materialize(
        file_versions.select(
            struct(*map(named, keys)).alias("path"),
            digest_of(text_or_empty(text)).alias("digest"),
        )
    )
    unscanned = materialize(_find_unscanned(paths, ledger.read(), rules))
    if not unscanned.isEmpty():
        blobs = with_contents(
            unscanned, file_versions, text, all_wanted=not ledger.is_written()
        )
        ledger.append(_scan(blobs, rules))
    spans = materialize(_get_spans(ledger.read(), rules))
    return lookup_join(paths, spans, ["digest"]).select(
        "path.*", coalesce("spans", array()).alias("spans")
    )


def _rule_versions_literal(rules: Sequence[Rule]) -> Column:
    return literal([rule.version for rule in rules], "array<string>")


def _find_unscanned(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each ``digest`` that still needs scanning, with its pending ``rule_versions``."""
    scanned = ledger.groupBy("digest").agg(
        flatten(collect_list("rule_versions")).alias("done")
    )
    pending = array_except(_rule_versions_literal(rules), coalesce("done", array()))
    return (
        paths.select("digest")
        .distinct()
        .join(scanned, "digest", "left")
        .select("digest", pending.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the blobs and return one ledger row for each.

    A match's end offset is the running total of match and gap lengths. The blobs are already
    partitioned by digest, so neither the window nor the aggregation causes a shuffle.
    """
    matches = flatten(array_compact(array(*map(_match_lengths, rules))))
    cumulative_window = Window.partitionBy("digest", "rule_version").orderBy("number")
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return (
        blobs.select("digest", "rule_versions", inline_outer(matches))
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .groupBy("digest")
        .agg(
            first("rule_versions").alias("rule_versions"),
            collect_list(when(col("is_secret"), finding)).alias("findings"),
        )
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the length of each match and of the gap before it.

    The result is null if the rule is not pending for this content or does not match.
    """
    content = col("content")
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split(content, rule.pattern).alias("gap"),
        regexp_extract_all(content, pattern, 0).alias("match"),
        regexp_extract_all(content, pattern, rule.group).alias("secret"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            index.alias("number"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("is_secret"),
        )

    is_pending = array_contains("rule_versions", rule.version)
    return when(
        is_pending & content.rlike(rule.pattern), transform(segments, measure_segment)
    )


def _get_spans(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``spans`` found by `rules` for each ``digest`` that has any."""
    kinds = literal([rule.kind for rule in rules], "array<string>")

    def build_span(finding: Column) -> Column:
        kind = element_at(kinds, finding["rule"]).alias("kind")
        return struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    rule_index = array_position(
        _rule_versions_literal(rules), col("rule_version")
    ).cast("int")
    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
    return (
        ledger.select("digest", inline("findings"))
        .withColumn("rule", rule_index)
        .filter(col("rule") > 0)
        .groupBy("digest")
        .agg(transform(sorted_findings, build_span).alias("spans"))
    )
