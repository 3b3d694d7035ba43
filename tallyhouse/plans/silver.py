"""Silver layer: cast columns, drop rows missing required values and keep the latest row per key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions import casts
from tallyhouse.functions.logic import all_of
from tallyhouse.operators.latest import trim_order_columns, flag_latest, latest_per_key
from tallyhouse.operators.sieve import split_duplicate_candidates
from tallyhouse.sources.specs import TARGETS, Kind, Source

Parsers = Mapping[Kind, Callable[[Column], Column]]

PARSERS: Parsers = {
    Kind.LABEL: casts.blank_to_null,
    Kind.DATE: casts.read_date,
    Kind.INT: casts.read_int,
    Kind.DECIMAL: casts.read_decimal,
}

# Targets are keyed by employee and month.
TARGET_KEY = ("employee_id", "year", "month")

# Sort order for picking the latest target version. Expiry is ignored, so an expired or future
# version can be the latest. Versions with null dates rank last.
VERSION_ORDER = tuple(
    name
    for name in dict.fromkeys(["effective_from", "version_date", *TARGETS.load_order])
    if name not in TARGET_KEY
)

_TARGET_COLUMNS = (
    "employee_id",
    "employee_name",
    "region",
    "team",
    "plan_version",
    "version_date",
    "effective_from",
    "effective_to",
    "year",
    "month",
    "target_revenue",
    "target_quantity",
    "target_new_customers",
    *TARGETS.lineage,
    "is_latest",
)


def build_silver_table(
    bronze_df: DataFrame, source: Source, columns: Sequence[str] = ()
) -> DataFrame:
    """Build a source's Silver table, optionally selecting only `columns`."""
    if source is TARGETS:
        flagged_df = flag_latest(
            parse_valid_rows(bronze_df, source), TARGET_KEY, VERSION_ORDER, "is_latest"
        )
        return flagged_df.select(*(columns or _TARGET_COLUMNS))
    columns = columns or [*source.columns, *source.lineage]
    if not source.key:
        return parse_valid_rows(bronze_df, source).select(*columns)
    # Skip the sort for keys that occur only once. Before casting, only string key columns can
    # establish uniqueness, since different strings can parse to the same number or date.
    string_key_columns = [
        name for name in source.key if name not in source.typed_columns
    ]
    candidates_df, unique_df = (
        parse_valid_rows(df, source)
        for df in split_duplicate_candidates(bronze_df, string_key_columns)
    )
    latest_df = latest_per_key(
        candidates_df, source.key, trim_order_columns(source.load_order, columns)
    )
    return latest_df.unionByName(unique_df).select(*columns)


def latest_targets(bronze_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest targets' key and `columns`, without the cost of keeping older versions."""
    versions_df = parse_valid_rows(bronze_df, TARGETS)
    latest_df = latest_per_key(
        versions_df, TARGET_KEY, trim_order_columns(VERSION_ORDER, columns)
    )
    return latest_df.select(*TARGET_KEY, *columns)


def parse_valid_rows(
    bronze_df: DataFrame, source: Source, parsers: Parsers = PARSERS
) -> DataFrame:
    """Return the parsed payload, ``_source_file`` and ``_ingested_at`` of every valid row.

    Unparseable values become null. Filtering happens before deduplication, so a later row that is
    missing a required value never replaces an earlier valid row.
    """
    raw_df = bronze_df.select(*source.columns, "_source_file", "_ingested_at")
    return cast_columns(raw_df, source, parsers).filter(has_required_values(source))


def cast_columns(
    bronze_df: DataFrame, source: Source, parsers: Parsers = PARSERS
) -> DataFrame:
    """Cast each payload column to its declared type, keeping all rows."""
    column_kinds = source.columns.items()
    return bronze_df.withColumns(
        {n: parsers[kind](col(n)) for n, kind in column_kinds if kind in parsers}
    )


def has_required_values(source: Source) -> Column:
    """Return a predicate matching parsed rows that have all required values."""
    return all_of(
        (
            col(name).isNotNull()
            if source.columns[name] in PARSERS
            else casts.is_filled(col(name))
        )
        for name in source.required
    )


def is_unparseable(source: Source, name: str) -> Column:
    """Return a predicate matching non-missing Bronze values that fail to parse as their type."""
    raw_value = col(name)
    return PARSERS[source.columns[name]](raw_value).isNull() & ~casts.is_missing(
        raw_value
    )
