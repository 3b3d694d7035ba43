"""Point-in-time joins and overlap resolution for effective-dated periods.

Most keys have few periods, so checking them all is cheapest. The periods of a hot key are bucketed
by month, so a date is compared only with the periods that overlap its month. Bucketing affects
performance, never the result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import OPEN_END_DATE, date_literal, months_since
from tallyhouse.operators.history import END, START
from tallyhouse.operators.joins import HotKeyCache, lookup_join
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.storage.scratch import materialize

# A key with more periods than this is treated as hot.
HOT_KEY_PERIOD_THRESHOLD = 32

# Above this many hot keys, bucket every key instead of inlining the hot ones in an IN list.
MAX_INLINE_KEYS = 1000

# Monthly buckets cover the last five years through the end of next year. Without these bounds, an
# open-ended period or a mistyped year would explode into thousands of buckets.
_SLICED_FROM = date(date.today().year - 5, 1, 1)
_SLICED_TO = date(date.today().year + 1, 12, 31)


def point_in_time_join(
    facts: DataFrame,
    periods: DataFrame,
    key_cols: str | Sequence[str],
    date_col: str,
    how: str = "left",
    traffic: DataFrame | HotKeyCache | None = None,
    all_crowded: bool = False,
) -> DataFrame:
    """Join each fact to the periods of its key that contain `date_col`, bounds inclusive.

    Null end dates are returned as 9999-12-31. `how` and `traffic` are passed to `lookup_join`. Set
    `all_crowded` to treat every key as hot, adding the month to every join key.
    """
    key_cols = [key_cols] if isinstance(key_cols, str) else key_cols
    periods = materialize(_drop_empty_periods(periods))
    in_period = col(date_col).between(col(START), col(END))
    is_hot = lit(True) if all_crowded else _hot_key_condition(periods, *key_cols)
    bucketed_facts = facts.withColumn("_slice", _month_bucket(col(date_col), is_hot))
    bucketed_periods = _explode_month_buckets(periods, is_hot)
    return lookup_join(
        bucketed_facts, bucketed_periods, [*key_cols, "_slice"], how, in_period, traffic
    ).drop("_slice")


def resolve_overlaps(
    periods: DataFrame, key_col: str, priority_cols: Sequence[str]
) -> DataFrame:
    """Make each key's periods disjoint, assigning each date to the highest by `priority_cols`.

    A period may be split into several segments, each with its own start and end date.
    """
    periods = _drop_empty_periods(periods)
    payload_cols = [
        name for name in periods.columns if name not in (key_col, START, END)
    ]
    sort_key = struct(
        *priority_cols, *[name for name in payload_cols if name not in priority_cols]
    )
    is_hot = _hot_key_condition(periods, key_col)
    packed = periods.select(key_col, START, END, sort_key.alias("claim"))

    # Only the highest-priority period matters among those with identical bounds. Deduplicating
    # before bucketing shrinks the input; doing so after caps each key and month at 496 candidates.
    clipped = _clip_to_bucket(
        _explode_month_buckets(
            latest_per_key(packed, [key_col, START, END], ["claim"]), is_hot
        ),
        is_hot,
    )
    candidates = col("rivals")
    grouped = (
        latest_per_key(clipped, [key_col, "_slice", START, END], ["claim"])
        .groupBy(key_col, "_slice")
        .agg(collect_list(struct("claim", START, END)).alias("rivals"))
    )
    boundaries = array_union(
        candidates[START], transform(candidates[END], lambda end: date_add(end, 1))
    )
    segments = (
        grouped.withColumn("turns", sort_array(boundaries))
        .select(key_col, "rivals", "turns", posexplode("turns").alias("turn", START))
        .withColumn(END, date_sub(get("turns", col("turn") + 1), 1))
    )
    active = F.filter(
        candidates, lambda period: col(START).between(period[START], period[END])
    )
    return (
        segments.withColumn("winner", array_max(active)["claim"])
        .filter(col("winner").isNotNull())
        .select(
            key_col,
            START,
            END,
            *[col("winner")[name].alias(name) for name in payload_cols]
        )
    )


def _drop_empty_periods(periods: DataFrame) -> DataFrame:
    closed = periods.withColumn(END, coalesce(END, date_literal(OPEN_END_DATE)))
    return closed.filter(col(START) <= col(END))


def _hot_key_condition(periods: DataFrame, *key_cols: str) -> Column:
    """Return a predicate matching the keys whose periods should be bucketed by month."""
    period_counts = periods.groupBy(xxhash64(*key_cols).alias("key_hash")).count()
    hot_keys = (
        period_counts.filter(col("count") > HOT_KEY_PERIOD_THRESHOLD)
        .limit(MAX_INLINE_KEYS + 1)
        .collect()
    )
    if len(hot_keys) > MAX_INLINE_KEYS:
        return lit(True)
    return xxhash64(*key_cols).isin([row.key_hash for row in hot_keys])


def _month_bucket(day: Column, is_hot: Column) -> Column:
    """Return the date's month index, clamped to the bucketed range, or 0 if the key is not hot."""
    clamped = least(greatest(day, date_literal(_SLICED_FROM)), date_literal(_SLICED_TO))
    return when(is_hot, months_since(clamped, _SLICED_FROM)).otherwise(0)


def _explode_month_buckets(periods: DataFrame, is_hot: Column) -> DataFrame:
    buckets = sequence(
        _month_bucket(col(START), is_hot), _month_bucket(col(END), is_hot)
    )
    return periods.withColumn("_slice", explode(buckets))


def _clip_to_bucket(periods: DataFrame, is_hot: Column) -> DataFrame:
    """Clip each period to the bounds of its month bucket."""
    month_start = add_months(trunc(date_literal(_SLICED_FROM), "month"), col("_slice"))

    def clip(date_col: str, bound: Column) -> Column:
        in_bucket = _month_bucket(col(date_col), is_hot) == col("_slice")
        return when(in_bucket, col(date_col)).otherwise(bound)

    return periods.withColumns(
        {START: clip(START, month_start), END: clip(END, last_day(month_start))}
    )
