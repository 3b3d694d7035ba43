"""Forecast each salesperson's monthly sales, as a basis for realistic targets.

Individual series are too noisy to estimate seasonality, so seasonality and trend are fitted across
all salespeople. Each forecast is the pooled seasonal trend times the salesperson's recent level.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    col,
    collect_list,
    count,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyhouse.functions.casts import is_filled
from tallyhouse.functions.dates import date_literal, months_since, year_and_month
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.plans.models import Models
from tallyhouse.sources.specs import SALES
from tallyhouse.storage.scratch import materialize

DEFAULT_HISTORY_START = date(2023, 1, 1)
DEFAULT_CUTOFF = date(2025, 7, 1)

# Minimum number of historical months with sales required to forecast a salesperson.
MIN_ACTIVE_MONTHS = 12

# Monthly decay of the exponential weights used to estimate a salesperson's level.
_DECAY_FACTOR = 0.85

# Applied once per trailing month without sales, since the salesperson may have left.
_STILL_ACTIVE_PROBABILITY = 0.5


def monthly_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = DEFAULT_HISTORY_START,
    cutoff: date = DEFAULT_CUTOFF,
    horizon: int = 6,
) -> DataFrame:
    """Forecast `horizon` months starting with the `cutoff` month, training only on earlier months.

    ``actual_sales`` holds the sales recorded to date for each forecast month.
    """
    history_len = (
        (cutoff.year - history_start.year) * 12 + cutoff.month - history_start.month
    )
    lines = Models.open(spark, data_dir).silver(
        SALES, "employee_id", "order_date", "net_amount"
    )
    series = materialize(
        _build_monthly_series(lines, history_start, history_len, horizon)
    )
    seasonal_trend = _fit_seasonal_trend(series, history_len, horizon)

    weights = _DECAY_FACTOR ** np.arange(history_len)[::-1]
    level = _weighted_sum(col("history"), weights) / float(
        weights @ seasonal_trend[:history_len]
    )
    p_active = F.pow(lit(_STILL_ACTIVE_PROBABILITY), history_len - 1 - col("last_step"))
    forecast_months = series.select(
        "employee_id",
        "sales",
        (level * p_active).alias("level"),
        posexplode(lit(seasonal_trend[history_len:])).alias("ahead", "pattern"),
    )
    step = col("ahead") + history_len
    return forecast_months.select(
        "employee_id",
        *year_and_month(add_months(date_literal(history_start), step)),
        coalesce_zero(col("sales")[step]).alias("actual_sales"),
        (col("level") * col("pattern")).alias("forecast_sales"),
    )


def _build_monthly_series(
    df: DataFrame, start: date, history_len: int, horizon: int
) -> DataFrame:
    """Return one row of monthly sales per salesperson with enough history.

    ``step`` is the zero-based month offset from `start`.
    """
    step = col("step")
    history_step = when(step < history_len, step)
    history = transform(
        sequence(lit(0), lit(history_len - 1)),
        lambda month: greatest(col("sales")[month].cast("double"), lit(0.0)),
    )
    return (
        df.withColumn("step", months_since(col("order_date"), start))
        .filter(
            is_filled(col("employee_id")) & step.between(0, history_len + horizon - 1)
        )
        .groupBy("employee_id", step)
        .agg(total("net_amount").alias("amount"))
        .groupBy("employee_id")
        .agg(
            map_from_entries(collect_list(struct(step, "amount"))).alias("sales"),
            count(history_step).alias("active_months"),
            F.max(history_step).alias("last_step"),
        )
        .filter(col("active_months") >= MIN_ACTIVE_MONTHS)
        .withColumn("history", history)
    )


def _fit_seasonal_trend(
    series: DataFrame, history_len: int, horizon: int
) -> np.ndarray:
    """Return seasonality times trend for every step, fitted to mean normalized sales.

    Only months with sales are used. Normalizing by each salesperson's mean weights high- and
    low-volume sellers equally.
    """
    months_with_sales = size(F.filter("history", lambda amount: amount > 0))
    mean = try_divide(
        _weighted_sum(col("history"), np.ones(history_len)), months_with_sales
    )
    # Decimal sums are order-independent, which keeps forecasts exactly reproducible.
    ratio_to_mean = (col("amount") / col("mean")).cast("decimal(18,9)")
    ratios = sorted(
        series.select(mean.alias("mean"), posexplode("history").alias("step", "amount"))
        .filter("amount > 0")
        .groupBy("step")
        .agg(avg(ratio_to_mean).cast("double").alias("share"))
        .filter("share > 0")
        .collect()
    )
    steps = np.arange(history_len + horizon)
    design = np.column_stack([np.eye(12)[steps % 12], (steps - history_len / 2) / 12])
    train_design = design[[row.step for row in ratios]]
    coefs, *_ = np.linalg.lstsq(
        train_design, np.log([row.share for row in ratios]), rcond=None
    )
    return np.exp(design @ coefs)


def _weighted_sum(values: Column, weights: np.ndarray) -> Column:
    products = zip_with(values, lit(weights), lambda value, weight: value * weight)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
