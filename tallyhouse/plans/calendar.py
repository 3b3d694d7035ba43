"""Jobs that configure the warehouse calendar. Later reports and rebuilds use the stored one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, year

from tallyhouse.functions.dates import Calendar
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.models import Models
from tallyhouse.quality.checks import CHECKS, date_coverage_check, record_checks
from tallyhouse.sources.specs import DISTRIBUTOR_ORDERS, RETURNS, SALES
from tallyhouse.storage.scratch import materialize

_COUNT_COLUMNS = ("line_count", "distributor_order_count", "return_count")


def dim_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = Calendar.start,
    end: date = Calendar.end,
    fiscal_start_month: int = Calendar.fiscal_start_month,
) -> DataFrame:
    """Overwrite the date dimension with the dates from `start` to `end`, and return it."""
    models = Models.for_rebuild(spark, data_dir, warehouse_dir)
    dates = models.set_calendar(Calendar(start, end, fiscal_start_month))
    record_checks(models, "dim_date")
    return dates


def rebuild_fiscal_calendar(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
    fiscal_start_month: int = 4,
) -> DataFrame:
    """Rebuild the calendar to cover the transactions; return dates and totals per fiscal year.

    An omitted `start` or `end` defaults to that of the standard calendar, extended by whole years
    to cover every dated sale, distributor order and return. Dates outside the final range are
    recorded as a failed check.
    """
    models = Models.for_rebuild(spark, data_dir, warehouse_dir)
    daily_activity = materialize(_aggregate_daily_activity(models))
    first_year, last_year = daily_activity.agg(
        least(F.min(year("date_key")), lit(Calendar.start.year)),
        greatest(F.max(year("date_key")), lit(Calendar.end.year)),
    ).first()
    start = start or date(first_year, 1, 1)
    end = end or date(last_year, 12, 31)
    dates = models.set_calendar(Calendar(start, end, fiscal_start_month))
    record_checks(
        models, "dim_date", [*CHECKS["dim_date"], date_coverage_check(daily_activity)]
    )
    return (
        dates.join(daily_activity, "date_key", "left")
        .groupBy("fiscal_year")
        .agg(
            F.min("date_key").alias("first_day"),
            F.max("date_key").alias("last_day"),
            count("*").alias("day_count"),
            *[coalesce_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS],
            coalesce_zero(total("net_amount")).alias("net_amount"),
        )
    )


def _aggregate_daily_activity(models: Models) -> DataFrame:
    source_dfs = [
        models.silver(SALES, "order_date", "net_amount").toDF("date_key", "net_amount"),
        models.silver(DISTRIBUTOR_ORDERS, "order_date").toDF("date_key"),
        models.silver(RETURNS, "return_date").toDF("date_key"),
    ]
    counts = [count(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        union_all(
            df.withColumn(name, lit(1)) for df, name in zip(source_dfs, _COUNT_COLUMNS)
        )
        .filter(col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(*counts, total("net_amount").alias("net_amount"))
    )
