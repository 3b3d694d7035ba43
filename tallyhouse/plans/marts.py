"""The two dashboard marts. Both aggregate before joining to avoid join key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.money import achievement_pct, safe_divide, total, variance_abs
from tallyhouse.functions.text import truthy_flag
from tallyhouse.plans.silver import TARGET_KEY

# The values of ontime_delivery that count as on time. All others, and null, count as late.
ON_TIME_VALUES = ("Y", "true", "True", "1")

DISTRIBUTOR_COLUMNS = ("distributor_id", "distributor_name", "tier", "channel")


def with_employee_month(df: DataFrame, date_column: str) -> DataFrame:
    """Keep rows with an employee id and add ``year`` and ``month`` from `date_column`."""
    return df.filter(col("employee_id").isNotNull()).select(
        "*", *year_and_month(date_column)
    )


def aggregate_monthly_sales(lines: DataFrame) -> DataFrame:
    """Sum ``actual_sales`` per employee and month over all statuses, without netting returns."""
    grouped = with_employee_month(lines, "order_date").groupBy(*TARGET_KEY)
    return grouped.agg(total("net_amount").alias("actual_sales"))


def compare_sales_to_target(lines: DataFrame, latest_targets: DataFrame) -> DataFrame:
    """Left join monthly sales to the latest targets. Targets without sales are omitted."""
    targets = latest_targets.select(*TARGET_KEY, "target_revenue")
    return (
        aggregate_monthly_sales(lines)
        .join(targets, list(TARGET_KEY), "left")
        .select(*target_comparison_columns())
    )


def target_comparison_columns() -> list[Column | str]:
    """Return the sales mart columns, derived from ``actual_sales`` and ``target_revenue``."""
    actual = col("actual_sales")
    target = col("target_revenue")
    return [
        *TARGET_KEY,
        actual,
        target,
        variance_abs(actual, target).alias("variance_abs"),
        achievement_pct(actual, target).alias("achievement_pct"),
    ]


def distributor_performance(orders: DataFrame, distributors: DataFrame) -> DataFrame:
    """Compute service level metrics for each known distributor that has orders."""
    measures = orders.groupBy("distributor_id").agg(*service_level_aggregates())
    return distributors.select(*DISTRIBUTOR_COLUMNS).join(measures, "distributor_id")


def service_level_aggregates() -> list[Column]:
    """Return aggregate expressions for distributor orders. The fill rate is an unweighted mean."""
    return [
        count("*").alias("order_count"),
        total("gross_amount").alias("total_gross_amount"),
        total("delivered_amount").alias("total_delivered_amount"),
        safe_divide(F.sum("fill_rate_pct"), count("fill_rate_pct")).alias(
            "avg_fill_rate_pct"
        ),
        safe_divide(count_if(is_on_time()), count("*")).alias("ontime_rate"),
    ]


def is_on_time() -> Column:
    """Return whether the source flags a distributor order as delivered on time."""
    return truthy_flag(col("ontime_delivery"), ON_TIME_VALUES)
