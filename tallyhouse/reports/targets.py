"""Sales vs. target reports that supplement the sales mart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhouse.functions.casts import is_filled
from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.money import TOTAL, achievement_pct, coalesce_zero, total
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.latest import trim_order_columns
from tallyhouse.operators.numbering import rank_descending
from tallyhouse.plans.marts import with_employee_month, aggregate_monthly_sales
from tallyhouse.plans.models import Models
from tallyhouse.plans.silver import TARGET_KEY, VERSION_ORDER
from tallyhouse.sources.specs import RETURNS, SALES, TARGETS

# Only returns with this status are deducted from sales.
APPROVED = "Approved"

_KEY = list(TARGET_KEY)


def sales_vs_plan_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales with the latest plan version effective at any point in that month.

    Unlike the sales mart, this falls back to an older plan when a revision has expired.
    """
    models = Models.open(spark, data_dir)
    month = struct("year", "month")
    start = col("effective_from")
    end = col("effective_to")
    has_started = start.isNotNull() & (struct(*year_and_month(start)) <= month)
    not_expired = end.isNull() | (struct(*year_and_month(end)) >= month)
    version = struct(
        *trim_order_columns(VERSION_ORDER, ["plan_version", "target_revenue"])
    )
    plans = (
        models.silver(TARGETS)
        .groupBy(*_KEY)
        .agg(
            F.max(when(has_started & not_expired, version)).alias("in_force"),
            F.max(version)["target_revenue"].alias("latest_target"),
        )
    )
    achievement = achievement_pct(col("actual_sales"), col("in_force.target_revenue"))
    return (
        _monthly_sales(models)
        .join(plans, _KEY, "left")
        .select(
            *_KEY,
            "actual_sales",
            "in_force.plan_version",
            "in_force.target_revenue",
            achievement.alias("achievement_pct"),
            "latest_target",
        )
    )


def full_target_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue, quantity and new customers with targets, including months without sales.

    Each new customer is counted once and attributed to the employee on their first sales line.
    """
    models = Models.open(spark, data_dir)
    lines = models.silver(
        SALES,
        *SALES.key,
        "order_date",
        "customer_id",
        "employee_id",
        "quantity",
        "net_amount",
    )
    actuals = (
        with_employee_month(lines, "order_date")
        .groupBy(*_KEY)
        .agg(total("net_amount").alias("sales"), total("quantity").alias("quantity"))
    )
    first_purchases = (
        lines.filter(is_filled(col("customer_id")))
        .groupBy("customer_id")
        .agg(F.min(struct("order_date", *SALES.key, "employee_id")).alias("first"))
        .select("first.*")
    )
    new_customer_counts = (
        with_employee_month(first_purchases, "order_date").groupBy(*_KEY).count()
    )
    targets = models.latest_targets(
        "target_revenue", "target_quantity", "target_new_customers"
    )
    return (
        actuals.join(new_customer_counts, _KEY, "left")
        .join(targets, _KEY, "full")
        .select(
            *_KEY,
            coalesce_zero("sales").alias("actual_sales"),
            "target_revenue",
            coalesce_zero("quantity").alias("actual_quantity"),
            "target_quantity",
            coalesce_zero("count").alias("new_customers"),
            "target_new_customers",
        )
    )


def fiscal_ytd_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salesperson's fiscal year-to-date attainment, ranked within each month."""
    models = Models.open(spark, data_dir)
    fiscal_year = models.calendar.fiscal_year_of_month(col("year"), col("month"))
    employee_months = (
        _monthly_sales(models)
        .join(models.latest_targets("target_revenue"), _KEY, "full")
        .filter(col("month").between(1, 12))
        .withColumn("fiscal_year", fiscal_year)
    )
    ytd_window = Window.partitionBy("employee_id", "fiscal_year").orderBy(
        "year", "month"
    )
    attainment = employee_months.select(
        *_KEY,
        "fiscal_year",
        F.sum(coalesce_zero("actual_sales"))
        .over(ytd_window)
        .cast(TOTAL)
        .alias("ytd_sales"),
        F.sum(coalesce_zero("target_revenue"))
        .over(ytd_window)
        .cast(TOTAL)
        .alias("ytd_target"),
    ).withColumn(
        "ytd_achievement_pct", achievement_pct(col("ytd_sales"), col("ytd_target"))
    )
    return rank_descending(
        attainment, ["year", "month"], "ytd_achievement_pct", "month_rank"
    )


def sales_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly achievement net of approved returns, deducted in the month of the return."""
    models = Models.open(spark, data_dir)
    approved_returns = models.silver(RETURNS).filter(col("status") == APPROVED)
    monthly_returns = (
        with_employee_month(
            approved_returns.filter("return_date IS NOT NULL"), "return_date"
        )
        .groupBy(*_KEY)
        .agg(total("return_amount").alias("returned_amount"))
    )
    employee_months = (
        union_all([_monthly_sales(models), monthly_returns])
        .groupBy(*_KEY)
        .agg(
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("actual_sales", "returned_amount")
            ]
        )
    )
    return (
        employee_months.withColumn(
            "net_sales", col("actual_sales") - col("returned_amount")
        )
        .join(models.latest_targets("target_revenue"), _KEY, "left")
        .withColumn(
            "achievement_pct", achievement_pct(col("net_sales"), col("target_revenue"))
        )
    )


def _monthly_sales(models: Models) -> DataFrame:
    return aggregate_monthly_sales(
        models.silver(SALES, "employee_id", "order_date", "net_amount")
    )
