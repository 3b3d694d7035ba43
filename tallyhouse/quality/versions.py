"""Data quality checks for plan versioning and sales target coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct

from tallyhouse.functions.money import TOTAL
from tallyhouse.operators.latest import trim_order_columns
from tallyhouse.plans.marts import with_employee_month
from tallyhouse.plans.models import Models
from tallyhouse.plans.silver import TARGET_KEY, VERSION_ORDER
from tallyhouse.sources.specs import SALES, TARGETS


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers with a missing or zero target, and targets without sales, per month."""
    models = Models.open(spark, data_dir)
    lines = with_employee_month(
        models.silver(SALES, "employee_id", "order_date"), "order_date"
    )
    sales_keys = lines.select(*TARGET_KEY).distinct().withColumn("sold", lit(True))
    targets = models.latest_targets("target_revenue").withColumn("planned", lit(True))
    has_sales = col("sold").isNotNull()
    revenue = col("target_revenue")
    return (
        sales_keys.join(targets, list(TARGET_KEY), "full")
        .groupBy("year", "month")
        .agg(
            count_if(has_sales).alias("mart_rows"),
            count_if(has_sales & revenue.isNull()).alias("missing_target"),
            count_if(has_sales & (revenue == 0)).alias("zero_target"),
            count("planned").alias("latest_targets"),
            count_if(~has_sales).alias("targets_without_sales"),
        )
    )


def top_version_counts(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the employee-months with the most loaded plan versions."""
    targets = Models.open(spark, data_dir).silver(TARGETS, *TARGET_KEY)
    counts = targets.groupBy(*TARGET_KEY).agg(count("*").alias("version_count"))
    return counts.orderBy(desc("version_count"), *TARGET_KEY).limit(top)


def plan_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and latest dated versions of each revised revenue target.

    ``ambiguous`` flags months where versions tied on the latest dates have conflicting targets.
    """
    versions = (
        Models.open(spark, data_dir)
        .silver(TARGETS)
        .filter("effective_from IS NOT NULL")
    )
    revenue = col("target_revenue")
    version = struct(
        *trim_order_columns(VERSION_ORDER, ["plan_version", "target_revenue"])
    )
    latest_max, negated_latest_min = (
        F.max(struct("effective_from", "version_date", amount.alias("amount")))[
            "amount"
        ]
        for amount in (revenue, -revenue)
    )
    employee_months = versions.groupBy(*TARGET_KEY).agg(
        F.min(version).alias("first"),
        F.max(version).alias("latest"),
        (F.min(revenue) < F.max(revenue)).alias("revised"),
        (~latest_max.eqNullSafe(-negated_latest_min)).alias("ambiguous"),
    )
    first_target = col("first.target_revenue")
    latest_target = col("latest.target_revenue")
    return employee_months.filter("revised").select(
        *TARGET_KEY,
        col("first.plan_version").alias("first_version"),
        first_target.alias("first_target"),
        col("latest.plan_version").alias("latest_version"),
        latest_target.alias("latest_target"),
        (latest_target - first_target).cast(TOTAL).alias("target_change"),
        "ambiguous",
    )
