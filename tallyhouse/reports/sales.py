"""Sales reports by organisation, geography and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lag,
    percentile_approx,
    posexplode,
    when,
)

from tallyhouse.functions.casts import is_filled
from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.logic import any_of
from tallyhouse.functions.money import TOTAL, coalesce_zero, total
from tallyhouse.operators.history import END, START
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.periods import point_in_time_join, resolve_overlaps
from tallyhouse.plans.dimensions import build_employee_periods
from tallyhouse.plans.models import Models
from tallyhouse.reports.lines import repartition_by_order, read_lines_in_calendar
from tallyhouse.sources.specs import EMPLOYEES, SALES, TERRITORIES
from tallyhouse.storage.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def sales_by_team_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by each salesperson's region and team as of the order date."""
    models = Models.open(spark, data_dir)
    lines = models.silver(SALES, "employee_id", "order_date", "net_amount")
    teams = build_employee_periods(models.silver(EMPLOYEES)).select(
        "employee_id", "region", "team", START, END
    )
    traffic = models.traffic(SALES)
    return (
        point_in_time_join(lines, teams, "employee_id", "order_date", "inner", traffic)
        .groupBy("region", "team", *year_and_month("order_date"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("employee_id").alias("employee_count"),
            total("net_amount").alias("net_amount"),
        )
    )


def territory_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by customer territory and count lines not sold by its owner.

    Territories are resolved as of the order date. If assignments overlap, the latest effective
    date takes precedence. Unassigned lines are grouped under an empty territory id.
    """
    models = Models.open(spark, data_dir)
    priority = ["effective_date", "_ingested_at", "territory_id", "owner_id"]
    assignments = (
        models.silver(TERRITORIES)
        .filter(is_filled(col("customer_id")))
        .withColumnsRenamed({"employee_id": "owner_id", "expiry_date": END})
        .select("customer_id", col("effective_date").alias(START), END, *priority)
    )
    periods = resolve_overlaps(assignments, "customer_id", priority).drop(*priority[:2])
    lines = models.silver(
        SALES, "customer_id", "employee_id", "order_date", "net_amount"
    )
    return (
        point_in_time_join(
            lines, periods, "customer_id", "order_date", traffic=models.traffic(SALES)
        )
        .fillna({"territory_id": ""})
        .groupBy("territory_id", *year_and_month("order_date"))
        .agg(
            count("*").alias("line_count"),
            total("net_amount").alias("net_amount"),
            count_if(col("employee_id") != col("owner_id")).alias("other_seller_lines"),
        )
    )


def sales_fiscal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by fiscal year, region and channel, with subtotals.

    ``depth`` is the number of columns a row is grouped by, which distinguishes a subtotal from a
    null region or channel.
    """
    levels = ["fiscal_year", "region", "channel"]
    amount_columns = ["gross_amount", "discount_amount", "net_amount"]
    models = Models.open(spark, data_dir)
    lines = repartition_by_order(
        models,
        read_lines_in_calendar(
            models, "order_id", "region", "channel", *amount_columns
        ),
    )
    # Rollup replicates its input once per depth, so pre-aggregate at the finest grain. Flagging
    # only an order's first line per group at each depth makes the distinct order counts additive.
    order_window = Window.partitionBy("order_id").orderBy(*levels)
    changes = [
        ~lag(name).over(order_window).eqNullSafe(col(name))
        for name in ["order_id", *levels]
    ]
    first_line_flags = {
        f"firsts_{depth}": any_of(changes[: depth + 1]) for depth in range(len(changes))
    }
    pre_aggregated = (
        lines.withColumns(first_line_flags)
        .groupBy(*levels)
        .agg(
            count("*").alias("lines"),
            *[count_if(name).alias(name) for name in first_line_flags],
            *[F.sum(name).alias(name) for name in amount_columns],
        )
    )
    totals = pre_aggregated.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("lines").alias("line_count"),
        array(*map(F.sum, first_line_flags)).alias("orders"),
        *[total(name).alias(name) for name in amount_columns],
    )
    order_count = coalesce_zero(get("orders", "depth")).alias("order_count")
    return totals.select("depth", *levels, "line_count", order_count, *amount_columns)


def sales_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sales to the date dimension for slicing by week, weekday or fiscal year."""
    models = Models.open(spark, data_dir)
    daily_sales = (
        read_lines_in_calendar(models, "net_amount")
        .groupBy(col("order_date").alias("date_key"))
        .agg(count("*").alias("line_count"), total("net_amount").alias("net_amount"))
    )
    days = models.read("dim_date").join(daily_sales, "date_key", "left")
    return days.withColumns(
        {name: coalesce_zero(name) for name in ("line_count", "net_amount")}
    )


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily sales series per province, with running totals and a 52-week lag."""
    models = Models.open(spark, data_dir)
    lines = read_lines_in_calendar(models, "province", "net_amount")
    daily_sales = materialize(
        lines.filter(is_filled(col("province")))
        .groupBy("province", col("order_date").alias("date_key"))
        .agg(count("*").alias("line_count"), F.sum("net_amount").alias("net_amount"))
    )
    date_spine = (
        daily_sales.select("province")
        .distinct()
        .withColumn("date_key", models.calendar.days())
    )
    net = coalesce_zero("net_amount").cast(TOTAL)
    daily_window = Window.partitionBy("province").orderBy("date_key")
    ytd_window = daily_window.partitionBy(
        "province", models.calendar.fiscal_year(col("date_key"))
    )
    return date_spine.join(daily_sales, ["province", "date_key"], "left").select(
        "province",
        "date_key",
        coalesce_zero("line_count").alias("line_count"),
        net.alias("net_amount"),
        F.sum(net).over(daily_window.rowsBetween(-27, 0)).alias("net_28_days"),
        F.sum(net).over(ytd_window).alias("net_fiscal_ytd"),
        lag(net, 52 * 7).over(daily_window).alias("net_year_ago"),
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per channel and fiscal year; each is an observed value."""
    group_keys = ["channel", "fiscal_year"]
    models = Models.open(spark, data_dir)
    lines = repartition_by_order(
        models, read_lines_in_calendar(models, "channel", "order_id", "net_amount")
    )
    orders = materialize(
        lines.filter(is_filled(col("channel")) & col("net_amount").isNotNull())
        .groupBy(*group_keys, "order_id")
        .agg(total("net_amount").alias("value"))
        .drop("order_id")
    ).withColumn("as_double", col("value").cast("double"))
    estimates = percentile_approx(
        "as_double", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = (
        orders.groupBy(*group_keys)
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
        .select(
            *group_keys,
            "order_count",
            posexplode("estimates").alias("quantile", "as_double"),
        )
    )
    # The sketch uses doubles, which can lose precision, so join back to recover the exact amounts.
    exact_values = [
        F.min(when(col("quantile") == index, col("value"))).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    matches = lookup_join(
        orders, materialize(quantiles), [*group_keys, "as_double"], "inner"
    )
    return matches.groupBy(*group_keys, "order_count").agg(*exact_values)
