"""Customer reports: top customers, active customer counts and account groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    struct,
)

from tallyhouse.functions.casts import is_filled
from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.functions.text import extract_digits
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.models import Models
from tallyhouse.reports.lines import read_lines_in_calendar
from tallyhouse.sources.specs import CUSTOMERS
from tallyhouse.storage.scratch import materialize

# Customers that match on any of these columns (digits only) belong to the same account.
LINKING_COLUMNS = ("tax_code", "phone")


def top_customers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top customers by net sales per region and fiscal year, with their sales share."""
    models = Models.open(spark, data_dir)
    sales = (
        read_lines_in_calendar(models, "customer_id", "net_amount")
        .filter("net_amount IS NOT NULL")
        .groupBy("fiscal_year", "customer_id")
        .agg(total("net_amount").alias("net_amount"))
        .join(
            models.silver(CUSTOMERS, "customer_id", "customer_name", "region"),
            "customer_id",
        )
        .withColumn("market", struct("fiscal_year", "region"))
    )
    rank_window = Window.partitionBy("market").orderBy(
        desc("net_amount"), "customer_id"
    )
    top_n = sales.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top
    )
    market_totals = sales.groupBy("market").agg(
        F.sum("net_amount").alias("market_amount")
    )
    return top_n.join(market_totals, "market").select(
        "fiscal_year",
        "region",
        "place",
        "customer_id",
        "customer_name",
        "net_amount",
        safe_divide(col("net_amount"), col("market_amount")).alias("sales_share"),
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and fiscal year-to-date active customers per channel."""
    lines = read_lines_in_calendar(
        Models.open(spark, data_dir), "channel", "customer_id"
    )
    monthly_sketches = (
        lines.filter(is_filled(col("channel")) & is_filled(col("customer_id")))
        .groupBy("channel", "fiscal_year", *year_and_month("order_date"))
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("customer_id").alias("buyers"),
        )
    )
    ytd_window = Window.partitionBy("channel", "fiscal_year").orderBy("year", "month")
    ytd_sketch = hll_union_agg("buyers").over(ytd_window)
    return monthly_sketches.select(
        "channel",
        "year",
        "month",
        "line_count",
        hll_sketch_estimate("buyers").alias("active_customers"),
        hll_sketch_estimate(ytd_sketch).alias("fiscal_ytd_customers"),
    )


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into accounts: connected components over shared tax codes or phone numbers.

    The account id is the smallest customer id in the group. Codes without a non-zero digit are
    treated as placeholders and ignored.
    """
    identifiers = Models.open(spark, data_dir).silver(
        CUSTOMERS, "customer_id", *LINKING_COLUMNS
    )
    customers = materialize(identifiers.withColumnRenamed("customer_id", "node"))
    codes = (
        customers.unpivot("node", list(LINKING_COLUMNS), "kind", "code")
        .filter(col("code").rlike("[1-9]"))
        .withColumn("code", extract_digits(col("code")))
    )
    # Linking customers to one hub node per code gives the same components as linking all pairs.
    code_stats = codes.groupBy("kind", "code").agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    hubs = materialize(code_stats.filter("holders > 1").drop("holders"))
    edges = lookup_join(codes, hubs, ["kind", "code"], "inner").filter("node != other")
    components = materialize(connected_components(edges.select("node", "other")))
    accounts = components.groupBy("component").agg(
        F.min("node").alias("account_id"), count("*").alias("account_size")
    )
    return customers.join(
        lookup_join(components, accounts, ["component"]), "node", "left"
    ).select(
        col("node").alias("customer_id"),
        coalesce("account_id", "node").alias("account_id"),
        coalesce("account_size", lit(1)).alias("account_size"),
    )
