"""Product reports: margins, returns and promotions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyhouse.functions.casts import is_filled
from tallyhouse.functions.money import extended_price, coalesce_zero, safe_divide, total
from tallyhouse.operators.history import END, START
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.periods import point_in_time_join
from tallyhouse.plans.models import Models
from tallyhouse.reports.lines import repartition_by_order, read_lines_in_calendar
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.specs import CUSTOMERS, PRODUCTS, PROMOTIONS, RETURNS, SALES
from tallyhouse.storage.scratch import materialize

# Wildcard value for a promotion's channel, region or product list.
ALL_LABEL = "ALL"


def category_margin_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin by fiscal year, product category and customer type.

    Amounts include only lines with a non-null net amount, quantity and unit cost.
    """
    models = Models.open(spark, data_dir)
    dimensions = [
        models.silver(PRODUCTS, "product_id", "category", "cost_price"),
        models.silver(CUSTOMERS, "customer_id", "customer_type"),
    ]
    lines = read_lines_in_calendar(
        models, "product_id", "customer_id", "quantity", "net_amount"
    )
    for dimension in run_in_parallel(spark, materialize, dimensions):
        lines = lookup_join(
            lines, dimension, dimension.columns[:1], traffic=models.traffic(SALES)
        )

    net = col("net_amount")
    cost = col("cost_amount")
    quantity = col("quantity")
    unit_cost = col("cost_price")
    is_costed = net.isNotNull() & quantity.isNotNull() & unit_cost.isNotNull()
    totals = lines.groupBy("fiscal_year", "category", "customer_type").agg(
        count("*").alias("line_count"),
        count_if(is_costed).alias("costed_lines"),
        total(when(is_costed, net)).alias("net_amount"),
        total(when(is_costed, extended_price(quantity, unit_cost))).alias(
            "cost_amount"
        ),
    )
    return totals.withColumns(
        {"margin_amount": net - cost, "margin_rate": safe_divide(net - cost, net)}
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sold and returned quantities, return rate and top return reason."""
    models = Models.open(spark, data_dir)
    lines = models.silver(SALES, "product_id", "quantity")
    sales = lines.groupBy("product_id").agg(total("quantity").alias("sold"))
    returns_by_reason = (
        models.silver(RETURNS)
        .groupBy("product_id", col("return_reason").alias("reason"))
        .agg(count("*").alias("returns"), F.sum("return_quantity").alias("returned"))
    )
    reason_sort_key = when(is_filled(col("reason")), struct(-col("returns"), "reason"))
    returns = returns_by_reason.groupBy("product_id").agg(
        total("returned").alias("returned"),
        F.sum("returns").alias("returns"),
        F.min(reason_sort_key)["reason"].alias("top_reason"),
    )
    products = models.silver(PRODUCTS, "product_id", "product_name", "category")
    sold_qty = coalesce_zero("sold")
    returned_qty = coalesce_zero("returned")
    return (
        products.join(sales, "product_id", "left")
        .join(returns, "product_id", "left")
        .select(
            *products.columns,
            sold_qty.alias("sold_quantity"),
            returned_qty.alias("returned_quantity"),
            coalesce_zero("returns").alias("return_count"),
            when(sold_qty > 0, safe_divide(returned_qty, sold_qty)).alias(
                "return_rate"
            ),
            "top_reason",
        )
    )


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate eligible sales per promotion, alongside its budget and cost.

    A line counts once for every promotion it qualifies for. The join keys are month, product,
    channel and region. The last three are exploded into the line's own value and the wildcard, so
    each line only joins to promotions that target it.
    """
    models = Models.open(spark, data_dir)
    promotions = models.silver(PROMOTIONS)
    entries = split("applicable_products", "[,;]")
    products = array_distinct(transform(entries, lambda entry: trim(entry)))
    product_keys = when(
        array_contains(products, ALL_LABEL), lit([ALL_LABEL])
    ).otherwise(products)
    promotion_rules = promotions.select(
        "promotion_id",
        "target_channel",
        "target_region",
        "min_order_quantity",
        col("start_date").alias(START),
        col("end_date").alias(END),
        explode(product_keys).alias("listing"),
    ).filter(col(END).isNotNull())

    join_keys = {
        "listing": "product_id",
        "target_channel": "channel",
        "target_region": "region",
    }

    def with_wildcards(lines: DataFrame) -> DataFrame:
        for join_key, source_column in join_keys.items():
            key_values = array_distinct(array(source_column, lit(ALL_LABEL)))
            lines = lines.withColumn(join_key, explode(key_values))
        return lines

    amount_columns = ["net_amount", "discount_amount"]
    eligibility_columns = ["order_date", "channel", "region", "quantity"]
    lines = with_wildcards(
        models.silver(SALES, *SALES.key, *eligibility_columns, *amount_columns)
    )
    traffic = with_wildcards(models.traffic(SALES))
    min_quantity = col("min_order_quantity")
    eligible_lines = point_in_time_join(
        lines,
        promotion_rules,
        list(join_keys),
        "order_date",
        "inner",
        traffic,
        all_crowded=True,
    ).filter(min_quantity.isNull() | (min_quantity <= col("quantity")))
    sales = (
        repartition_by_order(models, eligible_lines)
        .groupBy("promotion_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            *[total(name).alias(name) for name in amount_columns],
        )
    )
    return promotions.join(sales, "promotion_id", "left").select(
        "promotion_id",
        "program_name",
        "budget_vnd",
        "actual_cost_vnd",
        *[coalesce_zero(name).alias(name) for name in sales.columns[1:]],
    )
