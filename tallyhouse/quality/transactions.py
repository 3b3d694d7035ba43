"""Check sales, orders and returns for consistency, referential integrity and calendar coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    lit,
    month,
    quarter,
    struct,
    when,
    year,
)

from tallyhouse.functions.casts import read_spreadsheet_date
from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.logic import any_of
from tallyhouse.functions.money import TOTAL, coalesce_zero, percentage, total
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.plans.marts import is_on_time
from tallyhouse.plans.models import Models
from tallyhouse.plans.silver import PARSERS, parse_valid_rows
from tallyhouse.sources.specs import DISTRIBUTOR_ORDERS, RETURNS, SALES, Kind, Source
from tallyhouse.storage.scratch import materialize

BUSINESS_DATES = {
    SALES: "order_date",
    DISTRIBUTOR_ORDERS: "order_date",
    RETURNS: "return_date",
}

# Source values are rounded, so differences up to this size are not reported as mismatches.
TOLERANCE = "0.1"


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undated and out-of-range transactions, and the calendar days each table covers."""
    models = Models.open(spark, data_dir)
    day, calendar = col("day"), models.calendar

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("count"))))

    def summarize_coverage(source: Source) -> DataFrame:
        daily_counts = (
            models.silver(source, BUSINESS_DATES[source])
            .toDF("day")
            .groupBy(day)
            .count()
        )
        return daily_counts.agg(
            lit(source.silver_name).alias("table_name"),
            coalesce_zero(F.sum("count")).alias("row_count"),
            count_rows_where(day.isNull()).alias("undated_rows"),
            count_rows_where(day < date_literal(calendar.start)).alias("rows_before"),
            count_rows_where(day > date_literal(calendar.end)).alias("rows_after"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            count_if(calendar.holds(day)).alias("days_covered"),
        )

    return union_all(map(summarize_coverage, BUSINESS_DATES))


def source_arithmetic_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net amounts, fill rates and date parts that differ from their recomputed values."""
    models = Models.open(spark, data_dir)
    expectations = {
        SALES: {
            "net_amount": col("gross_amount") - col("discount_amount"),
            "order_month": month("order_date"),
            "order_quarter": quarter("order_date"),
            "order_year": year("order_date"),
        },
        DISTRIBUTOR_ORDERS: {
            "fill_rate_pct": percentage(
                col("qty_delivered"), col("qty_ordered"), places=4
            ),
            "order_month": month("order_date"),
            "order_quarter": quarter("order_date"),
        },
        RETURNS: {"return_month": month("return_date")},
    }

    def find_mismatches(source: Source) -> DataFrame:
        comparisons = [
            struct(
                lit(name).alias("column_name"),
                col(name).cast(TOTAL).alias("stated"),
                expected.cast(TOTAL).alias("expected"),
            )
            for name, expected in expectations[source].items()
        ]
        # Nearly all records match exactly, so filter them out before unpivoting.
        has_mismatch = any_of(
            col(name) != value for name, value in expectations[source].items()
        )
        return (
            models.silver(source)
            .filter(has_mismatch)
            .select(
                lit(source.silver_name).alias("table_name"),
                col(source.key[0]).alias("record_id"),
                (col("product_id") if source is SALES else lit("")).alias("product_id"),
                inline(array(*comparisons)),
            )
        )

    abs_diff = F.abs(col("stated") - col("expected"))
    return union_all(map(find_mismatches, expectations)).filter(
        abs_diff > lit(TOLERANCE).cast(TOTAL)
    )


def return_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each return against its original sales line."""
    models = Models.open(spark, data_dir)
    line_key = list(SALES.key)
    columns = [
        "return_id",
        "original_order_id",
        "product_id",
        "return_date",
        "return_quantity",
    ]
    # No sales line has an empty product id, so a return without a product matches only its order.
    returns = models.silver(RETURNS, *columns).fillna({"product_id": ""})
    returns = returns.withColumnRenamed("original_order_id", "order_id")
    orders = (
        models.silver(SALES, "order_id").distinct().withColumn("known_order", lit(True))
    )
    returned_lines = materialize(
        returns.groupBy(*line_key)
        .agg(total("return_quantity").alias("returned_total"))
        .join(
            models.silver(SALES, *line_key, "order_date", "quantity"), line_key, "left"
        )
        .join(orders, "order_id")
    )
    has_sales_line = col("order_date").isNotNull()
    days_to_return = datediff("return_date", "order_date")
    verdict = (
        when(col("known_order").isNull(), "unknown_order")
        .when(~has_sales_line, "product_not_in_order")
        .when(days_to_return < 0, "before_order")
        .when(col("returned_total") > col("quantity"), "over_returned")
        .otherwise("ok")
    )
    return lookup_join(returns, returned_lines, line_key).select(
        "return_id",
        "order_date",
        col("quantity").alias("sold_quantity"),
        days_to_return.alias("days_to_return"),
        when(has_sales_line, col("returned_total")).alias("returned_total"),
        verdict.alias("verdict"),
    )


def recover_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Excel serial and day-first dates in distributor orders and validate on-time flags."""
    source = DISTRIBUTOR_ORDERS
    bronze = Models.open(spark, data_dir).bronze(source)
    parsed_orders = parse_valid_rows(
        bronze, source, {**PARSERS, Kind.DATE: read_spreadsheet_date}
    )
    days_late = datediff("actual_delivery_date", "expected_delivery_date")
    return latest_per_key(parsed_orders, source.key, source.load_order).select(
        "order_id",
        "order_date",
        "expected_delivery_date",
        "actual_delivery_date",
        days_late.alias("days_late"),
        is_on_time().alias("flagged_on_time"),
        (is_on_time() == (days_late <= 0)).alias("flag_agrees"),
    )
