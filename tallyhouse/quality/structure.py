"""Detail reports for the table checks: duplicate keys, orphans and history anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    greatest,
    inline,
    lead,
    least,
    lit,
    stack,
    struct,
    when,
)

from tallyhouse.functions.casts import is_filled
from tallyhouse.functions.dates import OPEN_END_DATE, date_literal
from tallyhouse.functions.money import total
from tallyhouse.operators.checks import null_rows, repeated_keys
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.history import CURRENT, END, START
from tallyhouse.operators.periods import point_in_time_join
from tallyhouse.plans.dimensions import filter_dated_versions
from tallyhouse.plans.models import Models
from tallyhouse.sources.specs import EMPLOYEES, TERRITORIES

_SALES_DIMENSIONS = ("customer", "product", "employee")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the two Silver tables that retain rows from every load."""
    models = Models.open(spark, data_dir)
    keys_by_source = {
        EMPLOYEES: ("employee_id", "version"),
        TERRITORIES: ("territory_id",),
    }
    reports = [
        repeated_keys(models.silver(source, *key_columns), key_columns)
        .withColumnRenamed(key_columns[0], "key_id")
        .select(lit(source.silver_name).alias("table_name"), "*")
        for source, key_columns in keys_by_source.items()
    ]
    return union_all(reports).fillna({"version": ""})


def fact_sales_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report natural ids with no dimension match, with the reason and the affected sales."""
    models = Models.open(spark, data_dir)
    sales_lines = models.sales_fact("net_amount")
    orphans = null_rows(sales_lines, [f"{name}_sk" for name in _SALES_DIMENSIONS])
    foreign_keys = [
        struct(
            lit(name).alias("dimension"),
            coalesce(f"{name}_id", lit("")).alias("natural_id"),
            col(f"{name}_sk").isNull().alias("unmatched"),
        )
        for name in _SALES_DIMENSIONS
    ]
    unmatched = (
        orphans.select(inline(array(*foreign_keys)), "date_key", "net_amount")
        .filter("unmatched")
        .groupBy("dimension", "natural_id")
        .agg(
            count("*").alias("line_count"),
            total("net_amount").alias("net_amount"),
            F.min("date_key").alias("first_date"),
            F.max("date_key").alias("last_date"),
        )
    )
    employee_ids = (
        filter_dated_versions(models.silver(EMPLOYEES)).select("employee_id").distinct()
    )
    join_condition = (col("dimension") == "employee") & (
        col("natural_id") == col("employee_id")
    )
    reason = (
        when(col("natural_id") == "", "blank")
        .when(col("employee_id").isNotNull(), "out_of_period")
        .otherwise("unknown")
    )
    return unmatched.join(employee_ids, join_condition, "left").select(
        "dimension", "natural_id", reason.alias("reason"), *unmatched.columns[2:]
    )


def multi_version_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current flags, empty periods and region changes for each multi-version employee."""
    versions = Models.open(spark, data_dir).read("dim_employees")
    # Surrogate keys are consecutive, so a self-join finds the previous row without a window.
    previous_versions = versions.select(
        (col("employee_sk") + 1).alias("employee_sk"),
        struct("employee_id", "region").alias("previous"),
    )
    same_employee = col("previous.employee_id") == col("employee_id")
    region_changed = same_employee & ~col("previous.region").eqNullSafe(col("region"))
    return (
        versions.join(previous_versions, "employee_sk", "left")
        .groupBy("employee_id")
        .agg(
            count("*").alias("version_count"),
            count_if(CURRENT).alias("current_count"),
            count_if(col(END) < col(START)).alias("empty_periods"),
            count_if(region_changed).alias("region_changes"),
            F.max(when(col(CURRENT), col("region"))).alias("current_region"),
        )
        .filter("version_count > 1")
    )


def territory_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a customer is assigned to two salespeople at once.

    Two periods overlap if and only if one contains the other's start date, so a point-in-time join
    on each start date finds all overlaps without pairing non-overlapping assignments.
    """
    assignments = _assignment_periods(Models.open(spark, data_dir)).distinct()
    # The join can fan out heavily, so use more partitions than the input size alone suggests.
    starts = assignments.toDF(
        "customer_id", "newcomer", "overlap_from", "newcomer_until"
    )
    starts = starts.repartition(spark.sparkContext.defaultParallelism, *starts.columns)
    # Among a salesperson's periods with the same end date, the longest covers all their overlaps.
    longest_periods = assignments.groupBy("customer_id", "employee_id", END).agg(
        F.min(START).alias(START)
    )
    return (
        point_in_time_join(
            starts, longest_periods, "customer_id", "overlap_from", "inner"
        )
        .filter("newcomer != employee_id")
        .select(
            "customer_id",
            least("newcomer", "employee_id").alias("employee_a"),
            greatest("newcomer", "employee_id").alias("employee_b"),
            "overlap_from",
            least("newcomer_until", END).alias("overlap_to"),
        )
        .distinct()
    )


def contested_customer_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a customer has multiple salespeople, with their count.

    `territory_overlaps` lists every pair, so its output grows quadratically with a customer's
    assignments. This report has at most one row per customer and day.
    """
    boundaries = stack(lit(2), START, lit(1), date_add(END, 1), lit(-1)).alias(
        "day", "change"
    )
    change, day = col("change"), col("day")
    active_count = F.sum(change).over(
        Window.partitionBy("customer_id", "employee_id").orderBy(day)
    )
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    return (
        _assignment_periods(Models.open(spark, data_dir))
        .select("customer_id", "employee_id", boundaries)
        .groupBy("customer_id", "employee_id", day)
        .agg(F.sum(change).alias("change"))
        .withColumn(
            "joins_or_leaves",
            (active_count > 0).cast("int") - (active_count > change).cast("int"),
        )
        .groupBy("customer_id", day)
        .agg(F.sum("joins_or_leaves").alias("change"))
        .filter(change != 0)
        .select(
            "customer_id",
            day.alias("contested_from"),
            date_sub(lead(day).over(customer_window), 1).alias("contested_to"),
            F.sum(change).over(customer_window).alias("employee_count"),
        )
        .filter("employee_count > 1")
    )


def _assignment_periods(models: Models) -> DataFrame:
    """Return customer-to-salesperson assignment periods that last at least one day."""
    return (
        models.silver(TERRITORIES)
        .filter(is_filled(col("customer_id")) & is_filled(col("employee_id")))
        .select(
            "customer_id",
            "employee_id",
            col("effective_date").alias(START),
            coalesce("expiry_date", date_literal(OPEN_END_DATE)).alias(END),
        )
        .filter(col(START) <= col(END))
    )
