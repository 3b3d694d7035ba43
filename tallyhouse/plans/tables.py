"""Jobs that rebuild a single Silver or Gold table.

Each job derives its table from Bronze, overwrites it in `warehouse_dir`, runs its data quality
checks and returns the stored result. Rebuilding can change surrogate keys, so the sales fact and
its dimensions are always kept in sync.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.facts import SALES_DIMENSIONS, to_sales_lines, sales_fact
from tallyhouse.plans.models import Models
from tallyhouse.quality.checks import CHECKS, record_checks
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.specs import SALES


def stg_sales_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver sales with the latest record per order and product."""
    return _rebuild("stg_sales_transactions", spark, data_dir, warehouse_dir)


def stg_sales_targets_versioned(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver targets with all plan versions, flagging the latest per employee and month."""
    return _rebuild("stg_sales_targets_versioned", spark, data_dir, warehouse_dir)


def stg_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver customers, keeping each latest record even if later snapshots omit it."""
    return _rebuild("stg_customers", spark, data_dir, warehouse_dir)


def stg_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver products, keeping each latest record even if later snapshots omit it."""
    return _rebuild("stg_products", spark, data_dir, warehouse_dir)


def stg_distributor_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver distributor orders with the latest record per order."""
    return _rebuild("stg_distributor_orders", spark, data_dir, warehouse_dir)


def stg_distributor_master(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver distributors, keeping each latest record even if later snapshots omit it."""
    return _rebuild("stg_distributor_master", spark, data_dir, warehouse_dir)


def stg_employees(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver employees with all versions, without deduplication."""
    return _rebuild("stg_employees", spark, data_dir, warehouse_dir)


def stg_territory_mapping(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver territory assignments without deduplication."""
    return _rebuild("stg_territory_mapping", spark, data_dir, warehouse_dir)


def stg_return_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver returns with the latest record per return."""
    return _rebuild("stg_return_transactions", spark, data_dir, warehouse_dir)


def stg_promotion_program(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver promotions with the latest record per promotion, including its program."""
    return _rebuild("stg_promotion_program", spark, data_dir, warehouse_dir)


def dim_employees(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 employee dimension from the source's version history."""
    return _rebuild("dim_employees", spark, data_dir, warehouse_dir)


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 1 customer dimension with consecutive surrogate keys."""
    return _rebuild("dim_customers", spark, data_dir, warehouse_dir)


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 1 product dimension with consecutive surrogate keys."""
    return _rebuild("dim_products", spark, data_dir, warehouse_dir)


def dim_distributors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the distributor dimension as a current snapshot with an SCD Type 2 schema."""
    return _rebuild("dim_distributors", spark, data_dir, warehouse_dir)


def distributor_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 distributor history from periodic snapshots."""
    return _rebuild("distributor_history", spark, data_dir, warehouse_dir)


def fact_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales fact, resolving each order line's dimension keys as of its order date.

    Also rebuilds and stores Silver sales and the three dimensions.
    """
    models = Models.for_rebuild(spark, data_dir, warehouse_dir)
    run_in_parallel(spark, models.build, [SALES.silver_name, *SALES_DIMENSIONS])
    stored_df = models.build("fact_sales")
    record_checks(models, "fact_sales")
    return stored_df


def fact_targets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the targets fact with all plan versions, flagging the latest."""
    return _rebuild("fact_targets", spark, data_dir, warehouse_dir)


def fact_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the returns fact using natural keys and the return date."""
    return _rebuild("fact_returns", spark, data_dir, warehouse_dir)


def mart_sales_vs_target(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart comparing each salesperson's monthly net sales with the latest target."""
    return _rebuild("mart_sales_vs_target", spark, data_dir, warehouse_dir)


def mart_distributor_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of orders, order value, mean fill rate and on-time rate per distributor."""
    return _rebuild("mart_distributor_performance", spark, data_dir, warehouse_dir)


def _rebuild(
    name: str, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    models = Models.for_rebuild(spark, data_dir, warehouse_dir)
    stored_df = models.build(name)
    if name in CHECKS:
        record_checks(models, name)
    if name in SALES_DIMENSIONS:
        _refresh_sales_surrogate_keys(Models(models.warehouse))
    return stored_df


def _refresh_sales_surrogate_keys(models: Models) -> None:
    fact_table = models.table("fact_sales")
    if fact_table.is_written():
        fact_table.replace(
            sales_fact(
                to_sales_lines(fact_table.read()), *map(models.read, SALES_DIMENSIONS)
            )
        )
