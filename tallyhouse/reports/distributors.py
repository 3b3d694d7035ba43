"""Distributor service level reports that supplement the distributor mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, quarter, year

from tallyhouse.operators.history import END, START
from tallyhouse.operators.periods import point_in_time_join
from tallyhouse.plans.marts import DISTRIBUTOR_COLUMNS, service_level_aggregates
from tallyhouse.plans.models import Models
from tallyhouse.sources.specs import DISTRIBUTOR_ORDERS, DISTRIBUTORS


def distributor_performance_with_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the distributor mart with last order dates and distributors that have no orders."""
    models = Models.open(spark, data_dir)
    measures = (
        models.silver(DISTRIBUTOR_ORDERS)
        .groupBy("distributor_id")
        .agg(*service_level_aggregates(), F.max("order_date").alias("last_order_date"))
    )
    return (
        models.silver(DISTRIBUTORS, *DISTRIBUTOR_COLUMNS)
        .join(measures, "distributor_id", "left")
        .withColumn("is_idle", col("order_count").isNull())
        .fillna({"order_count": 0})
    )


def delivery_by_tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly service levels by distributor tier as of the order date."""
    models = Models.open(spark, data_dir)
    tiers = models.read("distributor_history").select(
        "distributor_id", "tier", START, END
    )
    orders = models.silver(DISTRIBUTOR_ORDERS)
    traffic = models.traffic(DISTRIBUTOR_ORDERS)
    quarter_columns = [
        year("order_date").alias("year"),
        quarter("order_date").alias("quarter"),
    ]
    return (
        point_in_time_join(
            orders, tiers, "distributor_id", "order_date", "inner", traffic
        )
        .groupBy("tier", *quarter_columns)
        .agg(
            count_distinct("distributor_id").alias("distributor_count"),
            *service_level_aggregates()
        )
    )
