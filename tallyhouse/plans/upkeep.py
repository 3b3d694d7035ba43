"""Warehouse maintenance and ad hoc query jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans.models import Models


def ad_hoc_query(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL with Bronze tables, the ingest log and stored tables registered as views."""
    Models.open(spark, data_dir).register_views()
    return spark.sql(sql)


def sales_of_months(
    spark: SparkSession, data_dir: str, first: int, last: int
) -> DataFrame:
    """Read the stored sales fact from month `first` to `last` (YYYYMM), with partition pruning."""
    return Models.open(spark, data_dir).table("fact_sales").read(months=(first, last))


def obsolete_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders of replaced tables and abandoned writes, for a retention job to remove."""
    tables = Models.open(spark, data_dir).warehouse.all_tables()
    folders = [
        {"folder": folder} for table in tables for folder in table.obsolete_folders()
    ]
    return create_small_df(spark, folders, "folder string")
