"""Streaming upserts from Bronze into Silver sales and the employee history.

No watermark is used, so corrections are applied however late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, uuid

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.history import CURRENT, END
from tallyhouse.plans.dimensions import (
    EMPLOYEE_HISTORY_COLUMNS,
    filter_dated_versions,
    build_employee_history,
)
from tallyhouse.plans.models import Models
from tallyhouse.plans.silver import build_silver_table
from tallyhouse.sources.specs import EMPLOYEES, SALES
from tallyhouse.storage.warehouse import GOLD, Warehouse
from tallyhouse.streaming.runner import MAX_BATCH_BYTES, StreamJob


def stream_upsert_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert new Bronze sales into the Silver table and return its contents.

    The table itself resolves the latest version of each sales line, so a batch never reads
    existing rows and a late-arriving older load never overwrites newer data.
    """
    models = Models.for_update(spark, data_dir, warehouse_dir)
    job = StreamJob(models.warehouse, "upsert_sales", batch_bytes)
    sales_table = models.table(SALES.silver_name)

    def upsert_batch(bronze_df: DataFrame, batch_id: str) -> None:
        sales_table.upsert(build_silver_table(bronze_df, SALES), batch_id)

    job.run(job.bronze_rows(SALES), upsert_batch)
    return sales_table.read()


def stream_employee_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Merge new employee versions into ``dwh/employee_history`` and return the SCD Type 2 history.

    Each batch writes its new versions and any existing versions whose validity period changes.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    job = StreamJob(warehouse, "employee_history", batch_bytes)
    history_table = warehouse.table(
        GOLD, "employee_history", key=["row_id"], bucketed=True
    )

    def upsert_batch(bronze_df: DataFrame, batch_id: str) -> None:
        incoming_df = filter_dated_versions(
            build_silver_table(bronze_df, EMPLOYEES)
        ).withColumns(
            {"row_id": lit(None).cast("string"), END: lit(None), CURRENT: lit(None)}
        )
        employee_ids_df = incoming_df.select("employee_id").distinct()
        existing_dfs = (
            [history_table.read_matching(employee_ids_df)]
            if history_table.is_written()
            else []
        )
        period = struct(col(END).cast("date"), col(CURRENT).cast("boolean"))
        versions_df = union_all([incoming_df, *existing_dfs]).withColumn(
            "stored_period", period
        )
        changed_df = (
            build_employee_history(versions_df, last_resort=("row_id",))
            .filter(period != col("stored_period"))
            .withColumn("row_id", coalesce("row_id", uuid()))
        )
        history_table.upsert(changed_df.select(*incoming_df.columns), batch_id)

    job.run(job.bronze_rows(EMPLOYEES), upsert_batch)
    return history_table.read().select(*EMPLOYEE_HISTORY_COLUMNS)
