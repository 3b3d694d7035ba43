"""Update the marts incrementally from streams of Bronze rows.

A streaming aggregation cannot retract a row that a correction supersedes. Each stream therefore
stores the latest row per key and running totals per mart row. A micro-batch adds its new row
versions to the totals, subtracts the versions they supersede, and upserts only the affected mart
rows. A mart last written by another job is first rebuilt from the totals, so outputs are never mixed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from tallyhouse.functions.money import coalesce_zero, safe_divide, total
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.latest import trim_order_columns
from tallyhouse.operators.sieve import split_by_keys
from tallyhouse.plans import marts
from tallyhouse.plans.models import Models
from tallyhouse.plans.silver import (
    TARGET_KEY,
    VERSION_ORDER,
    build_silver_table,
    parse_valid_rows,
)
from tallyhouse.sources.specs import (
    DISTRIBUTOR_ORDERS,
    DISTRIBUTORS,
    SALES,
    TARGETS,
    Source,
)
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table
from tallyhouse.streaming.runner import MAX_BATCH_BYTES, StreamJob

# Label prefix for all streaming writes to a mart.
_STREAMED_PREFIX = "streamed-"


def stream_sales_vs_target(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply new sales lines, corrections and plan revisions to the sales mart, and return it."""
    models = Models.for_update(spark, data_dir, warehouse_dir)
    job = StreamJob(models.warehouse, "sales_vs_target", batch_bytes)
    sales_state = _latest_state_table(
        job, SALES, ["employee_id", "order_date", "net_amount"]
    )
    totals = job.state("months", TARGET_KEY)
    mart = models.table("mart_sales_vs_target")
    plan = struct(*trim_order_columns(VERSION_ORDER, ["target_revenue"])).alias("plan")

    def process_batch(bronze_df: DataFrame, batch_id: str) -> None:
        sales_df, targets_df = (
            bronze_df.filter(col("table_name") == source.name)
            for source in (SALES, TARGETS)
        )
        changes_df = marts.with_employee_month(
            _upsert_and_get_changes(sales_state, sales_df, SALES, batch_id),
            "order_date",
        )
        deltas_df = union_all(
            [
                changes_df.select(
                    *TARGET_KEY, "row_count", *_signed_deltas("net_amount")
                ),
                parse_valid_rows(targets_df, TARGETS).select(*TARGET_KEY, plan),
            ]
        )
        aggs = [*_sum_aggregates("net_amount"), F.max("plan").alias("plan")]
        _update_mart(
            mart,
            totals,
            _update_running_totals(totals, deltas_df, aggs, batch_id),
            build_mart_rows,
            batch_id,
        )

    def build_mart_rows(totals_df: DataFrame) -> DataFrame:
        amount_cols = {
            "actual_sales": _sum_or_null("net_amount"),
            "target_revenue": col("plan.target_revenue"),
        }
        return totals_df.withColumns(amount_cols).select(
            *marts.target_comparison_columns(), "row_count"
        )

    # One query reads both tables, so the mart has a single writer and a single checkpoint.
    combined_df = union_all(
        job.bronze_rows(source).withColumn("table_name", lit(source.name))
        for source in (SALES, TARGETS)
    )
    job.run(combined_df, process_batch)
    return mart.read()


def stream_distributor_performance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply new orders and delivery updates to the distributor mart, and return it.

    Distributor attributes are as of the last run that updated the row; a rebuild refreshes all rows.
    """
    models = Models.for_update(spark, data_dir, warehouse_dir)
    job = StreamJob(models.warehouse, "distributor_performance", batch_bytes)
    measures = ["gross_amount", "delivered_amount", "fill_rate_pct"]
    orders_state = _latest_state_table(
        job, DISTRIBUTOR_ORDERS, ["distributor_id", "ontime_delivery", *measures]
    )
    totals = job.state("totals", DISTRIBUTORS.key)
    mart = models.table("mart_distributor_performance")
    distributors_df = materialize(
        models.silver(DISTRIBUTORS, *marts.DISTRIBUTOR_COLUMNS)
    )

    def process_batch(bronze_df: DataFrame, batch_id: str) -> None:
        changes_df = _upsert_and_get_changes(
            orders_state, bronze_df, DISTRIBUTOR_ORDERS, batch_id
        )
        on_time_delta = (
            when(marts.is_on_time(), col("row_count")).otherwise(0).alias("on_time")
        )
        deltas_df = changes_df.select(
            "distributor_id", "row_count", on_time_delta, *_signed_deltas(*measures)
        )
        aggs = [*_sum_aggregates(*measures), F.sum("on_time").alias("on_time")]
        _update_mart(
            mart,
            totals,
            _update_running_totals(totals, deltas_df, aggs, batch_id),
            build_mart_rows,
            batch_id,
        )

    def build_mart_rows(totals_df: DataFrame) -> DataFrame:
        return totals_df.join(distributors_df, "distributor_id").select(
            *marts.DISTRIBUTOR_COLUMNS,
            col("row_count").alias("order_count"),
            _sum_or_null("gross_amount").alias("total_gross_amount"),
            _sum_or_null("delivered_amount").alias("total_delivered_amount"),
            safe_divide(col("fill_rate_pct"), col("fill_rate_pct_count")).alias(
                "avg_fill_rate_pct"
            ),
            safe_divide(col("on_time"), col("row_count")).alias("ontime_rate"),
            "row_count",
        )

    job.run(job.bronze_rows(DISTRIBUTOR_ORDERS), process_batch)
    return mart.read()


def _latest_state_table(
    job: StreamJob, source: Source, columns: Sequence[str]
) -> Table:
    return job.state(
        source.name, source.key, trim_order_columns(source.load_order, columns)
    )


def _upsert_and_get_changes(
    latest: Table, bronze_df: DataFrame, source: Source, batch_id: str
) -> DataFrame:
    """Upsert a batch; return the new latest rows with ``row_count`` 1 and superseded rows with -1."""
    upserted_df = latest.upsert(
        build_silver_table(bronze_df, source, [*latest.key, *latest.order]), batch_id
    )
    previous_df = materialize(
        latest.read_matching(upserted_df.select(*latest.key), ignoring=batch_id)
    )
    row = struct(*latest.order)
    candidates_df, inserts_df = split_by_keys(
        upserted_df.select(*latest.key, row.alias("new")),
        previous_df.select(*latest.key),
    )
    return (
        candidates_df.join(
            previous_df.select(*latest.key, row.alias("old")), latest.key, "left"
        )
        .unionByName(inserts_df, allowMissingColumns=True)
        .filter("old IS NULL OR new > old")
        .select(stack(lit(2), lit(1), "new", lit(-1), "old").alias("row_count", "row"))
        .filter("row IS NOT NULL")
        .select("row_count", "row.*")
    )


def _update_running_totals(
    totals: Table, changes: DataFrame, aggs: list[Column], batch_id: str
) -> DataFrame:
    """Merge changes into the running totals and return the updated rows."""
    updated_df = changes.groupBy(*totals.key).agg(*aggs)
    if totals.is_written():
        updated_df = materialize(updated_df)
        existing_df = totals.read_matching(updated_df.select(*totals.key))
        updated_df = updated_df.unionByName(existing_df).groupBy(*totals.key).agg(*aggs)
    return totals.upsert(updated_df, batch_id)


def _update_mart(
    mart: Table,
    totals: Table,
    updated_totals_df: DataFrame,
    build_mart_rows: Callable[[DataFrame], DataFrame],
    batch_id: str,
) -> None:
    """Sync the mart with the totals. `build_mart_rows` returns the mart columns plus ``row_count``."""
    label = _STREAMED_PREFIX + batch_id
    is_empty = coalesce_zero("row_count") == 0
    if mart.newest_label().startswith(_STREAMED_PREFIX):
        updates_df = (
            build_mart_rows(updated_totals_df)
            .withColumn("is_empty", is_empty)
            .drop("row_count")
        )
        mart.upsert(updates_df, label, "is_empty")
    else:
        mart.replace(
            build_mart_rows(totals.read()).filter(~is_empty).drop("row_count"), label
        )


def _signed_deltas(*measures: str) -> list[Column]:
    """Return the deltas that an added or retracted row applies to each measure's sum and non-null count."""
    sign = col("row_count")
    return [
        *[(col(name) * sign).alias(name) for name in measures],
        *[
            when(col(name).isNotNull(), sign).alias(f"{name}_count")
            for name in measures
        ],
    ]


def _sum_aggregates(*measures: str) -> list[Column]:
    count_cols = ["row_count", *[f"{name}_count" for name in measures]]
    return [
        *[F.sum(name).alias(name) for name in count_cols],
        *[total(m).alias(m) for m in measures],
    ]


def _sum_or_null(measure: str) -> Column:
    """Return the running sum, or null rather than zero once all of its values have been retracted."""
    return when(col(f"{measure}_count") > 0, col(measure))
