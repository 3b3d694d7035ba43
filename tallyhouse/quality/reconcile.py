"""Reconcile row counts across the ingest log and the Bronze, Silver and Gold layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tallyhouse.functions.money import coalesce_zero, safe_divide
from tallyhouse.operators.frames import create_small_df, union_all
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.plans.bronze import FAILED, SUCCESS
from tallyhouse.plans.dimensions import filter_dated_versions
from tallyhouse.plans.models import Models
from tallyhouse.plans.silver import has_required_values, cast_columns
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import specs

# The downstream Gold table for each source that has one.
GOLD_TABLES = {
    specs.SALES: "fact_sales",
    specs.TARGETS: "fact_targets",
    specs.RETURNS: "fact_returns",
    specs.CUSTOMERS: "dim_customers",
    specs.PRODUCTS: "dim_products",
    specs.EMPLOYEES: "dim_employees",
    specs.DISTRIBUTORS: "dim_distributors",
}


def ingest_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, failures and files whose latest attempt failed, per source.

    Bronze tables that were never loaded are included.
    """
    log = Models.open(spark, data_dir).warehouse.ingest_log()
    is_failed = col("status") == FAILED
    load_stats = log.groupBy("source_name").agg(
        count_if(_is_success()).alias("successes"),
        count_if(is_failed).alias("failures"),
        _sum_logged_rows().alias("rows_loaded"),
        safe_divide(F.sum("duration_sec"), count("duration_sec")).alias(
            "avg_duration_sec"
        ),
        F.max(when(_is_success(), col("started_at"))).alias("last_success_at"),
    )
    attempts = log.filter(col("source_file").isNotNull())
    latest_attempts = latest_per_key(
        attempts, ["source_name", "source_file"], ["started_at", "log_id"]
    )
    pending_retries = latest_attempts.groupBy("source_name").agg(
        count_if(is_failed).alias("files_to_retry")
    )
    expected_sources = [{"source_name": source.name} for source in specs.SOURCES]
    return (
        load_stats.join(pending_retries, "source_name", "left")
        .join(
            create_small_df(spark, expected_sources, "source_name string"),
            "source_name",
            "full",
        )
        .fillna(0, ["successes", "failures", "rows_loaded", "files_to_retry"])
        .withColumn("has_success", col("successes") > 0)
    )


def reconcile_log_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged and Bronze row counts per file load to detect unlogged and partial loads."""
    models = Models.open(spark, data_dir)
    load_key = ["source_name", "batch_id", "source_file"]
    lineage = union_all(
        models.bronze(source)
        .select(lit(source.name), "_batch_id", "_source_file")
        .toDF(*load_key)
        for source in specs.SOURCES
    )
    bronze_counts = lineage.groupBy(*load_key).agg(count("*").alias("bronze_rows"))
    logged_counts = (
        models.warehouse.ingest_log()
        .filter(col("source_name").isin([source.name for source in specs.SOURCES]))
        .fillna({"source_file": ""})
        .groupBy(*load_key)
        .agg(
            _sum_logged_rows().alias("logged_rows"),
            bool_or(_is_success()).alias("succeeded"),
        )
    )
    succeeded = col("succeeded")
    verdict = (
        when(succeeded.isNull(), "unlogged")
        .when(~succeeded & (col("bronze_rows") > 0), "failed_with_rows")
        .when(~succeeded, "failed")
        .when(col("bronze_rows") != col("logged_rows"), "count_differs")
        .otherwise("ok")
    )
    joined = bronze_counts.join(logged_counts, load_key, "full").fillna(
        0, ["bronze_rows", "logged_rows"]
    )
    return joined.select(
        *load_key, "bronze_rows", "logged_rows", verdict.alias("verdict")
    )


def reconcile_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per source and layer, including rows rejected or superseded in Silver.

    Rejected and superseded counts are derived from Bronze, while stored Silver and Gold tables are
    counted directly. If rejected, superseded and Silver rows do not add up to the Bronze count,
    the remaining rows have not reached Silver.
    """
    models = Models.open(spark, data_dir)
    log = models.warehouse.ingest_log()
    logged_counts = log.groupBy("source_name").agg(_sum_logged_rows().alias("logged"))
    layer_counts = union_all(
        run_in_parallel(
            spark, lambda source: _count_layer_rows(models, source), specs.SOURCES
        )
    )
    silver_count = coalesce(F.sum("silver"), F.sum("winning"))
    gold_count = when(F.max("has_gold"), coalesce(F.sum("gold"), silver_count))
    return (
        union_all([layer_counts, logged_counts])
        .groupBy("source_name")
        .agg(
            coalesce_zero(F.sum("logged")).alias("logged_rows"),
            F.sum("bronze").alias("bronze_rows"),
            (F.sum("bronze") - F.sum("usable")).alias("rejected_rows"),
            (F.sum("usable") - F.sum("winning")).alias("superseded_rows"),
            silver_count.alias("silver_rows"),
            gold_count.alias("gold_rows"),
        )
        .filter("bronze_rows IS NOT NULL")
    )


def _count_layer_rows(models: Models, source: specs.Source) -> DataFrame:
    """Count Bronze rows in one pass, plus any downstream counts that cannot be derived from it."""
    is_valid = has_required_values(source)
    deduplicated_count = count_distinct("key") if source.key else count("key")
    bronze_counts = (
        cast_columns(models.bronze(source), source)
        .select(when(is_valid, struct(*(source.key or source.required))).alias("key"))
        .agg(
            count("*").alias("bronze"),
            count("key").alias("usable"),
            deduplicated_count.alias("winning"),
        )
        .withColumns(dict.fromkeys(["silver", "gold"], lit(None).cast("bigint")))
    )
    layers = {}
    if models.is_stored(source.silver_name):
        layers["silver"] = models.silver(source, source.required[0])
    if source in GOLD_TABLES and models.is_stored(GOLD_TABLES[source]):
        layers["gold"] = models.read(GOLD_TABLES[source])
    elif source is specs.EMPLOYEES:
        layers["gold"] = filter_dated_versions(models.silver(source))
    downstream_counts = [
        df.agg(count("*").alias(layer)) for layer, df in layers.items()
    ]
    metadata_columns = {
        "source_name": lit(source.name),
        "has_gold": lit(source in GOLD_TABLES),
    }
    return union_all([bronze_counts, *downstream_counts]).withColumns(metadata_columns)


def _is_success() -> Column:
    return col("status") == SUCCESS


def _sum_logged_rows() -> Column:
    return coalesce_zero(F.sum(when(_is_success(), col("rows_loaded"))))
