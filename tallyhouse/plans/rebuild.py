"""Jobs that rebuild entire layers.

Each table is replaced atomically, so an interrupted run leaves no partially written tables and
reruns are idempotent.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from tallyhouse.functions.casts import is_filled
from tallyhouse.functions.logic import all_of
from tallyhouse.functions.money import TOTAL, total
from tallyhouse.operators.frames import create_small_df, union_all
from tallyhouse.plans.bronze import Batch, load_feeds
from tallyhouse.plans.models import MODELS, Models
from tallyhouse.plans.silver import is_unparseable
from tallyhouse.quality.checks import CHECKS, record_checks
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import feeds
from tallyhouse.sources.specs import SOURCES, Source

# Each stage depends only on tables from earlier stages.
BUILD_STAGES = (
    (*(source.silver_name for source in SOURCES), "dim_date"),
    (
        "dim_employees",
        "dim_customers",
        "dim_products",
        "dim_distributors",
        "fact_targets",
        "fact_returns",
    ),
    ("fact_sales", "mart_sales_vs_target", "mart_distributor_performance"),
)

DISTRIBUTOR_BUILD_STAGES = (
    ("stg_distributor_orders", "stg_distributor_master"),
    ("dim_distributors", "mart_distributor_performance"),
)

BuildStages = Sequence[Sequence[str]]

# The amount column used to reconcile each table with its upstream table.
CONTROL_TOTAL_COLUMNS = {
    "stg_sales_transactions": "net_amount",
    "fact_sales": "net_amount",
    "mart_sales_vs_target": "actual_sales",
    "stg_sales_targets_versioned": "target_revenue",
    "fact_targets": "target_revenue",
    "stg_return_transactions": "return_amount",
    "fact_returns": "return_amount",
    "stg_distributor_orders": "gross_amount",
    "mart_distributor_performance": "total_gross_amount",
}

_STRICT_REPORT_SCHEMA = (
    "source_name string, status string, checked_rows bigint, bad_rows bigint, "
    "first_bad_column string, rows_written bigint"
)


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and check all Silver and Gold tables, and return row counts and control totals."""
    models = Models.for_rebuild(spark, data_dir, warehouse_dir)
    build_and_check(models, _with_stored_history(models, BUILD_STAGES))
    return union_all(
        _control_totals(models, name) for stage in BUILD_STAGES for name in stage
    )


def refresh_from_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    binary_orders: bool = False,
) -> DataFrame:
    """Append pending files to Bronze, rebuild all tables and return the sales mart.

    If `binary_orders` is set, also load the .xlsb and .xls order workbooks.
    """
    models = Models.for_rebuild(spark, data_dir, warehouse_dir)
    extra_feeds = [feeds.BINARY_ORDERS] if binary_orders else []
    _refresh(models, [*feeds.REFRESH_FEEDS, *extra_feeds], BUILD_STAGES)
    return models.read("mart_sales_vs_target")


def refresh_distributor_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load order workbooks in all formats and the latest distributor master; rebuild the mart."""
    models = Models.for_rebuild(spark, data_dir, warehouse_dir)
    _refresh(
        models,
        [feeds.ORDERS, feeds.BINARY_ORDERS, feeds.DISTRIBUTORS],
        DISTRIBUTOR_BUILD_STAGES,
    )
    return models.read("mart_distributor_performance")


def run_warehouse_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the result of each acceptance check, first building any missing checked tables."""
    models = Models.for_update(spark, data_dir, warehouse_dir)
    stages = [[name for name in stage if name in CHECKS] for stage in BUILD_STAGES]
    results_df = build_and_check(models, stages)
    return results_df.filter("acceptance").select(
        "table_name", "check_name", "violations", "passed"
    )


def rebuild_silver_strict(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver tables whose sources have no unparseable values, and report on each source.

    A table whose source fails validation is left unchanged.
    """
    models = Models.for_rebuild(spark, data_dir, warehouse_dir)

    def rebuild_if_valid(source: Source) -> dict:
        report = {
            "source_name": source.name,
            **_validate_source(models, source).first().asDict(),
        }
        if report["bad_rows"]:
            return {**report, "status": "REFUSED", "rows_written": 0}
        stored_df = models.build(source.silver_name)
        return {**report, "status": "BUILT", "rows_written": stored_df.count()}

    return create_small_df(
        spark, run_in_parallel(spark, rebuild_if_valid, SOURCES), _STRICT_REPORT_SCHEMA
    )


def build_and_check(models: Models, stages: BuildStages) -> DataFrame:
    """Build the tables that `models` cannot reuse, then check both built and reused tables."""
    models.warehouse.set_up()
    for stage in stages:
        run_in_parallel(
            models.spark, models.build, [n for n in stage if not models.is_stored(n)]
        )
    tables_to_check = [name for stage in stages for name in stage if name in CHECKS]
    return union_all(
        run_in_parallel(
            models.spark, lambda name: record_checks(models, name), tables_to_check
        )
    )


def next_load_time(models: Models, sources: Iterable[Source]) -> datetime:
    """Return the current time, or just after the latest Bronze load if that is later.

    This ensures new rows take precedence even with clock skew.
    """
    load_times_df = union_all(
        models.bronze(source).select("_ingested_at") for source in sources
    )
    latest_load_time = (
        load_times_df.agg(F.max("_ingested_at")).first()[0] or datetime.min
    )
    return max(Batch().loaded_at, latest_load_time + timedelta(microseconds=1))


def _refresh(
    models: Models, selected_feeds: Sequence[feeds.Feed], stages: BuildStages
) -> None:
    files = feeds.read_pending_files(
        models.spark, models.warehouse.data_dir, selected_feeds
    )
    batch = Batch(
        loaded_at=next_load_time(
            models, {feed.source for feed in selected_feeds} - {None}
        )
    )
    load_feeds(models.warehouse, files, selected_feeds, batch)
    build_and_check(models, _with_stored_history(models, stages))


def _with_stored_history(models: Models, stages: BuildStages) -> BuildStages:
    """Add `distributor_history` to the first stage if it is already stored.

    The table is optional, but reports rely on it once it exists, so it must stay up to date.
    """
    if not models.table("distributor_history").is_written():
        return stages
    return [[*stages[0], "distributor_history"], *stages[1:]]


def _control_totals(models: Models, name: str) -> DataFrame:
    control_total = (
        total(CONTROL_TOTAL_COLUMNS[name])
        if name in CONTROL_TOTAL_COLUMNS
        else lit(None).cast(TOTAL)
    )
    return models.read(name).agg(
        lit(MODELS[name].layer).alias("layer"),
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        control_total.alias("control_total"),
    )


def _validate_source(models: Models, source: Source) -> DataFrame:
    """Count Bronze rows with all required values, and how many have an unparseable value."""
    columns = source.typed_columns
    first_bad_index = coalesce(
        *[when(is_unparseable(source, c), i) for i, c in enumerate(columns)]
    )
    return (
        models.bronze(source)
        .filter(all_of(is_filled(col(name)) for name in source.required))
        .select(first_bad_index.alias("first_bad"))
        .agg(
            count("*").alias("checked_rows"),
            count("first_bad").alias("bad_rows"),
            get(lit(columns), F.min("first_bad")).alias("first_bad_column"),
        )
    )
