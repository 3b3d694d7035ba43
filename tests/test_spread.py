"""Test that shuffle partitions scale with rows past the session default, with unchanged results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.cli import JOBS
from tallyhouse.learning import inputs_sql
from tallyhouse.operators import sieve, spread
from tallyhouse.plans import calendar_sql, facts_sql, rebuild_sql, silver_sql
from tallyhouse.plans.models import Models
from tallyhouse.quality import structure_sql
from tallyhouse.reports import products_sql, sales_sql
from tallyhouse.sources.specs import SALES
from tests.support.compare import assert_matches_sql, assert_same_rows

TASKS = 10

FORECAST_ACTUALS = (
    f"SELECT * EXCLUDE (sales_year_ago) FROM ({inputs_sql.FORECAST_MONTHS})"
)

# Per job: the first partition key of a shuffle that must scale with sales, and the reference SQL.
GROWING_SHUFFLES = {
    "rebuild_fiscal_calendar": ("_hash", calendar_sql.FISCAL_YEAR_TOTALS),
    "sales_by_calendar_day": ("_hash", sales_sql.SALES_BY_CALENDAR_DAY),
    "daily_sales_series": ("_hash", sales_sql.DAILY_SALES_SERIES),
    "rebuild_warehouse": ("customer_id", rebuild_sql.CONTROL_TOTALS),
    "monthly_sales_forecast": ("_hash", FORECAST_ACTUALS),
    "customer_segments": ("order_id", inputs_sql.CUSTOMER_PURCHASES),
    "fact_sales": ("customer_id", facts_sql.FACT_SALES),
    "stg_sales_transactions": ("order_id", silver_sql.STG_SALES_TRANSACTIONS),
    "sales_by_team_as_of": ("employee_id", sales_sql.SALES_BY_TEAM_AS_OF),
    "promotion_sales": ("order_id", products_sql.PROMOTION_SALES),
    "sales_fiscal_rollup": ("order_id", sales_sql.SALES_FISCAL_ROLLUP),
    "fact_sales_orphans": ("customer_id", structure_sql.FACT_SALES_ORPHANS),
}

# ML model predictions have no SQL equivalent.
LEARNED_COLUMNS = ("forecast_sales", "segment")


@pytest.fixture(scope="module")
def line_count(spark, awkward_dir):
    return Models.open(spark, awkward_dir).silver(SALES, *SALES.key).count()


@pytest.fixture
def small_tasks(monkeypatch, line_count, as_on_a_cluster):
    monkeypatch.setattr(sieve, "SIFT_FROM_ROWS", line_count)
    monkeypatch.setattr(spread, "TASK_ROWS", line_count // TASKS)


@pytest.fixture
def plans_until(monkeypatch, capsys):
    """Return a function that captures the query plans of a job's writes and its result."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer: DataFrameWriter, df) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    def capture_plans(result_df) -> str:
        for df in [*written_dfs, result_df]:
            df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    return capture_plans


def get_max_shuffle_partitions(plans: str, column: str) -> int:
    return max(
        map(int, re.findall(rf"hashpartitioning\({column}#.*, (\d+)\)", plans)),
        default=0,
    )


@pytest.mark.parametrize("job", GROWING_SHUFFLES)
@pytest.mark.usefixtures("small_tasks")
def test_job_scales_partitions_and_matches_reference_sql(
    spark, awkward_dir, plans_until, job
):
    column, reference_sql = GROWING_SHUFFLES[job]
    result_df = JOBS[job](spark, awkward_dir)
    assert get_max_shuffle_partitions(plans_until(result_df), column) >= TASKS
    assert_matches_sql(result_df.drop(*LEARNED_COLUMNS), reference_sql, awkward_dir)


def test_detects_all_duplicates_without_hot_key_skew(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIFT_FROM_ROWS", 0)
    monkeypatch.setattr(spread, "TASK_ROWS", 1000)
    partition_sizes = []

    def record_partition_sizes(*args):
        df = spread.spread(*args)
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr(sieve, "spread", record_partition_sizes)
    hot_key_df = spark.range(10_000).select(lit(-1))
    duplicates_df = spark.range(500)
    candidates_df, unique_df = sieve.split_duplicate_candidates(
        spark.range(20_000).union(hot_key_df).union(duplicates_df), ["id"]
    )
    assert 0 < max(partition_sizes, default=0) <= 1000
    assert candidates_df.filter("id < 500").count() == 11_000
    assert unique_df.count() == 30_500 - candidates_df.count() > 19_000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_order_value_quantiles_scale_partitions_with_line_count(
    spark, awkward_dir, plans_until, monkeypatch, line_count
):
    expected = JOBS["approx_order_value_quantiles"](spark, awkward_dir).collect()
    monkeypatch.setattr(spread, "TASK_ROWS", line_count // TASKS)
    result_df = JOBS["approx_order_value_quantiles"](spark, awkward_dir)
    assert get_max_shuffle_partitions(plans_until(result_df), "order_id") >= TASKS
    assert_same_rows(result_df, expected)


def test_rollup_aggregates_orders_before_expand(spark, awkward_dir, plans_until):
    plan = plans_until(JOBS["sales_fiscal_rollup"](spark, awkward_dir))
    (expand_input,) = re.findall(r"\) Expand\nInput .*", plan)
    assert "order_id" not in expand_input


@pytest.mark.usefixtures("as_on_a_cluster")
def test_orphan_check_prunes_unused_columns_before_joins(
    spark, awkward_dir, plans_until
):
    plans = plans_until(JOBS["fact_sales_orphans"](spark, awkward_dir))
    salted_exchanges = "".join(re.findall(r"\) Exchange\nInput .*_salt.*", plans))
    assert "net_amount" in salted_exchanges and "payment_method" not in salted_exchanges
