"""Jobs that incrementally merge new loads into a stored table instead of rebuilding it.

The increment is the Bronze rows ingested at or after `since`, which defaults to the job's watermark
(its last merged load), or `INITIAL_WATERMARK` on the first run. A missing table is first
bootstrapped from the earlier loads. Only the increment is written, and reruns are idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, row_number, struct, when

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.history import CURRENT, END, START
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import get_max_row_number, number_rows
from tallyhouse.operators.sieve import KeyBloomFilter, split_by_keys
from tallyhouse.plans import dimensions
from tallyhouse.plans.facts import SALES_DIMENSIONS, to_sales_lines, sales_fact
from tallyhouse.plans.models import Models
from tallyhouse.plans.silver import build_silver_table
from tallyhouse.quality.checks import SALES_KEY_CHECKS, record_checks
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.specs import CUSTOMERS, EMPLOYEES, PRODUCTS, SALES, Source
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import AUDIT

INITIAL_WATERMARK = datetime(2025, 7, 1)

_DIMENSIONS = {
    "dim_customers": (CUSTOMERS, dimensions.customer_dimension),
    "dim_products": (PRODUCTS, dimensions.product_dimension),
    "dim_employees": (EMPLOYEES, dimensions.employee_dimension),
}

# Columns the star schema merge returns for each line, besides its key and employee version.
_REPORTED_COLUMNS = (
    "customer_id",
    "employee_id",
    "date_key",
    "net_amount",
    "customer_sk",
    "product_sk",
)
_COMPARED_COLUMNS = (*_REPORTED_COLUMNS, "employee_sk")


class _Increment:
    """The Bronze rows that a merge job has yet to process, tracked by its watermark."""

    def __init__(self, models: Models, job_name: str, since: datetime | None):
        self.models = models
        self._mark = models.warehouse.table(AUDIT, f"{job_name}_merged_until")
        if since is None:
            since = (
                self._mark.read().first()[0]
                if self._mark.is_written()
                else INITIAL_WATERMARK
            )
        self.since = since

    def earlier(self, source: Source) -> DataFrame:
        """Build Silver rows from the loads before the watermark."""
        is_earlier = col("_ingested_at") < timestamp_literal(self.since)
        return build_silver_table(self.models.bronze(source).filter(is_earlier), source)

    def rows(self, source: Source) -> DataFrame:
        """Build Silver rows from the loads at or after the watermark."""
        return build_silver_table(
            self.models.warehouse.bronze_since(source, self.since), source
        )

    def finish(self, *merged: DataFrame) -> None:
        """Save the new watermark. Call this last so that an interrupted run can be retried."""
        load_times = union_all(df.select("_ingested_at") for df in merged)
        watermark = greatest(F.max("_ingested_at"), timestamp_literal(self.since))
        self._mark.replace(load_times.agg(watermark.alias("loaded_at")))


def merge_sales_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Merge new sales into Silver, and return every line with its merge action.

    ``action`` is ``inserted``, ``updated``, ``reloaded`` if a later load had the same values,
    or ``untouched``.
    """
    models = Models.for_update(spark, data_dir, warehouse_dir)
    increment = _Increment(models, "sales", since)
    table = models.table(SALES.silver_name)
    existing = (
        table.read() if table.is_written() else table.replace(increment.earlier(SALES))
    )
    incoming = table.upsert(increment.rows(SALES))
    increment.finish(incoming)

    # Compare lines using the table's ordering: load time, then source file, then payload.
    payload = struct(*[name for name in SALES.columns if name not in SALES.key]).alias(
        "payload"
    )
    line = struct("_ingested_at", "_source_file", payload)
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | (new <= old), "untouched")
        .when(new["payload"] == old["payload"], "reloaded")
        .otherwise("updated")
    )
    split = split_by_keys(
        existing.select(*SALES.key, line.alias("old")), incoming.select(*SALES.key)
    )
    return (
        split.caught.join(
            incoming.select(*SALES.key, line.alias("new")), list(SALES.key), "full"
        )
        .unionByName(split.passed, allowMissingColumns=True)
        .withColumn("merged", greatest(old, new))
        .select(
            *SALES.key,
            "merged.payload.order_date",
            "merged.payload.employee_id",
            "merged.payload.net_amount",
            old["payload"]["net_amount"].alias("previous_net_amount"),
            "merged._ingested_at",
            action.alias("action"),
        )
    )


def merge_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert new customer loads into the dimension, preserving existing surrogate keys.

    Returns the dimension with an ``action`` per customer: ``inserted``, ``updated`` or
    ``unchanged``. New customers get the next surrogate keys in customer id order.
    """
    models = Models.for_update(spark, data_dir, warehouse_dir)
    increment = _Increment(models, "customers", since)
    table = _stored_dimension(increment, "dim_customers")
    incoming = increment.rows(CUSTOMERS)
    members = incoming.select(*CUSTOMERS.columns)
    actions = _upsert_dimension(table, members, table.read(), CUSTOMERS.key)
    increment.finish(incoming)
    return (
        table.read()
        .join(actions, "customer_id", "left")
        .select("customer_sk", *CUSTOMERS.columns, "action")
        .fillna({"action": "unchanged"})
    )


def merge_star_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Merge new loads into the sales fact and its three dimensions, preserving surrogate keys.

    Existing lines are re-keyed for late-arriving dimension members and changed employee periods.
    Returns every line with the employee version it references and an ``action``: ``inserted``,
    ``updated`` if any returned value changed, or ``unchanged``.
    """
    models = Models.for_update(spark, data_dir, warehouse_dir)
    increment = _Increment(models, "star", since)
    tables = run_in_parallel(
        spark, lambda name: _stored_dimension(increment, name), SALES_DIMENSIONS
    )
    fact = models.table("fact_sales")
    if not fact.is_written():
        dimension_dfs = [table.read() for table in tables]
        fact.replace(
            sales_fact(increment.earlier(SALES), *dimension_dfs, models.bronze(SALES))
        )
    old_lines = _read_stored_lines(models)
    old_versions = _read_employee_versions(models)

    def merge_dimension(name: str) -> DataFrame:
        source = _DIMENSIONS[name][0]
        table = models.table(name)
        incoming = materialize(increment.rows(source))
        if source is EMPLOYEES:
            _upsert_employee_versions(table, models.bronze(source), incoming)
        else:
            _upsert_dimension(
                table, incoming.select(*source.columns), table.read(), source.key
            )
        return incoming

    members = dict(
        zip(SALES_DIMENSIONS, run_in_parallel(spark, merge_dimension, SALES_DIMENSIONS))
    )
    lines = materialize(increment.rows(SALES))
    upserted = _upsert_sales_lines(models, lines, members["dim_employees"])
    key_columns = [name for pair in SALES_DIMENSIONS.values() for name in pair]
    record_checks(models, "fact_sales", SALES_KEY_CHECKS, key_columns)
    increment.finish(lines, *members.values())

    compared = _join_old_lines(_to_comparison_rows(upserted), old_lines)
    compared = _resolve_employee_version(compared, "old", old_versions)
    compared = _resolve_employee_version(
        compared, "line", _read_employee_versions(models)
    )
    old = col("old")
    action = when(old.isNull(), "inserted").when(old == col("line"), "unchanged")
    return compared.select(
        *SALES.key, "line.*", action.otherwise("updated").alias("action")
    )


def _stored_dimension(increment: _Increment, name: str) -> Table:
    source, build_dimension = _DIMENSIONS[name]
    table = increment.models.table(name)
    if not table.is_written():
        table.replace(build_dimension(increment.earlier(source)))
    return table


def _upsert_dimension(
    table: Table, members: DataFrame, existing: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Upsert the members that differ from `existing`, whose first column is the surrogate key.

    New members get the next keys in `join_keys` order. Returns the ``action`` of each upserted row.
    """
    current = table.read()
    sk = existing.columns[0]
    payload = struct(*members.columns)
    changes = materialize(
        members.join(
            existing.select(*join_keys, sk, payload.alias("stored")),
            list(join_keys),
            "left",
        )
        .filter(~payload.eqNullSafe(col("stored")))
        .drop("stored")
    )
    is_new = col(sk).isNull()
    inserts = number_rows(
        changes.filter(is_new).drop(sk), join_keys, sk, get_max_row_number(current, sk)
    )
    table.upsert(changes.filter(~is_new).unionByName(inserts).select(*current.columns))
    action = when(is_new, "inserted").otherwise("updated")
    return changes.select(*join_keys, action.alias("action"))


def _upsert_employee_versions(
    table: Table, bronze: DataFrame, incoming: DataFrame
) -> None:
    """Recompute and upsert the history of the employees that have incoming rows.

    The winning version for an effective date keeps that date's surrogate key, even if a different
    row becomes the winner.
    """

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(incoming, "employee_id", "left_semi").select(*df.columns)

    def rank_versions(versions: DataFrame) -> DataFrame:
        is_effective = col(CURRENT) | (col(END) >= col(START))
        same_day_window = Window.partitionBy("employee_id", START)
        rank = row_number().over(
            same_day_window.orderBy(is_effective.desc(), *versions.columns)
        )
        return versions.withColumn("turn", rank)

    dated = dimensions.filter_dated_versions(
        build_silver_table(filter_affected(bronze), EMPLOYEES)
    )
    history = dimensions.build_employee_history(dated).select(
        *dimensions.EMPLOYEE_HISTORY_COLUMNS
    )
    existing = rank_versions(filter_affected(table.read()))
    _upsert_dimension(
        table, rank_versions(history), existing, ("employee_id", START, "turn")
    )


def _upsert_sales_lines(
    models: Models, incoming: DataFrame, employees: DataFrame
) -> DataFrame:
    """Look up surrogate keys and upsert incoming lines, plus existing lines whose keys changed."""
    fact = models.table("fact_sales")
    join_keys = list(SALES.key)
    affected_employees = employees.select(
        "employee_id", lit(True).alias("moved")
    ).distinct()
    candidates = materialize(
        lookup_join(fact.read(), affected_employees, ["employee_id"])
        .filter("moved OR customer_sk IS NULL OR product_sk IS NULL")
        .drop("moved")
        .join(incoming, join_keys, "left_anti")
    )
    lines = union_all([incoming, to_sales_lines(candidates)])
    keyed = sales_fact(
        lines,
        models.read("dim_customers", "customer_id", "customer_sk"),
        models.read("dim_products", "product_id", "product_sk"),
        models.read("dim_employees", "employee_id", "employee_sk", START, END),
    )
    dim_keys = struct(*[sk for _, sk in SALES_DIMENSIONS.values()])
    joined = keyed.join(
        candidates.select(*join_keys, dim_keys.alias("stored")), join_keys, "left"
    )
    return fact.upsert(
        joined.filter(~dim_keys.eqNullSafe(col("stored"))).select(*keyed.columns)
    )


def _read_stored_lines(models: Models) -> DataFrame:
    return _to_comparison_rows(
        models.read("fact_sales", *SALES.key, *_COMPARED_COLUMNS)
    )


def _to_comparison_rows(fact: DataFrame) -> DataFrame:
    """Select each line's key and a ``line`` struct of the columns used for change detection."""
    return fact.select(*SALES.key, struct(*_COMPARED_COLUMNS).alias("line"))


def _read_employee_versions(models: Models) -> DataFrame:
    versions = models.read("dim_employees", "employee_sk", "version", START)
    return versions.toDF("employee_sk", "employee_version", "employee_from")


def _join_old_lines(upserted: DataFrame, old_lines: DataFrame) -> DataFrame:
    """Return every line's state after the upsert (``line``) and before it (``old``).

    A single join produces both. Lines that were not upserted are unchanged and can skip the join.
    """
    candidates, unchanged = KeyBloomFilter(upserted.select(*SALES.key)).split(old_lines)
    joined = candidates.withColumnRenamed("line", "old").join(
        upserted, list(SALES.key), "full"
    )
    merged = joined.withColumn("line", coalesce("line", "old"))
    return merged.unionByName(unchanged.withColumn("old", col("line")))


def _resolve_employee_version(
    lines: DataFrame, name: str, versions: DataFrame
) -> DataFrame:
    """Replace ``employee_sk`` in the struct `name` with the employee version it references."""
    line = col(name)
    joined = lookup_join(
        lines.withColumn("employee_sk", line["employee_sk"]), versions, ["employee_sk"]
    )
    resolved = struct(
        *[line[c].alias(c) for c in _REPORTED_COLUMNS], *versions.columns[1:]
    )
    return joined.withColumn(name, when(line.isNotNull(), resolved)).select(
        *lines.columns
    )
