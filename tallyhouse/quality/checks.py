"""Data quality checks that run on each table after it is built.

Failures are recorded and logged but do not stop the pipeline: some, such as duplicate territory
ids or sales without a target, reflect the source data and are meant for manual review.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    localtimestamp,
    stack,
    when,
)

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.checks import keys_without_one_flag, null_rows, repeated_keys
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.spread import spread
from tallyhouse.plans.facts import SALES_DIMENSIONS
from tallyhouse.plans.models import Models
from tallyhouse.plans.silver import TARGET_KEY
from tallyhouse.sources.specs import SALES
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import AUDIT

_log = logging.getLogger(__name__)

# Dates used to spot-check the fiscal year, if they fall within the calendar range.
FISCAL_CHECKPOINTS = (date(2023, 10, 1), date(2024, 1, 1))


@dataclass(frozen=True)
class Check:
    """A named data quality check that counts violations in a table.

    Attributes:
        violations: Takes the table and all models, and returns the count as a single-row,
            single-column DataFrame.
        acceptance: Whether the check is part of the acceptance report, or only recorded.
        basis: Optional preprocessing step. Takes the table and all models, and returns the input
            passed to `violations` instead of the table. Runs once for all of a table's checks
            that share it.
    """

    name: str
    violations: Callable[[Any, Models], DataFrame]
    acceptance: bool = True
    basis: Callable[[DataFrame, Models], Any] | None = None


class _SalesWithBronzeCount(NamedTuple):
    lines: DataFrame
    bronze_rows: int


def _make_violation_counter(
    find_violations: Callable[..., DataFrame], *args
) -> Callable:
    return lambda rows, _: find_violations(rows, *args).agg(count("*"))


def _not_null_check(
    *columns: str, name: str = "null_key", acceptance: bool = True
) -> Check:
    return Check(name, _make_violation_counter(null_rows, columns), acceptance)


def _unique_key_check(*key_columns: str) -> Check:
    return Check("repeated_key", _make_violation_counter(repeated_keys, key_columns))


def _duplicate_audit_check(audit_table: str, *key_columns: str) -> Check:
    """Build a check that writes expected duplicate keys to an audit table for manual review."""

    def count_violations(rows: DataFrame, models: Models) -> DataFrame:
        duplicates = models.warehouse.table(AUDIT, audit_table).replace(
            repeated_keys(rows, key_columns)
        )
        return duplicates.agg(count("*"))

    return Check("repeated_key", count_violations)


def _with_bronze_count(lines: DataFrame, models: Models) -> _SalesWithBronzeCount:
    return _SalesWithBronzeCount(lines, models.bronze(SALES).count())


def _count_duplicate_sales_keys(sales: _SalesWithBronzeCount, _: Models) -> DataFrame:
    """Count duplicate sales keys, using enough partitions to hold one group per sales line."""
    keys = spread(sales.lines.select(*SALES.key), ["order_id"], sales.bronze_rows)
    return repeated_keys(keys, SALES.key).agg(count("*"))


def _bronze_sales_count_diff(sales: _SalesWithBronzeCount, _: Models) -> DataFrame:
    return sales.lines.agg(F.abs(count("*") - sales.bronze_rows))


def _silver_sales_count_diff(rows: DataFrame, models: Models) -> DataFrame:
    return _row_count_diff(rows, models.silver(SALES, *SALES.key))


def _row_count_diff(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    signs = rows.select(lit(1).alias("sign")).union(other_rows.select(lit(-1)))
    return signs.agg(F.abs(coalesce(F.sum("sign"), lit(0))))


def _count_failed_calendar_checkpoints(days: DataFrame, models: Models) -> DataFrame:
    calendar = models.calendar
    date_key = col("date_key")
    conditions = [
        F.min(date_key).eqNullSafe(date_literal(calendar.start)),
        F.max(date_key).eqNullSafe(date_literal(calendar.end)),
    ]
    for checkpoint in FISCAL_CHECKPOINTS:
        if calendar.start <= checkpoint <= calendar.end:
            fiscal_year = checkpoint.year - (
                checkpoint.month < calendar.fiscal_start_month
            )
            is_match = (date_key == date_literal(checkpoint)) & (
                col("fiscal_year") == fiscal_year
            )
            conditions.append(count_if(is_match) > 0)
    return days.agg(sum((~condition).cast("bigint") for condition in conditions))


def date_coverage_check(business_dates: DataFrame) -> Check:
    """Build a check that the calendar contains every ``date_key`` in `business_dates`."""

    def count_violations(days: DataFrame, _: Models) -> DataFrame:
        return business_dates.join(days, "date_key", "left_anti").agg(count("*"))

    return Check("uncovered_days", count_violations, acceptance=False)


def _unpivot_foreign_keys(rows: DataFrame, *dimensions: str) -> DataFrame:
    """Unpivot each row into one row per ``dimension``, with natural ``id`` and surrogate ``key``."""
    values = [
        value for name in dimensions for value in (lit(name), *SALES_DIMENSIONS[name])
    ]
    return rows.select(
        stack(lit(len(dimensions)), *values).alias("dimension", "id", "key")
    )


def _count_lines_by_foreign_key(fact: DataFrame, _: Models) -> DataFrame:
    """Count lines per foreign key in one pass, grouping each dimension's orphans into one row."""
    matched_id = when(col("key").isNotNull(), col("id"))
    foreign_keys = _unpivot_foreign_keys(fact, *SALES_DIMENSIONS).withColumn(
        "id", matched_id
    )
    return materialize(foreign_keys.groupBy(*foreign_keys.columns).count())


def _sum_line_counts(used: DataFrame) -> DataFrame:
    return used.agg(coalesce(F.sum("count"), lit(0)))


def _orphan_check(dimension: str, name: str) -> Check:
    def count_violations(used: DataFrame, _: Models) -> DataFrame:
        return _sum_line_counts(
            null_rows(used.filter(col("dimension") == dimension), ["key"])
        )

    return Check(name, count_violations, basis=_count_lines_by_foreign_key)


def _count_mismatched_keys(used: DataFrame, models: Models) -> DataFrame:
    """Count surrogate keys that do not resolve to the line's natural id in the stored dimension."""
    dim_keys = union_all(
        _unpivot_foreign_keys(models.read(name, *keys), name)
        for name, keys in SALES_DIMENSIONS.items()
    )
    return _sum_line_counts(
        used.filter("key IS NOT NULL").join(dim_keys, dim_keys.columns, "left_anti")
    )


SALES_KEY_CHECKS = [
    _orphan_check("dim_customers", "orphan_customer"),
    _orphan_check("dim_products", "orphan_product"),
    _orphan_check("dim_employees", "orphan_employee"),
    Check(
        "misdirected_key",
        _count_mismatched_keys,
        acceptance=False,
        basis=_count_lines_by_foreign_key,
    ),
]

CHECKS: dict[str, list[Check]] = {
    "stg_sales_transactions": [
        _not_null_check("order_id"),
        _not_null_check("product_id", name="null_product", acceptance=False),
        Check("repeated_key", _count_duplicate_sales_keys, basis=_with_bronze_count),
        Check(
            "fewer_than_bronze",
            _bronze_sales_count_diff,
            acceptance=False,
            basis=_with_bronze_count,
        ),
    ],
    "stg_sales_targets_versioned": [
        Check(
            "one_latest",
            _make_violation_counter(keys_without_one_flag, TARGET_KEY, "is_latest"),
        )
    ],
    "stg_customers": [_not_null_check("customer_id"), _unique_key_check("customer_id")],
    "stg_products": [_not_null_check("product_id"), _unique_key_check("product_id")],
    "stg_distributor_orders": [
        _not_null_check("order_id", acceptance=False),
        _unique_key_check("order_id"),
    ],
    "stg_distributor_master": [
        _not_null_check("distributor_id", acceptance=False),
        _unique_key_check("distributor_id"),
    ],
    "stg_employees": [
        _not_null_check("employee_id"),
        _duplicate_audit_check("repeated_employee_versions", "employee_id", "version"),
    ],
    "stg_territory_mapping": [
        _duplicate_audit_check("repeated_territories", "territory_id")
    ],
    "stg_return_transactions": [
        _not_null_check("return_id", acceptance=False),
        _unique_key_check("return_id"),
    ],
    "stg_promotion_program": [
        _not_null_check("promotion_id", acceptance=False),
        _unique_key_check("promotion_id"),
    ],
    "dim_date": [Check("checkpoints", _count_failed_calendar_checkpoints)],
    "dim_employees": [
        Check(
            "one_current",
            _make_violation_counter(
                keys_without_one_flag, ["employee_id"], "is_current"
            ),
        )
    ],
    "dim_customers": [_unique_key_check("customer_id")],
    "dim_products": [_unique_key_check("product_id")],
    "dim_distributors": [_unique_key_check("distributor_id")],
    "distributor_history": [
        Check(
            "one_current",
            _make_violation_counter(
                keys_without_one_flag, ["distributor_id"], "is_current"
            ),
            acceptance=False,
        )
    ],
    "fact_sales": [*SALES_KEY_CHECKS, Check("row_count", _silver_sales_count_diff)],
    "mart_sales_vs_target": [_not_null_check("target_revenue", name="missing_target")],
}


def record_checks(
    models: Models,
    table_name: str,
    checks: Sequence[Check] = (),
    columns: Sequence[str] = (),
) -> DataFrame:
    """Check a table, append one result per check to ``audit/check_results`` and return them.

    Runs all checks registered for the table by default. Passing only the `columns` they need
    reduces the cost of reading a table with changes.
    """
    rows = models.read(table_name, *columns)
    checks = checks or CHECKS[table_name]
    shared_inputs = {
        basis: basis(rows, models)
        for basis in {check.basis for check in checks} - {None}
    }
    results = union_all(
        check.violations(shared_inputs.get(check.basis, rows), models)
        .toDF("violations")
        .select(
            lit(table_name).alias("table_name"),
            lit(check.name).alias("check_name"),
            "violations",
            (col("violations") == 0).alias("passed"),
            lit(check.acceptance).alias("acceptance"),
            localtimestamp().alias("checked_at"),
        )
        for check in checks
    )
    stored_results = models.warehouse.table(AUDIT, "check_results").append(results)
    if _log.isEnabledFor(logging.INFO):
        for result in stored_results.collect():
            _log.info(
                "%s %s: %d violations", table_name, result.check_name, result.violations
            )
    return stored_results
