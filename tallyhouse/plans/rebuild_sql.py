"""DuckDB SQL equivalents of the rebuild job reports."""

from tallyhouse.functions.expressions_sql import is_missing, union_all_sql, with_ctes
from tallyhouse.plans import dimensions_sql, facts_sql, marts_sql
from tallyhouse.plans.rebuild import CONTROL_TOTAL_COLUMNS
from tallyhouse.plans.silver_sql import PARSERS, SILVER_TABLES
from tallyhouse.sources.specs import SOURCES, Source

GOLD_TABLES = {
    "dim_date": dimensions_sql.DIM_DATE,
    "dim_employees": dimensions_sql.DIM_EMPLOYEES,
    "dim_customers": dimensions_sql.DIM_CUSTOMERS,
    "dim_products": dimensions_sql.DIM_PRODUCTS,
    "dim_distributors": dimensions_sql.DIM_DISTRIBUTORS,
    "fact_sales": facts_sql.FACT_SALES,
    "fact_targets": facts_sql.FACT_TARGETS,
    "fact_returns": facts_sql.FACT_RETURNS,
    "mart_sales_vs_target": marts_sql.MART_SALES_VS_TARGET,
    "mart_distributor_performance": marts_sql.MART_DISTRIBUTOR_PERFORMANCE,
}

CONTROL_TOTALS = union_all_sql(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
        sum({CONTROL_TOTAL_COLUMNS.get(name, "NULL")})::DECIMAL(38,4) AS control_total
    FROM ({query})"""
    for layer, tables in (("staging", SILVER_TABLES), ("dwh", GOLD_TABLES))
    for name, query in tables.items()
)


def _null_check(
    table: str, column: str, check_name: str = "null_key"
) -> tuple[str, str, str]:
    return table, check_name, f"SELECT count(*) - count({column}) FROM {table}"


def _group_check(
    table: str,
    key: str,
    check_name: str = "repeated_key",
    fail_condition: str = "count(*) > 1",
) -> tuple[str, str, str]:
    violations_sql = f"SELECT 1 FROM {table} GROUP BY {key} HAVING {fail_condition}"
    return table, check_name, f"SELECT count(*) FROM ({violations_sql})"


_CHECKS = [
    _null_check("stg_sales_transactions", "order_id"),
    _null_check("stg_customers", "customer_id"),
    _null_check("stg_products", "product_id"),
    _null_check("stg_employees", "employee_id"),
    *[
        _group_check(source.silver_name, ", ".join(source.key))
        for source in SOURCES
        if source.key
    ],
    _group_check("stg_employees", "employee_id, version"),
    _group_check("stg_territory_mapping", "territory_id"),
    _group_check("dim_customers", "customer_id"),
    _group_check("dim_products", "product_id"),
    _group_check("dim_distributors", "distributor_id"),
    _group_check(
        "stg_sales_targets_versioned",
        "employee_id, year, month",
        "one_latest",
        "sum(is_latest::INT) <> 1",
    ),
    _group_check(
        "dim_employees", "employee_id", "one_current", "sum(is_current::INT) <> 1"
    ),
    _null_check("fact_sales", "customer_sk", "orphan_customer"),
    _null_check("fact_sales", "product_sk", "orphan_product"),
    _null_check("fact_sales", "employee_sk", "orphan_employee"),
    _null_check("mart_sales_vs_target", "target_revenue", "missing_target"),
    (
        "fact_sales",
        "row_count",
        "SELECT abs(count(*) - (SELECT count(*) FROM stg_sales_transactions)) FROM fact_sales",
    ),
    (
        "dim_date",
        "checkpoints",
        """
        SELECT 4 - (min(date_key) = '2022-01-01')::INT - (max(date_key) = '2026-12-31')::INT
            - count(*) FILTER (date_key IN ('2023-10-01', '2024-01-01') AND fiscal_year = 2023)
        FROM dim_date""",
    ),
]

CHECK_RESULTS = with_ctes(
    "SELECT *, violations = 0 AS passed FROM counted",
    **SILVER_TABLES,
    **GOLD_TABLES,
    counted=union_all_sql(
        f"SELECT '{table}' AS table_name, '{check_name}' AS check_name, ({count_sql}) AS violations"
        for table, check_name, count_sql in _CHECKS
    ),
)


def is_unparseable(source: Source, name: str) -> str:
    return (
        f"(NOT {is_missing(name)} AND ({PARSERS[source.columns[name]](name)}) IS NULL)"
    )


def _strict_report(source: Source) -> str:
    bad_column_cases = " ".join(
        f"WHEN {is_unparseable(source, c)} THEN '{c}'" for c in source.typed_columns
    )
    required_filter = " AND ".join(f"{name} <> ''" for name in source.required)
    return f"""
        SELECT '{source.name}' AS source_name, if(count(bad) > 0, 'REFUSED', 'BUILT') AS status,
            count(*) AS checked_rows, count(bad) AS bad_rows,
            arg_min(bad, list_position({source.typed_columns}, bad)) AS first_bad_column,
            if(count(bad) > 0, 0, (SELECT count(*) FROM ({SILVER_TABLES[source.silver_name]})))
                AS rows_written
        FROM (SELECT CASE {bad_column_cases} END AS bad FROM {source.name} WHERE {required_filter})"""


STRICT_REBUILD_REPORT = union_all_sql(map(_strict_report, SOURCES))
