"""DuckDB SQL for the transaction checks."""

from tallyhouse.functions.expressions_sql import (
    as_date,
    as_int,
    percent,
    union_all_sql,
    with_ctes,
)
from tallyhouse.plans.facts_sql import FACT_RETURNS
from tallyhouse.plans.marts_sql import ON_TIME
from tallyhouse.plans.silver_sql import (
    SILVER_TABLES,
    STG_SALES_TRANSACTIONS,
    select_latest_rows,
)
from tallyhouse.sources.specs import DISTRIBUTOR_ORDERS

_SALES = "stg_sales_transactions"
_ORDERS = "stg_distributor_orders"
_RETURNS = "stg_return_transactions"

CALENDAR_COVERAGE = union_all_sql(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({date_column}) AS undated_rows,
        count(*) FILTER (year({date_column}) < 2022) AS rows_before,
        count(*) FILTER (year({date_column}) > 2026) AS rows_after,
        min({date_column}) AS first_date, max({date_column}) AS last_date,
        count(DISTINCT {date_column}) FILTER (year({date_column}) BETWEEN 2022 AND 2026) AS days_covered
    FROM ({SILVER_TABLES[table]})"""
    for table, date_column in (
        (_SALES, "order_date"),
        (_ORDERS, "order_date"),
        (_RETURNS, "return_date"),
    )
)

_EXPECTATIONS = [
    (_SALES, "order_id", "product_id", "net_amount", "gross_amount - discount_amount"),
    (_SALES, "order_id", "product_id", "order_month", "month(order_date)"),
    (_SALES, "order_id", "product_id", "order_quarter", "quarter(order_date)"),
    (_SALES, "order_id", "product_id", "order_year", "year(order_date)"),
    (
        _ORDERS,
        "order_id",
        "''",
        "fill_rate_pct",
        percent("qty_delivered", "qty_ordered", 4),
    ),
    (_ORDERS, "order_id", "''", "order_month", "month(order_date)"),
    (_ORDERS, "order_id", "''", "order_quarter", "quarter(order_date)"),
    (_RETURNS, "return_id", "''", "return_month", "month(return_date)"),
]

ARITHMETIC_CONTRADICTIONS = with_ctes(
    "SELECT * FROM compared WHERE abs(stated - expected) > 0.1",
    **{table: SILVER_TABLES[table] for table in (_SALES, _ORDERS, _RETURNS)},
    compared=union_all_sql(
        f"""
        SELECT '{table}' AS table_name, {id_column} AS record_id, {product_expr} AS product_id,
            '{column}' AS column_name, {column}::DECIMAL(38,4) AS stated,
            ({expected_expr})::DECIMAL(38,4) AS expected
        FROM {table}"""
        for table, id_column, product_expr, column, expected_expr in _EXPECTATIONS
    ),
)

RETURN_INTEGRITY = with_ctes(
    """
    SELECT return_id, order_date, sold_quantity, days_to_return, returned_total,
        CASE WHEN NOT EXISTS (SELECT 1 FROM sales WHERE order_id = original_order_id)
                THEN 'unknown_order'
            WHEN order_date IS NULL THEN 'product_not_in_order'
            WHEN days_to_return < 0 THEN 'before_order'
            WHEN returned_total > sold_quantity THEN 'over_returned' ELSE 'ok' END AS verdict
    FROM paired""",
    sales=STG_SALES_TRANSACTIONS,
    paired=f"""
    SELECT return_id, original_order_id, order_date, quantity AS sold_quantity,
        (date_key - order_date)::INT AS days_to_return,
        sum(return_quantity) FILTER (s.order_id IS NOT NULL)
            OVER (PARTITION BY s.order_id, s.product_id) AS returned_total
    FROM ({FACT_RETURNS}) r
    LEFT JOIN sales s ON s.order_id = r.original_order_id AND s.product_id = r.product_id""",
)


def _as_spreadsheet_date(text: str) -> str:
    parts = f"split(trim({text}, ' '), '/')"
    return f"""CASE
        WHEN regexp_full_match({text}, ' *[0-9]{{5}}([.]0)? *')
            THEN DATE '1899-12-30' + {as_int(text)}
        WHEN regexp_full_match({text}, ' *[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} *')
            THEN {as_date(f"array_to_string(list_reverse({parts}), '-')")}
        ELSE {as_date(text)} END"""


RECOVERED_DELIVERY_DATES = f"""
    SELECT order_id, order_date, expected_delivery_date, actual_delivery_date,
        (actual_delivery_date - expected_delivery_date)::INT AS days_late,
        {ON_TIME} AS flagged_on_time, flagged_on_time = (days_late <= 0) AS flag_agrees
    FROM ({select_latest_rows(DISTRIBUTOR_ORDERS, _as_spreadsheet_date)})"""
