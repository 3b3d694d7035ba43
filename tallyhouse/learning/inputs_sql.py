"""DuckDB reference queries for the exactly computable parts of the ML job outputs."""

from tallyhouse.functions.expressions_sql import YEAR_AND_MONTH, with_ctes
from tallyhouse.plans import silver_sql

DELIVERY_OUTCOMES = f"""
    SELECT order_id, actual_delivery_date > expected_delivery_date AS is_late,
        order_date < DATE '2025-07-01' AS is_past
    FROM ({silver_sql.STG_DISTRIBUTOR_ORDERS}) WHERE is_late IS NOT NULL AND is_past IS NOT NULL"""

FORECAST_MONTHS = with_ctes(
    """
    SELECT f.employee_id, 2025 AS year, f.month::INT AS month,
        coalesce(sum(amount) FILTER (m.year = 2025), 0) AS actual_sales,
        coalesce(sum(amount) FILTER (m.year = 2024), 0) AS sales_year_ago
    FROM future f LEFT JOIN monthly m ON m.employee_id = f.employee_id AND m.month = f.month
    GROUP BY f.employee_id, f.month""",
    monthly=f"""
    SELECT employee_id, {YEAR_AND_MONTH}, sum(net_amount) AS amount
    FROM ({silver_sql.STG_SALES_TRANSACTIONS}) WHERE employee_id <> '' GROUP BY ALL""",
    future="""
    SELECT employee_id, unnest(range(7, 13)) AS month FROM (
        SELECT employee_id FROM monthly WHERE year * 100 + month BETWEEN 202301 AND 202506
        GROUP BY employee_id HAVING count(*) >= 12)""",
)

CUSTOMER_PURCHASES = f"""
    SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_count, coalesce(sum(net_amount), 0) AS net_amount
    FROM ({silver_sql.STG_SALES_TRANSACTIONS})
    SEMI JOIN ({silver_sql.STG_CUSTOMERS}) USING (customer_id)
    WHERE year(order_date) BETWEEN 2023 AND 2025 GROUP BY customer_id"""
