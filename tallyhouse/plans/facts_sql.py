"""The fact tables in DuckDB SQL."""

from tallyhouse.functions.expressions_sql import holds, with_ctes
from tallyhouse.plans import dimensions_sql, silver_sql

FACT_SALES = with_ctes(
    f"""
    SELECT order_id, product_id, customer_id, employee_id, order_date AS date_key,
        (SELECT customer_sk FROM customers c WHERE c.customer_id = s.customer_id) AS customer_sk,
        (SELECT product_sk FROM products p WHERE p.product_id = s.product_id) AS product_sk,
        (SELECT employee_sk FROM versions v
            WHERE v.employee_id = s.employee_id AND {holds("v", "s.order_date")}) AS employee_sk,
        quantity, unit_price, discount_pct, discount_amount, gross_amount, net_amount,
        region, province, channel, delivery_status, payment_method, payment_status
    FROM sales s""",
    sales=silver_sql.STG_SALES_TRANSACTIONS,
    customers=dimensions_sql.DIM_CUSTOMERS,
    products=dimensions_sql.DIM_PRODUCTS,
    versions=dimensions_sql.DIM_EMPLOYEES,
)

FACT_TARGETS = f"""
    SELECT * EXCLUDE (version_date, _source_file, _ingested_at)
    FROM ({silver_sql.STG_SALES_TARGETS_VERSIONED})"""

LATEST_TARGETS = f"SELECT * FROM ({FACT_TARGETS}) WHERE is_latest"

FACT_RETURNS = f"""
    SELECT * EXCLUDE (return_month, _ingested_at) RENAME (return_date AS date_key)
    FROM ({silver_sql.STG_RETURN_TRANSACTIONS})"""
