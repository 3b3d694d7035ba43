"""DuckDB SQL for the sales reports."""

from tallyhouse.functions.expressions_sql import (
    FISCAL_YEAR,
    IN_CALENDAR,
    YEAR_AND_MONTH,
    holds,
    with_ctes,
)
from tallyhouse.plans.dimensions_sql import DIM_DATE, DIM_EMPLOYEES
from tallyhouse.plans.silver_sql import STG_SALES_TRANSACTIONS, STG_TERRITORY_MAPPING

CALENDAR_LINES = f"""
    SELECT *, {FISCAL_YEAR} AS fiscal_year FROM ({STG_SALES_TRANSACTIONS}) WHERE {IN_CALENDAR}"""

SALES_BY_TEAM_AS_OF = f"""
    SELECT v.region, v.team, {YEAR_AND_MONTH}, count(*) AS line_count,
        count(DISTINCT s.employee_id) AS employee_count, sum(net_amount) AS net_amount
    FROM ({STG_SALES_TRANSACTIONS}) s
    JOIN ({DIM_EMPLOYEES}) v ON v.employee_id = s.employee_id AND {holds("v", "order_date")}
    GROUP BY ALL"""

TERRITORY_SALES = with_ctes(
    f"""
    SELECT coalesce(territory_id, '') AS territory_id, {YEAR_AND_MONTH}, count(*) AS line_count,
        sum(net_amount) AS net_amount, count(*) FILTER (seller <> holder) AS other_seller_lines
    FROM assigned GROUP BY ALL""",
    assigned=f"""
    SELECT DISTINCT ON (order_id, product_id) order_date, net_amount, territory_id,
        s.employee_id AS seller, t.employee_id AS holder
    FROM ({STG_SALES_TRANSACTIONS}) s
    LEFT JOIN (SELECT * FROM ({STG_TERRITORY_MAPPING}) WHERE customer_id <> '') t
        ON t.customer_id = s.customer_id
        AND order_date BETWEEN effective_date AND coalesce(expiry_date, DATE '9999-12-31')
    ORDER BY effective_date DESC, t._ingested_at DESC, territory_id DESC, holder DESC NULLS LAST""",
)

SALES_FISCAL_ROLLUP = f"""
    SELECT (3 - grouping(fiscal_year) - grouping(region) - grouping(channel))::INT AS depth,
        fiscal_year, region, channel, count(*) AS line_count,
        count(DISTINCT order_id) AS order_count, sum(gross_amount) AS gross_amount,
        sum(discount_amount) AS discount_amount, sum(net_amount) AS net_amount
    FROM ({CALENDAR_LINES}) GROUP BY ROLLUP (fiscal_year, region, channel) HAVING count(*) > 0"""

SALES_BY_CALENDAR_DAY = f"""
    SELECT d.*, count(order_id) AS line_count, coalesce(sum(net_amount), 0) AS net_amount
    FROM ({DIM_DATE}) d LEFT JOIN ({STG_SALES_TRANSACTIONS}) ON order_date = date_key
    GROUP BY ALL"""

DAILY_SALES_SERIES = with_ctes(
    """
    SELECT province, date_key, line_count, net_amount,
        sum(net_amount) OVER (w RANGE INTERVAL 27 DAY PRECEDING) AS net_28_days,
        sum(net_amount) OVER (PARTITION BY province, fiscal_year ORDER BY date_key)
            AS net_fiscal_ytd,
        sum(net_amount) OVER (
            w RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 364 DAY PRECEDING
        ) AS net_year_ago
    FROM daily WINDOW w AS (PARTITION BY province ORDER BY date_key)""",
    sales=f"SELECT *, order_date AS date_key FROM ({CALENDAR_LINES}) WHERE province <> ''",
    grid=f"""
    SELECT province, unnest((SELECT list(d) FROM ({DIM_DATE}) d), recursive := true)
    FROM (SELECT DISTINCT province FROM sales)""",
    daily="""
    SELECT province, date_key, grid.fiscal_year, count(order_id) AS line_count,
        coalesce(sum(net_amount), 0) AS net_amount
    FROM grid LEFT JOIN sales USING (province, date_key) GROUP BY ALL""",
)

# Sorted order values, the exact reference for approx_order_value_quantiles.
ORDER_VALUES = f"""
    SELECT channel, fiscal_year, list(order_value ORDER BY order_value) AS order_values
    FROM (
        SELECT channel, fiscal_year, order_id, sum(net_amount) AS order_value
        FROM ({CALENDAR_LINES}) WHERE channel <> '' AND net_amount IS NOT NULL GROUP BY ALL)
    GROUP BY ALL"""
