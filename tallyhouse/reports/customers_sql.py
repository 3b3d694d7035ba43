"""DuckDB SQL for the customer reports."""

from tallyhouse.functions.expressions_sql import YEAR_AND_MONTH, with_ctes
from tallyhouse.plans.silver_sql import STG_CUSTOMERS
from tallyhouse.reports.sales_sql import CALENDAR_LINES

TOP_CUSTOMERS = with_ctes(
    """
    SELECT fiscal_year, region,
        (row_number() OVER (market ORDER BY net_amount DESC, customer_id))::INT AS place,
        customer_id, customer_name, net_amount,
        net_amount::DOUBLE / nullif(sum(net_amount) OVER market, 0)::DOUBLE AS sales_share
    FROM bought WINDOW market AS (PARTITION BY fiscal_year, region) QUALIFY place <= 10""",
    bought=f"""
    SELECT fiscal_year, c.region, customer_id, customer_name, sum(net_amount) AS net_amount
    FROM ({CALENDAR_LINES}) s JOIN ({STG_CUSTOMERS}) c USING (customer_id)
    WHERE s.net_amount IS NOT NULL GROUP BY ALL""",
)

# Exact reference counts for approx_active_customers.
EXACT_ACTIVE_CUSTOMERS = with_ctes(
    """
    SELECT channel, year, month, line_count, active_customers,
        (SELECT count(DISTINCT customer_id) FROM sales s
            WHERE s.channel = m.channel AND s.fiscal_year = m.fiscal_year
                AND s.order_date <= m.last_sale) AS fiscal_ytd_customers
    FROM monthly m""",
    sales=f"SELECT * FROM ({CALENDAR_LINES}) WHERE channel <> '' AND customer_id <> ''",
    monthly=f"""
    SELECT channel, fiscal_year, {YEAR_AND_MONTH}, count(*) AS line_count,
        count(DISTINCT customer_id) AS active_customers, max(order_date) AS last_sale
    FROM sales GROUP BY ALL""",
)

CUSTOMER_ACCOUNT_GROUPS = f"""
    WITH RECURSIVE customers AS ({STG_CUSTOMERS}),
    codes AS (
        SELECT customer_id, kind || regexp_replace(code, '[^0-9]', '', 'g') AS code
        FROM customers UNPIVOT (code FOR kind IN (tax_code, phone))
        WHERE regexp_matches(code, '[1-9]')),
    reached (account_id, customer_id) AS (
        SELECT customer_id, customer_id FROM customers
        UNION
        SELECT account_id, other.customer_id
        FROM reached JOIN codes own USING (customer_id) JOIN codes other USING (code)
        WHERE other.customer_id > account_id)
    SELECT *, count(*) OVER (PARTITION BY account_id) AS account_size
    FROM (SELECT customer_id, min(account_id) AS account_id FROM reached GROUP BY customer_id)"""
