"""The result of the fiscal calendar rebuild in DuckDB SQL."""

from tallyhouse.functions.expressions_sql import with_ctes
from tallyhouse.plans import silver_sql

FISCAL_YEAR_TOTALS = with_ctes(
    """
    SELECT year(d - INTERVAL 3 MONTH)::INT AS fiscal_year, min(d) AS first_day, max(d) AS last_day,
        count(DISTINCT d) AS day_count, count(*) FILTER (kind = 1) AS line_count,
        count(*) FILTER (kind = 2) AS distributor_order_count,
        count(*) FILTER (kind = 3) AS return_count,
        coalesce(sum(net_amount), 0)::DECIMAL(38, 4) AS net_amount
    FROM days LEFT JOIN business USING (d) GROUP BY 1""",
    business=f"""
    SELECT 1 AS kind, order_date AS d, net_amount FROM ({silver_sql.STG_SALES_TRANSACTIONS})
    UNION ALL SELECT 2, order_date, NULL FROM ({silver_sql.STG_DISTRIBUTOR_ORDERS})
    UNION ALL SELECT 3, return_date, NULL FROM ({silver_sql.STG_RETURN_TRANSACTIONS})""",
    days="""
    SELECT unnest(generate_series(make_date(least(min(year(d)), 2022), 1, 1),
        make_date(greatest(max(year(d)), 2026), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM business""",
)
