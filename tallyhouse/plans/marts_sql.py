"""The marts in DuckDB SQL."""

from tallyhouse.functions.expressions_sql import YEAR_AND_MONTH, percent, with_ctes
from tallyhouse.plans import facts_sql, silver_sql

ON_TIME = "coalesce(ontime_delivery IN ('Y', 'true', 'True', '1'), false)"

SERVICE_LEVEL_AGGREGATES = f"""
    count(*) AS order_count, sum(gross_amount) AS total_gross_amount,
    sum(delivered_amount) AS total_delivered_amount,
    sum(fill_rate_pct)::DOUBLE / count(fill_rate_pct) AS avg_fill_rate_pct,
    count(*) FILTER ({ON_TIME}) / count(*) AS ontime_rate"""

MART_SALES_VS_TARGET = with_ctes(
    f"""
    SELECT monthly.*, target_revenue,
        round(actual_sales - coalesce(target_revenue, 0), 2) AS variance_abs,
        {percent("actual_sales", "target_revenue")} AS achievement_pct
    FROM monthly LEFT JOIN plan USING (employee_id, year, month)""",
    plan=facts_sql.LATEST_TARGETS,
    monthly=f"""
    SELECT employee_id, {YEAR_AND_MONTH}, sum(net_amount) AS actual_sales
    FROM ({silver_sql.STG_SALES_TRANSACTIONS}) WHERE employee_id IS NOT NULL GROUP BY ALL""",
)

MART_DISTRIBUTOR_PERFORMANCE = with_ctes(
    f"""
    SELECT distributor_id, distributor_name, tier, members.channel, {SERVICE_LEVEL_AGGREGATES}
    FROM members JOIN placed USING (distributor_id) GROUP BY ALL""",
    members=silver_sql.STG_DISTRIBUTOR_MASTER,
    placed=silver_sql.STG_DISTRIBUTOR_ORDERS,
)
