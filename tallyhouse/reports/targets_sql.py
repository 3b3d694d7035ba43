"""DuckDB SQL for the target reports."""

from tallyhouse.functions.expressions_sql import YEAR_AND_MONTH, percent, with_ctes
from tallyhouse.plans import silver_sql
from tallyhouse.plans.facts_sql import FACT_RETURNS, LATEST_TARGETS
from tallyhouse.plans.marts_sql import MART_SALES_VS_TARGET

SALES_VS_PLAN_IN_FORCE = with_ctes(
    f"""
    SELECT employee_id, year, month, actual_sales, plan_version, f.target_revenue,
        {percent("actual_sales", "f.target_revenue")} AS achievement_pct,
        mart.target_revenue AS latest_target
    FROM mart LEFT JOIN in_force f USING (employee_id, year, month)""",
    mart=MART_SALES_VS_TARGET,
    in_force=f"""
    SELECT DISTINCT ON (employee_id, year, month) *
    FROM ({silver_sql.STG_SALES_TARGETS_VERSIONED})
    JOIN (SELECT employee_id, year, month, make_date(year, month, 1) AS first_day FROM mart)
        USING (employee_id, year, month)
    WHERE effective_from <= last_day(first_day) AND coalesce(effective_to >= first_day, true)
    ORDER BY {silver_sql.version_order()}""",
)

FULL_TARGET_SCORECARD = with_ctes(
    """
    SELECT employee_id, year, month, coalesce(revenue, 0) AS actual_sales, target_revenue,
        coalesce(units, 0) AS actual_quantity, target_quantity,
        coalesce(won, 0) AS new_customers, target_new_customers
    FROM monthly FULL JOIN latest USING (employee_id, year, month)""",
    latest=LATEST_TARGETS,
    sales=f"""
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY order_date, order_id, product_id) AS purchase
    FROM ({silver_sql.STG_SALES_TRANSACTIONS})""",
    monthly=f"""
    SELECT employee_id, {YEAR_AND_MONTH}, sum(net_amount) AS revenue, sum(quantity) AS units,
        count(*) FILTER (purchase = 1 AND customer_id <> '') AS won
    FROM sales WHERE employee_id IS NOT NULL GROUP BY ALL""",
)

FISCAL_YTD_ATTAINMENT = with_ctes(
    """
    SELECT *, if(ytd_achievement_pct IS NULL, NULL,
        rank() OVER (PARTITION BY year, month ORDER BY ytd_achievement_pct DESC NULLS LAST)
    )::INT AS month_rank
    FROM attained""",
    to_date=f"""
    SELECT employee_id, year, month, if(month >= 9, year, year - 1) AS fiscal_year,
        sum(actual_sales) OVER w AS ytd_sales, coalesce(sum(target_revenue) OVER w, 0) AS ytd_target
    FROM ({FULL_TARGET_SCORECARD}) WHERE month BETWEEN 1 AND 12
    WINDOW w AS (PARTITION BY employee_id, fiscal_year ORDER BY year, month)""",
    attained=f"SELECT *, {percent('ytd_sales', 'ytd_target')} AS ytd_achievement_pct FROM to_date",
)

SALES_NET_OF_RETURNS = with_ctes(
    f"""
    SELECT netted.*, target_revenue, {percent("net_sales", "target_revenue")} AS achievement_pct
    FROM netted LEFT JOIN ({LATEST_TARGETS}) USING (employee_id, year, month)""",
    approved=f"""
    SELECT employee_id, year(date_key)::INT AS year, month(date_key)::INT AS month,
        sum(return_amount) AS amount
    FROM ({FACT_RETURNS})
    WHERE status = 'Approved' AND employee_id IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL""",
    netted=f"""
    SELECT employee_id, year, month, coalesce(mart.actual_sales, 0) AS actual_sales,
        coalesce(amount, 0) AS returned_amount,
        coalesce(mart.actual_sales, 0) - coalesce(amount, 0) AS net_sales
    FROM ({MART_SALES_VS_TARGET}) mart FULL JOIN approved USING (employee_id, year, month)""",
)
