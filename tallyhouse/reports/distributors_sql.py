"""DuckDB SQL for the distributor reports."""

from tallyhouse.functions.expressions_sql import holds
from tallyhouse.plans.dimensions_sql import DISTRIBUTOR_HISTORY
from tallyhouse.plans.marts_sql import SERVICE_LEVEL_AGGREGATES
from tallyhouse.plans.silver_sql import STG_DISTRIBUTOR_MASTER, STG_DISTRIBUTOR_ORDERS

DISTRIBUTOR_PERFORMANCE_WITH_IDLE = f"""
    SELECT distributor_id, distributor_name, tier, channel,
        coalesce(o.order_count, 0) AS order_count, total_gross_amount, total_delivered_amount,
        avg_fill_rate_pct, ontime_rate, last_order_date, o.order_count IS NULL AS is_idle
    FROM ({STG_DISTRIBUTOR_MASTER}) LEFT JOIN (
        SELECT distributor_id, {SERVICE_LEVEL_AGGREGATES}, max(order_date) AS last_order_date
        FROM ({STG_DISTRIBUTOR_ORDERS}) GROUP BY ALL) o USING (distributor_id)"""

DELIVERY_BY_TIER_AS_OF = f"""
    SELECT tier, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
        count(DISTINCT o.distributor_id) AS distributor_count, {SERVICE_LEVEL_AGGREGATES}
    FROM ({STG_DISTRIBUTOR_ORDERS}) o JOIN ({DISTRIBUTOR_HISTORY}) v
        ON v.distributor_id = o.distributor_id AND {holds("v", "order_date")}
    GROUP BY ALL"""
