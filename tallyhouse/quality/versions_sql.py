"""DuckDB SQL for the plan version and target coverage reports."""

from tallyhouse.functions.expressions_sql import with_ctes
from tallyhouse.plans.facts_sql import LATEST_TARGETS
from tallyhouse.plans.marts_sql import MART_SALES_VS_TARGET
from tallyhouse.plans.silver_sql import STG_SALES_TARGETS_VERSIONED, version_order

TARGET_COVERAGE = with_ctes(
    """
    SELECT year, month, count(m.employee_id) AS mart_rows,
        count(m.employee_id) FILTER (m.target_revenue IS NULL) AS missing_target,
        count(*) FILTER (m.target_revenue = 0) AS zero_target,
        count(t.employee_id) AS latest_targets,
        count(*) FILTER (m.employee_id IS NULL) AS targets_without_sales
    FROM mart m FULL JOIN latest t USING (employee_id, year, month) GROUP BY ALL""",
    mart=MART_SALES_VS_TARGET,
    latest=LATEST_TARGETS,
)

TOP_VERSION_COUNTS = f"""
    SELECT employee_id, year, month, count(*) AS version_count
    FROM ({STG_SALES_TARGETS_VERSIONED})
    GROUP BY ALL ORDER BY version_count DESC, employee_id, year, month LIMIT 20"""

PLAN_REVISIONS = with_ctes(
    """
    SELECT employee_id, year, month, f.plan_version AS first_version,
        f.target_revenue AS first_target, l.plan_version AS latest_version,
        l.target_revenue AS latest_target,
        (l.target_revenue - f.target_revenue)::DECIMAL(38,4) AS target_change,
        count(DISTINCT d.target_revenue) FILTER (d.effective_from = l.effective_from
            AND d.version_date IS NOT DISTINCT FROM l.version_date) > 1 AS ambiguous
    FROM dated d
    JOIN (SELECT * FROM dated WHERE place = 1) f USING (employee_id, year, month)
    JOIN (SELECT * FROM dated WHERE is_latest) l USING (employee_id, year, month)
    GROUP BY ALL HAVING count(DISTINCT d.target_revenue) > 1""",
    dated=f"""
    SELECT *, row_number() OVER (
        PARTITION BY employee_id, year, month ORDER BY {version_order("NULLS FIRST")}) AS place
    FROM ({STG_SALES_TARGETS_VERSIONED}) WHERE effective_from IS NOT NULL""",
)
