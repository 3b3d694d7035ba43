"""DuckDB SQL for the duplicate key, orphan and history reports."""

from tallyhouse.functions.expressions_sql import union_all_sql, with_ctes
from tallyhouse.plans.dimensions_sql import DIM_EMPLOYEES
from tallyhouse.plans.facts_sql import FACT_SALES
from tallyhouse.plans.silver_sql import STG_EMPLOYEES, STG_TERRITORY_MAPPING

DUPLICATE_KEYS = f"""
    SELECT 'stg_employees' AS table_name, employee_id AS key_id, coalesce(version, '') AS version,
        count(*) AS row_count
    FROM ({STG_EMPLOYEES}) GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_territory_mapping', territory_id, '', count(*)
    FROM ({STG_TERRITORY_MAPPING}) GROUP BY ALL HAVING count(*) > 1"""

FACT_SALES_ORPHANS = with_ctes(
    """
    SELECT dimension, natural_id,
        CASE WHEN natural_id = '' THEN 'blank'
            WHEN dimension = 'employee' AND natural_id IN (SELECT employee_id FROM staff)
            THEN 'out_of_period' ELSE 'unknown' END AS reason,
        count(*) AS line_count, sum(net_amount) AS net_amount,
        min(date_key) AS first_date, max(date_key) AS last_date
    FROM orphans GROUP BY dimension, natural_id""",
    fact=FACT_SALES,
    staff=DIM_EMPLOYEES,
    orphans=union_all_sql(
        f"""
        SELECT '{name}' AS dimension, coalesce({name}_id, '') AS natural_id, date_key, net_amount
        FROM fact WHERE {name}_sk IS NULL"""
        for name in ("customer", "product", "employee")
    ),
)

MULTI_VERSION_EMPLOYEES = with_ctes(
    """
    SELECT employee_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
        count(*) FILTER (effective_to < effective_from) AS empty_periods,
        count(*) FILTER (region IS DISTINCT FROM previous_region) AS region_changes,
        max(region) FILTER (is_current) AS current_region
    FROM steps GROUP BY employee_id HAVING count(*) > 1""",
    steps=f"""
    SELECT *, lag(region, 1, region) OVER (PARTITION BY employee_id ORDER BY employee_sk)
        AS previous_region
    FROM ({DIM_EMPLOYEES})""",
)

_ASSIGNMENTS = f"""
    SELECT customer_id, employee_id, effective_date AS first_day,
        coalesce(expiry_date, DATE '9999-12-31') AS last_day
    FROM ({STG_TERRITORY_MAPPING})
    WHERE effective_date IS NOT NULL AND customer_id <> '' AND employee_id <> ''"""

TERRITORY_OVERLAPS = with_ctes(
    """
    SELECT DISTINCT a.customer_id, a.employee_id AS employee_a, b.employee_id AS employee_b,
        greatest(a.first_day, b.first_day) AS overlap_from,
        least(a.last_day, b.last_day) AS overlap_to
    FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.employee_id < b.employee_id
    WHERE overlap_from <= overlap_to""",
    held=_ASSIGNMENTS,
)

CONTESTED_CUSTOMER_PERIODS = with_ctes(
    """
    SELECT customer_id, turn AS contested_from,
        lead(turn) OVER (PARTITION BY customer_id ORDER BY turn) - 1 AS contested_to, employee_count
    FROM changes QUALIFY employee_count > 1""",
    held=_ASSIGNMENTS,
    counted="""
    SELECT t.customer_id, turn, count(DISTINCT employee_id) AS employee_count
    FROM (SELECT DISTINCT customer_id, unnest([first_day, last_day + 1]) AS turn FROM held) t
    LEFT JOIN held ON held.customer_id = t.customer_id AND turn BETWEEN first_day AND last_day
    GROUP BY ALL""",
    changes="""
    SELECT * FROM counted
    QUALIFY employee_count
        <> lag(employee_count, 1, 0) OVER (PARTITION BY customer_id ORDER BY turn)""",
)
