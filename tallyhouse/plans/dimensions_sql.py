"""The dimensions in DuckDB SQL."""

from tallyhouse.functions.expressions_sql import with_ctes
from tallyhouse.plans import silver_sql
from tallyhouse.sources.specs import DISTRIBUTORS

DIM_DATE = """
    SELECT d::DATE AS date_key, year(d)::INT AS year, quarter(d)::INT AS quarter,
        month(d)::INT AS month, rpad(monthname(d), 9, ' ') AS month_name,
        week(d)::INT AS week_of_year, day(d)::INT AS day_of_month, dayofweek(d)::INT AS day_of_week,
        rpad(dayname(d), 9, ' ') AS day_name, year(d - INTERVAL 8 MONTH)::INT AS fiscal_year
    FROM range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS days(d)"""

DIM_CUSTOMERS = f"""
    SELECT rank() OVER (ORDER BY customer_id) AS customer_sk, * EXCLUDE (_ingested_at)
    FROM ({silver_sql.STG_CUSTOMERS})"""

DIM_PRODUCTS = f"""
    SELECT rank() OVER (ORDER BY product_id) AS product_sk, * EXCLUDE (_ingested_at)
    FROM ({silver_sql.STG_PRODUCTS})"""

DIM_DISTRIBUTORS = f"""
    SELECT rank() OVER (ORDER BY distributor_id) AS distributor_sk, * EXCLUDE (_ingested_at),
        join_date AS effective_from, NULL::DATE AS effective_to, true AS is_current
    FROM ({silver_sql.STG_DISTRIBUTOR_MASTER})"""

DIM_EMPLOYEES = with_ctes(
    """
    SELECT v.* EXCLUDE (effective_date, resign_date, transfer_note, _ingested_at),
        v.effective_date AS effective_from,
        if(later.employee_sk IS NULL, v.resign_date, later.effective_date - 1) AS effective_to,
        later.employee_sk IS NULL AS is_current
    FROM numbered v LEFT JOIN numbered later
        ON later.employee_id = v.employee_id AND later.employee_sk = v.employee_sk + 1""",
    employees=silver_sql.STG_EMPLOYEES,
    numbered="""
    SELECT row_number() OVER (
        ORDER BY employee_id, effective_date, version NULLS FIRST, _ingested_at,
            full_name NULLS FIRST, gender NULLS FIRST, date_of_birth NULLS FIRST,
            join_date NULLS FIRST, "position" NULLS FIRST, region NULLS FIRST, team NULLS FIRST,
            email NULLS FIRST, phone NULLS FIRST, status NULLS FIRST, resign_date NULLS FIRST,
            transfer_note NULLS FIRST) AS employee_sk, *
    FROM employees WHERE effective_date IS NOT NULL""",
)

_TRACKED = "tier, channel, region, credit_limit, status, assigned_supervisor_id"

DISTRIBUTOR_HISTORY = with_ctes(
    f"""
    SELECT distributor_id, (row_number() OVER w)::INT AS version_no, {_TRACKED},
        taken_on AS effective_from, lead(taken_on) OVER w - 1 AS effective_to,
        lead(taken_on) OVER w IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY distributor_id ORDER BY taken_on)""",
    snapshots=f"""
    SELECT DISTINCT ON (distributor_id, _ingested_at::DATE) *, _ingested_at::DATE AS taken_on
    FROM ({silver_sql.select_valid_rows(DISTRIBUTORS)})
    ORDER BY {silver_sql.load_order(DISTRIBUTORS)}""",
    changes=f"""
    SELECT * FROM snapshots
    QUALIFY ({_TRACKED}) IS DISTINCT FROM
        lag(({_TRACKED})) OVER (PARTITION BY distributor_id ORDER BY taken_on)""",
)
