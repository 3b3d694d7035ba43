"""The results of the merge jobs in DuckDB SQL."""

from tallyhouse.functions.expressions_sql import with_ctes
from tallyhouse.plans import dimensions_sql, facts_sql, silver_sql
from tallyhouse.sources.specs import CUSTOMERS, EMPLOYEES, PRODUCTS, SALES, Source


def _restrict_to_earlier_loads(query: str, *sources: Source) -> str:
    names = [source.name for source in sources]
    template = "SELECT * FROM {} WHERE _ingested_at < TIMESTAMP '2025-07-01'"
    inner_query = with_ctes(
        query, **{name: f"SELECT * FROM earlier_{name}" for name in names}
    )
    return with_ctes(
        inner_query, **{f"earlier_{name}": template.format(name) for name in names}
    )


def _stable_surrogate_keys(dimension_query: str, source: Source, entity: str) -> str:
    existing_query = _restrict_to_earlier_loads(dimension_query, source)
    return f"""
        SELECT {entity}_id, row_number() OVER (ORDER BY k.{entity}_sk NULLS LAST, {entity}_id) AS sk
        FROM ({dimension_query}) LEFT JOIN ({existing_query}) k USING ({entity}_id)"""


def _change_predicate(source: Source) -> str:
    return " OR ".join(f"m.{name} IS DISTINCT FROM s.{name}" for name in source.columns)


MERGED_SALES = with_ctes(
    f"""
    SELECT m.order_id, m.product_id, m.order_date, m.employee_id, m.net_amount,
        s.net_amount AS previous_net_amount, m._ingested_at,
        CASE WHEN s.order_id IS NULL THEN 'inserted' WHEN {_change_predicate(SALES)} THEN 'updated'
            WHEN m._ingested_at > s._ingested_at THEN 'reloaded' ELSE 'untouched' END AS action
    FROM merged m LEFT JOIN kept s ON s.order_id = m.order_id AND s.product_id = m.product_id""",
    merged=silver_sql.STG_SALES_TRANSACTIONS,
    kept=_restrict_to_earlier_loads(silver_sql.STG_SALES_TRANSACTIONS, SALES),
)

MERGED_CUSTOMERS = with_ctes(
    f"""
    SELECT coalesce(s.customer_sk, (SELECT count(*) FROM kept)
            + row_number() OVER (PARTITION BY s.customer_sk ORDER BY m.customer_id)) AS customer_sk,
        m.* EXCLUDE (_ingested_at),
        CASE WHEN s.customer_sk IS NULL THEN 'inserted' WHEN {_change_predicate(CUSTOMERS)} THEN 'updated'
            ELSE 'unchanged' END AS action
    FROM merged m LEFT JOIN kept s ON s.customer_id = m.customer_id""",
    merged=silver_sql.STG_CUSTOMERS,
    kept=_restrict_to_earlier_loads(dimensions_sql.DIM_CUSTOMERS, CUSTOMERS),
)

_LINE_COLUMNS = (
    "customer_id employee_id date_key net_amount customer_sk product_sk employee_version "
    "employee_from"
).split()

_LINES = f"""
    SELECT order_id, product_id, customer_id, f.employee_id, date_key, net_amount, customer_sk,
        product_sk, version AS employee_version, effective_from AS employee_from
    FROM ({facts_sql.FACT_SALES}) f
    LEFT JOIN ({dimensions_sql.DIM_EMPLOYEES}) USING (employee_sk)"""

MERGED_STAR = with_ctes(
    f"""
    SELECT m.*, CASE WHEN s.order_id IS NULL THEN 'inserted'
        WHEN {" OR ".join(f"m.{name} IS DISTINCT FROM s.{name}" for name in _LINE_COLUMNS)} THEN 'updated'
        ELSE 'unchanged' END AS action
    FROM merged m LEFT JOIN kept s ON s.order_id = m.order_id AND s.product_id = m.product_id""",
    customer_keys=_stable_surrogate_keys(
        dimensions_sql.DIM_CUSTOMERS, CUSTOMERS, "customer"
    ),
    product_keys=_stable_surrogate_keys(
        dimensions_sql.DIM_PRODUCTS, PRODUCTS, "product"
    ),
    merged=f"""
    SELECT l.* REPLACE (c.sk AS customer_sk, p.sk AS product_sk) FROM ({_LINES}) l
    LEFT JOIN customer_keys c ON c.customer_id = l.customer_id
    LEFT JOIN product_keys p ON p.product_id = l.product_id""",
    kept=_restrict_to_earlier_loads(_LINES, SALES, CUSTOMERS, PRODUCTS, EMPLOYEES),
)
