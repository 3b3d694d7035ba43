"""DuckDB SQL equivalents of the Silver tables."""

from collections.abc import Callable

from tallyhouse.functions.expressions_sql import as_date, as_decimal, as_int
from tallyhouse.sources import specs
from tallyhouse.sources.specs import Kind, Source

PARSERS = {
    Kind.TEXT: str,
    Kind.LABEL: "nullif({}, '')".format,
    Kind.DATE: as_date,
    Kind.INT: as_int,
    Kind.DECIMAL: as_decimal,
}


def select_valid_rows(
    source: Source, date_parser: Callable[[str], str] = as_date
) -> str:
    parsers = {**PARSERS, Kind.DATE: date_parser}
    select_list = ", ".join(
        f'{parsers[kind](f"b.{c}")} AS "{c}"' for c, kind in source.columns.items()
    )
    required_filter = " AND ".join(f"{name}::VARCHAR <> ''" for name in source.required)
    return f"""
        SELECT * FROM (SELECT {select_list}, _source_file, _ingested_at FROM {source.name} b)
        WHERE {required_filter}"""


def load_order(source: Source, direction: str = "DESC NULLS LAST") -> str:
    order_columns = ("_ingested_at", "_source_file", *source.columns)
    return ", ".join(f'"{name}" {direction}' for name in order_columns)


def version_order(direction: str = "DESC NULLS LAST") -> str:
    tiebreakers = load_order(specs.TARGETS, direction)
    return f"effective_from {direction}, version_date {direction}, {tiebreakers}"


def select_latest_rows(
    source: Source, date_parser: Callable[[str], str] = as_date
) -> str:
    return f"""
        SELECT DISTINCT ON ({", ".join(source.key)}) * FROM ({select_valid_rows(source, date_parser)})
        ORDER BY {load_order(source)}"""


def _drop_source_file(query: str) -> str:
    return f"SELECT * EXCLUDE (_source_file) FROM ({query})"


STG_SALES_TRANSACTIONS = select_latest_rows(specs.SALES)
STG_CUSTOMERS = _drop_source_file(select_latest_rows(specs.CUSTOMERS))
STG_PRODUCTS = _drop_source_file(select_latest_rows(specs.PRODUCTS))
STG_DISTRIBUTOR_MASTER = _drop_source_file(select_latest_rows(specs.DISTRIBUTORS))
STG_DISTRIBUTOR_ORDERS = _drop_source_file(select_latest_rows(specs.DISTRIBUTOR_ORDERS))
STG_PROMOTION_PROGRAM = _drop_source_file(select_latest_rows(specs.PROMOTIONS))
STG_RETURN_TRANSACTIONS = _drop_source_file(select_latest_rows(specs.RETURNS))
STG_EMPLOYEES = _drop_source_file(select_valid_rows(specs.EMPLOYEES))
STG_TERRITORY_MAPPING = _drop_source_file(select_valid_rows(specs.TERRITORIES))

STG_SALES_TARGETS_VERSIONED = f"""
    SELECT employee_id, employee_name, region, team, plan_version, version_date, effective_from,
        effective_to, year, month, target_revenue, target_quantity, target_new_customers,
        _source_file, _ingested_at,
        row_number() OVER (PARTITION BY employee_id, year, month ORDER BY {version_order()}) = 1
            AS is_latest
    FROM ({select_valid_rows(specs.TARGETS)})"""

SILVER_TABLES = {
    "stg_sales_transactions": STG_SALES_TRANSACTIONS,
    "stg_sales_targets_versioned": STG_SALES_TARGETS_VERSIONED,
    "stg_customers": STG_CUSTOMERS,
    "stg_products": STG_PRODUCTS,
    "stg_distributor_orders": STG_DISTRIBUTOR_ORDERS,
    "stg_distributor_master": STG_DISTRIBUTOR_MASTER,
    "stg_employees": STG_EMPLOYEES,
    "stg_territory_mapping": STG_TERRITORY_MAPPING,
    "stg_return_transactions": STG_RETURN_TRANSACTIONS,
    "stg_promotion_program": STG_PROMOTION_PROGRAM,
}
