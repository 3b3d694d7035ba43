"""Shared SQL fragments for the ``*_sql`` modules.

Each job module has a companion ``*_sql`` module of DuckDB reference queries, which are not tuned
for scale. Tests compare job output against these queries. The SQL reads Bronze tables by name.
"""

from collections.abc import Iterable

IN_CALENDAR = "order_date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'"
FISCAL_YEAR = "year(order_date - INTERVAL 8 MONTH)::INT"
YEAR_AND_MONTH = "year(order_date)::INT AS year, month(order_date)::INT AS month"


def with_ctes(body: str, **ctes: str) -> str:
    """Wrap `body` in a query that defines the given named CTEs."""
    definitions = ",\n".join(f"{name} AS ({query})" for name, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM ({body})"


def union_all_sql(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def is_missing(text: str) -> str:
    tokens = "'', 'nan', 'NaN', 'NaT', 'None', 'NA', 'N/A', 'null', 'NULL'"
    return f"({text} IS NULL OR trim({text}, ' ') IN ({tokens}))"


def as_date(text: str) -> str:
    return f"""CASE WHEN regexp_matches({text}, '^ *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]|$)')
        AND ltrim({text}, ' ') NOT LIKE '0000%'
        THEN TRY_CAST(left(ltrim({text}, ' '), 10) AS DATE) END"""


def as_int(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+([.]0)? *')
        THEN TRY_CAST(trim({text}, ' ') AS INT) END"""


def as_decimal(text: str) -> str:
    """Build SQL to parse a decimal, trying precision 18 first as it is much faster in DuckDB."""
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    casts = ", ".join(
        f"TRY_CAST(trim({text}, ' ') AS DECIMAL({digits},4))" for digits in (18, 20)
    )
    return f"CASE WHEN regexp_full_match({text}, ' *{pattern} *') THEN coalesce({casts}) END"


def percent(numerator: str, denominator: str, places: int = 1) -> str:
    """Build SQL for a percentage, rounded once.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    num, den = (
        f"(({expr})::DECIMAL(38,4) * 10000)::HUGEINT"
        for expr in (numerator, denominator)
    )
    unscaled = (
        f"({200 * 10**places} * abs({num}) + abs({den})) // nullif(2 * abs({den}), 0)"
    )
    signed = f"(sign({num}) * sign({den}) * ({unscaled}))::DECIMAL(38,0)"
    return f"({signed} * {10**-places:.{places}f})::DECIMAL(38,{places})"


def holds(table_alias: str, date_expr: str) -> str:
    end_date = f"coalesce({table_alias}.effective_to, DATE '9999-12-31')"
    return f"{date_expr} BETWEEN {table_alias}.effective_from AND {end_date}"
