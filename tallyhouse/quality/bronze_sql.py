"""DuckDB SQL equivalents of the Bronze profiling reports."""

from tallyhouse.functions.expressions_sql import is_missing, union_all_sql, with_ctes
from tallyhouse.plans.rebuild_sql import is_unparseable
from tallyhouse.plans.silver_sql import load_order, select_valid_rows
from tallyhouse.quality.bronze import CANDIDATE_KEYS
from tallyhouse.sources.specs import SALES, SOURCES

BRONZE_INVENTORY = union_all_sql(f"""
    SELECT '{source.name}' AS table_name, count(*) AS row_count,
        count(DISTINCT _source_file) AS file_count, count(DISTINCT _batch_id) AS batch_count,
        min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
    FROM {source.name}""" for source in SOURCES)

KEY_PROFILE = union_all_sql(
    f"""
    SELECT '{source.name}' AS table_name, '{",".join(key)}' AS key_columns,
        (SELECT count(*) FROM {source.name}) AS row_count,
        ((SELECT count(*) FROM {source.name}) - coalesce(sum(n), 0))::BIGINT AS blank_rows,
        count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
        coalesce(max(n), 0) AS max_rows_per_key
    FROM (
        SELECT count(*) AS n FROM {source.name}
        WHERE {" AND ".join(f"length({name}) > 0" for name in key)} GROUP BY {", ".join(key)})"""
    for source, key in CANDIDATE_KEYS
)

# Exact counterpart of `approx_column_profile`.
EXACT_COLUMN_PROFILE = union_all_sql(
    f"""
    SELECT '{source.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({is_missing("cell")}) AS missing_rows,
        count(DISTINCT cell) FILTER (NOT {is_missing("cell")}) AS distinct_values
    FROM (SELECT "{name}" AS cell FROM {source.name})"""
    for source in SOURCES
    for name in source.columns
)

UNREADABLE_VALUES = union_all_sql(
    f"""
    SELECT '{source.name}' AS table_name, '{name}' AS column_name, _source_file AS source_file,
        {name} AS raw_value, count(*) AS occurrences
    FROM {source.name} WHERE {is_unparseable(source, name)} GROUP BY _source_file, {name}"""
    for source in SOURCES
    for name in source.typed_columns
)

SALES_RELOAD_CONFLICTS = with_ctes(
    f"""
    SELECT order_id, product_id, count(*) AS row_count, count(DISTINCT payload) AS variant_count,
        first(net_amount ORDER BY {load_order(SALES, "NULLS FIRST")}) AS first_net_amount,
        first(net_amount ORDER BY {load_order(SALES)}) AS final_net_amount,
        count(DISTINCT payload) FILTER (_ingested_at = last_time) > 1 AS tied
    FROM loads GROUP BY order_id, product_id HAVING variant_count > 1""",
    loads=f"""
    SELECT *, dense_rank() OVER (line ORDER BY {", ".join(SALES.columns)}) AS payload,
        max(_ingested_at) OVER line AS last_time
    FROM ({select_valid_rows(SALES)}) WINDOW line AS (PARTITION BY order_id, product_id)
    QUALIFY count(*) OVER line > 1""",
)
