"""DuckDB SQL for the reconciliation reports."""

from tallyhouse.functions.expressions_sql import union_all_sql, with_ctes
from tallyhouse.plans import rebuild_sql
from tallyhouse.plans.silver_sql import SILVER_TABLES, select_valid_rows
from tallyhouse.quality.reconcile import GOLD_TABLES
from tallyhouse.sources.specs import SOURCES, Source

_BRONZE_NAMES = f"SELECT unnest({[source.name for source in SOURCES]}) AS source_name"
_LOGGED_ROWS = "coalesce(sum(rows_loaded) FILTER (status = 'SUCCESS'), 0)::BIGINT"

INGEST_LOG_HEALTH = with_ctes(
    f"""
    SELECT source_name, count(*) FILTER (status = 'SUCCESS') AS successes,
        count(*) FILTER (status = 'FAILED') AS failures, {_LOGGED_ROWS} AS rows_loaded,
        sum(duration_sec)::DOUBLE / count(duration_sec) AS avg_duration_sec,
        max(started_at) FILTER (status = 'SUCCESS') AS last_success_at,
        count(source_file) FILTER (status = 'FAILED' AND recency = 1) AS files_to_retry,
        successes > 0 AS has_success
    FROM sources LEFT JOIN entries USING (source_name) GROUP BY source_name""",
    sources=f"{_BRONZE_NAMES} UNION SELECT source_name FROM ingest_log",
    entries="""
    SELECT *, row_number() OVER (
        PARTITION BY source_name, source_file ORDER BY started_at DESC NULLS LAST, log_id DESC
    ) AS recency FROM ingest_log""",
)

LOG_AGAINST_BRONZE = with_ctes(
    """
    SELECT source_name, batch_id, source_file, coalesce(kept, 0) AS bronze_rows,
        coalesce(claimed, 0) AS logged_rows,
        CASE WHEN successes IS NULL THEN 'unlogged'
            WHEN successes = 0 AND kept > 0 THEN 'failed_with_rows'
            WHEN successes = 0 THEN 'failed'
            WHEN bronze_rows <> logged_rows THEN 'count_differs' ELSE 'ok' END AS verdict
    FROM in_bronze FULL JOIN in_log USING (source_name, batch_id, source_file)""",
    in_bronze=union_all_sql(f"""
        SELECT '{source.name}' AS source_name, _batch_id AS batch_id, _source_file AS source_file,
            count(*) AS kept
        FROM {source.name} GROUP BY _batch_id, _source_file""" for source in SOURCES),
    in_log=f"""
    SELECT source_name, batch_id, coalesce(source_file, '') AS source_file,
        {_LOGGED_ROWS} AS claimed, count(*) FILTER (status = 'SUCCESS') AS successes
    FROM ingest_log WHERE source_name IN ({_BRONZE_NAMES}) GROUP BY ALL""",
)


def _layer_counts(source: Source) -> str:
    gold_sql = rebuild_sql.GOLD_TABLES.get(GOLD_TABLES.get(source))
    return f"""
        SELECT '{source.name}' AS source_name, logged_rows, bronze_rows,
            bronze_rows - usable AS rejected_rows, usable - silver_rows AS superseded_rows,
            silver_rows, gold_rows
        FROM (SELECT
            (SELECT {_LOGGED_ROWS} FROM ingest_log WHERE source_name = '{source.name}')
                AS logged_rows,
            (SELECT count(*) FROM {source.name}) AS bronze_rows,
            (SELECT count(*) FROM ({select_valid_rows(source)})) AS usable,
            (SELECT count(*) FROM ({SILVER_TABLES[source.silver_name]})) AS silver_rows,
            {f"(SELECT count(*) FROM ({gold_sql}))" if gold_sql else "NULL::BIGINT"} AS gold_rows)"""


LAYER_COUNTS = union_all_sql(map(_layer_counts, SOURCES))
