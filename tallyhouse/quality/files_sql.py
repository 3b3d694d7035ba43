"""DuckDB SQL for the landing file manifest and load plan."""

from tallyhouse.sources.specs import SOURCES

FILE_MANIFEST = """
    SELECT *,
        CASE WHEN suffix = 'csv' THEN 'csv'
            WHEN suffix IN ('xlsx', 'xlsm', 'xlsb', 'xls') THEN 'workbook'
            ELSE 'unsupported' END AS reader,
        row_number() OVER (PARTITION BY folder, suffix ORDER BY modified_at DESC, file_path) = 1
            AS is_newest
    FROM (
        SELECT file_path, coalesce(array_to_string(split(file_path, '/')[:-2], '/'), '') AS folder,
            split(file_path, '/')[-1] AS file_name,
            if(contains(file_name, '.'), lower(split(file_name, '.')[-1]), '') AS suffix,
            octet_length(file_bytes) AS size_bytes, modified_at
        FROM landing_files)"""

LANDING_LOAD_PLAN = f"""
    WITH drives (folder, suffixes, is_snapshot, source_name) AS (VALUES
        ('google_drive/sales', ['csv'], false, 'sales_transactions'),
        ('google_drive/returns', ['csv'], false, 'return_transactions'),
        ('google_drive/customers', ['csv'], true, 'customer_master'),
        ('google_drive/distributors', ['csv'], true, 'distributor_master'),
        ('google_drive/distributor_orders', ['xlsx', 'xlsm'], false, 'distributor_orders'),
        ('onedrive/products', ['xlsm'], true, 'product_master'),
        ('onedrive/employees', ['xlsx'], true, 'employee_master'),
        ('onedrive/territories', ['xlsx'], true, 'territory_mapping'),
        ('onedrive/promotions', ['xlsx'], true, 'promotion_program'),
        ('onedrive/sales_targets', ['xlsx'], false, 'sales_target_plan')),
    prefixes AS (
        SELECT printf('SRC%02d', unnest(range(1, 11))) AS prefix,
            unnest({[source.name for source in SOURCES]}) AS source_name)
    SELECT file_path, coalesce(d.source_name, p.source_name) AS source_name,
        CASE WHEN is_snapshot AND NOT is_newest THEN 'superseded'
            WHEN d.source_name IS NOT NULL THEN 'load'
            WHEN prefix IS NULL THEN 'ignored'
            WHEN suffix IN ('xlsx', 'xlsm') OR (suffix = 'csv' AND prefix <> 'SRC10') THEN 'load'
            ELSE 'unsupported' END AS action
    FROM ({FILE_MANIFEST}) f
    LEFT JOIN drives d ON d.folder = f.folder AND list_contains(suffixes, suffix)
    LEFT JOIN prefixes p ON f.folder = 'local' AND prefix = split(file_name, '_')[1]"""
