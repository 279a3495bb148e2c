"""DuckDB reference SQL for the back-office queries. DuckDB cannot read archive files."""

from tallyhouse.sources.schemas import SHEETS


def _unpivot_sheet_sql(name: str) -> str:
    columns = [*SHEETS[name], "business_type"]
    cells_sql = ", ".join(f"nullif({column}, '')" for column in columns)
    return f"""
SELECT sheet, row_no, unnest({columns}) AS column_name, coalesce(unnest(cells), 'nan') AS cell_value
FROM (SELECT sheet, [{cells_sql}] AS cells, min(row_no) AS row_no FROM mapping_sheets
      WHERE sheet = '{name}' AND {columns[0]} <> '' GROUP BY ALL)
"""


SHEET_CELLS = "UNION ALL".join(map(_unpivot_sheet_sql, SHEETS))


def _table_profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_position,
    if(column_position = len(names), 'timestamp', 'string') AS stored_type, row_count,
    row_count - unnest(filled) AS null_count, unnest(different) AS distinct_count
FROM (SELECT json_keys(to_json(t)) || ['inserted_at'] AS names FROM {table} t LIMIT 1),
    (SELECT count(*) AS row_count FROM {table}),
    (SELECT list_value(*COLUMNS(*)) AS filled FROM (SELECT count(COLUMNS(*)), count(*) FROM {table})),
    (SELECT list_value(*COLUMNS(*)) AS different FROM (SELECT count(DISTINCT COLUMNS(*)), 1 FROM {table}))
"""


DATABASE_PROFILE = "UNION ALL".join(
    map(
        _table_profile_sql,
        ("region", "nation", "customer", "supplier", "part", "orders", "lineitem"),
    )
)

CALENDAR = """
SELECT day::DATE AS date_nk, strftime(day, '%m/%d/%y') AS date_nk_usa, strftime(day, '%Y%m%d') AS date_code,
    strftime(day, '%Y') AS date_year_num, strftime(day, '%m') AS date_month_num,
    strftime(day, '%B') AS date_month_name, strftime(day, '%b') AS date_month_name_short,
    strftime(day, '%Y-%m') AS year_month_nk, strftime(day, '%Y%m') AS year_month_code,
    strftime(day, '%Y-%b') AS year_month_name_short, strftime(day, '%W') AS date_week_num,
    strftime(day, '%V') AS date_week_num_iso, strftime(day, '%Y-%W') AS year_week_nk
FROM (SELECT unnest(generate_series(DATE '2022-01-01', max(modified_at)::DATE, INTERVAL 1 DAY)) AS day
      FROM order_messages)
"""

ORDER_REPORT_LINES = """
SELECT row_number() OVER (ORDER BY id_sales_order, order_reference, business_type, grand_total, is_test, created_at)
    AS line_no, *
FROM (
    SELECT id_sales_order::VARCHAR AS id_sales_order, coalesce(order_reference, 'nan') AS order_reference,
        business_type, coalesce(grand_total::VARCHAR, 'nan') AS grand_total,
        CASE is_test WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'nan' END AS is_test,
        coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), 'nan') AS created_at
    FROM shop_orders)
"""

PENDING_FILES = r"""
SELECT *, max(modified_at) OVER (PARTITION BY load_name) AS new_mark
FROM (
    SELECT feed || '_' || business_type AS load_name, file_path,
        try_strptime(regexp_extract(file_path, '^\d+/\d+/\d+'), '%Y/%m/%d')::DATE AS folder_date,
        modified_at::TIMESTAMP AS modified_at
    FROM order_messages WHERE file_path LIKE '%json'
    UNION ALL
    SELECT 'attribution', file_path, try_cast(left(split_part(file_path, '_', 2), 10) AS DATE), modified_at::TIMESTAMP
    FROM landing_files WHERE file_path LIKE 'attribution/%csv.gz')
WHERE folder_date BETWEEN '2024-12-29' AND '2025-01-05' AND modified_at > '2024-12-30'
"""

ARCHIVE_WATERMARKS = """
SELECT *, (sum(file_count) OVER (PARTITION BY feed, business_type ORDER BY run_at))::BIGINT AS stored_count
FROM (
    SELECT feed, business_type, run_at, max(modified_at)::TIMESTAMP AS mark, count(*) AS file_count
    FROM order_messages
    ASOF JOIN (SELECT unnest(['2024-12-29', '2025-01-01', '2025-01-05 12:00:00']::TIMESTAMP[]) AS run_at)
        ON modified_at::TIMESTAMP <= run_at
    GROUP BY ALL)
"""

MISSING_MAPPINGS = """
WITH used AS (
    SELECT 'status' AS sheet, business_type, lower(feed) || ' / ' || state_id AS key FROM shop_item_states
    UNION ALL
    SELECT 'cities', business_type, if(feed = 'split', city_name, if(business_type = 'b2c', address3, address2))
    FROM shop_orders
    UNION ALL
    SELECT 'categories', business_type, id_category::VARCHAR FROM catalog_products
    QUALIFY inserted_at = max(inserted_at) OVER (PARTITION BY business_type, feed)
    UNION ALL
    SELECT 'channels', 'b2c', array_to_string([coalesce(part, 'undefined')
        FOR part IN [traffic_source.source, traffic_source.medium, traffic_source.name]], ' / ')
    FROM web_events WHERE shard_kind = 'final'
), listed AS (
    SELECT sheet, business_type, CASE sheet
        WHEN 'status' THEN lower(feed) || ' / ' || try_cast(state_id AS BIGINT)
        WHEN 'cities' THEN order_city_name
        WHEN 'categories' THEN id_product_category
        ELSE traffic_source || ' / ' || traffic_medium || ' / ' || traffic_name END AS key
    FROM mapping_sheets
    WHERE trim(coalesce(try_cast(reporting_rank AS BIGINT)::VARCHAR, city_name_en, category_l1_name_en,
        marketing_channel)) <> ''
)
SELECT *, count(*) AS row_count FROM used ANTI JOIN listed USING (sheet, business_type, key)
WHERE key <> '' GROUP BY ALL
"""

SOURCE_FRESHNESS = """
WITH arrived(input, source, arrived_at) AS (
    SELECT 'order_messages', feed || '/' || business_type, modified_at FROM order_messages
    UNION ALL SELECT 'landing_files', split_part(file_path, '/', 1), modified_at FROM landing_files
    UNION ALL SELECT 'api_pages', api, fetched_at FROM api_pages WHERE status_code = 200
    UNION ALL SELECT 'crm_records', object_name, seen_at FROM crm_records
    UNION ALL SELECT 'web_events', shard_kind,
        try_strptime(event_date, '%Y%m%d') + to_days(if(shard_kind = 'final', 2, 0)) FROM web_events
), days AS (
    SELECT *, max(day) OVER (PARTITION BY input, source) AS last_day,
        day - lag(day) OVER (PARTITION BY input, source ORDER BY day) AS pause
    FROM (SELECT input, source, arrived_at::DATE AS day, count(*) AS n FROM arrived
          WHERE arrived_at <= '2025-01-05 12:00:00' GROUP BY ALL)
)
SELECT input, source, last_day, max(n) FILTER (day = last_day) AS last_day_rows,
    avg(n) FILTER (day < last_day) AS usual_day_rows, max(pause) AS longest_pause_days,
    DATE '2025-01-05' - last_day AS silent_days,
    if(count(pause) = 0, 'delivered_once', if(silent_days > longest_pause_days, 'overdue', 'on_time')) AS status
FROM days WHERE last_day - day <= 60 GROUP BY input, source, last_day
"""
