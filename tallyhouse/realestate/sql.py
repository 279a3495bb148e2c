"""DuckDB SQL reference implementations of the real estate queries."""

from tallyhouse.sources.sql import (
    json_documents_sql,
    json_field_sql,
    pages,
    try_cast_sql,
)

_DECIMAL = "DECIMAL(38, 9)"


def _json_text_sql(document: str, path: str, default: str = "nan") -> str:
    value = json_field_sql(document, path)
    normalized = f"if(json_type({document}, '$.{path}') = 'BOOLEAN', if({value} = 'true', 'True', 'False'), {value})"
    return f"coalesce(nullif({normalized}, ''), '{default}')"


_ENTRIES = f"""(FROM (SELECT fetched_at, unnest(json_extract(doc, '$.included[*]')) AS entry FROM {pages("portal_a")})
    WHERE {json_field_sql("entry", "type")} = 'property')"""
_ATTRIBUTES = """type_identifier bedroom_name bedroom_value bathroom_value size default_price date_insert
    completion_status verified verified_by_owner location_tree_path share_url""".split()

_PORTAL_A = f"""(
    SELECT {_json_text_sql("entry", "attributes.name")} AS name, {_json_text_sql("entry", "id")} AS listing_nk,
        if({json_field_sql("entry", "meta.price_text")} ILIKE '%ask%', '0', '1') AS price_text,
        {", ".join(_json_text_sql("entry", "attributes." + name) + " AS " + name for name in _ATTRIBUTES)},
        fetched_at::TIMESTAMP AS inserted_at
    FROM {_ENTRIES} WHERE name <> 'nan')"""

PORTAL_A_LISTINGS = f"SELECT * EXCLUDE (verified_by_owner) FROM {_PORTAL_A}"

_PORTAL_B = f"""(
    SELECT {json_field_sql("hit", "name.en")} AS name, {_json_text_sql("hit", "id")} AS listing_nk,
        {_json_text_sql("hit", "price")} AS default_price, {_json_text_sql("hit", "bedrooms")} AS bedroom_value,
        {_json_text_sql("hit", "categories.name.en[0]")} AS category_identifier,
        {_json_text_sql("hit", "categories.name.en[1]")} AS offering_type,
        {_json_text_sql("hit", "categories.slug[0]")} AS type_identifier, {_json_text_sql("hit", "agent.name.en")} AS broker_id,
        coalesce(nullif(coalesce({json_field_sql("hit", "agent_profile.id")}, '-9999'), ''), 'nan') AS agent_id,
        coalesce(nullif(coalesce({json_field_sql("hit", "listed_by.en")}, 'unknown'), ''), 'nan') AS listed_by,
        coalesce(nullif(concat(
            if({json_field_sql("hit", "is_premium_ad", "BOOLEAN")}, '|premium', NULL),
            if({json_field_sql("hit", "highlighted_ad", "BOOLEAN")}, '|highlighted', NULL),
            if({json_field_sql("hit", "featured_listing", "BOOLEAN")}, '|featured', NULL),
            if({json_field_sql("hit", "promoted", "BOOLEAN")}, '|promoted', NULL)), ''), 'nan') AS listing_level_label,
        concat_ws(',', {_json_text_sql("hit", "city.name.en", "unknown_city")},
            coalesce(list_aggregate({json_field_sql("hit", "neighborhoods.name.en[*]")}, 'string_agg', '|/|'),
                     'unspecified_area'),
            coalesce({json_field_sql("hit", "building.name.en")}, 'unknown_building')) AS location_tree_path,
        if({json_field_sql("hit", "active", "BOOLEAN")}, 'False', 'True') AS is_expired,
        coalesce(strftime(to_timestamp({json_field_sql("hit", "added", "BIGINT")}), '%Y-%m-%d %H:%M:%S'), 'nan') AS date_insert,
        'sqft' AS size_unit_identifier, 'AED' AS price_period_label, fetched_at::TIMESTAMP AS inserted_at
    FROM (SELECT fetched_at, unnest(json_extract(doc, '$.results[0].hits[*]')) AS hit FROM {pages("portal_b")})
    WHERE name <> '')"""

PORTAL_B_LISTINGS = f"SELECT * FROM {_PORTAL_B}"

ATTRIBUTE_HISTORY = f"""
WITH entries AS (SELECT fetched_at, json_extract(entry, '$.attributes') AS attributes FROM {_ENTRIES}),
sent AS (SELECT DISTINCT fetched_at, unnest(json_keys(attributes)) AS column_name FROM entries)
SELECT c.column_name, min(s.fetched_at)::TIMESTAMP AS added_at, count(*) FILTER (s.fetched_at IS NULL) AS null_count,
    count(s.fetched_at) FILTER (coalesce(json_extract_string(attributes, c.column_name), '') IN ('', 'nan'))
        AS nan_count,
    count(*) - null_count - nan_count AS value_count
FROM entries e CROSS JOIN (SELECT DISTINCT column_name FROM sent) c
LEFT JOIN sent s ON s.fetched_at = e.fetched_at AND s.column_name = c.column_name
GROUP BY c.column_name
"""

_REGISTRY_RECORDS = f"""(
    WITH usable AS (
        FROM {json_documents_sql("api_pages", "api LIKE 'registry%' AND status_code = 200")}
        WHERE date_from IS NOT NULL AND date_to IS NOT NULL AND json_type(doc, '$.response.result') = 'ARRAY'
    ), listed AS (
        SELECT *,
            coalesce({json_field_sql("record", "TRANSACTION_NUMBER")}, {json_field_sql("record", "CONTRACT_NUMBER")}) AS record_number,
            coalesce({json_field_sql("record", "INSTANCE_DATE", "TIMESTAMP")},
                     {json_field_sql("record", "REGISTRATION_DATE", "TIMESTAMP")}) AS record_time
        FROM (SELECT * EXCLUDE (doc, body), unnest(json_extract(doc, '$.response.result[*]')) AS record FROM usable)
    )
    FROM listed r WHERE record_number <> '' AND record_time::DATE BETWEEN date_from AND date_to AND NOT EXISTS (
        SELECT 1 FROM usable u WHERE u.api = r.api AND u.fetched_at > r.fetched_at
            AND record_time::DATE BETWEEN u.date_from AND u.date_to))"""

REGISTRY_RECORDS = f"""
SELECT api, record_number, record_time,
    coalesce({json_field_sql("record", "TRANS_VALUE", _DECIMAL)}, {json_field_sql("record", "ANNUAL_AMOUNT", _DECIMAL)}) AS amount,
    {_json_text_sql("record", "AREA_EN")} AS area_en, {_json_text_sql("record", "PROJECT_EN")} AS project_en,
    fetched_at::TIMESTAMP AS fetched_at
FROM {_REGISTRY_RECORDS}
"""

PROPERTY_TRANSACTIONS = f"""
SELECT (record_time + INTERVAL 4 HOUR)::DATE AS transaction_date_nk, record_number AS transaction_nk,
    {_json_text_sql("record", "GROUP_EN")} AS transaction_type_name_en,
    {_json_text_sql("record", "PROCEDURE_EN")} AS transaction_subtype_name_en,
    {_json_text_sql("record", "USAGE_EN")} AS deal_type_name_en, {_json_text_sql("record", "AREA_EN")} AS district_name_en,
    {_json_text_sql("record", "PROP_TYPE_EN")} AS property_type_name_en,
    {_json_text_sql("record", "PROP_SB_TYPE_EN")} AS property_subtype_name_en,
    {_json_text_sql("record", "ROOMS_EN")} AS property_room_number_en,
    {_json_text_sql("record", "IS_OFFPLAN_EN")} AS property_completion_name_en,
    {json_field_sql("record", "TRANS_VALUE", _DECIMAL)} AS transaction_value_aed,
    coalesce(nullif({_json_text_sql("record", "PROJECT_EN")}, 'nan'), 'unidentified') AS building_name_en,
    coalesce({json_field_sql("record", "ACTUAL_AREA", _DECIMAL)}, -9999) AS size
FROM {_REGISTRY_RECORDS} WHERE api = 'registry_sales'
"""


def _listing_fact_sql(snapshots: str) -> str:
    return f"""(
SELECT number AS listing_nk, crawl_date, (crawled + INTERVAL 4 HOUR)::DATE AS scrapping_date_nk, property_type_name_en,
    CASE WHEN portal = 'a' THEN bedroom_name WHEN {try_cast_sql("bedrooms", "DOUBLE")} = 0 THEN 'studio'
        WHEN {try_cast_sql("bedrooms", "DOUBLE")} > 7 THEN '7+' ELSE bedrooms END AS property_type_l1_name_en,
    listed + INTERVAL 4 HOUR AS listing_created_at, size, bedrooms_num, bathrooms_num, price_aed, completion_status_en,
    if(portal = 'a', coalesce('true' IN (lower(verified), lower(by_owner)), false), try_cast(verified AS BOOLEAN))
        AS if_verified,
    if(portal = 'a', path[-1], path[1]) AS city_name_en,
    if(portal = 'a', path[-2], string_split(path[2], '|/|')[1]) AS area_name_en,
    coalesce(path[-3], 'undefined') AS district_name_en, coalesce(path[-4], 'undefined') AS project_name_en,
    date_sub('day', listed, crawled) AS listing_ageing_day, listing_url, (portal = 'b')::INT AS listing_source_nk
FROM (
    SELECT portal, try_cast(listing_nk AS BIGINT) AS number, inserted_at::DATE AS crawl_date,
        max(inserted_at)::TIMESTAMP AS crawled, max({try_cast_sql("date_insert", "TIMESTAMP")}) AS listed,
        min(type_identifier) AS property_type_name_en, max(bedroom_name) AS bedroom_name,
        max(bedroom_value) AS bedrooms, coalesce(max({try_cast_sql("size", _DECIMAL)}), -9999) AS size,
        coalesce(max({try_cast_sql("bedroom_value", _DECIMAL)}), -9999) AS bedrooms_num,
        coalesce(max({try_cast_sql("bathroom_value", _DECIMAL)}), -9999) AS bathrooms_num,
        avg({try_cast_sql("default_price", "DOUBLE")}) AS price_aed,
        coalesce(max(completion_status) FILTER (completion_status <> 'nan'), 'undefined') AS completion_status_en,
        max(verified) AS verified, max(verified_by_owner) AS by_owner,
        string_split(min(location_tree_path), ',') AS path, min(share_url) AS listing_url
    FROM {snapshots} WHERE (portal = 'b' OR price_text = '1') AND number IS NOT NULL GROUP BY ALL))"""


_STORED_FACT = _listing_fact_sql("listing_snapshots")
_ALL_SNAPSHOTS = f"""(FROM listing_snapshots
    UNION ALL BY NAME SELECT *, 'a' AS portal FROM {_PORTAL_A}
    UNION ALL BY NAME SELECT *, 'b' AS portal FROM {_PORTAL_B})"""

PORTAL_A_FACT = f"SELECT * FROM {_STORED_FACT} WHERE listing_source_nk = 0"
PORTAL_B_FACT = f"SELECT * FROM {_STORED_FACT} WHERE listing_source_nk = 1"

LISTING_FACT_AFTER_LOAD = f"""
SELECT listing_source_nk, listing_nk, crawl_date, scrapping_date_nk, property_type_name_en, property_type_l1_name_en,
    listing_created_at, bedrooms_num, price_aed, city_name_en, area_name_en, listing_ageing_day
FROM {_listing_fact_sql(_ALL_SNAPSHOTS)}
"""

PRICE_CHANGES = f"""
WITH daily AS (
    SELECT portal, try_cast(listing_nk AS BIGINT) AS number, inserted_at::DATE AS day,
        min({try_cast_sql("default_price", "DOUBLE")}) AS price
    FROM listing_snapshots WHERE {try_cast_sql("default_price", "DOUBLE")} > 0 GROUP BY ALL
)
SELECT d.portal, d.number AS listing_nk, d.day AS crawl_date, p.day AS previous_date, p.price AS previous_price,
    d.price, d.price / p.price - 1 AS change_ratio,
    row_number() OVER (PARTITION BY d.portal, d.number ORDER BY d.day) AS change_no
FROM daily d ASOF JOIN daily p ON p.portal = d.portal AND p.number = d.number AND d.day > p.day
WHERE d.price <> p.price
"""

ASKING_VERSUS_SOLD = f"""
WITH rates AS (
    SELECT lower(trim(area_name_en)) AS area, price_aed / size::DOUBLE AS asking, NULL AS sold
    FROM (FROM {_STORED_FACT} QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY listing_source_nk, listing_nk))
    WHERE price_aed > 0 AND size > 0
    UNION ALL
    SELECT lower(trim(district_name_en)), NULL, transaction_value_aed::DOUBLE / (size::DOUBLE * 10.7639)
    FROM ({PROPERTY_TRANSACTIONS}) WHERE transaction_type_name_en = 'Sales' AND transaction_value_aed > 0 AND size > 0
)
SELECT area, count(asking) AS listing_count, count(sold) AS sale_count, median(asking) AS asking_median,
    median(sold) AS sold_median, asking_median / sold_median - 1 AS asking_premium
FROM rates WHERE area NOT IN ('', 'nan', 'unspecified_area') GROUP BY area
"""

RENTAL_YIELDS = f"""
WITH deals AS (
    SELECT lower(trim({_json_text_sql("record", "AREA_EN")})) AS area, {_json_text_sql("record", "PROP_TYPE_EN")} AS property_type,
        api = 'registry_sales' AS is_sale, {json_field_sql("record", "ACTUAL_AREA", "DOUBLE")} AS size,
        if(is_sale, {json_field_sql("record", "TRANS_VALUE", "DOUBLE")},
            {json_field_sql("record", "ANNUAL_AMOUNT", "DOUBLE")}) AS amount
    FROM {_REGISTRY_RECORDS} WHERE api = 'registry_rents' OR {json_field_sql("record", "GROUP_EN")} = 'Sales'
)
SELECT area, property_type, count(*) FILTER (is_sale) AS sale_count, count(*) FILTER (NOT is_sale) AS rent_count,
    median(amount / size) FILTER (is_sale) AS sale_median, median(amount / size) FILTER (NOT is_sale) AS rent_median,
    rent_median / sale_median AS gross_yield
FROM deals WHERE amount > 0 AND size > 0 AND area NOT IN ('', 'nan') GROUP BY area, property_type
"""

TIME_ON_MARKET = f"""
SELECT portal, number AS listing_nk, min(day) AS first_seen, max(day) AS last_seen, count(DISTINCT day) AS crawl_count,
    first(price ORDER BY day, price) FILTER (price > 0) AS first_price,
    first(price ORDER BY day DESC, price) FILTER (price > 0) AS last_price,
    (last_seen - first_seen)::INT AS days_on_market, last_seen = max(last_crawl) AS is_listed
FROM (
    SELECT portal, try_cast(listing_nk AS BIGINT) AS number, {try_cast_sql("default_price", "DOUBLE")} AS price,
        inserted_at::DATE AS day, max(day) OVER (PARTITION BY portal) AS last_crawl
    FROM listing_snapshots)
WHERE number IS NOT NULL GROUP BY portal, number
"""

SUPPLY_CALENDAR = f"""
WITH crawls AS (
    SELECT (portal = 'b')::INT AS listing_source_nk, try_cast(listing_nk AS BIGINT) AS listing_nk,
        inserted_at::DATE AS crawl_date, max(inserted_at)::TIMESTAMP + INTERVAL 4 HOUR AS crawled
    FROM listing_snapshots WHERE portal = 'b' OR price_text = '1' GROUP BY ALL
), listings AS (
    SELECT listing_source_nk AS source, trim(city_name_en) AS city, listing_created_at::DATE AS listed, price_aed,
        (epoch_us(crawled) - epoch_us(listing_created_at)) / 3600000000 AS hours
    FROM {_STORED_FACT} JOIN crawls USING (listing_source_nk, listing_nk, crawl_date)
    QUALIFY row_number() OVER (PARTITION BY listing_source_nk, listing_nk ORDER BY crawl_date) = 1
        AND listed BETWEEN '2022-01-01' AND '2025-01-05'
), days AS (
    SELECT source, city, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date_nk
    FROM (SELECT source, city, min(listed) AS first_day, max(max(listed)) OVER (PARTITION BY source) AS last_day
          FROM listings GROUP BY source, city)
)
SELECT d.source AS listing_source_nk, d.city AS city_name_en, date_nk, strftime(date_nk, '%Y-%W') AS year_week_nk,
    count(*) FILTER (listed = date_nk) AS new_listings, count(listed) AS new_listings_28d,
    avg(price_aed) FILTER (listed = date_nk) AS mean_price_aed,
    avg(hours) FILTER (listed = date_nk) AS mean_hours_to_crawl
FROM days d LEFT JOIN listings l
    ON l.source = d.source AND l.city IS NOT DISTINCT FROM d.city AND date_nk - listed BETWEEN 0 AND 27
GROUP BY ALL
"""
