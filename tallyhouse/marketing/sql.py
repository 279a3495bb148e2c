"""DuckDB SQL equivalents of the marketing queries, except those that read archives, which DuckDB cannot open."""

from tallyhouse.sources.sql import json_field_sql, pages
from tallyhouse.web.sql import PURCHASES

INSTALL_COHORTS = """
WITH dated AS (
    SELECT *, created_at::DATE AS day, if(lower(os_name) = 'android', gps_adid, idfv) AS device
    FROM attribution_events WHERE created_at >= '2022-01-01'
), installs AS (
    SELECT *, if(os_name IS NULL, NULL, count(*) OVER (PARTITION BY day, os_name)) AS installs_num
    FROM dated WHERE activity_kind ILIKE 'install%'
), purchases AS (
    SELECT *, (sum(revenue_usd) OVER (PARTITION BY day, os_name))::DECIMAL(18, 2) AS revenue_overall_amnt
    FROM dated WHERE event_name = 'Revenue' AND lower(os_name) IN ('android', 'ios')
)
SELECT p.day AS date_nk, lower(p.os_name) AS os_name_en, revenue_overall_amnt, i.day AS install_date_nk, installs_num,
    p.day - i.day AS days_since_install_num, count(*) AS cohort_users_num,
    sum(p.revenue_usd)::DECIMAL(18, 2) AS cohort_revenue_amnt
FROM purchases p JOIN installs i USING (device) GROUP BY ALL
"""

_INSIGHTS = f"""(
    SELECT page_id, {json_field_sql("record", "campaign_id")} AS campaign_id,
        {json_field_sql("record", "campaign_name")} AS campaign_name, {json_field_sql("record", "account_id")} AS account_id,
        {json_field_sql("record", "spend", "DOUBLE")} AS spend, {json_field_sql("record", "impressions", "BIGINT")} AS impressions,
        {json_field_sql("record", "date_start", "DATE")} AS date_start, {json_field_sql("record", "date_stop", "DATE")} AS date_stop,
        json_extract(record, '$.actions[*]') AS actions, fetched_at
    FROM (SELECT *, json_extract(doc, '$.data[0]') AS record FROM {pages("ad_insights")}) WHERE record IS NOT NULL)"""

AD_ACTIONS = f"""
SELECT * EXCLUDE (actions, entry, fetched_at), {json_field_sql("entry", "action_type")} AS action_type,
    {json_field_sql("entry", "value", "DOUBLE")} AS action_value, fetched_at::TIMESTAMP AS inserted_at
FROM (SELECT *, unnest(if(len(actions) > 0, actions, [NULL])) AS entry FROM {_INSIGHTS})
"""

CAMPAIGN_RETURNS = f"""
WITH campaigns AS (
    SELECT campaign_id, date_start, date_stop, spend FROM {_INSIGHTS} WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at DESC, page_id DESC) = 1
), bought AS (
    SELECT c.*, transaction_id, max(try_cast(value AS DOUBLE)) AS amount
    FROM campaigns c LEFT JOIN {PURCHASES} p
        ON p.campaign_id = c.campaign_id AND event_day BETWEEN date_start AND date_stop
    GROUP BY ALL
)
SELECT campaign_id, date_start, date_stop, spend, count(transaction_id) AS order_count,
    coalesce(sum(amount), 0) AS revenue, spend / nullif(order_count, 0) AS cost_per_order,
    revenue / nullif(spend, 0) AS return_on_spend
FROM bought GROUP BY campaign_id, date_start, date_stop, spend
"""

NETWORK_VALUE = """
WITH known AS (
    SELECT *, if(lower(os_name) = 'android', gps_adid, idfv) AS id, if(trim(id, '0-') <> '', id, NULL) AS device
    FROM attribution_events
), firsts AS (
    SELECT device, created_at AS installed_at, coalesce(network_name, 'undefined') AS network
    FROM known WHERE activity_kind ILIKE 'install%' AND device IS NOT NULL AND created_at >= '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY device ORDER BY created_at, network) = 1
), purchases AS (
    SELECT DISTINCT device, created_at, revenue_usd::DECIMAL(28, 9) AS revenue
    FROM known WHERE event_name = 'Revenue' AND lower(os_name) IN ('android', 'ios')
), aged AS (
    SELECT f.*, p.device AS buyer, revenue, date_sub('day', installed_at, created_at) AS age
    FROM firsts f FULL JOIN purchases p ON p.device = f.device AND created_at >= installed_at
)
SELECT date_trunc('month', installed_at)::DATE AS install_month, coalesce(network, 'unattributed') AS network_name,
    count(DISTINCT device) AS device_count, count(DISTINCT buyer) AS buyer_count,
    coalesce(sum(revenue) FILTER (age < 1), 0)::DECIMAL(18, 2) AS revenue_1d,
    coalesce(sum(revenue) FILTER (age < 7), 0)::DECIMAL(18, 2) AS revenue_7d,
    coalesce(sum(revenue) FILTER (age < 30), 0)::DECIMAL(18, 2) AS revenue_30d,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue_total
FROM aged GROUP BY ALL
"""
