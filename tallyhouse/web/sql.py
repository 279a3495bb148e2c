"""Reference implementations of the web queries in DuckDB SQL."""

from tallyhouse.sources.sql import sheet


def _parameter_sql(key: str) -> str:
    value = "coalesce(p.value.string_value, p.value.int_value::VARCHAR, p.value.double_value::VARCHAR)"
    return f"[{value} FOR p IN event_params IF p.key = '{key}' AND {value} IS NOT NULL][1] AS {key}"


_PARAMETER_KEYS = (
    "ga_session_id",
    "page_location",
    "campaign",
    "campaign_id",
    "transaction_id",
    "order_id",
)
_TRAFFIC_COLUMNS = (
    "platform",
    "traffic_name",
    "campaign_id",
    "campaign",
    "medium",
    "source",
    "country",
)

EVENTS = f"""(
    SELECT event_name, event_date, shard_kind, user_pseudo_id, platform, geo.country, app_info.install_source,
        traffic_source.name AS traffic_name, traffic_source.medium, traffic_source.source, items,
        make_timestamp(event_timestamp) AS event_time, (event_time + INTERVAL 3 HOUR)::DATE AS event_day,
        date_trunc('month', event_day)::DATE AS event_month, [p.key FOR p IN event_params] AS parameter_keys,
        {", ".join(map(_parameter_sql, (*_PARAMETER_KEYS, "value")))}
    FROM web_events)"""
FINAL_EVENTS = f"(FROM {EVENTS} WHERE shard_kind = 'final')"
_CURRENT_SHARDS = f"""(FROM {EVENTS} WHERE if(shard_kind = 'final', event_date <= '20250103',
    shard_kind = 'intraday' AND event_date IN ('20250104', '20250105')))"""

_COUNTS = """count(user_pseudo_id) AS number_of_users, count(DISTINCT user_pseudo_id) AS number_of_unique_users,
    count(ga_session_id) AS number_of_sessions, count(DISTINCT ga_session_id) AS number_of_unique_sessions"""
_DIMENSIONS = "".join(
    f"coalesce(e.{name}, 'undefined') AS {name}, " for name in _TRAFFIC_COLUMNS
)


def _flatten_events_sql(events: str) -> str:
    attributes = (
        "platform",
        "country",
        "install_source",
        "traffic_name",
        "medium",
        "source",
    )
    return f"""
SELECT event_name, event_time AS event_timestamp, user_pseudo_id, min(event_date::BIGINT) AS event_date,
    {", ".join(f"min({name}) AS {name}" for name in attributes)},
    min([i.item_id FOR i IN items IF i.item_id IS NOT NULL][1]) AS item_id,
    {", ".join(f"min({name}) AS {name}" for name in _PARAMETER_KEYS)}
FROM {events} WHERE user_pseudo_id IS NOT NULL AND list_has_any(parameter_keys, {list(_PARAMETER_KEYS)})
GROUP BY ALL
"""


FLATTENED_EVENTS = _flatten_events_sql(FINAL_EVENTS)

RESTATED_EVENT_LOG = f"""
SELECT event_date, event_name, event_time AS event_timestamp, user_pseudo_id, shard_kind, min(source) AS source
FROM {_CURRENT_SHARDS} WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
"""


def _platform_funnel_sql(events: str, period: str, totals_period: str) -> str:
    return f"""
SELECT {period} AS event_date_nk, event_name, install_source, platform, min(sessions) AS number_of_sessions_overall,
    min(unique_sessions) AS number_of_unique_sessions_overall, min(unique_users) AS number_of_unique_users_overall,
    {_COUNTS}
FROM (
    SELECT {period}, event_name, install_source, platform, user_pseudo_id, ga_session_id,
        count(ga_session_id) OVER w AS sessions, count(DISTINCT ga_session_id) OVER w AS unique_sessions,
        count(DISTINCT user_pseudo_id) OVER w AS unique_users
    FROM {events} WINDOW w AS (PARTITION BY {totals_period}, event_name))
GROUP BY ALL
"""


DAILY_FUNNEL = _platform_funnel_sql(FINAL_EVENTS, "event_day", "event_day")
MONTHLY_FUNNEL = _platform_funnel_sql(FINAL_EVENTS, "event_month", "event_day")
MONTHLY_FUNNEL_WITH_TOTALS = _platform_funnel_sql(
    FINAL_EVENTS, "event_month", "event_month"
)

_STORED_EVENTS = f"(SELECT *, (event_timestamp + INTERVAL 3 HOUR)::DATE AS event_day FROM ({_flatten_events_sql(_CURRENT_SHARDS)}))"
DAILY_FUNNEL_OF_STORED_EVENTS = f"""
SELECT event_date_nk, event_name, install_source, platform, number_of_users, number_of_unique_users,
    number_of_sessions, number_of_unique_sessions, number_of_unique_users_overall
FROM ({_platform_funnel_sql(_STORED_EVENTS, "event_day", "event_day")})
"""


def _channel_funnel_sql(period: str) -> str:
    return f"""
SELECT {period} AS event_date_nk, event_name, {_DIMENSIONS} marketing_channel, marketing_campaign, {_COUNTS}
FROM {FINAL_EVENTS} e LEFT JOIN (SELECT DISTINCT * FROM {sheet("channels")} WHERE business_type = 'b2c') c
    ON c.traffic_source = coalesce(e.source, 'undefined') AND c.traffic_medium = coalesce(e.medium, 'undefined')
   AND c.traffic_name = coalesce(e.traffic_name, 'undefined')
GROUP BY ALL
"""


DAILY_CHANNEL_FUNNEL = _channel_funnel_sql("event_day")
MONTHLY_CHANNEL_FUNNEL = _channel_funnel_sql("event_month")


def _page_funnel_sql(period: str, dimensions: str = "") -> str:
    url_prefix = "lower(left(e.page_location, 60))"
    monthly_label = f"coalesce(pattern, 'other - ' || {url_prefix})"
    labels = {
        "event_day": "coalesce(pattern, 'other') AS page_location",
        "event_month": f"{monthly_label} AS page_location, {monthly_label} AS page_location_type",
    }
    return f"""
SELECT {period} AS event_date_nk, event_name, {dimensions} {labels[period]}, {_COUNTS}
FROM {FINAL_EVENTS} e
LEFT JOIN (SELECT DISTINCT lower(page_location) AS pattern FROM {sheet("page_groups")} WHERE business_type = 'b2c')
    ON {url_prefix} LIKE '%' || pattern || '%'
GROUP BY ALL
"""


DAILY_PAGE_TRAFFIC = _page_funnel_sql("event_day")
DAILY_PAGE_TRAFFIC_BY_SOURCE = _page_funnel_sql("event_day", _DIMENSIONS)
MONTHLY_PAGE_TRAFFIC = _page_funnel_sql("event_month")
MONTHLY_PAGE_TRAFFIC_BY_SOURCE = _page_funnel_sql("event_month", _DIMENSIONS)

PURCHASES = f"(FROM {FINAL_EVENTS} WHERE event_name = 'purchase' AND contains(transaction_id, '--'))"

WEB_TRANSACTIONS = f"""
SELECT p.transaction_id AS order_reference, min(p.event_day) AS event_date_nk,
    coalesce(min(p.ga_session_id), min(o.ga_session_id)) AS ga_session_id,
    coalesce(min(p.user_pseudo_id), min(o.user_pseudo_id)) AS user_pseudo_id,
    coalesce(min(p.platform), 'undefined') AS platform, coalesce(min(p.traffic_name), 'undefined') AS channel,
    coalesce(min(p.medium), 'undefined') AS medium, coalesce(min(p.source), 'undefined') AS source,
    (count(o.order_id) > 0)::INT AS if_order
FROM {PURCHASES} p LEFT JOIN (FROM {FINAL_EVENTS} WHERE event_name = 'Order') o ON o.order_id = p.transaction_id
GROUP BY ALL
"""


def _refreshed_totals_sql(
    period: str, period_alias: str, initial_load_cutoff: str, refresh_predicate: str
) -> str:
    columns = f"""{period} AS {period_alias}, event_name, count(*) AS number_of_events,
        count(DISTINCT user_pseudo_id) AS number_of_unique_users"""
    return f"""
SELECT {columns}, false AS refreshed FROM {FINAL_EVENTS}
WHERE event_date <= '{initial_load_cutoff}' AND NOT ({refresh_predicate}) GROUP BY ALL
UNION ALL
SELECT {columns}, true FROM {FINAL_EVENTS} WHERE {refresh_predicate} GROUP BY ALL
"""


REFRESHED_DAILY_TOTALS = _refreshed_totals_sql(
    "event_day", "event_date_nk", "20241231", "event_day >= '2024-12-29'"
)
REFRESHED_MONTHLY_TOTALS = _refreshed_totals_sql(
    "event_month",
    "event_month",
    "20241210",
    "event_month >= '2024-12-01' AND event_name IN ('page_view', 'purchase')",
)

# Exact distinct counts; the sketch-based query only needs to match them approximately.
EXACT_ROLLING_REACH = f"""
WITH seen AS (SELECT event_day, event_name, user_pseudo_id FROM {FINAL_EVENTS} WHERE user_pseudo_id IS NOT NULL)
SELECT d.event_day AS event_date_nk, d.event_name, number_of_events,
    count(DISTINCT user_pseudo_id) FILTER (s.event_day = d.event_day) AS day_users,
    count(DISTINCT user_pseudo_id) FILTER (s.event_day > d.event_day - 7) AS week_users,
    count(DISTINCT user_pseudo_id) FILTER (s.event_day >= date_trunc('month', d.event_day)) AS month_users
FROM (SELECT event_day, event_name, count(*) AS number_of_events FROM seen GROUP BY ALL) d
JOIN seen s ON s.event_name = d.event_name AND s.event_day <= d.event_day
GROUP BY ALL
"""

ITEM_FUNNEL = f"""
SELECT event_month, coalesce(upper(item.item_id), 'undefined') AS sku,
    count(*) FILTER (event_name = 'view_item') AS views, count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_name = 'begin_checkout') AS checkouts,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'view_item') AS unique_viewers,
    coalesce(sum(item.quantity) FILTER (event_name = 'purchase'), 0)::BIGINT AS units_sold,
    coalesce(sum(item.price * item.quantity) FILTER (event_name = 'purchase'), 0) AS revenue
FROM (SELECT event_month, event_name, user_pseudo_id, unnest(items) AS item FROM {FINAL_EVENTS})
WHERE event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase') GROUP BY ALL
"""

PARAMETER_INVENTORY = """
WITH numbered AS (
    SELECT event_name, event_date, event_params, row_number() OVER () AS row_id,
        count(*) OVER (PARTITION BY event_name) AS row_count
    FROM web_events
)
SELECT event_name, p.key AS parameter_key, count(*) AS entry_count, count(DISTINCT row_id) AS event_count,
    count(p.value.string_value) AS string_count,
    count(p.value.int_value) FILTER (p.value.string_value IS NULL) AS int_count,
    count(p.value.double_value) FILTER (p.value.string_value IS NULL AND p.value.int_value IS NULL) AS double_count,
    entry_count - string_count - int_count - double_count AS empty_count,
    event_count / max(row_count) AS coverage, min(event_date) AS first_shard, max(event_date) AS last_shard
FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS p FROM numbered)
WHERE p.key IS NOT NULL GROUP BY event_name, p.key
"""

ORDER_RECONCILIATION = f"""
SELECT order_reference, coalesce(w.n, 0) AS web_rows, coalesce(s.n, 0) AS shop_rows, web_total, shop_total,
    CASE WHEN s.n IS NULL THEN 'web_only' WHEN w.n IS NULL THEN 'shop_only'
        WHEN web_total IS NULL OR shop_total IS NULL THEN 'unpriced'
        WHEN web_total = shop_total THEN 'equal' ELSE 'differs' END AS status
FROM (
    SELECT transaction_id AS order_reference, count(*) AS n,
        round(100 * max(try_cast(value AS DOUBLE)))::BIGINT AS web_total
    FROM {PURCHASES} GROUP BY ALL) w
FULL JOIN (
    SELECT order_reference, count(*) AS n, max(grand_total) AS shop_total FROM shop_orders
    WHERE business_type = 'b2c' AND fk_parent_order IS NULL AND order_reference IS NOT NULL GROUP BY ALL) s
USING (order_reference)
"""

SESSIONS = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
        ORDER BY event_time, platform NULLS FIRST, source NULLS FIRST, medium NULLS FIRST) AS place
    FROM {FINAL_EVENTS} WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
)
SELECT user_pseudo_id, ga_session_id, min(event_day) AS event_date_nk, min(event_time) AS started_at,
    date_sub('second', min(event_time), max(event_time)) AS duration_seconds,
    max(platform) FILTER (place = 1) AS platform, max(source) FILTER (place = 1) AS source,
    max(medium) FILTER (place = 1) AS medium,
    any_value(page_location ORDER BY event_time, page_location) AS landing_page,
    'add_to_cart' IN list(event_name) AS added_to_cart, 'purchase' IN list(event_name) AS purchased
FROM ordered GROUP BY ALL
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT 'v:' || user_pseudo_id AS a, 'c:' || fk_customer AS b
    FROM {FINAL_EVENTS} JOIN shop_orders ON order_reference = transaction_id
    WHERE event_name = 'purchase' AND business_type = 'b2c' AND NOT is_test
      AND user_pseudo_id IS NOT NULL AND fk_customer IS NOT NULL
), edges AS (
    SELECT a, b FROM links UNION ALL SELECT b, a FROM links
), reach(member, other) AS (
    SELECT a, a FROM edges UNION SELECT member, b FROM reach JOIN edges ON a = other
)
SELECT member, min(other) AS group_id, count(*) FILTER (other LIKE 'v:%') AS visitor_count,
    count(*) FILTER (other LIKE 'c:%') AS customer_count
FROM reach GROUP BY ALL
"""

SHARD_LATENESS = f"""
SELECT *, sum(row_count) OVER (PARTITION BY event_name ORDER BY days_late)
    / sum(row_count) OVER (PARTITION BY event_name) AS covered_share
FROM (
    SELECT event_name, (try_strptime(event_date, '%Y%m%d')::DATE - event_day)::INT AS days_late, count(*) AS row_count
    FROM {FINAL_EVENTS} GROUP BY ALL)
"""

ORDER_TRAILS = f"""
WITH events AS (
    SELECT *, CASE event_name WHEN 'purchase' THEN transaction_id WHEN 'Order' THEN order_id END AS mentioned
    FROM ({FLATTENED_EVENTS})
), mentions AS (
    SELECT *, min(event_timestamp) OVER (PARTITION BY mentioned) AS ordered_at FROM events WHERE mentioned LIKE '%--%'
), trails AS (
    SELECT m.mentioned AS order_reference, e.*, ordered_at
    FROM mentions m JOIN events e ON m.user_pseudo_id = e.user_pseudo_id AND m.ga_session_id = e.ga_session_id
    UNION SELECT mentioned, * FROM mentions
)
SELECT order_reference,
    row_number() OVER (PARTITION BY order_reference ORDER BY event_timestamp, event_name, user_pseudo_id) AS step_no,
    event_name, event_timestamp, user_pseudo_id, ga_session_id, page_location, item_id,
    mentioned IS NOT DISTINCT FROM order_reference AS is_mention,
    epoch_us(event_timestamp) - epoch_us(ordered_at) AS micros_from_order
FROM trails
"""

TOUCH_CREDIT = f"""
WITH orders AS (
    SELECT transaction_id, min(event_time) AS placed, coalesce(max(try_cast(value AS DOUBLE)), 0) AS revenue,
        first(user_pseudo_id ORDER BY event_time, user_pseudo_id) AS buyer
    FROM {PURCHASES} WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
), sessions AS (
    SELECT user_pseudo_id, ga_session_id, min(event_time) AS began, coalesce(min(campaign_id), 'undefined') AS campaign
    FROM {FINAL_EVENTS} WHERE ga_session_id IS NOT NULL GROUP BY ALL
), touches AS (
    SELECT revenue, coalesce(campaign, 'unattributed') AS campaign_id, count(*) OVER (PARTITION BY transaction_id) AS n,
        row_number() OVER (PARTITION BY transaction_id ORDER BY began, ga_session_id) AS place
    FROM orders LEFT JOIN sessions ON user_pseudo_id = buyer AND began BETWEEN placed - INTERVAL 720 HOUR AND placed
)
SELECT model, campaign_id, sum(credit) AS credited_orders, sum(credit * revenue) AS credited_revenue
FROM (SELECT *, 'linear' AS model, 1 / n AS credit FROM touches
      UNION ALL SELECT *, 'first', 1 FROM touches WHERE place = 1
      UNION ALL SELECT *, 'last', 1 FROM touches WHERE place = n)
GROUP BY ALL
"""
