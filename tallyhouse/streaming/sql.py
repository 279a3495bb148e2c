"""DuckDB reference queries for the output of the streaming jobs once all input is processed."""

from tallyhouse.crm.sql import CURRENT_RECORDS
from tallyhouse.orders.sql import FLAT_STATE_CANDIDATES, SPLIT_MESSAGES
from tallyhouse.sources.sql import json_field_sql
from tallyhouse.web.sql import EVENTS, FINAL_EVENTS, PURCHASES

SPLIT_MESSAGE_TOTALS = f"""
SELECT business_type, id_sales_order, count(*) FILTER (state = 'PaymentSettled') AS order_rows,
    sum(if(state = 'PaymentSettled', items, 0))::BIGINT AS item_rows, sum(items)::BIGINT AS state_rows,
    first(state ORDER BY modified_at DESC, file_path DESC) AS last_state,
    max(modified_at)::TIMESTAMP AS last_modified_at
FROM (
    SELECT *, {json_field_sql("doc", "order.meta.idSalesOrder", "BIGINT")} AS id_sales_order,
        {json_field_sql("doc", "order.meta.state")} AS state, json_array_length(doc, '$.order.items') AS items
    FROM {SPLIT_MESSAGES})
WHERE items > 0 AND id_sales_order IS NOT NULL GROUP BY ALL
"""

DEDUPLICATED_FLAT_STATES = f"""
WITH RECURSIVE winners AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY business_type, item_id, state_id ORDER BY batch_date) AS turn
    FROM (
        SELECT business_type, item_id, state_id, modified_at::DATE AS batch_date, created_at, updated_at
        FROM {FLAT_STATE_CANDIDATES} WHERE item_id IS NOT NULL AND state_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY business_type, item_id, state_id, batch_date
            ORDER BY updated_at DESC, created_at DESC) = 1)
), walk AS (
    SELECT *, true AS is_stored, created_at AS youngest FROM winners WHERE turn = 1
    UNION ALL
    SELECT n.*, (w.youngest >= n.batch_date - 62) IS NOT TRUE,
        if(w.youngest >= n.batch_date - 62, w.youngest, greatest(w.youngest, n.created_at))
    FROM walk w JOIN winners n ON (n.business_type, n.item_id, n.state_id, n.turn)
        = (w.business_type, w.item_id, w.state_id, w.turn + 1)
)
SELECT * EXCLUDE (turn, is_stored, youngest) FROM walk WHERE is_stored
"""

CURRENT_CRM_STATE = f"""
SELECT object_name, record_id, seen_at::TIMESTAMP AS seen_at, first_seen_at::TIMESTAMP AS first_seen_at,
    created_date::TIMESTAMP AS created_date, last_modified_date::TIMESTAMP AS last_modified_date,
    {json_field_sql("doc", "Status__c")} AS status
FROM {CURRENT_RECORDS}
JOIN (SELECT object_name, record_id, min(seen_at) AS first_seen_at FROM crm_records GROUP BY ALL)
    USING (object_name, record_id)
"""

DAILY_EVENT_COUNTS = f"""
SELECT event_day AS event_date_nk, event_name, count(DISTINCT (event_time, user_pseudo_id)) AS number_of_events,
    count(DISTINCT user_pseudo_id) AS number_of_unique_users, count(DISTINCT ga_session_id) AS number_of_unique_sessions
FROM {EVENTS} WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
"""

CONFIRMED_PURCHASES = f"""
SELECT DISTINCT p.transaction_id AS order_reference, p.event_time AS purchase_time, o.event_time AS order_time,
    epoch_us(o.event_time) - epoch_us(p.event_time) AS gap_micros
FROM {PURCHASES} p JOIN {FINAL_EVENTS} o ON o.event_name = 'Order' AND o.order_id = p.transaction_id
WHERE abs(gap_micros) <= 3600000000
"""
