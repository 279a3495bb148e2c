"""DuckDB SQL equivalents of the CRM queries."""

from tallyhouse.crm.history import TRACKED_FIELDS
from tallyhouse.sources.sql import json_field_sql

_MONEY_TYPE = "DECIMAL(18, 2)"


def _latest_versions_sql(condition: str) -> str:
    return f"""(SELECT *, try_cast(body AS JSON) AS doc FROM crm_records WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY object_name, record_id ORDER BY seen_at DESC) = 1)"""


def _current_records_sql(object_name: str) -> str:
    return _latest_versions_sql(f"object_name = '{object_name}'")


CURRENT_RECORDS = _latest_versions_sql("true")
_ACTIVE_BOOKINGS = f"(FROM {_current_records_sql('SalesOrder__c')} WHERE {json_field_sql('doc', 'Status__c')} IS DISTINCT FROM 'Cancelled')"

SYNCED_RECORDS = f"""
WITH first_run AS (
    FROM {_latest_versions_sql("seen_at <= '2024-12-01'")} WHERE created_date >= TIMESTAMP '2024-12-01' - INTERVAL 1825 DAY
), marks AS (
    SELECT object_name, max(created_date) AS created, max(last_modified_date) AS modified FROM first_run GROUP BY ALL
), second_run AS (
    SELECT s.* FROM {_latest_versions_sql("seen_at <= '2025-01-05 12:00:00'")} s LEFT JOIN marks m ON m.object_name = s.object_name
    WHERE created_date >= coalesce(created, TIMESTAMP '2025-01-05 12:00:00' - INTERVAL 1825 DAY)
       OR last_modified_date >= modified
)
SELECT object_name, record_id, created_date::TIMESTAMP AS created_date,
    last_modified_date::TIMESTAMP AS last_modified_date, {json_field_sql("doc", "Name")} AS name,
    {json_field_sql("doc", "Status__c")} AS status, loaded_in_run
FROM (SELECT *, 1 AS loaded_in_run FROM first_run UNION ALL SELECT *, 2 FROM second_run)
QUALIFY loaded_in_run = max(loaded_in_run) OVER (PARTITION BY object_name, record_id)
"""

KEYSET_PAGES = f"""
SELECT object_name, record_id, created_date::TIMESTAMP AS created_date,
    (row_number() OVER w - 1) // 2000 + 1 AS page_no, ((row_number() OVER w - 1) % 2000 + 1)::INT AS position_in_page
FROM {CURRENT_RECORDS} WHERE created_date >= '2020-01-07 12:00:00'
WINDOW w AS (PARTITION BY object_name ORDER BY created_date, record_id)
"""

LEAD_FUNNEL = f"""
WITH opportunities AS (
    SELECT {json_field_sql("doc", "LeadNumber__c")} AS lead_id, {json_field_sql("doc", "IsWon", "BOOLEAN")} AS won
    FROM {_current_records_sql("Opportunity")}
), leads AS (
    SELECT *, record_id IN (SELECT lead_id FROM opportunities) AS pursued,
        record_id IN (SELECT lead_id FROM opportunities WHERE won) AS won
    FROM {_current_records_sql("Lead")}
)
SELECT date_trunc('month', created_date)::DATE AS lead_month,
    coalesce({json_field_sql("doc", "LeadSource")}, 'undefined') AS lead_source,
    coalesce({json_field_sql("doc", "Project__c")}, 'undefined') AS project, count(*) AS lead_count,
    count(*) FILTER ({json_field_sql("doc", "IsConverted", "BOOLEAN")}) AS converted_count,
    count(*) FILTER (pursued) AS opportunity_count, count(*) FILTER (won) AS won_count,
    count(*) FILTER (won) / count(*) AS win_rate
FROM leads GROUP BY ALL
"""

RECEIVABLES = f"""
WITH receipts AS (
    SELECT {json_field_sql("doc", "InstallmentLine__c")} AS line_id, {json_field_sql("doc", "AmountApplied__c", _MONEY_TYPE)} AS applied
    FROM {_current_records_sql("ReceiptAllocation__c")} WHERE {json_field_sql("doc", "Unapply__c", "BOOLEAN")} IS NOT TRUE
), lines AS (
    SELECT {json_field_sql("doc", "SalesOrder__c")} AS order_id, {json_field_sql("doc", "Due_Date__c", "DATE")} AS due,
        coalesce({json_field_sql("doc", "InstallmentAmount__c", _MONEY_TYPE)}, 0) AS amount,
        coalesce((SELECT sum(applied) FROM receipts WHERE line_id = record_id), 0) AS payment
    FROM {_current_records_sql("InstallmentLines__c")}
)
SELECT record_id AS sales_order_id, {json_field_sql("doc", "ProjectName__c")} AS project, count(order_id) AS instalment_count,
    coalesce(sum(amount), 0)::{_MONEY_TYPE} AS billed, coalesce(sum(payment), 0)::{_MONEY_TYPE} AS paid,
    coalesce(sum(amount - payment) FILTER (due < '2025-01-05' AND amount > payment), 0)::{_MONEY_TYPE} AS overdue,
    max(DATE '2025-01-05' - due) FILTER (due < '2025-01-05' AND amount > payment) AS days_overdue
FROM {_ACTIVE_BOOKINGS} LEFT JOIN lines ON order_id = record_id GROUP BY ALL
"""

TEAM_ROLLUP = f"""
WITH RECURSIVE users AS MATERIALIZED (
    SELECT u.record_id AS id, m.record_id AS manager FROM {_current_records_sql("User")} u
    LEFT JOIN {_current_records_sql("User")} m ON m.record_id = {json_field_sql("u.doc", "ManagerId")} AND m.record_id <> u.record_id
), chains(member, above) AS (
    SELECT id, id FROM users
    UNION SELECT member, manager FROM chains JOIN users ON id = above WHERE manager IS NOT NULL
), levels(id, top_user_id, depth) AS (
    SELECT id, id, 0 FROM users WHERE manager IS NULL
    UNION ALL SELECT u.id, top_user_id, depth + 1 FROM levels l JOIN users u ON u.manager = l.id
)
SELECT above AS user_id, top_user_id, depth, count(DISTINCT member) AS team_size, count(record_id) AS team_orders,
    coalesce(sum({json_field_sql("doc", "SellingPrice__c", _MONEY_TYPE)}), 0)::{_MONEY_TYPE} AS team_value
FROM chains LEFT JOIN levels ON id = above LEFT JOIN {_ACTIVE_BOOKINGS} ON {json_field_sql("doc", "OwnerId")} = member
GROUP BY ALL
"""

_TRACKED_FIELDS_SQL = ", ".join(
    str((name, field)) for name, fields in TRACKED_FIELDS.items() for field in fields
)

FIELD_CHANGES = f"""
SELECT *, lead(changed_at) OVER (PARTITION BY object_name, record_id, field_name ORDER BY changed_at) AS valid_to
FROM (
    SELECT object_name, record_id, field_name, seen_at AS changed_at,
        lag(new_value) OVER (PARTITION BY object_name, record_id, field_name ORDER BY seen_at) AS old_value, new_value
    FROM (SELECT *, json_extract_string(try_cast(body AS JSON), field_name) AS new_value
          FROM crm_records JOIN (VALUES {_TRACKED_FIELDS_SQL}) tracked(object_name, field_name) USING (object_name)))
WHERE old_value IS DISTINCT FROM new_value
"""
