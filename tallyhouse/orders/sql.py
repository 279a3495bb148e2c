"""DuckDB SQL equivalents of the order queries."""

from tallyhouse.catalog.sql import PRODUCT_DIMENSION
from tallyhouse.functions.naming import to_camel_case
from tallyhouse.orders.expenses import AMOUNT_COLUMNS
from tallyhouse.sources.sql import (
    csv_table_sql,
    json_documents_sql,
    json_field_sql,
    sheet,
)

FLAT_MESSAGES = json_documents_sql(
    "order_messages", "feed = 'flat' AND file_path LIKE '%json'"
)
SPLIT_MESSAGES = json_documents_sql(
    "order_messages", "feed = 'split' AND file_path LIKE '%json'"
)

_NEW_FLAT_MESSAGES = f"""(
    SELECT * FROM {FLAT_MESSAGES}
    WHERE json_array_length(doc, '$.items') > 0 AND (
        business_type = 'b2b' AND {json_field_sql("doc", "eventName")} IN ('place', '')
        OR {json_field_sql("doc", "eventName")} = '' AND
           {json_field_sql("doc", "items[0].fk_oms_order_process")} || '/' ||
           {json_field_sql("doc", "items[0].fk_oms_order_item_state")} IN ('4/1', '2/5')))"""


def _is_denylisted_sql(customer_reference: str) -> str:
    return f"""EXISTS (SELECT 1 FROM {sheet("denylist")} d WHERE d.business_type = m.business_type
        AND lower(trim(d.customer_reference)) = lower(trim({customer_reference})))"""


FLAT_ORDERS = f"""
SELECT DISTINCT business_type,
    {json_field_sql("doc", "order.id_sales_order", "BIGINT")} AS id_sales_order,
    {json_field_sql("doc", "order.order_reference")} AS order_reference,
    {json_field_sql("doc", "order.fk_customer", "BIGINT")} AS fk_customer,
    {json_field_sql("doc", "order.created_at", "TIMESTAMP")} AS created_at,
    {json_field_sql("doc", "customer.created_at", "TIMESTAMP")} AS customer_created_at,
    coalesce({json_field_sql("doc", "order_totals[0].grand_total", "DOUBLE")},
             {json_field_sql("doc", "order_totals[0].grandTotal", "DOUBLE")}) AS grand_total,
    {json_field_sql("doc", "shipping_expense[0].price", "DOUBLE")} AS shipping_price,
    coalesce({json_field_sql("doc", "shipping_address.fk_country", "BIGINT")},
             {json_field_sql("doc", "shipping_address.fkCountry", "BIGINT")}) AS fk_country,
    {json_field_sql("doc", "shipping_address.address3")} AS address3,
    CASE WHEN business_type = 'b2c' AND json_type(doc, '$.discounts') = 'ARRAY'
        THEN coalesce(array_to_string({json_field_sql("doc", "discounts[*]")}, '|'), '') END AS cart_note,
    CASE WHEN business_type = 'b2c' THEN coalesce({json_field_sql("doc", "loyalty.redeemed_points", "DOUBLE")},
        {json_field_sql("doc", "loyalty.redeemedPoints", "DOUBLE")}) END AS points_redeemed,
    {_is_denylisted_sql(json_field_sql("doc", "customer.customer_reference"))} AS is_test
FROM {_NEW_FLAT_MESSAGES} m
"""

_FLAT_AMOUNTS = (
    """gross_price net_price price discount_amount_aggregation price_to_pay_aggregation
    refundable_amount subtotal_aggregation tax_amount""".split()
)

FLAT_ORDER_ITEMS = f"""
SELECT DISTINCT business_type,
    {json_field_sql("item", "id_sales_order_item", "BIGINT")} AS id_sales_order_item,
    {json_field_sql("item", "fk_sales_order", "BIGINT")} AS fk_sales_order,
    {json_field_sql("item", "sku")} AS fk_sku_simple,
    if(business_type = 'b2b', {json_field_sql("item", "merchant_reference")}, {json_field_sql("item", "merchant_id")}) AS merchant_id,
    {json_field_sql("item", "quantity", "BIGINT")} AS quantity,
    {json_field_sql("item", "is_quantity_splittable", "BOOLEAN")} AS is_quantity_splittable,
    {", ".join(json_field_sql("item", name, "DOUBLE") + " AS " + name for name in _FLAT_AMOUNTS)},
    {json_field_sql("item", "created_at", "TIMESTAMP")} AS created_at
FROM (SELECT business_type, unnest(json_extract(doc, '$.items[*]')) AS item FROM {_NEW_FLAT_MESSAGES})
"""

FLAT_STATE_CANDIDATES = f"""(
    SELECT business_type, modified_at,
        {json_field_sql("item", "id_sales_order_item", "BIGINT")} AS item_id,
        {json_field_sql("item", "fk_oms_order_item_state", "BIGINT")} AS state_id,
        {json_field_sql("item", "fk_sales_order", "BIGINT")} AS fk_sales_order,
        {json_field_sql("item", "created_at", "TIMESTAMP")} AS created_at,
        {json_field_sql("item", "updated_at", "TIMESTAMP")} AS updated_at,
        if(business_type = 'b2c', {json_field_sql("item", "status")}, NULL) AS target_status_name
    FROM (SELECT business_type, modified_at, unnest(json_extract(doc, '$.items[*]')) AS item FROM {FLAT_MESSAGES}))"""

NEW_FLAT_STATES = f"""
SELECT * EXCLUDE (modified_at) FROM {FLAT_STATE_CANDIDATES} c
WHERE item_id IS NOT NULL AND state_id IS NOT NULL AND fk_sales_order IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM shop_item_states s
    WHERE s.feed = 'flat' AND s.created_at >= '2024-11-04 12:00:00+00'
      AND s.business_type = c.business_type AND s.item_id = c.item_id AND s.state_id = c.state_id)
QUALIFY row_number() OVER (PARTITION BY business_type, item_id, state_id
    ORDER BY updated_at DESC, created_at DESC, fk_sales_order DESC, target_status_name DESC) = 1
"""


def _split_orders_sql(messages: str) -> str:
    return f"""
SELECT DISTINCT business_type,
    {json_field_sql("doc", "order.meta.idSalesOrder", "BIGINT")} AS id_sales_order,
    {json_field_sql("doc", "order.meta.aggregateOrderId", "BIGINT")} AS fk_parent_order,
    {json_field_sql("doc", "order.meta.currencyIsoCode")} AS currency_iso_code,
    {json_field_sql("doc", "order.meta.createdAt", "TIMESTAMP")} AS created_at,
    {json_field_sql("doc", "order.meta.customFields.orderReference")} AS order_reference,
    {json_field_sql("doc", "order.meta.customFields.exchangeRate", "DOUBLE")} AS order_exchange_rate,
    {json_field_sql("doc", "order.meta.customFields.orderChannel")} AS channel_name,
    {json_field_sql("doc", "order.meta.customFields.loyaltyPoints", "DOUBLE")} AS points_redeemed,
    {json_field_sql("doc", "order.customer.customerId", "BIGINT")} AS fk_customer,
    {json_field_sql("doc", "order.customer.user.createdAt", "TIMESTAMP")} AS customer_created_at,
    account AS customer_reference,
    {json_field_sql("address", "country")} AS country_name,
    {json_field_sql("address", "city")} AS city_name,
    {json_field_sql("doc", "order.totals[0].grandTotal", "BIGINT")} AS grand_total,
    {json_field_sql("doc", "order.totals[0].shippingWithTax", "BIGINT")} AS tax_total,
    {_is_denylisted_sql("coalesce(account, 'undefined')")} AS is_test
FROM (
    SELECT *, {json_field_sql("doc", "order.customer.customFields.customerReference")} AS account,
        if(list_count({json_field_sql("doc", "order.shippingAddress.*")}) > 0,
           json_extract(doc, '$.order.shippingAddress'), json_extract(doc, '$.order.billingAddress')) AS address
    FROM {messages}) m
WHERE {json_field_sql("doc", "order.meta.state")} = 'PaymentSettled' AND json_array_length(doc, '$.order.items') > 0
"""


SPLIT_ORDERS = _split_orders_sql(SPLIT_MESSAGES)

_SPLIT_ITEMS = f"""(
    SELECT business_type, {json_field_sql("doc", "order.meta.state")} AS state,
        {json_field_sql("doc", "order.meta.idSalesOrder", "BIGINT")} AS fk_sales_order,
        unnest(json_extract(doc, '$.order.items[*]')) AS item
    FROM {SPLIT_MESSAGES})"""

SPLIT_ORDER_ITEMS = f"""
SELECT DISTINCT business_type, fk_sales_order,
    {json_field_sql("item", "productVariantId", "BIGINT")} AS fk_sku_simple,
    {json_field_sql("item", "sku")} AS sk_sku_simple,
    {json_field_sql("item", "merchantId")} AS merchant_id,
    {json_field_sql("item", "quantity", "BIGINT")} AS quantity,
    {json_field_sql("item", "listPrice", "BIGINT")} AS gross_price,
    {json_field_sql("item", "price", "BIGINT")} AS net_price,
    {json_field_sql("item", "createdAt", "TIMESTAMP")} AS created_at,
    coalesce(list_sum(try_cast({json_field_sql("item", "discounts[*].amount")} AS BIGINT[])), 0)::BIGINT AS discount_amount,
    coalesce(array_to_string([s FOR s IN {json_field_sql("item", "discounts[*].adjustmentSource")} IF s <> ''], '|'), '')
        AS discount_type
FROM {_SPLIT_ITEMS} WHERE state = 'PaymentSettled'
"""

SPLIT_ITEM_STATES = f"""
SELECT DISTINCT i.business_type, fk_sales_order,
    {json_field_sql("item", "productVariantId", "BIGINT")} AS fk_sku_simple,
    try_cast(s.state_id AS BIGINT) AS state_id,
    {json_field_sql("item", "quantity", "BIGINT")} AS quantity,
    {json_field_sql("item", "aggregateQuantity", "BIGINT")} AS remained_quantity,
    {json_field_sql("item", "createdAt", "TIMESTAMP")} AS created_at,
    {json_field_sql("item", "updatedAt", "TIMESTAMP")} AS updated_at
FROM {_SPLIT_ITEMS} i LEFT JOIN {sheet("status")} s
    ON s.feed = 'split' AND s.state_name = i.state AND try_cast(s.state_id AS BIGINT) IS NOT NULL
"""

MESSAGE_VALIDATION_RESULTS = f"""
WITH opened AS (
    SELECT *, json_extract(doc, '$.items[*]') AS flat_items, json_extract(doc, '$.order.items[*]') AS split_items
    FROM {json_documents_sql("order_messages", "file_path LIKE '%json'")}
), counted AS (
    SELECT file_path, len(flat_items) AS item_count, {json_field_sql("doc", "order.id_sales_order", "BIGINT")} AS order_id,
        len([1 FOR i IN flat_items IF {json_field_sql("i", "id_sales_order_item", "BIGINT")} IS NULL
            OR {json_field_sql("i", "fk_sales_order", "BIGINT")} IS NULL
            OR {json_field_sql("i", "fk_oms_order_item_state", "BIGINT")} IS NULL OR {json_field_sql("i", "sku")} IS NULL
            OR if(business_type = 'b2b', {json_field_sql("i", "merchant_reference")}, {json_field_sql("i", "merchant_id")}) IS NULL
        ]) AS bad_item_count
    FROM opened WHERE feed = 'flat'
    UNION ALL
    SELECT file_path, len(split_items), {json_field_sql("doc", "order.meta.idSalesOrder", "BIGINT")},
        len([1 FOR i IN split_items IF {json_field_sql("i", "productVariantId", "BIGINT")} IS NULL
            OR {json_field_sql("i", "sku")} IS NULL])
    FROM opened WHERE feed = 'split'
)
SELECT file_path, feed, business_type,
    CASE WHEN file_path NOT LIKE '%json' THEN 'wrong_suffix' WHEN item_count IS NULL THEN 'unreadable'
        WHEN item_count = 0 THEN 'no_items' WHEN order_id IS NULL THEN 'no_order_id'
        WHEN bad_item_count > 0 THEN 'bad_item' ELSE 'ok' END AS verdict,
    item_count, bad_item_count
FROM order_messages LEFT JOIN counted USING (file_path)
"""


def _shop_table_sql(name: str, /, **column_types: str) -> str:
    return csv_table_sql(
        f"shopdb/[^/]*/{name}.csv",
        **{column: (column, dtype) for column, dtype in column_types.items()},
    )


_SALES_ORDERS = _shop_table_sql(
    "sales_order",
    id_sales_order="BIGINT",
    order_reference="VARCHAR",
    customer_reference="VARCHAR",
    fk_sales_order_address_billing="BIGINT",
    is_test="VARCHAR",
    currency_iso_code="VARCHAR",
    created_at="TIMESTAMP",
)
_CUSTOMERS = _shop_table_sql(
    "customer",
    id_customer="BIGINT",
    customer_reference="VARCHAR",
    created_at="TIMESTAMP",
)
_TOTALS = _shop_table_sql(
    "order_totals",
    id_sales_order_totals="BIGINT",
    fk_sales_order="BIGINT",
    grand_total="DOUBLE",
    tax_total="DOUBLE",
)
_EXPENSES = _shop_table_sql(
    "expense",
    id_sales_expense="BIGINT",
    fk_sales_order="BIGINT",
    name="VARCHAR",
    gross_price="DOUBLE",
)
_ADDRESSES = _shop_table_sql(
    "address", id_sales_order_address="BIGINT", fk_country="BIGINT", address3="VARCHAR"
)

BACKFILLED_ORDERS = f"""
SELECT id_sales_order, order_reference, is_test IS NOT DISTINCT FROM '1' AS is_test, currency_iso_code,
    o.customer_reference, id_customer AS fk_customer, c.created_at AS customer_created_at, id_sales_order_totals,
    grand_total, tax_total, id_sales_expense, e.name AS expense_name, e.gross_price AS expense_gross_price,
    fk_country, address3, o.created_at
FROM {_SALES_ORDERS} o
LEFT JOIN {_CUSTOMERS} c ON c.customer_reference = o.customer_reference
LEFT JOIN {_TOTALS} t ON t.fk_sales_order = id_sales_order
LEFT JOIN {_EXPENSES} e ON e.fk_sales_order = id_sales_order
LEFT JOIN {_ADDRESSES} a ON id_sales_order_address = fk_sales_order_address_billing
"""

_DUMPED_ORDERS = csv_table_sql(
    "dumps/[^/]*/[^/]*_orders.csv",
    **{
        name: (name, "BIGINT")
        for name in ("id_sales_order", "fk_country", "fk_customer")
    },
    **{name: (name, "DOUBLE") for name in ("order_exchange_rate", "grand_total")},
    order_reference=("order_reference", "VARCHAR"),
    created_at=("created_at", "TIMESTAMP"),
)

RESTORED_ORDERS = f"""
SELECT business_type, id_sales_order, fk_country, fk_customer,
    EXISTS (SELECT 1 FROM {sheet("denylist")} d
        WHERE d.business_type = o.business_type AND try_cast(d.fk_customer AS DOUBLE) = o.fk_customer) AS is_test,
    order_reference, order_exchange_rate, grand_total, created_at, TIMESTAMP '2025-01-05 12:00:00' AS inserted_at
FROM (SELECT *, regexp_extract(file_path, '([^/]*)_orders.csv', 1) AS business_type FROM {_DUMPED_ORDERS}) o
"""

ORDER_LINE_MONTHS = """
SELECT date_trunc('month', created_at)::DATE AS created_month, count(*) FILTER (accepted) AS row_count,
    count(DISTINCT (business_type, feed, fk_sales_order)) FILTER (accepted) AS order_count,
    coalesce(sum(gross_price) FILTER (accepted), 0)::BIGINT AS gross_total,
    count(*) FILTER (NOT accepted) AS rejected_count
FROM (SELECT *, feed <> 'flat' OR (sku IS NOT NULL AND merchant_id IS NOT NULL) AS accepted FROM shop_order_items)
GROUP BY ALL
"""

_STATE_DEFINITIONS = f"""(
    SELECT business_type, lower(feed) AS feed, try_cast(state_id AS BIGINT) AS state_id, max(state_name) AS state_name,
        max(try_cast(reporting_rank AS BIGINT)) AS reporting_rank, max(reporting_name) AS reporting_name
    FROM {sheet("status")} GROUP BY ALL)"""

STATE_DIMENSION = f"""
SELECT DISTINCT business_type, feed, state_id, state_name, reporting_rank, reporting_name
FROM shop_item_states JOIN {_STATE_DEFINITIONS} USING (business_type, feed, state_id)
WHERE created_at >= '2024-12-05 00:00:00+00'
"""

_CITY_EXPR = "CASE WHEN o.feed = 'split' THEN o.city_name WHEN o.business_type = 'b2c' THEN o.address3 ELSE o.address2 END"


def _order_fact_sql(orders: str) -> str:
    return f"""
WITH orders AS {orders}, counted AS (
    SELECT o.*, {_CITY_EXPR} AS city, id_sales_order AS id, order_reference AS shown_as, order_expense_total AS fee
    FROM orders o WHERE feed = 'flat'
    UNION ALL
    SELECT o.*, {_CITY_EXPR}, p.id_sales_order, coalesce(p.order_reference, p.id_sales_order::VARCHAR), 0
    FROM orders o JOIN orders p ON p.business_type = o.business_type AND p.id_sales_order = o.fk_parent_order
    WHERE o.feed = 'split' AND p.feed = 'split' AND o.created_at >= '2024-01-01' AND p.created_at >= '2024-01-01'
), placed AS (
    SELECT *, created_at::TIMESTAMP AS placed_at, rank() OVER by_time AS place,
        (min(created_at) OVER by_time)::TIMESTAMP AS earliest,
        (lag(created_at) OVER (PARTITION BY business_type, fk_customer ORDER BY created_at NULLS FIRST, id))::TIMESTAMP
            AS previous
    FROM counted WINDOW by_time AS (PARTITION BY business_type, fk_customer ORDER BY created_at NULLS FIRST)
)
SELECT p.business_type, id AS id_sales_order, max(is_test) AS if_test_order,
    max(placed_at + INTERVAL 3 HOUR) AS order_date, max(shown_as) AS order_reference, max(fee) AS shipping_fee,
    max(coalesce(c.city_name_en, city)) AS city_name_en, max(place) AS customer_order_rank,
    max(previous + INTERVAL 3 HOUR) AS previous_order_date, max(earliest + INTERVAL 3 HOUR) AS first_order_date,
    max(date_sub('day', previous, placed_at + INTERVAL 3 HOUR)) AS previous_order_days,
    max(customer_reference) AS customer_reference,
    max(customer_created_at::TIMESTAMP + INTERVAL 6 HOUR) AS customer_created_date,
    max(date_sub('day', customer_created_at::TIMESTAMP + INTERVAL 3 HOUR, earliest)) AS customer_conversion_days
FROM placed p LEFT JOIN {sheet("cities")} c
    ON c.business_type = p.business_type AND c.order_city_name = city AND c.city_name_en IS NOT NULL
GROUP BY ALL
"""


ORDER_FACT = _order_fact_sql("(FROM shop_orders)")

_INCREMENTAL_MESSAGES = f"""(SELECT * FROM {SPLIT_MESSAGES} m WHERE modified_at > ALL (
    SELECT inserted_at FROM shop_orders o WHERE o.feed = 'split' AND o.business_type = m.business_type))"""
_ORDERS_AFTER_LOAD = f"""(FROM shop_orders
    UNION ALL BY NAME SELECT *, 'split' AS feed FROM ({_split_orders_sql(_INCREMENTAL_MESSAGES)}))"""

ORDER_FACT_AFTER_LOAD = f"""
SELECT business_type, id_sales_order, if_test_order, order_reference, order_date, city_name_en,
    customer_order_rank, first_order_date, previous_order_date
FROM ({_order_fact_sql(_ORDERS_AFTER_LOAD)})
"""

_FLAG_EXPRS = """(lo = 0)::INT AS if_cancelled, (lo = -1)::INT AS if_rejected, (hi >= 2)::INT AS if_gross,
    (hi >= 3)::INT AS if_ready_to_ship, (hi >= 4)::INT AS if_sold, (hi >= 5)::INT AS if_net"""

# Join each item's lines, orders, parent orders, states and products, then aggregate in a single GROUP BY.
_ITEMS = f"""(
    SELECT *, hi = 5 AND lo > 0 AND changed_at < '2024-12-22' AS closed,
        CASE WHEN closed AND business_type <> 'b2c' THEN 11 WHEN closed THEN if(feed = 'flat', 19, 31)
            WHEN feed = 'split' AND state_quantity = 0 THEN 32 ELSE top_state END AS state_id,
        date_sub('day', started_at, if(lo > 0 AND hi < 5, TIMESTAMP '2025-01-05 12:00:00', changed_at))
            AS days_in_process_num,
        if(hi = 5, date_sub('day', started_at, delivered_at), NULL) AS days_delivery_num,
        (started_at + INTERVAL 3 HOUR)::DATE AS order_date_nk,
        if(feed = 'flat', item_id, fk_sales_order::HUGEINT * 1000000000 + item_id)::VARCHAR AS id_sales_order_item,
        if(feed = 'flat', discount, discount * state_quantity / coalesce(nullif(remaining, 0), 1)) AS item_discount,
        feed = 'flat' AND business_type = 'b2b' AS wholesale,
        if(wholesale, 0, rate) AS exchange_rate, if(wholesale, 'no_channel', order_channel) AS channel,
        if(wholesale, 0, coalesce(points, 0)) AS order_points,
        coalesce(sum(item_aggregation_price) FILTER (lo > 0)
            OVER (PARTITION BY business_type, feed, fk_sales_order), 0)::BIGINT AS order_live_value,
        coalesce((SELECT max(city_name_en) FROM {sheet("cities")} c
            WHERE c.business_type = r.business_type AND order_city_name = city), city) AS city_name_en,
        coalesce((SELECT max(customer_category) FROM {sheet("customers")} c WHERE r.feed = 'split'
            AND c.business_type = r.business_type AND c.customer_reference = r.customer_reference), 'Other')
            AS customer_category,
        {_FLAG_EXPRS}
    FROM (
        SELECT i.business_type, i.feed, i.fk_sales_order, i.item_id,
            max(reporting_rank) AS hi, min(reporting_rank) AS lo, max(s.updated_at)::TIMESTAMP AS changed_at,
            (max(s.updated_at) FILTER (reporting_rank = 5))::TIMESTAMP AS delivered_at,
            min(if(i.feed = 'flat', i.created_at, o.created_at))::TIMESTAMP AS started_at,
            max(d.state_id) AS top_state, arg_max_null(d.state_name, d.state_id) AS top_state_name,
            min(s.quantity) AS state_quantity, max(s.remained_quantity) AS remaining,
            min(i.quantity) AS line_quantity, min(i.discount_amount) AS discount, min(i.merchant_id) AS merchant_id,
            if(i.feed = 'flat', min(o.order_reference),
               coalesce(min(p.order_reference), min(p.id_sales_order)::VARCHAR)) AS order_reference,
            min(p.id_sales_order) AS parent_id,
            min(if(i.feed = 'flat', i.sku, e.sku)) AS sku, min(e.merchant_name_en) AS merchant, min(e.brand) AS brand,
            max(e.fk_product_category) AS fk_product_category,
            min(if(i.feed = 'flat', i.price, i.gross_price)) AS item_price,
            min(i.gross_price) AS item_gross_price, min(i.net_price) AS item_net_price,
            min(if(i.feed = 'flat', i.price_to_pay_aggregation, i.net_price)) AS item_aggregation_price,
            min(if(i.feed = 'flat', i.refundable_amount, i.net_price)) AS item_refundable_amount,
            min(if(i.feed = 'flat', i.subtotal_aggregation, i.net_price)) AS item_subtotal_aggregation,
            min(if(i.feed = 'flat', i.discount_amount_full, i.discount_amount)) AS full_discount,
            min(if(i.feed = 'flat', o.cart_note, i.discount_type)) AS coupon_code,
            min(if(i.feed = 'flat', o.fk_country, 111)) AS address_country_nk,
            min(if(i.feed = 'flat', o.order_exchange_rate, coalesce(o.order_exchange_rate, 0))) AS rate,
            min(o.channel) AS order_channel, min(o.points_redeemed) AS points, trim(min({_CITY_EXPR})) AS city,
            min(o.customer_reference) AS customer_reference, min(o.currency_iso_code) AS currency
        FROM shop_order_items i
        JOIN shop_orders o ON (o.business_type, o.feed, o.id_sales_order) = (i.business_type, i.feed, i.fk_sales_order)
        LEFT JOIN shop_orders p
            ON p.business_type = o.business_type AND p.feed = 'split' AND p.id_sales_order = o.fk_parent_order
        JOIN shop_item_states s ON (s.business_type, s.feed, s.fk_sales_order, s.item_id)
            = (i.business_type, i.feed, i.fk_sales_order, i.item_id)
        JOIN {_STATE_DEFINITIONS} d ON d.business_type = s.business_type AND d.feed = s.feed
            AND d.state_id = CASE WHEN s.feed = 'flat' OR s.quantity > 0 THEN s.state_id ELSE 32 END
        LEFT JOIN ({PRODUCT_DIMENSION}) e ON e.business_type = i.business_type AND e.sku = i.sku
        WHERE NOT o.is_test AND reporting_rank < 6 AND (i.feed = 'flat' OR p.id_sales_order IS NOT NULL)
        GROUP BY i.business_type, i.feed, i.fk_sales_order, i.item_id) r)"""

_POINTS_EXPR = """CASE WHEN lo <= 0 OR order_points <= 0 OR order_live_value <= 0 THEN 0
    WHEN order_points > order_live_value THEN round(item_aggregation_price / order_live_value, 4)
    ELSE round(order_points * item_aggregation_price / order_live_value, 4) END"""
_FLAG_NAMES = "if_cancelled, if_rejected, if_gross, if_ready_to_ship, if_sold, if_net"

ITEM_FACT = f"""
SELECT business_type, feed, started_at + INTERVAL 3 HOUR AS order_date, order_date_nk, merchant, brand,
    fk_product_category, sku,
    CASE WHEN closed THEN 'closed' ELSE (SELECT state_name FROM {_STATE_DEFINITIONS} d
        WHERE (d.business_type, d.feed, d.state_id) = (f.business_type, f.feed, f.state_id)) END AS order_item_state,
    state_id AS fk_sales_order_item_state, (changed_at + INTERVAL 3 HOUR)::DATE AS status_last_changed_date_nk,
    if(feed = 'flat', line_quantity, state_quantity) AS quantity, order_reference, fk_sales_order,
    id_sales_order_item, days_in_process_num, days_delivery_num, currency, exchange_rate, item_price, coupon_code,
    item_gross_price, item_net_price, item_aggregation_price, item_refundable_amount, item_subtotal_aggregation,
    item_discount AS item_discount_amount_aggregation, full_discount AS item_discount_amount_full_aggregation,
    customer_reference, city_name_en, if_cancelled, if_rejected, if_gross, if_sold, if_net, if_gross AS if_approved,
    if_ready_to_ship, (order_points > 0)::INT AS if_points_used_in_order, channel, customer_category,
    {_POINTS_EXPR} AS order_points_redeemed, address_country_nk
FROM {_ITEMS} f
"""

FLAT_LIFECYCLES = f"""
SELECT business_type, fk_sales_order, item_id, order_date_nk, state_id,
    CASE WHEN closed THEN 'closed' ELSE top_state_name END AS state_name, days_in_process_num, days_delivery_num,
    {_FLAG_NAMES}
FROM {_ITEMS} WHERE feed = 'flat'
"""

SPLIT_LIFECYCLES = f"""
SELECT business_type, fk_sales_order, item_id, id_sales_order_item, order_reference, state_id,
    state_quantity AS quantity, item_discount, {_FLAG_NAMES}
FROM {_ITEMS} WHERE feed = 'split'
"""

ITEM_DETAILS = f"""
SELECT business_type, feed, fk_sales_order, item_id, sku, merchant, brand, fk_product_category, item_price,
    item_aggregation_price, coupon_code, address_country_nk, exchange_rate, channel, city_name_en, customer_category
FROM {_ITEMS}
"""

ITEM_POINTS = f"""
SELECT business_type, feed, fk_sales_order, item_id, item_aggregation_price AS item_price, order_points,
    order_live_value, {_POINTS_EXPR} AS item_points
FROM {_ITEMS}
"""

SPLIT_ONLY_ITEMS = f"""
SELECT * EXCLUDE (hi, lo, changed_at, top_state),
    CASE WHEN hi = 5 AND lo > 0 AND changed_at < '2024-12-22' THEN if(business_type = 'b2c', 19, 11)
        ELSE top_state END AS state_id,
    {_FLAG_EXPRS}
FROM (
    SELECT business_type, fk_sales_order, item_id, min(order_reference) AS order_reference,
        min(o.created_at)::TIMESTAMP + INTERVAL 3 HOUR AS order_date, min(remained_quantity) AS quantity,
        min(gross_price) AS item_price, min(discount_amount) AS item_discount, max(reporting_rank) AS hi,
        min(reporting_rank) AS lo, max(updated_at) AS changed_at, max(state_id) AS top_state
    FROM shop_order_items i
    JOIN shop_item_states s USING (business_type, feed, fk_sales_order, item_id)
    JOIN {_STATE_DEFINITIONS} USING (business_type, feed, state_id)
    JOIN (SELECT *, id_sales_order AS fk_sales_order FROM shop_orders) o USING (business_type, feed, fk_sales_order)
    WHERE feed = 'split' AND NOT is_test AND fk_parent_order IS NOT NULL AND reporting_rank < 6
      AND i.created_at >= '2024-11-05' AND s.created_at >= '2024-11-05' AND o.created_at >= '2024-11-05'
    GROUP BY ALL)
"""


def _cohort_columns_sql(name: str, scale_sql: str = "") -> str:
    share = f"(2000 * c.{name} + m.{name}) // nullif(2 * m.{name}, 0) / 1000"
    return f"""m.{name}{scale_sql} AS month_{name},
        if(cohort_month = order_month, m.{name}, c.{name}){scale_sql} AS cohort_{name},
        if(cohort_month = order_month, 1, {share}) AS {name}_share"""


_MEASURES = "count(DISTINCT customer_reference) AS customers, count(DISTINCT id) AS orders, sum(price) AS revenue"


def _revenue_cohorts_sql(order_join_key: str) -> str:
    return f"""
WITH sales AS (
    SELECT o.business_type, date_trunc('month', first_order_date)::DATE AS cohort_month,
        date_trunc('month', order_date)::DATE AS order_month, o.customer_reference, id_sales_order AS id,
        item_aggregation_price AS price
    FROM ({ORDER_FACT}) o JOIN {_ITEMS} i ON i.business_type = o.business_type AND {order_join_key} = id_sales_order
    WHERE NOT if_test_order AND order_date IS NOT NULL AND if_gross = 1
)
SELECT business_type, cohort_month, order_month,
    {_cohort_columns_sql("customers")}, {_cohort_columns_sql("orders")}, {_cohort_columns_sql("revenue", " / 100")}
FROM (SELECT business_type, cohort_month, order_month, {_MEASURES} FROM sales GROUP BY ALL) c
JOIN (SELECT business_type, order_month, {_MEASURES} FROM sales GROUP BY ALL) m USING (business_type, order_month)
"""


REVENUE_COHORTS = _revenue_cohorts_sql("if(feed = 'flat', fk_sales_order, NULL)")
REVENUE_COHORTS_OF_BOTH_FEEDS = _revenue_cohorts_sql(
    "if(feed = 'flat', fk_sales_order, parent_id)"
)

INVALID_ORDERS = """
WITH items AS (
    SELECT fk_sales_order, business_type, feed, count(lined) AS line_count,
        count(*) - count(stated) AS lines_without_states, count(*) - count(lined) AS items_without_line
    FROM (SELECT DISTINCT fk_sales_order, business_type, feed, item_id, true AS lined FROM shop_order_items)
    FULL JOIN (SELECT DISTINCT fk_sales_order, business_type, feed, item_id, true AS stated FROM shop_item_states)
        USING (fk_sales_order, business_type, feed, item_id)
    GROUP BY ALL
), headers AS (
    SELECT id_sales_order AS fk_sales_order, business_type, feed, count(*) AS header_rows FROM shop_orders GROUP BY ALL
), parents AS (
    SELECT fk_parent_order AS fk_sales_order, business_type, feed, count(*) AS child_rows
    FROM shop_orders WHERE fk_parent_order IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT fk_sales_order, business_type, feed, coalesce(header_rows, 0) AS header_rows,
        coalesce(child_rows, 0) AS child_rows, coalesce(line_count, 0) AS line_count,
        coalesce(lines_without_states, 0) AS lines_without_states, coalesce(items_without_line, 0) AS items_without_line
    FROM headers FULL JOIN parents USING (fk_sales_order, business_type, feed)
    FULL JOIN items USING (fk_sales_order, business_type, feed)
)
SELECT *, concat_ws(',', if(header_rows = 0, 'no_header', NULL), if(header_rows > 1, 'repeated_header', NULL),
    if(line_count = 0, 'no_lines', NULL), if(lines_without_states > 0 AND child_rows = 0, 'lines_without_states', NULL),
    if(items_without_line > 0, 'states_without_line', NULL)) AS faults
FROM counts WHERE faults <> ''
"""

CUSTOMER_RETENTION = """
WITH bought AS (
    SELECT *, min(order_month) OVER (PARTITION BY business_type, fk_customer) AS cohort_month
    FROM (SELECT *, date_trunc('month', created_at + INTERVAL 3 HOUR)::DATE AS order_month FROM shop_orders)
    WHERE NOT is_test AND fk_parent_order IS NULL AND fk_customer IS NOT NULL AND created_at IS NOT NULL
), sized AS (
    SELECT *, count(DISTINCT fk_customer) OVER (PARTITION BY business_type, cohort_month) AS cohort_size FROM bought
)
SELECT business_type, cohort_month, order_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
    cohort_size, count(DISTINCT fk_customer) AS active_customers, count(DISTINCT (feed, id_sales_order)) AS order_count,
    count(DISTINCT fk_customer) / cohort_size AS retention
FROM sized GROUP BY business_type, cohort_month, order_month, cohort_size
"""

MERCHANT_FULFILMENT = f"""
SELECT business_type, merchant_id, date_trunc('month', order_date_nk)::DATE AS order_month, count(*) AS item_count,
    count(*) FILTER (lost) AS lost_count, count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (NOT lost AND NOT delivered) AS open_count, avg(lost::INT) AS lost_share,
    avg(days_delivery_num) FILTER (delivered) AS mean_delivery_days,
    quantile_disc(days_delivery_num, 0.9) FILTER (delivered) AS p90_delivery_days
FROM (SELECT *, lo IN (0, -1) AS lost, NOT lost AND hi = 5 AS delivered FROM {_ITEMS} WHERE feed = 'flat')
GROUP BY ALL
"""

STATE_TRANSITIONS = """
SELECT business_type, feed, from_state_id, state_id AS to_state_id,
    count(DISTINCT (fk_sales_order, item_id)) AS item_count, count(*) AS move_count,
    avg(hours) AS mean_hours, max(hours) AS longest_hours
FROM (
    SELECT *, lag(state_id) OVER w AS from_state_id, (entered - lag(entered) OVER w) / 3600000000 AS hours
    FROM (
        SELECT business_type, feed, fk_sales_order, item_id, state_id, epoch_us(updated_at) AS entered
        FROM shop_item_states WHERE state_id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY state_id IS DISTINCT FROM
            lag(state_id) OVER (PARTITION BY business_type, feed, fk_sales_order, item_id ORDER BY entered, state_id))
    WINDOW w AS (PARTITION BY business_type, feed, fk_sales_order, item_id ORDER BY entered, state_id))
WHERE from_state_id IS NOT NULL GROUP BY ALL
"""

PRODUCT_PAIRS = """
WITH contents AS (
    SELECT DISTINCT i.business_type, i.feed, fk_sales_order, upper(sku) AS sku
    FROM shop_order_items i JOIN shop_orders o USING (business_type, feed)
    WHERE fk_sales_order = id_sales_order AND NOT is_test AND fk_parent_order IS NULL AND sku IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY business_type, sku) AS baskets,
        count(DISTINCT (feed, fk_sales_order)) OVER (PARTITION BY business_type) AS total
    FROM contents
)
SELECT business_type, a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
    b.baskets AS baskets_b, count(*) / a.total AS support, count(*) / a.baskets AS confidence_a,
    count(*) / b.baskets AS confidence_b, count(*) * a.total / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (business_type, feed, fk_sales_order)
WHERE a.sku < b.sku GROUP BY business_type, a.sku, b.sku, a.baskets, b.baskets, a.total HAVING count(*) >= 2
"""


def _shipping_field_sql(field: str, dtype: str) -> str:
    case_variants = (
        json_field_sql("doc", f"shipping_expense[0].{name}", dtype)
        for name in (field, to_camel_case(field))
    )
    return f"coalesce({', '.join(case_variants)}) AS {field}"


_EXPENSE_FIELDS = {
    "id_sales_expense": "BIGINT",
    "name": "VARCHAR",
    **dict.fromkeys(AMOUNT_COLUMNS, "DOUBLE"),
}

MONTHLY_CHARGES = f"""
WITH charged AS (
    SELECT 'message' AS origin, business_type, {json_field_sql("doc", "order.created_at", "TIMESTAMP")} AS created_at,
        {json_field_sql("doc", "order.currency_iso_code")} AS currency_iso_code,
        {", ".join(_shipping_field_sql(field, dtype) for field, dtype in _EXPENSE_FIELDS.items())}
    FROM {_NEW_FLAT_MESSAGES}
    UNION ALL
    SELECT 'backfill', 'b2c', created_at, currency_iso_code, {", ".join(_EXPENSE_FIELDS)}
    FROM {_SALES_ORDERS} JOIN {_shop_table_sql("expense", fk_sales_order="BIGINT", **_EXPENSE_FIELDS)}
        ON fk_sales_order = id_sales_order
)
SELECT origin, business_type, date_trunc('month', created_at + INTERVAL 3 HOUR)::DATE AS order_month, currency_iso_code,
    name AS expense_name, count(*) AS expense_count, {", ".join(f"sum({name}) AS {name}" for name in AMOUNT_COLUMNS)}
FROM (SELECT max(COLUMNS(*)) FROM charged WHERE id_sales_expense IS NOT NULL
      GROUP BY origin, business_type, id_sales_expense)
GROUP BY ALL
"""
