"""The flat feed: each message is a full snapshot of one order, sent whenever the order changes.

The functions after :func:`parse` take parsed messages and preserve the columns in ``passthrough_cols``.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.casts import (
    build_mapping_exprs,
    safe_cast_sql,
    build_cast_exprs,
)
from tallyhouse.functions.naming import to_camel_case
from tallyhouse.operators.aggregates import get_last_per_key
from tallyhouse.operators.joins import anti_join_null_safe
from tallyhouse.orders.denylist import flag_by_reference
from tallyhouse.orders.tables import TENANT_KEY
from tallyhouse.sources.documents import parse_bodies, build_string_struct

# Field names and target data types for each message section.
ORDER_FIELDS = {
    "id_sales_order": "bigint",
    "order_reference": "string",
    "fk_locale": "bigint",
    "currency_iso_code": "string",
    "order_custom_reference": "string",
    "fk_customer": "bigint",
    "customer_reference": "string",
    "oms_processor_identifier": "bigint",
    "created_at": "timestamp",
}
TOTALS_FIELDS = {
    "id_sales_order_totals": "bigint",
    "discount_total": "double",
    "grand_total": "double",
    "order_expense_total": "double",
    "refund_total": "double",
    "subtotal": "double",
    "tax_total": "double",
}
EXPENSE_FIELDS = {
    "id_sales_expense": "bigint",
    "discount_amount_aggregation": "double",
    "gross_price": "double",
    "name": "string",
    "net_price": "double",
    "price": "double",
    "price_to_pay_aggregation": "double",
    "refundable_amount": "double",
    "tax_amount": "double",
}
ADDRESS_FIELDS = {
    "id_sales_order_address": "bigint",
    "fk_country": "bigint",
    "fk_region": "string",
    "address1": "string",
    "address2": "string",
    "address3": "string",
}
ITEM_FIELDS = {
    "id_sales_order_item": "bigint",
    "fk_sales_order": "bigint",
    "fk_sales_order_item_bundle": "string",
    "fk_sales_shipment": "bigint",
    "quantity": "bigint",
    "is_quantity_splittable": "boolean",
    "canceled_amount": "double",
    "discount_amount_aggregation": "double",
    "discount_amount_full_aggregation": "double",
    "gross_price": "double",
    "net_price": "double",
    "price": "double",
    "price_to_pay_aggregation": "double",
    "product_offer_reference": "string",
    "refundable_amount": "double",
    "product_option_price_aggregation": "double",
    "subtotal_aggregation": "double",
    "tax_amount": "double",
    "tax_amount_full_aggregation": "double",
    "created_at": "timestamp",
}

# Initial (process, state) pairs for the first item of a newly placed order.
INITIAL_STATES = ((4, 1), (2, 5))
# Deduplication window: incoming states are checked against stored states of items up to this age.
STATE_LOOKBACK = timedelta(days=62)
STATE_KEY = ("business_type", "item_id", "state_id")
HAS_STATE_IDS = (
    "item_id IS NOT NULL AND state_id IS NOT NULL AND fk_sales_order IS NOT NULL"
)


def _snake_and_camel_struct(names: Iterable[str]) -> str:
    return build_string_struct(
        variant for name in names for variant in (name, to_camel_case(name))
    )


_ITEM_EXTRAS = (
    "sku",
    "merchant_id",
    "merchant_reference",
    "fk_oms_order_process",
    "fk_oms_order_item_state",
    "status",
    "updated_at",
)
SCHEMA = build_string_struct(
    ["eventName"],
    order=build_string_struct([*ORDER_FIELDS, "order_exchange_rate", "channel"]),
    customer=build_string_struct(["created_at", "customer_reference"]),
    items=f"array<{build_string_struct([*ITEM_FIELDS, *_ITEM_EXTRAS])}>",
    order_totals=f"array<{_snake_and_camel_struct(TOTALS_FIELDS)}>",
    shipping_expense=f"array<{_snake_and_camel_struct(EXPENSE_FIELDS)}>",
    shipping_address=_snake_and_camel_struct(ADDRESS_FIELDS),
    discounts="array<string>",
    loyalty=_snake_and_camel_struct(["redeemed_points", "utilized_points"]),
)


def parse(messages: DataFrame) -> DataFrame:
    return parse_bodies(messages, SCHEMA)


def filter_new_order_messages(messages: DataFrame) -> DataFrame:
    """Return order creation messages, excluding subsequent updates."""
    process_expr, state_expr = (
        safe_cast_sql(f"get(document.items, 0).{field}", "bigint")
        for field in ("fk_oms_order_process", "fk_oms_order_item_state")
    )
    is_initial_state = " OR ".join(
        f"({process_expr} = {p} AND {state_expr} = {s})" for p, s in INITIAL_STATES
    )
    is_new_b2b_order = "business_type = 'b2b' AND document.eventName IN ('place', '')"
    return messages.where(
        f"size(document.items) > 0 AND ({is_new_b2b_order} OR document.eventName = '' AND ({is_initial_state}))"
    )


def orders(
    messages: DataFrame,
    denylist: DataFrame,
    passthrough_cols: Sequence[str] = TENANT_KEY,
) -> DataFrame:
    """Return one order header per new-order message. ``is_test`` comes from the denylist, not the message."""
    b2c_fields = {
        "order_exchange_rate": ("document.order.order_exchange_rate", "double"),
        "channel": ("document.order.channel", "string"),
        "cart_note": ("array_join(document.discounts, '|')", "string"),
        "points_redeemed": (
            _build_field_expr("document.loyalty", "redeemed_points"),
            "double",
        ),
        "points_utilized": (
            _build_field_expr("document.loyalty", "utilized_points"),
            "double",
        ),
    }
    fields = {
        "customer_created_at": ("document.customer.created_at", "timestamp"),
        **_map_section_columns("get(document.order_totals, 0)", TOTALS_FIELDS),
        **_map_section_columns(
            "get(document.shipping_expense, 0)", EXPENSE_FIELDS, prefix="shipping_"
        ),
        **_map_section_columns("document.shipping_address", ADDRESS_FIELDS),
        **{
            name: (f"IF(business_type = 'b2c', {expr}, NULL)", dtype)
            for name, (expr, dtype) in b2c_fields.items()
        },
        "account": ("document.customer.customer_reference", "string"),
    }
    orders_df = filter_new_order_messages(messages).selectExpr(
        *passthrough_cols,
        *build_cast_exprs(ORDER_FIELDS, "document.order"),
        *build_mapping_exprs(fields),
    )
    return flag_by_reference(orders_df, denylist, "account").drop("account")


def extract_order_items(
    messages: DataFrame, passthrough_cols: Sequence[str] = TENANT_KEY
) -> DataFrame:
    """Return one row per item in each new-order message."""
    return _explode_items(filter_new_order_messages(messages)).selectExpr(
        *passthrough_cols,
        "item.sku AS fk_sku_simple",
        "IF(business_type = 'b2b', item.merchant_reference, item.merchant_id) AS merchant_id",
        *build_cast_exprs(ITEM_FIELDS, "item"),
    )


def extract_state_candidates(
    messages: DataFrame, passthrough_cols: Sequence[str] = TENANT_KEY
) -> DataFrame:
    """Return the state of every item in every message, including duplicates."""
    fields = {
        "item_id": ("item.id_sales_order_item", "bigint"),
        "state_id": ("item.fk_oms_order_item_state", "bigint"),
        "fk_sales_order": ("item.fk_sales_order", "bigint"),
        "created_at": ("item.created_at", "timestamp"),
        "updated_at": ("item.updated_at", "timestamp"),
        "target_status_name": (
            "IF(business_type = 'b2c', item.status, NULL)",
            "string",
        ),
    }
    return _explode_items(messages).selectExpr(
        *passthrough_cols, *build_mapping_exprs(fields)
    )


def select_new_states(
    candidates: DataFrame, existing_states: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the latest candidate per item and state, unless already stored for an item within ``STATE_LOOKBACK``."""
    latest_candidates = get_last_per_key(
        candidates.where(HAS_STATE_IDS),
        STATE_KEY,
        ["updated_at", "created_at", "fk_sales_order", "target_status_name"],
    )
    recent_states = existing_states.where(col("created_at") >= run_at - STATE_LOOKBACK)
    return anti_join_null_safe(
        latest_candidates, recent_states, STATE_KEY, stored_repeats=True
    )


def _explode_items(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("*", "explode(document.items) AS item")


def _build_field_expr(section: str, name: str) -> str:
    return f"coalesce({section}.{name}, {section}.{to_camel_case(name)})"


def _map_section_columns(
    section: str, field_types: dict[str, str], prefix: str = ""
) -> dict[str, tuple[str, str]]:
    """Map a section's fields to order columns. The section's ID becomes a foreign key on the order."""
    return {
        (f"fk_{name[3:]}" if name.startswith("id_") else prefix + name): (
            _build_field_expr(section, name),
            dtype,
        )
        for name, dtype in field_types.items()
    }
