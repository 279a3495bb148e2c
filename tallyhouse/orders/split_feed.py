"""Parse the split feed, in which a purchase is a parent order with one child order per merchant.

The extraction functions take the output of :func:`parse` and preserve the columns in ``passthrough_cols``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.casts import (
    build_mapping_exprs,
    safe_cast_sql,
    build_cast_exprs,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.orders.denylist import flag_by_reference
from tallyhouse.orders.tables import TENANT_KEY
from tallyhouse.sources.documents import parse_bodies, build_string_struct

# An order and its line items are stored when a message reports it in this state.
SETTLED_STATE = "PaymentSettled"

_ITEM_SCHEMA = build_string_struct(
    ["sku", "merchantId", "productVariantId", "quantity", "aggregateQuantity"]
    + ["listPrice", "price", "createdAt", "updatedAt"],
    discounts=f"array<{build_string_struct(['amount', 'adjustmentSource'])}>",
)
SCHEMA = build_string_struct(
    order=build_string_struct(
        meta=build_string_struct(
            [
                "state",
                "idSalesOrder",
                "locale",
                "currencyIsoCode",
                "aggregateOrderId",
                "createdAt",
            ],
            customFields=build_string_struct(
                ["orderReference", "exchangeRate", "orderChannel", "loyaltyPoints"]
            ),
        ),
        customer=build_string_struct(
            ["customerId"],
            user=build_string_struct(["createdAt"]),
            customFields=build_string_struct(["customerReference"]),
        ),
        shippingAddress="map<string, string>",
        billingAddress="map<string, string>",
        totals=f"array<{build_string_struct(['grandTotal', 'shippingWithTax'])}>",
        items=f"array<{_ITEM_SCHEMA}>",
    )
)

# Maps each output column to its source message field and data type.
ORDER_FIELDS = {
    "id_sales_order": ("meta.idSalesOrder", "bigint"),
    "fk_parent_order": ("meta.aggregateOrderId", "bigint"),
    "currency_iso_code": ("meta.currencyIsoCode", "string"),
    "created_at": ("meta.createdAt", "timestamp"),
    "order_reference": ("meta.customFields.orderReference", "string"),
    "order_exchange_rate": ("meta.customFields.exchangeRate", "double"),
    "channel_name": ("meta.customFields.orderChannel", "string"),
    "points_redeemed": ("meta.customFields.loyaltyPoints", "double"),
    "fk_customer": ("customer.customerId", "bigint"),
    "customer_created_at": ("customer.user.createdAt", "timestamp"),
    "customer_reference": ("customer.customFields.customerReference", "string"),
    "country_name": ("address.country", "string"),
    "city_name": ("address.city", "string"),
    "grand_total": ("get(totals, 0).grandTotal", "bigint"),
    "tax_total": ("get(totals, 0).shippingWithTax", "bigint"),
}
# Also stored, but changes to these columns alone do not create a new order version.
ORDER_EXTRAS = {
    "fk_locale": ("meta.locale", "string"),
    "address1": ("address.address1", "string"),
    "address2": ("address.address2", "string"),
}
ITEM_FIELDS = {
    "fk_sales_order": ("meta.idSalesOrder", "bigint"),
    "fk_sku_simple": ("item.productVariantId", "bigint"),
    "sk_sku_simple": ("item.sku", "string"),
    "merchant_id": ("item.merchantId", "string"),
    "quantity": ("item.quantity", "bigint"),
    "gross_price": ("item.listPrice", "bigint"),
    "net_price": ("item.price", "bigint"),
    "created_at": ("item.createdAt", "timestamp"),
}
STATE_FIELDS = {
    "fk_sales_order": ("meta.idSalesOrder", "bigint"),
    "fk_sku_simple": ("item.productVariantId", "bigint"),
    "state_name": ("meta.state", "string"),
    "quantity": ("item.quantity", "bigint"),
    "remained_quantity": ("item.aggregateQuantity", "bigint"),
    "created_at": ("item.createdAt", "timestamp"),
    "updated_at": ("item.updatedAt", "timestamp"),
}


def parse(messages: DataFrame) -> DataFrame:
    return parse_bodies(messages, SCHEMA)


def orders(
    messages: DataFrame, passthrough_cols: Sequence[str] = TENANT_KEY
) -> DataFrame:
    """Extract one order header per settled message that has items.

    Falls back to the billing address when the shipping address is missing or has only null values.
    """
    address_expr = "IF(exists(map_values(shippingAddress), v -> v IS NOT NULL), shippingAddress, billingAddress)"
    settled = _select_order_sections(messages, passthrough_cols).where(
        f"meta.state = '{SETTLED_STATE}' AND size(items) > 0"
    )
    return settled.selectExpr("*", f"{address_expr} AS address").selectExpr(
        *passthrough_cols, *build_mapping_exprs(ORDER_FIELDS | ORDER_EXTRAS)
    )


def flag_test_orders(orders_df: DataFrame, denylist: DataFrame) -> DataFrame:
    """Add ``is_test``. A denylist entry for ``undefined`` flags all orders with a null customer reference."""
    return flag_by_reference(
        orders_df, denylist, "coalesce(customer_reference, 'undefined')"
    )


def order_items(
    messages: DataFrame, passthrough_cols: Sequence[str] = TENANT_KEY
) -> DataFrame:
    """Extract one row per item of each settled message, summing discount amounts and concatenating their types."""
    amount_expr = f"coalesce({safe_cast_sql('discount.amount', 'bigint')}, 0)"
    return (
        _explode_items(messages, passthrough_cols)
        .where(f"meta.state = '{SETTLED_STATE}'")
        .selectExpr(
            *passthrough_cols,
            *build_mapping_exprs(ITEM_FIELDS),
            f"coalesce(aggregate(item.discounts, 0L, (total, discount) -> total + {amount_expr}), 0) AS discount_amount",
            "concat_ws('|', array_remove(item.discounts.adjustmentSource, '')) AS discount_type",
        )
    )


def extract_item_states(
    messages: DataFrame, passthrough_cols: Sequence[str] = TENANT_KEY
) -> DataFrame:
    """Extract one row per item of every message, with the order's state as ``state_name``."""
    return _explode_items(messages, passthrough_cols).selectExpr(
        *passthrough_cols, *build_mapping_exprs(STATE_FIELDS)
    )


def map_state_ids(states: DataFrame, status_sheet: DataFrame) -> DataFrame:
    """Replace ``state_name`` with ``state_id``, looked up in the status sheet across all tenants.

    Each input row produces one row per distinct matching id, or a single row with a null id if unmatched.
    """
    state_ids = status_sheet.where("feed = 'split'").selectExpr(
        "state_name", *build_cast_exprs({"state_id": "bigint"})
    )
    return lookup(
        states, state_ids.where("state_id IS NOT NULL").distinct(), ["state_name"]
    ).drop("state_name")


def _select_order_sections(
    messages: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    return messages.select(*passthrough_cols, "document.order.*")


def _explode_items(messages: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    return _select_order_sections(messages, passthrough_cols).selectExpr(
        *passthrough_cols, "meta", "explode(items) AS item"
    )
