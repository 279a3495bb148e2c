"""Item fact table: lifecycle, prices, product and allocated loyalty points for each order item.

States, lines and headers are each aggregated to one row per key before joining, so duplicates
cause no fan-out. A state's reporting rank is -1 (rejected), 0 (cancelled), or 1 (new) to
5 (delivered). Higher ranks are post-sale states, which the fact table ignores.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.dates import (
    to_local_date,
    to_local_time,
    start_of_day,
    full_days_between,
)
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.orders.mappings import (
    STATE_KEY,
    map_city,
    map_customer_category,
    parse_state_definitions,
)
from tallyhouse.orders.shop import ITEM_KEY, ORDER_CITY_EXPR, ORDER_KEY, Shop
from tallyhouse.session import materialize

# A delivered item is considered closed once it has had no state update for longer than this.
AUTO_CLOSE_AFTER = timedelta(days=14)
# Source-system state ids assigned to derived closed and cancelled states.
CLOSED_RETAIL_FLAT = 19
CLOSED_RETAIL_SPLIT = 31
CLOSED_WHOLESALE = 11
CANCELLED_SPLIT = 32
# Default country codes for split-feed orders, which have none in the source.
SPLIT_COUNTRY = 111
UNKNOWN_COUNTRY = -9999

# Split-feed items have no source id, so their synthetic id is this base plus the product id.
SPLIT_ID_BASE = "CAST(fk_sales_order AS decimal(20, 0)) * 1000000000"
IS_LIVE = "lowest_rank > 0"
FLAGS = {
    "if_cancelled": "lowest_rank = 0",
    "if_rejected": "lowest_rank = -1",
    "if_gross": "highest_rank >= 2",
    "if_ready_to_ship": "highest_rank >= 3",
    "if_sold": "highest_rank >= 4",
    "if_net": "highest_rank >= 5",
}

# Output columns, in order, following the tenant and feed columns.
FACT_COLUMNS = (
    "order_date",
    "order_date_nk",
    "merchant",
    "brand",
    "fk_product_category",
    "sku",
    "state_name AS order_item_state",
    "state_id AS fk_sales_order_item_state",
    "status_last_changed_date_nk",
    "quantity",
    "order_reference",
    "fk_sales_order",
    "id_sales_order_item",
    "days_in_process_num",
    "days_delivery_num",
    "currency",
    "exchange_rate",
    "item_price",
    "coupon_code",
    "item_gross_price",
    "item_net_price",
    "item_aggregation_price",
    "item_refundable_amount",
    "item_subtotal_aggregation",
    "item_discount AS item_discount_amount_aggregation",
    "item_discount_full AS item_discount_amount_full_aggregation",
    "customer_reference",
    "city_name_en",
    "if_cancelled",
    "if_rejected",
    "if_gross",
    "if_sold",
    "if_net",
    "if_gross AS if_approved",
    "if_ready_to_ship",
    "int(order_points > 0) AS if_points_used_in_order",
    "channel",
    "customer_category",
    "item_points AS order_points_redeemed",
    "address_country_nk",
)


def compute_item_lifecycles(
    shop: Shop,
    status_sheet: DataFrame,
    run_at: datetime,
    products: DataFrame | None = None,
) -> DataFrame:
    """Return one row per item that has reached a ranked state, excluding test orders.

    Split-feed items are included only for child orders whose parent exists. The split feed cancels
    an item by setting its quantity to zero, and a partially cancelled item's discount is prorated.
    If ``products`` is provided, the result also includes the product dimension columns.
    """
    states = shop.states.withColumn(
        "state_id",
        F.expr(f"IF(feed = 'flat' OR quantity > 0, state_id, {CANCELLED_SPLIT})"),
    )
    items = _aggregate_items(
        _select_flat_and_child_orders(shop.orders),
        shop.items,
        states,
        status_sheet,
        products,
    )
    prorated_discount = (
        "item_discount * least_quantity / coalesce(nullif(most_remaining, 0), 1)"
    )
    feed_exprs = {
        "state_id": f"IF(feed = 'split' AND least_quantity = 0, {CANCELLED_SPLIT}, state_id)",
        "closed_id": _build_feed_expr(CLOSED_RETAIL_FLAT, CLOSED_RETAIL_SPLIT),
        "quantity": _build_feed_expr("quantity", "least_quantity"),
        "item_discount": _build_feed_expr("item_discount", prorated_discount),
        "order_reference": _build_feed_expr(
            "order_reference", "coalesce(order_reference, string(fk_parent_order))"
        ),
        "address_country_nk": _build_feed_expr("address_country_nk", SPLIT_COUNTRY),
    }
    return _with_outcome(_with_sql_columns(items, feed_exprs), status_sheet, run_at)


def compute_split_only_lifecycles(
    shop: Shop,
    status_sheet: DataFrame,
    run_at: datetime,
    products: DataFrame | None = None,
) -> DataFrame:
    """Compute item lifecycles for split-feed child orders only.

    Unlike :func:`compute_item_lifecycles`, this requires no parent order, uses states as reported,
    and keeps the originally ordered quantity and discount.
    """
    split_shop = shop.where("feed = 'split'")
    child_orders = split_shop.orders.where(
        "NOT is_test AND fk_parent_order IS NOT NULL"
    )
    feed_exprs = {
        "closed_id": f"{CLOSED_RETAIL_FLAT}",
        "quantity": "least_remaining",
        "sku": "string(item_id)",
        "address_country_nk": f"{UNKNOWN_COUNTRY}L",
    }
    items = _aggregate_items(
        child_orders, split_shop.items, split_shop.states, status_sheet, products
    )
    return _with_outcome(_with_sql_columns(items, feed_exprs), status_sheet, run_at)


def with_mappings(
    items: DataFrame, cities: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add the mapped ``city_name_en`` and ``customer_category``."""
    return map_customer_category(map_city(items, cities), customers)


def allocate_points(items: DataFrame) -> DataFrame:
    """Allocate each order's redeemed points to its active items in proportion to their price.

    Active items are those neither cancelled nor rejected. If the points exceed their total value,
    ``item_points`` holds only the allocation ratio.
    """
    allocation_expr = "IF(order_points > order_live_value, 1, order_points) * item_aggregation_price / order_live_value"
    points_expr = f"IF({IS_LIVE} AND order_points > 0 AND order_live_value > 0, round({allocation_expr}, 4), 0)"
    # Compute totals from the materialized items so that lines and states are scanned only once.
    items = materialize(items)
    order_totals = aggregate(
        items.where(IS_LIVE), ORDER_KEY, order_live_value="sum(item_aggregation_price)"
    )
    return (
        lookup(items, order_totals, ORDER_KEY)
        .fillna(0, "order_live_value")
        .selectExpr("*", f"{points_expr} AS item_points")
    )


def compute_item_fact(
    lifecycles: DataFrame, cities: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the item fact table. ``lifecycles`` must include the product dimension columns."""
    enriched = with_mappings(allocate_points(lifecycles), cities, customers)
    return enriched.selectExpr("business_type", "feed", *FACT_COLUMNS)


def _select_flat_and_child_orders(orders: DataFrame) -> DataFrame:
    """Select flat-feed orders and split-feed child orders whose parent exists, excluding test orders.

    Child orders inherit their parent's ``order_reference``.
    """
    non_test_orders = orders.where("NOT is_test")
    parent_orders = aggregate(
        orders.where("feed = 'split'"),
        ["id_sales_order", "business_type"],
        order_reference="min(order_reference)",
    ).withColumnRenamed("id_sales_order", "fk_parent_order")
    child_orders = non_test_orders.where(
        "feed = 'split' AND fk_parent_order IS NOT NULL"
    ).drop("order_reference")
    matched_children = lookup(
        child_orders, parent_orders, ["business_type", "fk_parent_order"], "inner"
    )
    return non_test_orders.where("feed = 'flat'").unionByName(matched_children)


def _aggregate_items(
    orders: DataFrame,
    items: DataFrame,
    states: DataFrame,
    status_sheet: DataFrame,
    products: DataFrame | None,
) -> DataFrame:
    """Aggregate lines and states to one row per item and join the order header columns."""
    aggregated = _aggregate_order_lines(items, products).join(
        _aggregate_state_history(states, status_sheet), list(ITEM_KEY)
    )
    return lookup(aggregated, _build_order_headers(orders), ORDER_KEY, "inner")


def _aggregate_state_history(states: DataFrame, status_sheet: DataFrame) -> DataFrame:
    ranks = (
        parse_state_definitions(status_sheet)
        .where("reporting_rank < 6")
        .select(*STATE_KEY, "reporting_rank")
    )
    return aggregate(
        lookup(states, ranks, STATE_KEY, "inner"),
        ITEM_KEY,
        highest_rank="max(reporting_rank)",
        lowest_rank="min(reporting_rank)",
        state_id="max(state_id)",
        changed_at="max(updated_at)",
        delivered_at="max(IF(reporting_rank = 5, updated_at, NULL))",
        least_quantity="min(quantity)",
        least_remaining="min(remained_quantity)",
        most_remaining="max(remained_quantity)",
    )


def _aggregate_order_lines(
    items: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    source_exprs = {
        "line_created_at": "created_at",
        "merchant_id": "merchant_id",
        "quantity": "quantity",
        "discount_type": "discount_type",
        "item_price": _build_feed_expr("price", "gross_price"),
        "item_gross_price": "gross_price",
        "item_net_price": "net_price",
        "item_aggregation_price": _build_feed_expr(
            "price_to_pay_aggregation", "net_price"
        ),
        "item_refundable_amount": _build_feed_expr("refundable_amount", "net_price"),
        "item_subtotal_aggregation": _build_feed_expr(
            "subtotal_aggregation", "net_price"
        ),
        "item_discount": "discount_amount",
        "item_discount_full": _build_feed_expr(
            "discount_amount_full", "discount_amount"
        ),
    }
    agg_exprs = {name: f"min({expr})" for name, expr in source_exprs.items()}
    if products is not None:
        items = lookup(
            items,
            products.withColumn("listed_sku", col("sku")),
            ["business_type", "sku"],
        )
        agg_exprs |= {
            "sku": f"min({_build_feed_expr('sku', 'listed_sku')})",
            "merchant": "min(merchant_name_en)",
            "brand": "min(brand)",
            "fk_product_category": "max(fk_product_category)",
        }
    return aggregate(items, ITEM_KEY, **agg_exprs)


def _build_order_headers(orders: DataFrame) -> DataFrame:
    """Aggregate to one header row per order.

    Flat-feed wholesale orders have no exchange rate, sales channel or loyalty points, so they get defaults.
    """
    is_flat_wholesale = "feed = 'flat' AND business_type = 'b2b'"
    rate_expr = _build_feed_expr(
        "order_exchange_rate", "coalesce(order_exchange_rate, 0)"
    )
    return aggregate(
        orders.withColumnRenamed("id_sales_order", "fk_sales_order"),
        ORDER_KEY,
        order_created_at="min(created_at)",
        order_reference="min(order_reference)",
        fk_parent_order="min(fk_parent_order)",
        customer_reference="min(customer_reference)",
        currency="min(currency_iso_code)",
        cart_note="min(cart_note)",
        address_country_nk="min(fk_country)",
        city=f"trim(min({ORDER_CITY_EXPR}))",
        exchange_rate=f"min(IF({is_flat_wholesale}, 0, {rate_expr}))",
        channel=f"min(IF({is_flat_wholesale}, 'no_channel', channel))",
        order_points=f"coalesce(min(IF({is_flat_wholesale}, 0, points_redeemed)), 0)",
    )


def _with_outcome(
    items: DataFrame, status_sheet: DataFrame, run_at: datetime
) -> DataFrame:
    """Add the final state, flags, dates and durations."""
    state_names = parse_state_definitions(status_sheet).select(*STATE_KEY, "state_name")
    auto_close_cutoff = start_of_day(run_at.date() - AUTO_CLOSE_AFTER).isoformat()
    is_closed = f"highest_rank = 5 AND lowest_rank > 0 AND changed_at < TIMESTAMP '{auto_close_cutoff}'"
    start_time = _build_feed_expr("line_created_at", "order_created_at")
    end_time = f"IF(lowest_rank > 0 AND highest_rank < 5, TIMESTAMP '{run_at.isoformat()}', changed_at)"
    outcome_exprs = {
        "state_id": f"IF({is_closed}, IF(business_type = 'b2c', closed_id, {CLOSED_WHOLESALE}), state_id)",
        "state_name": f"IF({is_closed}, 'closed', state_name)",
        "id_sales_order_item": _build_feed_expr(
            "string(item_id)", f"string({SPLIT_ID_BASE} + item_id)"
        ),
        "coupon_code": _build_feed_expr("cart_note", "discount_type"),
        **{flag: f"int({condition})" for flag, condition in FLAGS.items()},
    }
    return _with_sql_columns(
        lookup(items, state_names, STATE_KEY), outcome_exprs
    ).withColumns(
        {
            "order_date": to_local_time(start_time),
            "order_date_nk": to_local_date(start_time),
            "status_last_changed_date_nk": to_local_date("changed_at"),
            "days_in_process_num": full_days_between(start_time, end_time),
            "days_delivery_num": full_days_between(start_time, "delivered_at"),
        }
    )


def _build_feed_expr(flat_expr: str | int, split_expr: str | int) -> str:
    return f"IF(feed = 'flat', {flat_expr}, {split_expr})"


def _with_sql_columns(df: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in column_exprs.items()})
