"""Warehouse table definitions for shop orders. Tenant-scoped tables are partitioned by tenant."""

from typing import Literal

from tallyhouse.sinks.table import TableSpec

Feed = Literal["flat", "split"]

TENANT_KEY = ("business_type",)

FLAT_ORDERS = TableSpec(
    "flat_orders",
    TENANT_KEY,
    "created_at",
    cluster_by=("fk_country", "fk_customer", "id_sales_order"),
)
FLAT_ITEMS = TableSpec(
    "flat_order_items",
    TENANT_KEY,
    "created_at",
    cluster_by=(
        "fk_sku_simple",
        "merchant_id",
        "fk_sales_order",
        "id_sales_order_item",
    ),
)
FLAT_STATES = TableSpec(
    "flat_item_states",
    TENANT_KEY,
    "created_at",
    cluster_by=("state_id", "fk_sales_order", "item_id"),
)
SPLIT_ORDERS = TableSpec(
    "split_orders", TENANT_KEY, "created_at", cluster_by=("id_sales_order",)
)
SPLIT_ITEMS = TableSpec(
    "split_order_items",
    TENANT_KEY,
    "created_at",
    cluster_by=("fk_sales_order", "fk_sku_simple"),
)
SPLIT_STATES = TableSpec(
    "split_item_states",
    TENANT_KEY,
    "created_at",
    cluster_by=("fk_sales_order", "fk_sku_simple"),
)

BACKFILLED_ORDERS = TableSpec(
    "backfilled_orders", TENANT_KEY, "created_at", cluster_by=("id_sales_order",)
)
BACKFILLED_ITEMS = TableSpec(
    "backfilled_order_items", TENANT_KEY, "created_at", cluster_by=("fk_sales_order",)
)
BACKFILLED_STATES = TableSpec(
    "backfilled_item_states", TENANT_KEY, "created_at", cluster_by=("fk_sales_order",)
)
RESTORED = {
    dump: TableSpec(f"restored_{dump}", TENANT_KEY, few_partitions=True)
    for dump in ("orders", "order_items", "item_states")
}

VALIDATION_RESULTS = TableSpec(
    "message_verdicts", month_of="modified_at", few_partitions=True
)
QUARANTINE = TableSpec("quarantined_messages", month_of="modified_at")
UNREADABLE_MESSAGES = {
    feed: TableSpec(f"unreadable_{feed}_messages", month_of="modified_at")
    for feed in ("flat", "split")
}
REJECTED_STATES = TableSpec("rejected_flat_item_states")

ORDER_LINES = TableSpec(
    "order_lines",
    month_of="created_at",
    cluster_by=("sku", "merchant_id", "fk_sales_order", "item_id"),
)
REJECTED_ORDER_LINES = TableSpec("rejected_order_lines")

DIM_ITEM_STATES = TableSpec("dim_item_states", TENANT_KEY, few_partitions=True)
FACT_ORDERS = TableSpec(
    "fact_orders", TENANT_KEY, cluster_by=("order_date",), few_partitions=True
)
FACT_ITEMS = TableSpec(
    "fact_items", TENANT_KEY, "order_date_nk", cluster_by=("order_date",)
)
FACT_SPLIT_ONLY_ITEMS = TableSpec("fact_items_split_only", TENANT_KEY, "order_date_nk")
FACT_SPLIT_ONLY_DETAILS = TableSpec(
    "fact_items_split_only_detailed", TENANT_KEY, "order_date_nk"
)
FACT_REVENUE_COHORTS = TableSpec(
    "fact_revenue_cohorts", TENANT_KEY, few_partitions=True
)
FACT_COHORTS_OF_BOTH_FEEDS = TableSpec(
    "fact_revenue_cohorts_both_feeds", TENANT_KEY, few_partitions=True
)
