"""Entry points that run the order jobs against a snapshot of the lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog.builds import get_current_products
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import union_by_name
from tallyhouse.orders import (
    baskets,
    builds,
    expenses,
    insights,
    integrity,
    item_fact,
    loads,
    recovery,
    split_feed,
)
from tallyhouse.orders.shop import ORDER_KEY, Shop, stored_orders, read_states
from tallyhouse.session import run_together
from tallyhouse.snapshot import RUN_AT, RUN_DATE, open_snapshot

_ITEM_KEY = ("business_type", "feed", "fk_sales_order", "item_id")


def ingest_flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole flat feed and return the main fields of each distinct order version."""
    orders, _, _ = loads.load_order_feed(
        *open_snapshot(spark, data_dir), feed="flat", run_at=RUN_AT
    )
    columns = """business_type id_sales_order order_reference fk_customer created_at customer_created_at
        grand_total shipping_price fk_country address3 cart_note points_redeemed is_test"""
    return orders.read().select(columns.split()).distinct()


def ingest_flat_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat feed's order lines and return the main fields of each distinct version."""
    (items,) = loads.load_order_feed(
        *open_snapshot(spark, data_dir), feed="flat", run_at=RUN_AT, parts=["items"]
    )
    columns = """business_type id_sales_order_item fk_sales_order fk_sku_simple merchant_id quantity
        is_quantity_splittable gross_price net_price price discount_amount_aggregation
        price_to_pay_aggregation refundable_amount subtotal_aggregation tax_amount created_at"""
    return items.read().select(columns.split()).distinct()


def ingest_flat_item_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat feed's item states and return those not already in the history table."""
    (states,) = loads.load_order_feed(
        *open_snapshot(spark, data_dir), feed="flat", run_at=RUN_AT, parts=["states"]
    )
    return states.read().drop("inserted_at")


def ingest_split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole split feed and return each distinct version of a settled order."""
    orders, _, _ = loads.load_order_feed(
        *open_snapshot(spark, data_dir), feed="split", run_at=RUN_AT
    )
    return (
        orders.read()
        .select("business_type", *split_feed.ORDER_FIELDS, "is_test")
        .distinct()
    )


def ingest_split_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the lines of settled split-feed orders, with their discounts aggregated."""
    (items,) = loads.load_order_feed(
        *open_snapshot(spark, data_dir), feed="split", run_at=RUN_AT, parts=["items"]
    )
    return items.read().drop("inserted_at")


def ingest_split_item_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return every split-feed item with its order's state id."""
    (states,) = loads.load_order_feed(
        *open_snapshot(spark, data_dir), feed="split", run_at=RUN_AT, parts=["states"]
    )
    columns = "business_type fk_sales_order fk_sku_simple state_id quantity remained_quantity created_at updated_at"
    return states.read().select(columns.split())


def validate_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every message, quarantine the invalid ones and return all validation results."""
    results, _ = loads.validate_messages(*open_snapshot(spark, data_dir))
    return results.read().drop("modified_at")


def backfill_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all orders, items and states from the shop's source tables and return the orders."""
    orders, _, _ = recovery.backfill_orders(*open_snapshot(spark, data_dir))
    columns = """id_sales_order order_reference is_test currency_iso_code customer_reference fk_customer
        customer_created_at id_sales_order_totals grand_total tax_total id_sales_expense expense_name
        expense_gross_price fk_country address3 created_at"""
    return orders.read().select(columns.split())


def restore_order_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore orders, items and states from their text dumps and return the orders."""
    orders, _, _ = recovery.restore_dumps(
        *open_snapshot(spark, data_dir), run_at=RUN_AT
    )
    columns = """business_type id_sales_order fk_country fk_customer is_test order_reference order_exchange_rate
        grand_total created_at inserted_at"""
    return orders.read().select(columns.split())


def write_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order lines partitioned by month and return monthly totals and rejected row counts."""
    lines, rejects = loads.store_order_lines(*open_snapshot(spark, data_dir))
    all_lines = union_by_name(
        [lines.read(), rejects.read().select("created_at", "missing_columns")]
    )
    return aggregate(
        all_lines.selectExpr("*", "trunc(created_at, 'month') AS created_month"),
        ["created_month"],
        row_count="count_if(missing_columns IS NULL)",
        order_count=f"count(DISTINCT {', '.join(ORDER_KEY)})",
        gross_total="coalesce(sum(gross_price), 0)",
        rejected_count="count(missing_columns)",
    )


def dim_item_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item state dimension from the states each feed used in the last month."""
    return builds.build_state_dimension(
        *open_snapshot(spark, data_dir), run_date=RUN_DATE
    ).read()


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table from both feeds and return it without its date keys."""
    fact = builds.build_order_fact(*open_snapshot(spark, data_dir)).read()
    return fact.drop(*(name for name in fact.columns if name.endswith("_nk")))


def fact_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full item fact table: tenant, feed and 40 lifecycle, price, product and points columns."""
    return builds.build_item_fact(*open_snapshot(spark, data_dir), run_at=RUN_AT).read()


def fact_items_flat_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each flat-feed item's final state, flags and durations."""
    return builds.build_item_lifecycles(
        *open_snapshot(spark, data_dir), feed="flat", run_at=RUN_AT
    ).read()


def fact_items_split_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each split-feed item's final state, flags, remaining quantity and prorated discount."""
    table = builds.build_item_lifecycles(
        *open_snapshot(spark, data_dir), feed="split", run_at=RUN_AT
    )
    return table.read().drop("order_date_nk")


def fact_items_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's product, prices, coupon, channel, mapped city and customer category."""
    lake, warehouse = open_snapshot(spark, data_dir)
    products = get_current_products(lake, warehouse)
    items = item_fact.compute_item_lifecycles(
        Shop.load(lake, warehouse), lake.sheet("status"), RUN_AT, products
    )
    columns = """sku merchant brand fk_product_category item_price item_aggregation_price coupon_code
        address_country_nk exchange_rate channel city_name_en customer_category"""
    mapped = item_fact.with_mappings(
        items, lake.sheet("cities"), lake.sheet("customers")
    )
    return mapped.select(*_ITEM_KEY, *columns.split())


def fact_items_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's share of the loyalty points redeemed on its order."""
    lake, warehouse = open_snapshot(spark, data_dir)
    items = item_fact.compute_item_lifecycles(
        Shop.load(lake, warehouse), lake.sheet("status"), RUN_AT
    )
    return item_fact.allocate_points(items).selectExpr(
        *_ITEM_KEY,
        "item_aggregation_price AS item_price",
        "order_points",
        "order_live_value",
        "item_points",
    )


def fact_items_split_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the last two months of split-feed items, including those whose parent order is missing."""
    return (
        builds.build_split_only_items(*open_snapshot(spark, data_dir), run_at=RUN_AT)
        .read()
        .drop("order_date_nk")
    )


def fact_items_split_only_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the last two months of split-feed items with all columns of the full item fact table."""
    return builds.build_split_only_items(
        *open_snapshot(spark, data_dir), run_at=RUN_AT, detailed=True
    ).read()


def fact_revenue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly customer, order and revenue totals by first-order cohort."""
    return builds.build_revenue_cohorts(
        *open_snapshot(spark, data_dir), run_at=RUN_AT
    ).read()


def fact_revenue_cohorts_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue cohorts with split-feed items attributed to their parent orders."""
    return builds.build_revenue_cohorts(
        *open_snapshot(spark, data_dir), run_at=RUN_AT, include_split=True
    ).read()


def order_integrity_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a missing or duplicate header, or with mismatched lines and states."""
    return integrity.find_invalid_orders(Shop.load(*open_snapshot(spark, data_dir)))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly retention rate of each first-order cohort."""
    return insights.compute_customer_retention(
        stored_orders(*open_snapshot(spark, data_dir))
    )


def merchant_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cancellations, open items and delivery times for flat-feed merchants."""
    lake, warehouse = open_snapshot(spark, data_dir)
    flat_shop = Shop.load(lake, warehouse).where("feed = 'flat'")
    return insights.compute_merchant_fulfilment(
        item_fact.compute_item_lifecycles(flat_shop, lake.sheet("status"), RUN_AT)
    )


def item_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and durations in hours for each state transition."""
    return insights.compute_state_transitions(
        read_states(*open_snapshot(spark, data_dir))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with support, confidence and lift."""
    return baskets.compute_product_pairs(Shop.load(*open_snapshot(spark, data_dir)))


def shipping_charges_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flat-feed orders, backfill historical orders, and sum their combined expenses by month."""
    lake, warehouse = open_snapshot(spark, data_dir)
    load_messages = partial(
        loads.load_order_feed,
        lake,
        warehouse,
        feed="flat",
        run_at=RUN_AT,
        parts=["orders"],
    )
    run_together(
        spark, [load_messages, partial(recovery.backfill_orders, lake, warehouse)]
    )
    return expenses.compute_monthly_charges(expenses.read_expenses(warehouse))
