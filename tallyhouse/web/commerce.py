"""E-commerce models from the web export: transactions, the product funnel and shop order reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from tallyhouse.functions.casts import safe_cast_sql
from tallyhouse.functions.dates import MICROS_PER_HOUR, to_local_month
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.web.events import EVENT_TIME, extract_order_mentions

# Maps each purchase funnel event to its count column.
FUNNEL_STEPS = {
    "view_item": "views",
    "add_to_cart": "cart_adds",
    "begin_checkout": "checkouts",
    "purchase": "purchases",
}
# Maximum time between a purchase and the order event that confirms it.
CONFIRMATION_WINDOW_MICROS = MICROS_PER_HOUR


def build_transactions(mentions: DataFrame) -> DataFrame:
    """Return one row per purchased order with its session, traffic source and whether an order event confirms it."""

    def purchase_min_sql(column: str, default: str = "'undefined'") -> str:
        return f"coalesce(min(IF(is_purchase, {column}, NULL)), {default})"

    return aggregate(
        mentions,
        ["order_reference"],
        event_date_nk=purchase_min_sql("event_day", "NULL"),
        ga_session_id=purchase_min_sql("ga_session_id", "min(ga_session_id)"),
        user_pseudo_id=purchase_min_sql("user_pseudo_id", "min(user_pseudo_id)"),
        platform=purchase_min_sql("platform"),
        channel=purchase_min_sql("traffic_name"),
        medium=purchase_min_sql("medium"),
        source=purchase_min_sql("source"),
        if_order="max(int(NOT is_purchase))",
    ).where("event_date_nk IS NOT NULL")


def get_purchases_with_amounts(visits: DataFrame) -> DataFrame:
    """Return purchases with a valid order reference, adding ``amount`` in major currency units."""
    purchases = extract_order_mentions(visits.where("event_name = 'purchase'"))
    return purchases.selectExpr("*", f"{safe_cast_sql('value', 'double')} AS amount")


def reconcile_orders(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Return web and shop row counts, totals and a match status for each order reference in either source."""
    web = get_purchases_with_amounts(visits).selectExpr(
        "order_reference", "true AS on_web", "amount"
    )
    shop = orders.where(
        "fk_parent_order IS NULL AND order_reference IS NOT NULL"
    ).selectExpr("order_reference", "false AS on_web", "grand_total")
    status_sql = """CASE
        WHEN shop_rows = 0 THEN 'web_only'
        WHEN web_rows = 0 THEN 'shop_only'
        WHEN web_total = shop_total THEN 'equal'
        WHEN web_total <> shop_total THEN 'differs'
        ELSE 'unpriced' END"""
    return aggregate(
        union_by_name([web, shop]),
        ["order_reference"],
        web_rows="count_if(on_web)",
        shop_rows="count_if(NOT on_web)",
        web_total="try_cast(round(max(amount) * 100) AS bigint)",
        shop_total="max(grand_total)",
    ).withColumn("status", expr(status_sql))


def build_item_funnel(events: DataFrame) -> DataFrame:
    """Aggregate funnel step counts, unique viewers, units sold and revenue by month and SKU."""
    item_events = (
        events.where(col("event_name").isin(list(FUNNEL_STEPS)))
        .select(
            "event_name",
            "user_pseudo_id",
            to_local_month(EVENT_TIME).alias("event_month"),
            inline("items"),
        )
        .selectExpr("*", "coalesce(upper(item_id), 'undefined') AS sku")
    )
    return aggregate(
        item_events,
        ["event_month", "sku"],
        **{
            column: f"count_if(event_name = '{event}')"
            for event, column in FUNNEL_STEPS.items()
        },
        unique_viewers="count(DISTINCT IF(event_name = 'view_item', user_pseudo_id, NULL))",
        units_sold="coalesce(sum(IF(event_name = 'purchase', quantity, 0)), 0)",
        revenue="coalesce(sum(IF(event_name = 'purchase', price * quantity, 0)), 0)",
    )


def match_purchase_confirmations(
    new_events: DataFrame, known_events: DataFrame
) -> DataFrame:
    """Join new purchases to known order events, and vice versa, within the confirmation window.

    A pair is returned twice if both events are new. The join is limited to the same or adjacent time buckets,
    so a reference that recurs over months is not compared with all its other occurrences.
    """
    bucket_sql = f"floor(event_timestamp / {CONFIRMATION_WINDOW_MICROS})"
    exploded = new_events.selectExpr(
        "*", f"explode(sequence({bucket_sql} - 1, {bucket_sql} + 1)) AS slot"
    )
    candidates = known_events.selectExpr(
        "order_reference",
        "NOT is_purchase AS is_purchase",
        f"{bucket_sql} AS slot",
        "event_timestamp AS other_timestamp",
    )
    pairs = lookup(
        exploded, candidates, ["order_reference", "is_purchase", "slot"], "inner"
    ).selectExpr(
        "order_reference",
        "timestamp_micros(IF(is_purchase, event_timestamp, other_timestamp)) AS purchase_time",
        "timestamp_micros(IF(is_purchase, other_timestamp, event_timestamp)) AS order_time",
        "IF(is_purchase, 1, -1) * (other_timestamp - event_timestamp) AS gap_micros",
    )
    return pairs.where(f"abs(gap_micros) <= {CONFIRMATION_WINDOW_MICROS}")
