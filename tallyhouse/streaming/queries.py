"""Entry points that replay a lake snapshot through each streaming job in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.predicates import one_of
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import union_by_name
from tallyhouse.snapshot import open_snapshot
from tallyhouse.streaming import crm, orders, web
from tallyhouse.streaming.inbox import Inbox
from tallyhouse.web.events import ORDER_EVENTS

NUM_BATCHES = 3


def stream_split_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the split feed into its three tables and return each order's row counts and latest state."""
    lake, warehouse = open_snapshot(spark, data_dir)
    inbox = Inbox.replaying(
        lake.messages("split"), lake.path("order_messages"), NUM_BATCHES
    )
    orders_table, items_table, states_table, _ = orders.consume_split_messages(
        inbox, warehouse
    )
    combined_df = union_by_name(
        [
            orders_table.read().selectExpr(
                "business_type", "id_sales_order", "'order' AS kind"
            ),
            items_table.read().selectExpr(
                "business_type", "fk_sales_order AS id_sales_order", "'item' AS kind"
            ),
            states_table.read().selectExpr(
                "*", "fk_sales_order AS id_sales_order", "'state' AS kind"
            ),
        ]
    )
    return aggregate(
        combined_df,
        ["business_type", "id_sales_order"],
        **{
            f"{kind}_rows": f"count_if(kind = '{kind}')"
            for kind in ("order", "item", "state")
        },
        last_state="max_by(state_name, struct(modified_at, file_path))",
        last_modified_at="max(modified_at)",
    )


def stream_flat_item_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flat-feed messages in arbitrary order and return the deduplicated states."""
    lake, warehouse = open_snapshot(spark, data_dir)
    inbox = Inbox.replaying(
        lake.messages("flat"), lake.path("order_messages"), NUM_BATCHES
    )
    return orders.consume_flat_states(inbox, warehouse).read()


def stream_crm_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CRM record versions in arbitrary order and return the current-state table."""
    lake, warehouse = open_snapshot(spark, data_dir)
    columns = "object_name record_id seen_at first_seen_at created_date last_modified_date status"
    inbox = Inbox.replaying(
        lake.table("crm_records"), lake.path("crm_records"), NUM_BATCHES
    )
    return crm.consume_crm_versions(inbox, warehouse).read().select(columns.split())


def stream_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all web events, provisional and final, and return the daily counts per event."""
    lake, warehouse = open_snapshot(spark, data_dir)
    events_df = lake.table("web_events").select(
        "event_name", "event_timestamp", "user_pseudo_id", "event_params"
    )
    return web.consume_daily_counts(
        Inbox.replaying(events_df, lake.path("web_events"), NUM_BATCHES), warehouse
    ).read()


def stream_purchase_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchase and order events in arbitrary order and return the matched pairs."""
    lake, warehouse = open_snapshot(spark, data_dir)
    events_df = lake.table("web_events").where(one_of("event_name", ORDER_EVENTS))
    return web.consume_purchase_pairs(
        Inbox.replaying(events_df, lake.path("web_events"), NUM_BATCHES), warehouse
    ).read()
