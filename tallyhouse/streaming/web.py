"""Streaming jobs for web events, which may be duplicated or arrive weeks late."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tallyhouse.functions.predicates import one_of
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import distinct_except
from tallyhouse.operators.sizing import collect_distinct_values, collect_metadata
from tallyhouse.session import cached
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.streaming.inbox import Inbox
from tallyhouse.web import events
from tallyhouse.web.commerce import match_purchase_confirmations

# These two tables are subpartitioned by batch ID, so a retried batch overwrites its previous output.
SEEN_IDS, BATCH_COUNTS = (
    TableSpec(
        name,
        month_of="event_day",
        subfolders=("batch_id",),
        cluster_by=("event_day",),
        few_partitions=True,
    )
    for name in ("streamed_daily_ids", "streamed_batch_counts")
)
SEEN_MENTIONS = TableSpec(
    "streamed_order_mentions",
    month_of="event_day",
    cluster_by=("event_day",),
    few_partitions=True,
)
DAILY_COUNTS = TableSpec("streamed_daily_counts", month_of="event_date_nk")
PURCHASE_PAIRS = TableSpec(
    "streamed_purchase_pairs", month_of="purchase_time", few_partitions=True
)

# Maps each kind of ID counted per day and event name to its output column.
COUNT_COLUMNS = {
    "event": "number_of_events",
    "user": "number_of_unique_users",
    "session": "number_of_unique_sessions",
}
BUSY_DAY_ROWS = 50_000


def consume_daily_counts(inbox: Inbox, warehouse: Warehouse) -> Table:
    """Maintain exact daily distinct counts of events, users and sessions per event name."""
    visits_df = events.extract_visits(inbox.read(warehouse.spark, "web_events")).where(
        "user_pseudo_id IS NOT NULL"
    )
    inbox.drain(
        visits_df.select("event_day", *events.EVENT_KEY, "ga_session_id"),
        warehouse,
        "daily_counts",
        _update_daily_counts,
    )
    return warehouse.table(DAILY_COUNTS)


def consume_purchase_pairs(inbox: Inbox, warehouse: Warehouse) -> Table:
    """Match purchases to the order events that confirm them, regardless of arrival order."""
    visits_df = events.extract_visits(
        events.filter_shards(inbox.read(warehouse.spark, "web_events"), "final")
    )
    order_events_df = events.extract_order_mentions(visits_df).select(
        "event_day", "order_reference", "is_purchase", "event_timestamp"
    )
    inbox.drain(order_events_df, warehouse, "purchase_pairs", _update_purchase_pairs)
    return warehouse.table(PURCHASE_PAIRS)


def _update_daily_counts(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Store and count each day's new event, user and session IDs, then sum the per-batch counts into daily totals.

    Each ID is counted by the first batch that contains it, so no day needs a full recount.
    """
    seen_ids_table, batch_counts_table, daily_counts_table = map(
        warehouse.table, (SEEN_IDS, BATCH_COUNTS, DAILY_COUNTS)
    )
    with cached(batch) as visits_df:
        ids_df = visits_df.withColumn(
            "kind", explode(lit(list(COUNT_COLUMNS)))
        ).selectExpr(
            "event_day",
            "event_name",
            "kind",
            "IF(kind = 'session', ga_session_id, user_pseudo_id) AS id",
            "IF(kind = 'event', event_timestamp, 0) AS moment",
        )
        seen_ids_table.create(ids_df.selectExpr("*", "0L AS batch_id").schema)
        high_volume_days, low_volume_days = _split_days_by_volume(visits_df)

        def get_new_ids(days: list[date]) -> DataFrame:
            existing_df = seen_ids_table.read_days(days).where(
                col("batch_id") < batch_id
            )
            return distinct_except(
                ids_df.where("id IS NOT NULL").where(one_of("event_day", days)),
                existing_df,
            )

        # Process low-volume days separately so their few late rows can be looked up without shuffling the stored IDs.
        seen_ids_table.overwrite_partitions(
            get_new_ids(high_volume_days)
            .union(get_new_ids(low_volume_days))
            .selectExpr("*", f"{batch_id}L AS batch_id")
        )
    days = high_volume_days + low_volume_days
    count_exprs = {
        column: f"count_if(kind = '{kind}')" for kind, column in COUNT_COLUMNS.items()
    }
    new_ids_df = seen_ids_table.read_days(days).where(col("batch_id") == batch_id)
    batch_counts_table.overwrite_partitions(
        aggregate(new_ids_df, ["event_day", "event_name", "batch_id"], **count_exprs)
    )
    totals_df = aggregate(
        batch_counts_table.read_days(days).withColumnRenamed(
            "event_day", "event_date_nk"
        ),
        ["event_date_nk", "event_name"],
        **{column: f"sum({column})" for column in COUNT_COLUMNS.values()},
    )
    daily_counts_table.replace_where(totals_df, daily_counts_table.on_days(days))


def _split_days_by_volume(visits_df: DataFrame) -> tuple[list[date], list[date]]:
    """Split the batch's event dates into high-volume and low-volume days."""
    volumes_df = aggregate(
        visits_df, ["event_day"], is_busy=f"count(*) > {BUSY_DAY_ROWS}"
    )
    high_volume_days, low_volume_days = [], []
    for row in collect_metadata(volumes_df, "days").to_pylist():
        (high_volume_days if row["is_busy"] else low_volume_days).append(
            row["event_day"]
        )
    return high_volume_days, low_volume_days


def _update_purchase_pairs(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Store the batch's purchase and order events, and insert new matches with events from the same or adjacent days."""
    order_events_table = warehouse.table(SEEN_MENTIONS)
    with cached(batch.distinct()) as incoming_df:
        window_days = {
            day + timedelta(days=offset)
            for day in collect_distinct_values(incoming_df, "event_day")
            for offset in (-1, 0, 1)
        }
        _insert_missing_rows(order_events_table, incoming_df, window_days)
        _insert_missing_rows(
            warehouse.table(PURCHASE_PAIRS),
            match_purchase_confirmations(
                incoming_df, order_events_table.read_days(window_days)
            ),
            window_days,
        )


def _insert_missing_rows(table: Table, rows: DataFrame, days: Collection[date]) -> None:
    """Append the distinct ``rows`` not already in the table. Every row's date must be in ``days``."""
    table.append(
        distinct_except(rows, table.read_days(days))
        if table.exists()
        else rows.distinct()
    )
