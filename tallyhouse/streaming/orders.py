"""Streaming jobs for order messages."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallyhouse.functions.casts import safe_cast_sql
from tallyhouse.functions.dates import start_of_day
from tallyhouse.operators.aggregates import aggregate, get_last_per_key
from tallyhouse.operators.joins import KeySet
from tallyhouse.orders import flat_feed, split_feed
from tallyhouse.orders.flat_feed import STATE_LOOKBACK, STATE_KEY
from tallyhouse.orders.validation import IS_MESSAGE_FILE
from tallyhouse.session import cached, materialize, run_together
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.streaming.inbox import Inbox

# These tables are partitioned by batch ID, so a retried batch overwrites its previous output.
BY_BATCH = ("batch_id",)
SPLIT_TABLES = [
    TableSpec(f"streamed_split_{name}", BY_BATCH, few_partitions=True)
    for name in ("orders", "order_items", "item_states", "rejects")
]
FLAT_STATES, STATE_CANDIDATES = (
    TableSpec(
        name,
        month_of="batch_date",
        subfolders=("batch_date",),
        cluster_by=("created_at",),
    )
    for name in ("streamed_flat_item_states", "streamed_flat_state_candidates")
)
_DAILY_STATE_KEY = (*STATE_KEY, "batch_date")

_ORDER_ID = safe_cast_sql("document.order.meta.idSalesOrder", "bigint")
_IS_VALID = f"({IS_MESSAGE_FILE} AND size(document.order.items) > 0 AND {_ORDER_ID} IS NOT NULL) IS TRUE"
_LINEAGE_COLUMNS = ("business_type", "file_path", "modified_at")


def consume_split_messages(inbox: Inbox, warehouse: Warehouse) -> list[Table]:
    """Write each split-feed message exactly once to the order, item and state tables, or to rejects if invalid."""
    parsed_df = split_feed.parse(
        inbox.read(warehouse.spark, "order_messages").where("feed = 'split'")
    )
    flagged_df = parsed_df.selectExpr(
        *_LINEAGE_COLUMNS,
        "document",
        f"{_IS_VALID} AS usable",
        "IF(usable, NULL, body) AS body",
    )
    inbox.drain(flagged_df, warehouse, "split_messages", _store_split_batch)
    return [warehouse.table(spec) for spec in SPLIT_TABLES]


def consume_flat_states(inbox: Inbox, warehouse: Warehouse) -> Table:
    """Deduplicate and store flat-feed item states.

    The latest row per key and day is kept, unless an earlier day stored that key with a ``created_at`` in the
    lookback window. A day's rows may arrive out of order across any number of micro-batches. Candidates are
    persisted, and each micro-batch recomputes the affected keys from its earliest date onward, so the table
    always matches the result of a single batch run.
    """
    messages_df = inbox.read(warehouse.spark, "order_messages").where(
        f"feed = 'flat' AND {IS_MESSAGE_FILE}"
    )
    parsed_df = flat_feed.parse(
        messages_df.withColumn("batch_date", to_date("modified_at"))
    )
    candidates_df = flat_feed.extract_state_candidates(
        parsed_df, ("business_type", "batch_date")
    ).dropna(subset=STATE_KEY)
    states_df = candidates_df.select(
        *STATE_KEY, "batch_date", "created_at", "updated_at"
    )
    inbox.drain(states_df, warehouse, "flat_item_states", _store_state_batch)
    return warehouse.table(FLAT_STATES)


def _store_split_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    with cached(batch.selectExpr("*", f"{batch_id}L AS batch_id")) as messages_df:
        valid_df = messages_df.where("usable")
        passthrough_columns = (*_LINEAGE_COLUMNS, *BY_BATCH)
        outputs = (
            split_feed.orders(valid_df, passthrough_columns),
            split_feed.order_items(valid_df, passthrough_columns),
            split_feed.extract_item_states(valid_df, passthrough_columns),
            messages_df.where("NOT usable").select(*passthrough_columns, "body"),
        )
        tables = map(warehouse.table, SPLIT_TABLES)
        writes = [
            partial(table.overwrite_partitions, df)
            for table, df in zip(tables, outputs)
        ]
        run_together(warehouse.spark, writes)


def _store_state_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's candidates and recompute the affected states.

    A retry appends duplicate candidates, which does not change the resulting states.
    """
    states_table = warehouse.table(FLAT_STATES)
    candidates_table = warehouse.table(STATE_CANDIDATES)
    states_table.create(batch.schema)
    states_table.repair()
    with cached(_get_latest_daily_states(batch)) as incoming_df:
        (start_date,) = incoming_df.agg(F.min("batch_date")).first()
        if start_date is None:
            return
        candidates_table.append(incoming_df)
        affected_keys = KeySet(incoming_df.select(*STATE_KEY))
        candidates_df = materialize(
            _get_latest_daily_states(
                affected_keys.members(candidates_table.read(start_date))
            )
        )
        history_df = states_table.read(last=start_date - timedelta(days=1))
        lookback_df = affected_keys.members(
            history_df.where(
                col("created_at") >= start_of_day(start_date) - STATE_LOOKBACK
            )
        )
        states_table.replace_keys(
            materialize(_filter_unblocked_states(candidates_df, lookback_df)),
            KeySet(candidates_df.select(*_DAILY_STATE_KEY)),
            start_date,
        )


def _get_latest_daily_states(candidates_df: DataFrame) -> DataFrame:
    return get_last_per_key(
        candidates_df, _DAILY_STATE_KEY, ["updated_at", "created_at"]
    )


def _filter_unblocked_states(
    candidates_df: DataFrame, lookback_df: DataFrame
) -> DataFrame:
    """Scan each key's daily candidates in date order, dropping those with a prior state in their lookback window.

    The collected array has at most one element per day.
    """
    daily_states_df = aggregate(
        candidates_df,
        STATE_KEY,
        days="sort_array(collect_list(struct(batch_date, created_at, updated_at)))",
    )
    joined_df = daily_states_df.join(
        aggregate(lookback_df, STATE_KEY, youngest="max(created_at)"),
        list(STATE_KEY),
        "left",
    )
    dedup_expr = f"""aggregate(
        days,
        struct(youngest, slice(days, 1, 0) AS kept),
        (seen, day) -> IF(
            seen.youngest >= timestamp(day.batch_date - {STATE_LOOKBACK.days}),
            seen,
            struct(greatest(seen.youngest, day.created_at) AS youngest, seen.kept || array(day) AS kept)),
        seen -> seen.kept)"""
    return joined_df.selectExpr(*STATE_KEY, f"inline({dedup_expr})")
