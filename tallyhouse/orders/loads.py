"""Jobs that load order messages into the warehouse."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from tallyhouse.functions.predicates import in_range, one_of
from tallyhouse.operators.sizing import repartition_if_needed
from tallyhouse.orders import flat_feed, split_feed, tables
from tallyhouse.orders.shop import read_states
from tallyhouse.orders.validation import IS_MESSAGE_FILE, with_validation_results
from tallyhouse.session import cached, run_together
from tallyhouse.sinks.maintenance import WriteMode, restate
from tallyhouse.sinks.marks import (
    WatermarkLog,
    Watermarks,
    compute_watermarks,
    resuming,
)
from tallyhouse.sinks.rejects import validate_and_replace
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

TableKind = Literal["orders", "items", "states"]
HistoryTable = Literal["shop_orders", "shop_item_states"]
ALL_TABLE_KINDS: Sequence[TableKind] = ("orders", "items", "states")

_PARSERS = {"flat": flat_feed.parse, "split": split_feed.parse}
_TARGET_TABLES = {
    "flat": {
        "orders": tables.FLAT_ORDERS,
        "items": tables.FLAT_ITEMS,
        "states": tables.FLAT_STATES,
    },
    "split": {
        "orders": tables.SPLIT_ORDERS,
        "items": tables.SPLIT_ITEMS,
        "states": tables.SPLIT_STATES,
    },
}
_PASSTHROUGH_COLUMNS = ("business_type", "inserted_at")
_MESSAGE_COLUMNS = ("file_path", "modified_at", "feed", "business_type", "body")


def load_order_feed(
    lake: Lake,
    warehouse: Warehouse,
    *,
    feed: tables.Feed,
    run_at: datetime,
    tenants: Sequence[str] | None = None,
    mode: WriteMode = "append",
    replay_date: date | None = None,
    parts: Sequence[TableKind] = ALL_TABLE_KINDS,
    after_history: HistoryTable | None = None,
) -> list[Table]:
    """Load a feed's new messages into its order, item and state tables, then commit the watermark.

    Existing rows are skipped, so redeliveries, replays and restarts are idempotent. New messages are
    identified by the watermark alone, regardless of their folder date. A tenant without a watermark
    starts from the beginning, or after the latest row of the lake table ``after_history`` if given.
    """
    files = (
        lake.messages(feed)
        .where(IS_MESSAGE_FILE)
        .where(one_of("business_type", tenants))
    )
    watermark_log = _get_watermark_log(warehouse, feed, parts)
    batch = watermark_log.next_batch(
        files,
        replay_date,
        after_history and _get_history_watermarks(lake, after_history, feed),
    )
    targets = {kind: warehouse.table(_TARGET_TABLES[feed][kind]) for kind in parts}
    if batch.is_empty and all(table.exists() for table in targets.values()):
        return list(targets.values())

    parsed = _PARSERS[feed](repartition_if_needed(batch.files, "file_path"))
    with cached(
        parsed.selectExpr("* EXCEPT (body)", "IF(document IS NULL, body, NULL) AS body")
    ) as messages:

        def load_table(kind: TableKind) -> None:
            if feed == "split":
                df = _extract_split_rows(kind, messages, lake)
            else:
                df = _extract_flat_rows(kind, messages, lake, warehouse, run_at, mode)
            _write_rows(targets[kind], df, mode)

        malformed = messages.where("document IS NULL").select(*_MESSAGE_COLUMNS)
        quarantine_malformed = partial(
            _quarantine_messages,
            warehouse.table(tables.UNREADABLE_MESSAGES[feed]),
            malformed,
        )
        run_together(
            lake.spark,
            [*(partial(load_table, kind) for kind in targets), quarantine_malformed],
        )
    watermark_log.commit(batch, run_at)
    return list(targets.values())


def validate_messages(
    lake: Lake,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    only_new: bool = False,
) -> list[Table]:
    """Record a validation result for each order message and quarantine failures with their raw body.

    If ``since`` is given, results for messages modified before that date are left unchanged.
    """
    if only_new:
        with resuming(
            warehouse,
            "message_checks",
            lake.messages(),
            "modified_at",
            ["feed", *tables.TENANT_KEY],
        ) as start_date:
            return validate_messages(lake, warehouse, since=start_date)
    messages = lake.messages().where(in_range("modified_at", since))
    validated = with_validation_results(repartition_if_needed(messages, "file_path"))
    pruned = validated.selectExpr(
        "* EXCEPT (body)", "IF(verdict = 'ok', NULL, body) AS body"
    )
    results_table = warehouse.table(tables.VALIDATION_RESULTS)
    quarantine_table = warehouse.table(tables.QUARANTINE)
    with cached(pruned) as results:
        writes = [
            partial(restate, results_table, results.drop("body"), since),
            partial(
                _quarantine_messages,
                quarantine_table,
                results.where("verdict <> 'ok'").select(*_MESSAGE_COLUMNS, "verdict"),
            ),
        ]
        run_together(lake.spark, writes)
    return [results_table, quarantine_table]


def store_order_lines(lake: Lake, warehouse: Warehouse) -> list[Table]:
    """Write the lake's order lines partitioned by month, rejecting flat-feed lines missing a SKU or merchant."""
    lines_table = warehouse.table(tables.ORDER_LINES)
    rejects_table = warehouse.table(tables.REJECTED_ORDER_LINES)
    required_columns = {"sku": "feed = 'flat'", "merchant_id": "feed = 'flat'"}
    validate_and_replace(
        lines_table, rejects_table, lake.table("shop_order_items"), required_columns
    )
    return [lines_table, rejects_table]


def _extract_flat_rows(
    kind: TableKind,
    messages: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    run_at: datetime,
    mode: WriteMode,
) -> DataFrame:
    """Extract the rows for one target table from flat-feed messages.

    States missing an id are written to the rejects table. In replace mode, states are deduplicated
    against the lake history only, not against the table being replaced.
    """
    if kind == "orders":
        return flat_feed.orders(messages, lake.sheet("denylist"), _PASSTHROUGH_COLUMNS)
    if kind == "items":
        return flat_feed.extract_order_items(messages, _PASSTHROUGH_COLUMNS)
    candidates = flat_feed.extract_state_candidates(
        messages, ("file_path", *_PASSTHROUGH_COLUMNS)
    )
    rejected_states = (
        candidates.where(f"NOT ({flat_feed.HAS_STATE_IDS})")
        .drop("inserted_at")
        .distinct()
    )
    warehouse.table(tables.REJECTED_STATES).append_absent(
        rejected_states, rejected_states.columns
    )
    existing_states = (
        read_states(lake, warehouse)
        if mode == "append"
        else lake.history("shop_item_states")
    )
    return flat_feed.select_new_states(
        candidates.drop("file_path"), existing_states.where("feed = 'flat'"), run_at
    )


def _extract_split_rows(kind: TableKind, messages: DataFrame, lake: Lake) -> DataFrame:
    if kind == "orders":
        return split_feed.flag_test_orders(
            split_feed.orders(messages, _PASSTHROUGH_COLUMNS), lake.sheet("denylist")
        )
    if kind == "items":
        return split_feed.order_items(messages, _PASSTHROUGH_COLUMNS)
    return split_feed.map_state_ids(
        split_feed.extract_item_states(messages, _PASSTHROUGH_COLUMNS),
        lake.sheet("status"),
    )


def _write_rows(table: Table, df: DataFrame, mode: WriteMode) -> None:
    data_columns = [name for name in df.columns if name != "inserted_at"]
    df = df.select(*data_columns, "inserted_at").distinct()
    if mode == "replace":
        table.upsert(df, tables.TENANT_KEY)
    else:
        table.append_absent(df, data_columns)


def _quarantine_messages(table: Table, messages: DataFrame) -> None:
    table.append_absent(messages, ["file_path", "modified_at"])


def _get_watermark_log(
    warehouse: Warehouse, feed: str, parts: Sequence[TableKind]
) -> WatermarkLog:
    """Return the watermark log for this feed and set of tables.

    Partial loads track their own watermarks so that the other tables do not skip messages.
    """
    return WatermarkLog(
        warehouse,
        "_".join([feed, *(kind for kind in ALL_TABLE_KINDS if kind in parts)]),
        tables.TENANT_KEY,
    )


def _get_history_watermarks(lake: Lake, table: HistoryTable, feed: str) -> Watermarks:
    return compute_watermarks(
        lake.history(table).where(one_of("feed", [feed])),
        tables.TENANT_KEY,
        "inserted_at",
    )
