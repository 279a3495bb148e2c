"""Jobs that load web events and build fact tables from them.

A job processes all events unless ``event_names`` is set, and the full history unless a lookback is set.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from tallyhouse.functions.dates import (
    MICROS_PER_HOUR,
    Grain,
    Lookback,
    date_range,
    to_local_date,
    get_window_start,
)
from tallyhouse.functions.predicates import in_range, one_of
from tallyhouse.operators.cleaning import add_load_timestamp
from tallyhouse.operators.joins import KeySet, union_by_name
from tallyhouse.operators.placement import (
    TASK_ID_COLUMN,
    repartition_by_task_id,
    task_count,
)
from tallyhouse.operators.sizing import repartition_if_needed
from tallyhouse.session import materialize
from tallyhouse.sinks.maintenance import WriteMode, restate
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake
from tallyhouse.web import audiences, commerce, events, funnels, journeys
from tallyhouse.web.events import FINAL_SHARD_LAG, FlattenSpec, ShardKind

Breakdown = Literal["platform", "channel", "page", "page_and_traffic"]
Source = Literal["export", "event_tables"]

# Each event's directory is a standalone Parquet table partitioned by month. Intraday rows have their own
# partitions, so replacing them daily never rewrites the month's final rows. Subpartitioning by
# shard month lets a load find its date without scanning older files.
EVENT_TABLES = TableSpec(
    "web_events",
    ("event_folder", "shard_kind"),
    "event_timestamp",
    subfolders=("shard_month",),
)
EVENT_LOG = TableSpec(
    "web_event_log", ("event_date",), cluster_by=("event_name", "event_timestamp")
)
FACT_TRANSACTIONS = TableSpec("fact_web_transactions", month_of="event_date_nk")
ORDER_TRAILS = TableSpec(
    "web_order_trails",
    bucket_of="order_reference",
    cluster_by=("order_reference", "step_no"),
)
USER_SKETCHES = TableSpec("web_user_sketches", month_of="event_date_nk")
_EVENT_HOUR = f"unix_micros(event_timestamp) div {MICROS_PER_HOUR}"


def final_visits(
    lake: Lake, event_names: Sequence[str] | None = None, since: date | None = None
) -> DataFrame:
    """Read visits directly from the export's final shards, keeping duplicates."""
    return events.extract_visits(
        events.filter_shards(lake.table("web_events"), "final"), event_names, since
    )


def read_stored_visits(
    warehouse: Warehouse,
    event_names: Sequence[str] | None,
    since: date | None,
    tasks: int | None = None,
) -> DataFrame:
    """Read visits from the event tables, deduplicating events across loads.

    If ``tasks`` is set, repartition into that many tasks, assigning task IDs by user and hour to avoid skew from bots.
    """
    stored = _read_stored_events(warehouse, event_names, since)
    keys = events.EVENT_KEY
    if tasks:
        stored = repartition_by_task_id(
            stored, tasks, f"xxhash64(user_pseudo_id, {_EVENT_HOUR})"
        )
        keys = (*keys, TASK_ID_COLUMN)
    deduplicated = events.merge_repeats(stored, keys)
    return deduplicated.withColumn("event_day", to_local_date("event_timestamp")).where(
        in_range("event_day", since)
    )


def event_partition_filter(event_names: Sequence[str] | None) -> Column:
    """Return a partition pruning predicate for the given events. ``None`` matches all events."""
    if event_names is None:
        return lit(True)
    return col("event_folder").isin(
        [_escape_event_partition(lit(name)) for name in event_names]
    )


def get_shard_date_range(kind: ShardKind, run_date: date) -> tuple[date, date]:
    """Return a daily run's inclusive shard date range: yesterday and today for intraday, two days ago for final."""
    if kind == "intraday":
        return run_date - timedelta(days=1), run_date
    return run_date - FINAL_SHARD_LAG, run_date - FINAL_SHARD_LAG


def load_web_events(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
    kind: ShardKind = "final",
    mode: WriteMode = "append",
    event_names: Sequence[str] | None = None,
    keep: FlattenSpec = FlattenSpec(),
    per_shard: bool = False,
) -> Table:
    """Flatten the shards in a date range and load them into the event tables.

    Appending an already loaded day replaces it, which is also how a final shard supersedes
    an intraday one. Use ``per_shard`` if individual days in the range will be reloaded.
    """
    shards = events.filter_shards(
        lake.table("web_events"), kind, first_day, last_day
    ).where(one_of("event_name", event_names))
    partition_columns = {
        "shard_kind": lit(kind),
        "event_folder": _escape_event_partition(col("event_name")),
        "shard_month": expr("event_date div 100"),
    }
    df = add_load_timestamp(
        events.flatten(shards, keep, per_shard), run_at, first=True
    ).withColumns(partition_columns)
    table = warehouse.table(replace(EVENT_TABLES, cluster_by=keep.clustering()))
    # After flattening, each task holds only a few output partitions, so the write needs no extra shuffle.
    table.spec = replace(table.spec, few_partitions=True)
    if mode == "replace":
        table.upsert(df, ["event_folder"])
    else:
        first, last = (
            day and int(events.format_shard_name(day)) for day in (first_day, last_day)
        )
        month_filter = in_range(
            "shard_month", first and first // 100, last and last // 100
        )
        table.replace_where(
            df,
            event_partition_filter(event_names)
            & month_filter
            & in_range("event_date", first, last),
        )
    return table


def backfill_event_log(
    lake: Lake, warehouse: Warehouse, *, last_day: date, first_day: date | None = None
) -> Table:
    """Backfill the event log from the final shards in a date range."""
    table = warehouse.table(EVENT_LOG)
    table.overwrite_partitions(
        events.build_event_log(
            events.filter_shards(lake.table("web_events"), "final", first_day, last_day)
        )
    )
    return table


def restate_event_log(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_date: date,
    kinds: Sequence[ShardKind] = ("intraday", "final"),
) -> Table:
    """Overwrite the event log's last three days from the latest shards. A missing shard clears its partition."""
    raw_events = lake.table("web_events")
    ranges = {kind: get_shard_date_range(kind, run_date) for kind in kinds}
    df = events.build_event_log(
        union_by_name(
            events.filter_shards(raw_events, kind, *days)
            for kind, days in ranges.items()
        )
    )
    partitions = [
        {"event_date": events.format_shard_name(day)}
        for days in ranges.values()
        for day in date_range(*days)
    ]
    table = warehouse.table(EVENT_LOG)
    table.overwrite_partitions(df, also=partitions)
    return table


def build_funnel(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_date: date,
    breakdown: Breakdown = "platform",
    grain: Grain = "day",
    event_names: Sequence[str] | None = None,
    lookback: Lookback | None = None,
    source: Source = "export",
    tenant: str = "b2c",
    overall: Literal["day", "period"] = "day",
) -> Table:
    """Build a funnel, or restate its recent days or whole months for the selected events."""
    since = get_window_start(run_date, lookback, grain)
    use_task_ids = source == "event_tables" and breakdown == "platform"
    tasks = (
        _estimate_aggregation_tasks(_read_stored_events(warehouse, event_names, since))
        if use_task_ids
        else None
    )
    visits = _read_visits(lake, warehouse, source, event_names, since, tasks)
    tenant_filter = one_of("business_type", [tenant])
    if breakdown == "platform":
        funnel = funnels.build_platform_funnel(visits, grain, overall, tasks)
    elif breakdown == "channel":
        funnel = funnels.build_channel_funnel(
            visits, grain, lake.sheet("channels").where(tenant_filter)
        )
    else:
        funnel = funnels.build_page_funnel(
            visits,
            grain,
            lake.sheet("page_groups").where(tenant_filter),
            breakdown != "page",
        )
    name = f"fact_funnel_by_{grain}_and_{breakdown}" + (
        "_with_period_totals" if overall == "period" else ""
    )
    table = warehouse.table(TableSpec(name, month_of="event_date_nk"))
    return restate(table, funnel, since, event_name=event_names)


def build_web_transactions(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_date: date,
    lookback: Lookback | None = None,
    source: Source = "export",
) -> Table:
    """Build or restate the web transactions fact table.

    A restatement selects the orders purchased in the lookback window and reads their mentions from the full history.
    """
    since = get_window_start(run_date, lookback)
    table = warehouse.table(FACT_TRANSACTIONS)
    mentions = events.extract_order_mentions(
        _read_visits(lake, warehouse, source, events.ORDER_EVENTS, None)
    )
    if since:
        recent_purchases = events.extract_order_mentions(
            _read_visits(lake, warehouse, source, ["purchase"], since)
        )
        mentions = KeySet(
            materialize(recent_purchases.select("order_reference").distinct())
        ).members(mentions)
    transactions = commerce.build_transactions(mentions)
    return restate(table, transactions, since)


def trace_orders(
    lake: Lake, warehouse: Warehouse, *, references: Sequence[str] | None = None
) -> Table:
    """Rebuild the event trails of the given orders (all by default) from the event tables.

    Looks up users by order, then events by user. The tables are clustered for both lookups.
    """
    stored = warehouse.table(EVENT_TABLES).read()
    mentions = stored.where(
        event_partition_filter(events.ORDER_EVENTS)
        & journeys.references_any_order(references)
    )
    buyers = KeySet(mentions.select("user_pseudo_id"))
    columns = (
        *events.EVENT_KEY,
        "ga_session_id",
        "page_location",
        "item_id",
        "transaction_id",
        "order_id",
    )
    with_hour = buyers.members(stored.select(*columns)).withColumn(
        "event_hour", expr(_EVENT_HOUR)
    )
    # Colocating a session's rows improves compression in later shuffles. Including the hour avoids skew from bots.
    repartitioned = with_hour.repartition("user_pseudo_id", "event_hour")
    buyer_events = materialize(
        events.merge_repeats(repartitioned, (*events.EVENT_KEY, "event_hour")).select(
            *columns
        )
    )
    trails = journeys.build_order_trails(buyer_events, references)
    return restate(
        warehouse.table(ORDER_TRAILS), trails, None, order_reference=references
    )


def build_user_sketches(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_date: date,
    lookback: Lookback | None = None,
) -> Table:
    """Build or restate the daily user sketches used to estimate reach over any date range."""
    since = get_window_start(run_date, lookback)
    sketches = audiences.build_daily_user_sketches(final_visits(lake, since=since))
    return restate(warehouse.table(USER_SKETCHES), sketches, since)


def _escape_event_partition(name: Column) -> Column:
    """Prefix ``_`` to empty names, which would be read back as null, and to names starting with ``_`` to avoid collisions."""
    return when((name == "") | name.startswith("_"), concat(lit("_"), name)).otherwise(
        name
    )


def _read_stored_events(
    warehouse: Warehouse, event_names: Sequence[str] | None, since: date | None
) -> DataFrame:
    return (
        warehouse.table(EVENT_TABLES)
        .read(since and since - timedelta(days=1))
        .where(event_partition_filter(event_names))
    )


def _estimate_aggregation_tasks(stored: DataFrame) -> int:
    """Estimate the number of tasks for the platform funnel.

    Each event is counted four times: by user and by session, for its segment and overall.
    """
    return task_count(
        stored.select("event_name", *funnels.SEGMENT_COLUMNS, "user_pseudo_id"),
        4 * stored.count(),
    )


def _read_visits(
    lake: Lake,
    warehouse: Warehouse,
    source: Source,
    event_names: Sequence[str] | None,
    since: date | None,
    tasks: int | None = None,
) -> DataFrame:
    if source == "export":
        return repartition_if_needed(final_visits(lake, event_names, since))
    return read_stored_visits(warehouse, event_names, since, tasks)
