"""Scheduled pipelines from raw input to fact tables.

A fact table is built only after its upstream loads have succeeded. Every stage is idempotent,
so a run that fails at any point can be restarted safely.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from tallyhouse.functions.dates import Lookback, start_of_day
from tallyhouse.marketing.attribution import (
    build_install_cohorts,
    load_attribution_files,
)
from tallyhouse.orders.builds import build_order_fact, update_item_fact
from tallyhouse.orders.loads import load_order_feed
from tallyhouse.realestate.jobs import (
    ALL_PORTALS,
    Portal,
    build_listing_fact,
    load_listings,
)
from tallyhouse.session import run_together
from tallyhouse.sinks.marks import WatermarkLog
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake
from tallyhouse.web.jobs import build_funnel, get_shard_date_range, load_web_events


def order_run(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    tenants: Sequence[str] | None = None
) -> list[Table]:
    """Load the split feed's new messages, then rebuild the order fact over the full history."""
    loaded_tables = load_order_feed(
        lake,
        warehouse,
        feed="split",
        run_at=run_at,
        tenants=tenants,
        after_history="shop_orders",
    )
    return [*loaded_tables, build_order_fact(lake, warehouse, tenants=tenants)]


def item_run(lake: Lake, warehouse: Warehouse, *, run_at: datetime) -> list[Table]:
    """Load both feeds' new messages, then restate the affected rows of the item fact."""
    load_feed = partial(
        load_order_feed,
        lake,
        warehouse,
        run_at=run_at,
        after_history="shop_item_states",
    )
    flat_tables, split_tables = run_together(
        lake.spark, [partial(load_feed, feed="flat"), partial(load_feed, feed="split")]
    )
    return [
        *flat_tables,
        *split_tables,
        update_item_fact(lake, warehouse, run_at=run_at),
    ]


def app_run(lake: Lake, warehouse: Warehouse, *, run_at: datetime) -> list[Table]:
    """Load new attribution files, then rebuild the install cohorts over the full history."""
    events_table = load_attribution_files(
        lake, warehouse, run_at=run_at, after_history=True
    )
    return [events_table, build_install_cohorts(lake, warehouse)]


def web_run(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    lookback: Lookback | None = None
) -> list[Table]:
    """Flatten the day's final and intraday shards, then build the daily funnel from the event tables.

    Also backfills final shards: all of them on the first run, and any missed days on later runs.
    """
    load_shards = partial(
        load_web_events, lake, warehouse, run_at=run_at, per_shard=True
    )
    watermark_log = WatermarkLog(warehouse, "web_shards", ["shard_kind"])
    (final_day, _), (yesterday, today) = (
        get_shard_date_range(kind, run_at.date()) for kind in ("final", "intraday")
    )
    watermark = watermark_log.marks().get(("final",))
    first_pending_day = watermark and watermark.date() + timedelta(days=1)
    load_shards(
        kind="final",
        first_day=first_pending_day and min(first_pending_day, final_day),
        last_day=final_day,
    )
    watermark_log.record({("final",): start_of_day(final_day)}, run_at)
    # Replaying an old run must not overwrite final rows with intraday rows.
    events_table = load_shards(
        kind="intraday",
        first_day=max(first_pending_day or yesterday, yesterday),
        last_day=today,
    )
    return [
        events_table,
        build_funnel(
            lake, warehouse, run_date=today, lookback=lookback, source="event_tables"
        ),
    ]


def listing_run(
    lake: Lake,
    warehouse: Warehouse,
    *,
    portals: Sequence[Portal] = ALL_PORTALS,
    only_new: bool = False
) -> list[Table]:
    """Load the portals' crawls, then update the shared listing fact from the stored snapshots."""
    load_tasks = (
        partial(load_listings, lake, warehouse, portal=portal, only_new=only_new)
        for portal in portals
    )
    snapshot_tables = run_together(lake.spark, load_tasks)
    return [
        *snapshot_tables,
        build_listing_fact(lake, warehouse, portals=portals, only_new=only_new),
    ]
