"""Query entry points that run the web jobs against a lake snapshot."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.dates import Grain, Lookback, date_range
from tallyhouse.sinks.maintenance import refresh_window
from tallyhouse.sinks.table import TableSpec
from tallyhouse.snapshot import RUN_AT, RUN_DATE, open_snapshot
from tallyhouse.sources.lake import Lake
from tallyhouse.web import (
    audiences,
    commerce,
    events,
    funnels,
    inventory,
    jobs,
    journeys,
)


def ingest_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all final shards into one table per event name and return their union."""
    return (
        jobs.load_web_events(*open_snapshot(spark, data_dir), run_at=RUN_AT)
        .read()
        .drop(*events.LOAD_COLUMNS)
    )


def restate_late_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event log, then replay the last week of daily runs over intraday and final shards."""
    lake, warehouse = open_snapshot(spark, data_dir)
    first_run_date = RUN_DATE - timedelta(days=6)
    event_log = jobs.backfill_event_log(
        lake, warehouse, last_day=first_run_date - timedelta(days=3)
    )
    for run_date in date_range(first_run_date, RUN_DATE):
        jobs.restate_event_log(lake, warehouse, run_date=run_date)
    return event_log.read()


def funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions by event, day, install source and platform, with daily totals."""
    return _run_funnel_job(spark, data_dir, breakdown="platform", grain="day")


def funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions by event, month, install source and platform, with the minimum daily totals."""
    return _run_funnel_job(spark, data_dir, breakdown="platform", grain="month")


def funnel_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions by event, month, install source and platform, with monthly totals."""
    return _run_funnel_job(
        spark, data_dir, breakdown="platform", grain="month", overall="period"
    )


def funnel_daily_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions by event, day, traffic source, campaign, country and marketing channel."""
    return _run_funnel_job(spark, data_dir, breakdown="channel", grain="day")


def funnel_monthly_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions by event, month, traffic source, campaign, country and marketing channel."""
    return _run_funnel_job(spark, data_dir, breakdown="channel", grain="month")


def page_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions by event, day and page group."""
    return _run_funnel_job(spark, data_dir, breakdown="page", grain="day")


def page_traffic_daily_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions by event, day, page group, traffic source, campaign and country."""
    return _run_funnel_job(spark, data_dir, breakdown="page_and_traffic", grain="day")


def page_traffic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions by event, month and page group, falling back to the URL for ungrouped pages."""
    return _run_funnel_job(spark, data_dir, breakdown="page", grain="month")


def page_traffic_monthly_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions by event, month, page group or URL, traffic source, campaign and country."""
    return _run_funnel_job(spark, data_dir, breakdown="page_and_traffic", grain="month")


def fact_web_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the web purchase fact table, with traffic source and a flag for a matching order event."""
    return jobs.build_web_transactions(
        *open_snapshot(spark, data_dir), run_date=RUN_DATE
    ).read()


def refresh_daily_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily event totals as of the end of 2024, then restate the last seven days."""
    lake, warehouse = open_snapshot(spark, data_dir)
    table = warehouse.table(TableSpec("daily_event_totals", month_of="event_date_nk"))
    refresh_window(
        table,
        _compute_totals(lake, "day", as_of=date(2024, 12, 31)),
        RUN_DATE,
        lookback=None,
    )
    lookback = Lookback(days=7)
    return refresh_window(
        table,
        _compute_totals(lake, "day", since=lookback.start(RUN_DATE)),
        RUN_DATE,
        lookback,
    ).read()


def refresh_monthly_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly event totals as of 10 December 2024, then restate recent months for two events, one at a time."""
    lake, warehouse = open_snapshot(spark, data_dir)
    table = warehouse.table(TableSpec("monthly_event_totals", month_of="event_date_nk"))
    refresh_window(
        table,
        _compute_totals(lake, "month", as_of=date(2024, 12, 10)),
        RUN_DATE,
        lookback=None,
    )
    lookback = Lookback(months=1)
    current_totals = _compute_totals(
        lake, "month", since=lookback.start(RUN_DATE, "month")
    )
    for event_name in ("page_view", "purchase"):
        refresh_window(
            table, current_totals, RUN_DATE, lookback, "month", event_name=[event_name]
        )
    return table.read().withColumnRenamed("event_date_nk", "event_month")


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and estimate daily, weekly and month-to-date reach from them."""
    return audiences.estimate_rolling_reach(
        jobs.build_user_sketches(
            *open_snapshot(spark, data_dir), run_date=RUN_DATE
        ).read()
    )


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, duration, traffic source, landing page, and cart and purchase flags."""
    return audiences.build_sessions(jobs.final_visits(Lake(spark, data_dir)))


def web_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly view, cart, checkout and purchase funnel for each product."""
    return commerce.build_item_funnel(
        events.filter_shards(Lake(spark, data_dir).table("web_events"), "final")
    )


def web_parameter_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and value types of each event's parameters."""
    return inventory.build_parameter_inventory(
        Lake(spark, data_dir).table("web_events")
    )


def web_shard_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final-shard rows by event and days late, with the share covered by each lookback window."""
    return inventory.compute_shard_lateness(
        events.filter_shards(Lake(spark, data_dir).table("web_events"), "final")
    )


def web_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile web purchases with B2C shop orders, flagging missing records and amount mismatches."""
    lake = Lake(spark, data_dir)
    return commerce.reconcile_orders(
        jobs.final_visits(lake),
        lake.table("shop_orders").where("business_type = 'b2c'"),
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitors and B2C customers linked by purchases into identity groups."""
    lake = Lake(spark, data_dir)
    return audiences.resolve_identities(
        jobs.final_visits(lake),
        lake.table("shop_orders").where("business_type = 'b2c'"),
    )


def order_event_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event tables and trace every web order through the sessions that placed it."""
    lake, warehouse = open_snapshot(spark, data_dir)
    jobs.load_web_events(lake, warehouse, run_at=RUN_AT)
    return jobs.trace_orders(lake, warehouse).read()


def campaign_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute web orders and revenue to campaigns with 30-day first-touch, last-touch and linear models."""
    return journeys.touch_credit(jobs.final_visits(Lake(spark, data_dir)))


def _run_funnel_job(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    return jobs.build_funnel(
        *open_snapshot(spark, data_dir), run_date=RUN_DATE, **options
    ).read()


def _compute_totals(
    lake: Lake, grain: Grain, as_of: date | None = None, since: date | None = None
) -> DataFrame:
    """Compute event totals from final shards up to ``as_of``. ``refreshed`` is true when there is no such cutoff."""
    visits = events.extract_visits(
        events.filter_shards(lake.table("web_events"), "final", last=as_of), since=since
    )
    return funnels.compute_event_totals(visits, grain).withColumn(
        "refreshed", lit(as_of is None)
    )
