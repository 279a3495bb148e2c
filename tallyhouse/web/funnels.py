"""Funnels: users and sessions per event and period. Events count on their own, in no order of steps.

All functions take visits, as :func:`tallyhouse.web.events.visits` makes them, and count exactly.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, trunc

from tallyhouse.functions.dates import Grain
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.patterns import match_patterns
from tallyhouse.operators.placement import TASK_ID_COLUMN
from tallyhouse.session import materialize

PERIOD_KEY = ("event_date_nk", "event_name")
SEGMENT_COLUMNS = ("install_source", "platform")
TRAFFIC_COLUMNS = (
    "platform",
    "traffic_name",
    "campaign_id",
    "campaign",
    "medium",
    "source",
    "country",
)
# Pages are grouped by this many leading characters of their URL.
URL_PREFIX_LENGTH = 60

COUNT_METRICS = {
    "number_of_users": "sum(IF(is_user AND id IS NOT NULL, row_count, 0))",
    "number_of_unique_users": "count(IF(is_user, id, NULL))",
    "number_of_sessions": "sum(IF(NOT is_user AND id IS NOT NULL, row_count, 0))",
    "number_of_unique_sessions": "count(IF(is_user, NULL, id))",
}
OVERALL_METRICS = {
    f"{name}_overall": COUNT_METRICS[name]
    for name in (
        "number_of_sessions",
        "number_of_unique_sessions",
        "number_of_unique_users",
    )
}


def build_platform_funnel(
    visits: DataFrame,
    grain: Grain,
    overall: Literal["day", "period"] = "day",
    tasks: int | None = None,
) -> DataFrame:
    """Counts per install source and platform, beside ``_overall`` counts across all of them.

    In the monthly funnel those are, as established reports expect, the lowest daily totals among
    the days on which the row's segment appears. ``overall="period"`` gives the month's own totals.
    ``tasks`` says that the visits were placed in that many numbered tasks, which saves a shuffle.
    """
    keys = [*PERIOD_KEY, *SEGMENT_COLUMNS]
    if grain == "day" or overall == "period":
        if tasks:
            return _aggregate_with_totals(
                _count_rows_by_id(_with_period(visits, grain), [*keys, TASK_ID_COLUMN]),
                tasks,
            )
        tally = _count_rows_by_id(_with_period(visits, grain), keys)
        totals = aggregate(
            _roll_up_counts(tally, PERIOD_KEY), PERIOD_KEY, **OVERALL_METRICS
        )
        total_keys = PERIOD_KEY
    else:
        daily_tally = _count_rows_by_id(
            _with_period(visits, grain), [*keys, "event_day"]
        )
        tally = _roll_up_counts(daily_tally, keys)
        totals = _compute_min_daily_totals(daily_tally)
        total_keys = keys
    counts = aggregate(tally, keys, **COUNT_METRICS)
    return lookup(counts, totals, total_keys, nulls_match=True).select(
        *keys, *OVERALL_METRICS, *COUNT_METRICS
    )


def build_channel_funnel(
    visits: DataFrame, grain: Grain, channels: DataFrame
) -> DataFrame:
    """Counts per traffic source, campaign and country, once under each channel that the sheet maps them to."""
    keys = [*PERIOD_KEY, *TRAFFIC_COLUMNS]
    labels = ("marketing_channel", "marketing_campaign")
    mapping = channels.selectExpr(
        "traffic_source AS source", "traffic_medium AS medium", "traffic_name", *labels
    )
    counts = _aggregate_audience(
        _with_period(visits, grain).fillna("undefined", TRAFFIC_COLUMNS), keys
    )
    mapped = lookup(counts, mapping.distinct(), ["source", "medium", "traffic_name"])
    return mapped.select(*keys, *labels, *COUNT_METRICS)


def build_page_funnel(
    visits: DataFrame, grain: Grain, page_groups: DataFrame, by_traffic: bool = False
) -> DataFrame:
    """Counts per page group. An event counts under every pattern found in the start of its URL.

    Other pages are ``other`` in the daily funnel; the monthly one lists them by that start.
    """
    dimensions = TRAFFIC_COLUMNS if by_traffic else ()
    pages = _with_period(visits, grain).fillna("undefined", TRAFFIC_COLUMNS)
    pages = pages.selectExpr(
        "*", f"lower(left(page_location, {URL_PREFIX_LENGTH})) AS url_start"
    )
    grouped = match_patterns(
        pages, "url_start", page_groups.select(lower("page_location"))
    )
    ungrouped = "'other'" if grain == "day" else "'other - ' || url_start"
    keys = [*PERIOD_KEY, *dimensions, "page_location"]
    counts = _aggregate_audience(
        grouped.withColumn("page_location", expr(f"coalesce(pattern, {ungrouped})")),
        keys,
    )
    return (
        counts
        if grain == "day"
        else counts.selectExpr(
            *keys, "page_location AS page_location_type", *COUNT_METRICS
        )
    )


def compute_event_totals(visits: DataFrame, grain: Grain) -> DataFrame:
    """Rows and distinct users per event and period."""
    return aggregate(
        _with_period(visits, grain),
        PERIOD_KEY,
        number_of_events="count(*)",
        number_of_unique_users="count(DISTINCT user_pseudo_id)",
    )


def _with_period(visits: DataFrame, grain: Grain) -> DataFrame:
    return visits.withColumn(
        "event_date_nk",
        trunc("event_day", "month") if grain == "month" else col("event_day"),
    )


def _aggregate_audience(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(_count_rows_by_id(visits, keys), keys, **COUNT_METRICS)


def _count_rows_by_id(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per group and user or session id.

    This is the only large shuffle. Its key includes the id, so a busy day spreads over all tasks,
    and a robot's rows collapse before they leave the task that read them.
    """
    ids = visits.selectExpr(
        *keys,
        "user_pseudo_id",
        "ga_session_id",
        "explode(array(true, false)) AS is_user",
    )
    ids = ids.selectExpr("*", "IF(is_user, user_pseudo_id, ga_session_id) AS id")
    return aggregate(ids, [*keys, "is_user", "id"], row_count="count(*)")


def _roll_up_counts(tally: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(tally, [*keys, "is_user", "id"], row_count="sum(row_count)")


def _aggregate_with_totals(task_tallies: DataFrame, tasks: int) -> DataFrame:
    """The platform funnel from each task's own tally, in one large shuffle.

    All rows of an id and period meet in one task, and count there both for their segment and overall.
    A hot id sends one row per task and group.
    """
    keys = [*PERIOD_KEY, *SEGMENT_COLUMNS, "is_overall"]
    by_id = task_tallies.repartition(tasks, "event_date_nk", "id")
    twice = by_id.selectExpr("*", "explode(array(false, true)) AS is_overall")
    twice = twice.withColumns(
        {name: expr(f"IF(is_overall, NULL, {name})") for name in SEGMENT_COLUMNS}
    )
    counts = materialize(
        aggregate(
            _roll_up_counts(twice, keys), keys, **COUNT_METRICS, **OVERALL_METRICS
        )
    )
    totals = counts.where("is_overall").select(*PERIOD_KEY, *OVERALL_METRICS)
    segments = counts.where("NOT is_overall").drop(*OVERALL_METRICS)
    return lookup(segments, totals, PERIOD_KEY, nulls_match=True).select(
        *PERIOD_KEY, *SEGMENT_COLUMNS, *OVERALL_METRICS, *COUNT_METRICS
    )


def _compute_min_daily_totals(daily_tally: DataFrame) -> DataFrame:
    """Per month and segment, the lowest of each overall count among the days on which the segment appears."""
    day = [*PERIOD_KEY, "event_day"]
    totals = aggregate(_roll_up_counts(daily_tally, day), day, **OVERALL_METRICS)
    # Reading row_count keeps this use of the tally equal to the others, so all share one shuffle.
    appearances = (
        daily_tally.where("row_count > 0").select(*day, *SEGMENT_COLUMNS).distinct()
    )
    lowest = {name: f"min({name})" for name in OVERALL_METRICS}
    return aggregate(
        lookup(appearances, totals, day, nulls_match=True),
        [*PERIOD_KEY, *SEGMENT_COLUMNS],
        **lowest,
    )
