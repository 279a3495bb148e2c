"""Customer journeys for web orders: event trails and campaign attribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.dates import MICROS_PER_HOUR
from tallyhouse.functions.predicates import any_of, one_of
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ordered import with_preceding
from tallyhouse.session import materialize
from tallyhouse.web.commerce import get_purchases_with_amounts
from tallyhouse.web.events import EVENT_KEY, SESSION_KEY, extract_order_mentions

# A session is a touchpoint for any order its user places within this window after the session starts.
ATTRIBUTION_WINDOW_MICROS = 720 * MICROS_PER_HOUR
_STEP_COLUMNS = (*EVENT_KEY, "ga_session_id", "page_location", "item_id")
_USER_KEY = ["user_pseudo_id"]


def references_any_order(references: Sequence[str] | None) -> Column:
    """Return a predicate for events that reference any of the given orders, in a form that allows data skipping."""
    columns = {"purchase": "transaction_id", "Order": "order_id"}
    return any_of(
        (col("event_name") == event) & one_of(column, references)
        for event, column in columns.items()
    )


def build_order_trails(
    events: DataFrame, references: Sequence[str] | None = None
) -> DataFrame:
    """Build each order's numbered trail from the events that reference it and all other events in their sessions.

    ``events`` must be unique by name, timestamp and user. An event appears in the trail of every order in its session.
    """
    mentions = extract_order_mentions(
        events.where(references_any_order(references))
    ).select("order_reference", *_STEP_COLUMNS)
    # Join the order time to the small set of mentions, so the much larger set of steps inherits it.
    order_times = aggregate(
        mentions, ["order_reference"], ordered_at="min(event_timestamp)"
    )
    mentions = lookup(mentions, order_times, ["order_reference"])
    sessions = mentions.select("order_reference", "ordered_at", *SESSION_KEY).distinct()
    reference = expr(
        "CASE event_name WHEN 'purchase' THEN transaction_id WHEN 'Order' THEN order_id END"
    )
    session_events = lookup(
        events.select(*_STEP_COLUMNS, reference.alias("mentioned")),
        sessions,
        SESSION_KEY,
        "inner",
    )
    sessionless_events = mentions.where("ga_session_id IS NULL").withColumn(
        "mentioned", col("order_reference")
    )
    # Materialize because numbering reads the steps twice, first to compute the range boundaries.
    steps = materialize(session_events.unionByName(sessionless_events))
    sort_keys = ["event_timestamp", "event_name", "user_pseudo_id"]
    return with_preceding(
        steps, ["order_reference"], sort_keys, earlier=("sum", "1")
    ).selectExpr(
        "order_reference",
        "earlier + 1 AS step_no",
        *_STEP_COLUMNS,
        "mentioned <=> order_reference AS is_mention",
        "unix_micros(event_timestamp) - unix_micros(ordered_at) AS micros_from_order",
    )


def touch_credit(visits: DataFrame) -> DataFrame:
    """Attribute orders and revenue to campaigns using the ``first`` touch, ``last`` touch and ``linear`` models.

    An order's touchpoints are a contiguous range of its user's numbered sessions. Linear credit is a running sum:
    each share is added at the start of its range and subtracted at the end. This avoids joining orders to all
    their sessions, which would cause a row explosion for bots.
    """
    sessions, orders = _index_sessions_and_orders(
        visits.where("user_pseudo_id IS NOT NULL")
    )
    attributed = orders.where("until > since")

    endpoints = attributed.selectExpr(
        *_USER_KEY,
        "stack(2, 'first', since, 'last', until - 1) AS (model, number)",
        "revenue",
    )
    single_touch = lookup(endpoints, sessions, [*_USER_KEY, "number"]).withColumn(
        "credit", lit(1.0)
    )

    deltas = attributed.selectExpr(
        "*", "stack(2, since, 1, until, -1) AS (number, change)"
    ).selectExpr(
        *_USER_KEY,
        "number",
        "change",
        "change / (until - since) AS credit",
        "credit * revenue AS revenue",
    )
    sum_exprs = {name: f"sum({name})" for name in ("change", "credit", "revenue")}
    net_deltas = aggregate(deltas, [*_USER_KEY, "number"], **sum_exprs).withColumn(
        "is_session", lit(False)
    )
    running_totals = with_preceding(
        union_by_name([net_deltas, sessions.withColumn("is_session", lit(True))]),
        _USER_KEY,
        ["number", "is_session"],
        **{f"open_{name}": ("sum", name) for name in sum_exprs},
    )
    linear = running_totals.where("is_session AND open_change > 0").selectExpr(
        "'linear' AS model",
        "campaign_id",
        "open_credit AS credit",
        "open_revenue AS revenue",
    )

    unattributed = orders.where("until = since").selectExpr(
        "explode(array('first', 'last', 'linear')) AS model",
        "'unattributed' AS campaign_id",
        "1D AS credit",
        "revenue",
    )
    credits = union_by_name([single_touch, linear, unattributed])
    return aggregate(
        credits,
        ["model", "campaign_id"],
        credited_orders="sum(credit)",
        credited_revenue="sum(revenue)",
    )


def _index_sessions_and_orders(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sessions with a per-user ``number``, and orders with their session number range ``[since, until)``.

    The bounds of each order's attribution window are sorted together with the sessions. On timestamp ties,
    the start sorts before the sessions and the end after them.
    """
    sessions = aggregate(
        visits.where("ga_session_id IS NOT NULL"),
        SESSION_KEY,
        time="min(event_timestamp)",
        campaign_id="coalesce(min(campaign_id), 'undefined')",
    ).selectExpr(*_USER_KEY, "time", "0 AS side", "ga_session_id AS id", "campaign_id")
    window_bounds = aggregate(
        get_purchases_with_amounts(visits),
        ["order_reference"],
        placed="min(struct(event_timestamp AS time, user_pseudo_id))",
        revenue="coalesce(max(amount), 0)",
    ).selectExpr(
        "placed.user_pseudo_id",
        f"stack(2, placed.time - {ATTRIBUTION_WINDOW_MICROS}, -1, placed.time, 1) AS (time, side)",
        "order_reference AS id",
        "revenue",
    )
    timeline = union_by_name([sessions, window_bounds])
    timeline = materialize(
        with_preceding(
            timeline, _USER_KEY, ["time", "side", "id"], number=("sum", "int(side = 0)")
        )
    )
    orders = aggregate(
        timeline.where("side <> 0"),
        [*_USER_KEY, "id", "revenue"],
        since="min(number)",
        until="max(number)",
    )
    return (
        timeline.where("side = 0").select(*_USER_KEY, "number", "campaign_id"),
        orders,
    )
