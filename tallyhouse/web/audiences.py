"""Audience analytics: reach over any date range, sessions, and identity resolution across web and shop."""

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize

# A sketch retains 2**13 hashes (64 KB at most). It is exact up to that cardinality, with about 1.1% error above it.
SKETCH_LOG_SIZE = 13
_DAILY_KEY = ["event_date_nk", "event_name"]


def build_daily_user_sketches(visits_df: DataFrame) -> DataFrame:
    """Count the rows with a user ID and build a theta sketch of those users, per event name and day."""
    return aggregate(
        visits_df.where("user_pseudo_id IS NOT NULL").withColumnRenamed(
            "event_day", "event_date_nk"
        ),
        _DAILY_KEY,
        number_of_events="count(*)",
        users=f"theta_sketch_agg(xxhash64(user_pseudo_id), {SKETCH_LOG_SIZE})",
    )


def estimate_rolling_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and month-to-date distinct users."""
    exploded_df = sketches_df.withColumnRenamed("event_date_nk", "day").selectExpr(
        "*", "explode(sequence(day, greatest(day + 6, last_day(day)))) AS event_date_nk"
    )

    def estimate_users_sql(start_date_expr: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg(users, {SKETCH_LOG_SIZE}) FILTER (WHERE day >= {start_date_expr}))"

    return aggregate(
        exploded_df,
        _DAILY_KEY,
        number_of_events="max(number_of_events) FILTER (WHERE day = event_date_nk)",
        day_users=estimate_users_sql("event_date_nk"),
        week_users=estimate_users_sql("event_date_nk - 6"),
        month_users=estimate_users_sql("trunc(event_date_nk, 'month')"),
    ).where("number_of_events IS NOT NULL")


def build_sessions(visits_df: DataFrame) -> DataFrame:
    """Return one row per user and session with its start, traffic source, landing page, duration and funnel flags.

    Every aggregate is effectively a min or max, so duplicates do not affect the result and no per-session sort is needed.
    """
    sessions_df = aggregate(
        visits_df.dropna(subset=["user_pseudo_id", "ga_session_id"]),
        ["user_pseudo_id", "ga_session_id"],
        opening="min(struct(event_timestamp, event_day, platform, source, medium))",
        landing="min(struct(event_timestamp, page_location)) FILTER (WHERE page_location IS NOT NULL)",
        last_timestamp="max(event_timestamp)",
        added_to_cart="bool_or(event_name = 'add_to_cart')",
        purchased="bool_or(event_name = 'purchase')",
    )
    return sessions_df.selectExpr(
        "user_pseudo_id",
        "ga_session_id",
        "opening.event_day AS event_date_nk",
        "timestamp_micros(opening.event_timestamp) AS started_at",
        "(last_timestamp - opening.event_timestamp) div 1000000 AS duration_seconds",
        "opening.platform",
        "opening.source",
        "opening.medium",
        "landing.page_location AS landing_page",
        "added_to_cart",
        "purchased",
    )


def resolve_identities(visits_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Group visitors (``v:<id>``) and customers (``c:<id>``) that are transitively linked by shared purchases.

    Each order's members are connected to its minimum member ID rather than to each other, so the
    edge count grows linearly instead of quadratically.
    """
    visitors_df = visits_df.where("event_name = 'purchase'").selectExpr(
        "transaction_id", "'v:' || user_pseudo_id"
    )
    customers_df = orders_df.where("NOT is_test").selectExpr(
        "order_reference", "'c:' || fk_customer AS member"
    )
    order_members_df = materialize(customers_df.union(visitors_df).dropna().distinct())
    hubs_df = aggregate(
        order_members_df, ["order_reference"], hub="min(member)", last="max(member)"
    )
    matched_orders_df = hubs_df.where(
        "startswith(hub, 'c:') AND startswith(last, 'v:')"
    )
    edges_df = lookup(
        order_members_df, matched_orders_df, ["order_reference"], "inner"
    ).select("member", "hub")
    components_df = connected_components(edges_df).toDF("member", "group_id")
    group_sizes_df = aggregate(
        components_df,
        ["group_id"],
        visitor_count="count_if(startswith(member, 'v:'))",
        customer_count="count_if(startswith(member, 'c:'))",
    )
    return lookup(components_df, group_sizes_df, ["group_id"])
