"""Order fact table: one row per order, enriched with the customer's order history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import (
    SHOP_OFFSET_HOURS,
    to_local_time,
    start_of_day,
    full_days_between,
)
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding
from tallyhouse.orders.mappings import map_city
from tallyhouse.orders.shop import ORDER_CITY_EXPR

# Go-live date of the split feed; its earlier orders were trials.
SPLIT_START_DATE = date(2024, 1, 1)

_ORDER_KEY = ("id_sales_order", "business_type")
_CUSTOMER_KEY = ("fk_customer", "business_type")
_CUSTOMER_TIME_KEY = (*_CUSTOMER_KEY, "created_at")


def compute_order_fact(
    orders: DataFrame,
    cities: DataFrame,
    split_start_date: date = SPLIT_START_DATE,
    consistent_offsets: bool = False,
) -> DataFrame:
    """Return one row per tenant and order id, with the customer's order rank and first and previous order dates.

    History is computed over source rows, so sibling child orders and duplicate rows each count
    towards the rank, and all guests share one history. Each column is then aggregated to its
    maximum per order.

    For compatibility with existing reports, the local time offset is applied twice to
    ``customer_created_date``, and both day counts compare a shifted timestamp with an unshifted one.
    Set ``consistent_offsets`` to disable this.
    """
    eligible_orders = _select_eligible_orders(orders, split_start_date)
    order_events = aggregate(
        map_city(eligible_orders, cities),
        ["id_sales_order", *_CUSTOMER_TIME_KEY],
        copies="sum(copies)",
        first_signup="min(customer_created_at)",
        last_signup="max(customer_created_at)",
        if_test_order="max(is_test)",
        **{
            name: f"max({name})"
            for name in (
                "order_reference",
                "shipping_fee",
                "city_name_en",
                "customer_reference",
            )
        },
    )
    # When timestamps tie, only the first row's previous order is earlier; the rest use the tied timestamp.
    enriched = lookup(
        order_events,
        _compute_customer_history(eligible_orders),
        _CUSTOMER_TIME_KEY,
        "inner",
        nulls_match=True,
    ).selectExpr(
        "*",
        "IF(id_sales_order = first_id, earlier_moment, NULL) AS after_earlier",
        "IF(id_sales_order > first_id OR copies > 1, created_at, NULL) AS after_tie",
        "least(first_moment, created_at) AS first_time",
    )
    extra_offset = f"INTERVAL {0 if consistent_offsets else SHOP_OFFSET_HOURS} HOURS"
    fact_columns = {
        "if_test_order": col("if_test_order"),
        "order_date": to_local_time("created_at"),
        "order_reference": col("order_reference"),
        "shipping_fee": col("shipping_fee"),
        "city_name_en": col("city_name_en"),
        "customer_order_rank": expr("earlier_rows + 1"),
        "previous_order_date": to_local_time("coalesce(after_tie, after_earlier)"),
        "first_order_date": to_local_time("first_time"),
        "previous_order_days": full_days_between(
            "coalesce(after_earlier, after_tie)", f"created_at + {extra_offset}"
        ),
        "customer_reference": col("customer_reference"),
        "customer_created_date": to_local_time(f"last_signup + {extra_offset}"),
        "customer_conversion_days": full_days_between(
            f"first_signup + {extra_offset}", "first_time"
        ),
    }
    agg_exprs = (F.max(column).alias(name) for name, column in fact_columns.items())
    return (
        enriched.groupBy(*_ORDER_KEY)
        .agg(*agg_exprs)
        .select("business_type", "id_sales_order", *fact_columns)
    )


def compute_order_dates(
    orders: DataFrame, split_start_date: date = SPLIT_START_DATE
) -> DataFrame:
    """Compute only the order fact columns needed for cohorts, skipping the ranking that dominates its cost."""
    eligible_orders = _select_eligible_orders(orders, split_start_date)
    enriched = lookup(
        eligible_orders,
        aggregate(eligible_orders, _CUSTOMER_KEY, first_time="min(created_at)"),
        _CUSTOMER_KEY,
        "inner",
        nulls_match=True,
    )
    return enriched.groupBy(*_ORDER_KEY).agg(
        F.max("is_test").alias("if_test_order"),
        F.max("customer_reference").alias("customer_reference"),
        F.max(to_local_time("created_at")).alias("order_date"),
        F.max(to_local_time("IF(created_at IS NULL, NULL, first_time)")).alias(
            "first_order_date"
        ),
    )


def with_date_keys(fact: DataFrame) -> DataFrame:
    """Add a ``<name>_nk`` date key for the calendar dimension after each timestamp column."""
    select_exprs = []
    for name, dtype in fact.dtypes:
        select_exprs += (
            [name, f"date({name}) AS {name}_nk"] if dtype == "timestamp" else [name]
        )
    return fact.selectExpr(*select_exprs)


def _select_eligible_orders(orders: DataFrame, split_start_date: date) -> DataFrame:
    """Select flat-feed orders, plus split-feed child orders keyed by their parent's id.

    Each child is counted once per parent row.
    """
    common_columns = [
        *_CUSTOMER_TIME_KEY,
        "customer_created_at",
        "customer_reference",
        "is_test",
        f"{ORDER_CITY_EXPR} AS city",
    ]
    flat_orders = orders.where("feed = 'flat'").selectExpr(
        *common_columns,
        "id_sales_order",
        "order_expense_total AS shipping_fee",
        "order_reference",
        "1L AS copies",
    )
    split_orders = orders.where("feed = 'split'").where(
        col("created_at") >= start_of_day(split_start_date)
    )
    parent_orders = aggregate(
        split_orders,
        _ORDER_KEY,
        order_reference="max(coalesce(order_reference, string(id_sales_order)))",
        copies="count(*)",
    )
    child_orders = split_orders.where("fk_parent_order IS NOT NULL").selectExpr(
        *common_columns, "fk_parent_order AS id_sales_order", "0L AS shipping_fee"
    )
    return flat_orders.unionByName(
        lookup(child_orders, parent_orders, _ORDER_KEY, "inner")
    )


def _compute_customer_history(orders: DataFrame) -> DataFrame:
    """Compute the count and min/max timestamps of preceding rows for each customer and order timestamp."""
    counts_by_timestamp = aggregate(
        orders,
        _CUSTOMER_TIME_KEY,
        row_count="sum(copies)",
        first_id="min(id_sales_order)",
    )
    return with_preceding(
        counts_by_timestamp,
        _CUSTOMER_KEY,
        ["created_at"],
        earlier_rows=("sum", "row_count"),
        earlier_moment=("max", "created_at"),
        first_moment=("min", "created_at"),
    )
