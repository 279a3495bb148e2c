"""Lookups against manually maintained sheets. Duplicate keys resolve to the maximum value, so joins never fan out."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lower

from tallyhouse.functions.casts import build_cast_exprs
from tallyhouse.functions.dates import start_of_day
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup

STATE_KEY = ("business_type", "feed", "state_id")


def parse_state_definitions(status_sheet: DataFrame) -> DataFrame:
    """Return one row per tenant, lowercased feed and state id, with the state name and reporting attributes."""
    typed_states = status_sheet.selectExpr(
        "business_type",
        "lower(feed) AS feed",
        "state_name",
        "reporting_name",
        *build_cast_exprs({"state_id": "bigint", "reporting_rank": "bigint"}),
    )
    return aggregate(
        typed_states,
        STATE_KEY,
        **{
            name: f"max({name})"
            for name in ("state_name", "reporting_rank", "reporting_name")
        },
    )


def get_used_states(
    states: DataFrame, status_sheet: DataFrame, since: date
) -> DataFrame:
    """Return the definitions of the states used by items created on or after ``since``."""
    used_states = (
        states.where(col("created_at") >= start_of_day(since))
        .select(*STATE_KEY)
        .distinct()
    )
    definitions = parse_state_definitions(status_sheet).withColumnRenamed(
        "feed", "feed_key"
    )
    join_keys = ["business_type", "feed_key", "state_id"]
    return lookup(
        used_states.withColumn("feed_key", lower("feed")),
        definitions,
        join_keys,
        "inner",
    ).drop("feed_key")


def map_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Replace ``city`` with the tenant's mapped ``city_name_en``, falling back to the original value."""
    city_mappings = cities.withColumnRenamed("order_city_name", "city")
    city_lookup = aggregate(
        city_mappings, ["business_type", "city"], city_name_en="max(city_name_en)"
    )
    mapped = lookup(df, city_lookup, ["business_type", "city"])
    return mapped.withColumn("city_name_en", coalesce("city_name_en", "city")).drop(
        "city"
    )


def map_customer_category(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_category``. The sheet covers split-feed accounts only; all others default to ``Other``."""
    account_key = ["business_type", "customer_reference"]
    mapped = lookup(
        df,
        aggregate(customers, account_key, customer_category="max(customer_category)"),
        account_key,
    )
    category_expr = "coalesce(IF(feed = 'split', customer_category, NULL), 'Other')"
    return mapped.withColumn("customer_category", expr(category_expr))
