"""Profile the event export to choose which parameters to flatten and how long a lookback to use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, datediff, try_to_date

from tallyhouse.functions.dates import to_local_date
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.web.events import EVENT_TIME


def build_parameter_inventory(events: DataFrame) -> DataFrame:
    """Return occurrence counts, value type counts, coverage and shard range per event and parameter key."""
    value_type_sql = """CASE
        WHEN entry.value.string_value IS NOT NULL THEN 0
        WHEN entry.value.int_value IS NOT NULL THEN 1
        WHEN entry.value.double_value IS NOT NULL THEN 2
        ELSE 3 END"""
    entries = (
        events.selectExpr(
            "*",
            "event_params.key AS keys",
            "posexplode(event_params) AS (position, entry)",
        )
        .selectExpr("*", "entry.key AS parameter_key", f"{value_type_sql} AS slot")
        .where("parameter_key IS NOT NULL")
    )
    count_exprs = {
        "entry_count": "count(*)",
        "event_count": "count_if(array_position(keys, parameter_key) = position + 1)",
        **{
            f"{type_name}_count": f"count_if(slot = {i})"
            for i, type_name in enumerate(("string", "int", "double", "empty"))
        },
    }
    keys = ["event_name", "parameter_key"]
    # Pre-aggregate by shard to reduce the input to the string min and max, which use sort-based aggregation.
    by_shard = aggregate(entries, [*keys, "event_date"], **count_exprs)
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    parameter_stats = aggregate(
        by_shard,
        keys,
        **sum_exprs,
        first_shard="min(event_date)",
        last_shard="max(event_date)",
    )
    return lookup(
        parameter_stats,
        aggregate(events, ["event_name"], row_count="count(*)"),
        ["event_name"],
    ).selectExpr(
        *keys,
        *count_exprs,
        "event_count / row_count AS coverage",
        "first_shard",
        "last_shard",
    )


def compute_shard_lateness(events: DataFrame) -> DataFrame:
    """Count rows by event and ``days_late``, the number of days from the local event date to the shard date.

    ``covered_share`` is the fraction of the event's rows covered by a lookback of that many days.
    """
    days_late = datediff(
        try_to_date("event_date", "yyyyMMdd"), to_local_date(EVENT_TIME)
    )
    counts = aggregate(
        events.withColumn("days_late", days_late),
        ["event_name", "days_late"],
        row_count="count(*)",
    )
    event_window = Window.partitionBy("event_name")
    cumulative_count = F.sum("row_count").over(
        event_window.orderBy(asc_nulls_last("days_late"))
    )
    return counts.withColumn(
        "covered_share", cumulative_count / F.sum("row_count").over(event_window)
    )
