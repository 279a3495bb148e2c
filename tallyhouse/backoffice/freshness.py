"""Check each source's freshness against its historical delivery cadence."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.lake import Lake
from tallyhouse.web.events import FINAL_SHARD_LAG

# Lookback window for a source's baseline cadence, ending at its latest delivery.
BASELINE_WINDOW = timedelta(days=60)
_SOURCE_KEY = ["input", "source"]


def arrivals(lake: Lake) -> DataFrame:
    """Return the ``input``, ``source`` and arrival time of every record or file delivered by upstream systems.

    Web event shards have no arrival timestamp, so their expected delivery date is used instead.
    """
    shard_due_date_sql = f"try_to_date(event_date, 'yyyyMMdd') + IF(shard_kind = 'final', {FINAL_SHARD_LAG.days}, 0)"
    inputs = {
        "order_messages": (
            lake.messages(),
            "feed || '/' || business_type",
            "modified_at",
        ),
        "landing_files": (
            lake.files("**"),
            "substring_index(file_path, '/', 1)",
            "modified_at",
        ),
        "api_pages": (
            lake.table("api_pages").where("status_code = 200"),
            "api",
            "fetched_at",
        ),
        "crm_records": (lake.table("crm_records"), "object_name", "seen_at"),
        "web_events": (
            lake.table("web_events"),
            "shard_kind",
            f"timestamp({shard_due_date_sql})",
        ),
    }
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS input",
            f"{source_sql} AS source",
            f"{arrived_at_sql} AS arrived_at",
        )
        for name, (df, source_sql, arrived_at_sql) in inputs.items()
    )


def compute_freshness(arrivals_df: DataFrame, run_at: datetime) -> DataFrame:
    """Return each source's latest delivery date and volume, with its baseline daily volume and longest gap.

    ``status`` is ``overdue`` if the days since the latest delivery exceed the longest gap in the baseline window,
    otherwise ``on_time``. A source with only one delivery date has no baseline and is marked ``delivered_once``.
    """
    dated_df = arrivals_df.where(col("arrived_at") <= run_at).withColumn(
        "day", to_date("arrived_at")
    )
    # Aggregate first so the window functions process one row per source and day.
    partition_clause = f"PARTITION BY {', '.join(_SOURCE_KEY)}"
    daily_df = aggregate(
        dated_df, [*_SOURCE_KEY, "day"], row_count="count(*)"
    ).selectExpr(
        "*",
        f"max(day) OVER ({partition_clause}) AS last_day",
        f"datediff(day, lag(day) OVER ({partition_clause} ORDER BY day)) AS pause",
    )
    return aggregate(
        daily_df.where(f"datediff(last_day, day) <= {BASELINE_WINDOW.days}"),
        [*_SOURCE_KEY, "last_day"],
        last_day_rows="max_by(row_count, day)",
        usual_day_rows="avg(row_count) FILTER (WHERE day < last_day)",
        longest_pause_days="max(pause)",
    ).selectExpr(
        "*",
        f"datediff(DATE '{run_at.date()}', last_day) AS silent_days",
        """CASE
            WHEN longest_pause_days IS NULL THEN 'delivered_once'
            WHEN silent_days > longest_pause_days THEN 'overdue'
            ELSE 'on_time' END AS status""",
    )
