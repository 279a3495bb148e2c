"""Shard selection, parameter extraction and flattening for the raw event export.

The export has a provisional *intraday* shard for each recent day, which a *final* one supersedes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import chain
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from tallyhouse.functions.dates import SHOP_OFFSET_HOURS, to_local_date, start_of_day
from tallyhouse.functions.naming import (
    resolve_name_collisions,
    literal,
    quoted,
    snake_name,
    string_array_sql,
)
from tallyhouse.functions.predicates import in_range, one_of
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.placement import reduce_by_output_partition
from tallyhouse.operators.sizing import repartition_if_needed

ShardKind = Literal["final", "intraday"]

# Delay before a day's final shard is delivered.
FINAL_SHARD_LAG = timedelta(days=2)
EVENT_TIME = "timestamp_micros(event_timestamp)"
EVENT_KEY = ("event_name", "event_timestamp", "user_pseudo_id")
SESSION_KEY = ("user_pseudo_id", "ga_session_id")
ORDER_EVENTS = ("purchase", "Order")
ORDER_CLUSTER_KEYS = {
    "purchase": ("transaction_id", *SESSION_KEY),
    "Order": ("order_id", *SESSION_KEY),
}
# Columns added to the flattened events at load time.
LOAD_COLUMNS = ("inserted_at", "shard_kind", "event_folder", "shard_month")

# Maps output column names to the export fields used by the models.
ATTRIBUTES = {
    "platform": "platform",
    "country": "geo.country",
    "install_source": "app_info.install_source",
    "traffic_name": "traffic_source.name",
    "medium": "traffic_source.medium",
    "source": "traffic_source.source",
}
PARAMETERS = (
    "ga_session_id",
    "page_location",
    "campaign",
    "campaign_id",
    "transaction_id",
    "order_id",
)


@dataclass(frozen=True)
class FlattenSpec:
    """The export fields, item fields and parameters to select when flattening events.

    ``parameters_by_event`` and ``cluster_keys_by_event`` override ``parameters`` and ``cluster_keys`` per event.
    Files are sorted by the cluster keys, so lookups on those keys skip most rows.
    """

    attributes: Mapping[str, str] = field(default_factory=ATTRIBUTES.copy)
    item_attributes: Sequence[str] = ("item_id",)
    parameters: Sequence[str] = PARAMETERS
    parameters_by_event: Mapping[str, Sequence[str]] = field(default_factory=dict)
    cluster_keys: Sequence[str] = SESSION_KEY
    cluster_keys_by_event: Mapping[str, Sequence[str]] = field(
        default_factory=ORDER_CLUSTER_KEYS.copy
    )

    def clustering(self) -> list[str]:
        """Return SQL expressions for a row's cluster keys in sort order, ignoring keys that are not selected."""
        selected_columns = {*self.columns(), *EVENT_KEY}

        def key_sql(keys: Sequence[str], i: int) -> str:
            return (
                f"string({quoted(keys[i])})"
                if i < len(keys) and keys[i] in selected_columns
                else "string(NULL)"
            )

        def key_by_event_sql(i: int) -> str:
            expr = key_sql(self.cluster_keys, i)
            for event, keys in self.cluster_keys_by_event.items():
                expr = f"IF(event_name = {literal(event)}, {key_sql(keys, i)}, {expr})"
            return expr

        max_keys = max(
            map(len, [self.cluster_keys, *self.cluster_keys_by_event.values()])
        )
        return [*map(key_by_event_sql, range(max_keys)), "event_timestamp"]

    def allowed_keys(self) -> str:
        """Return SQL for the array of parameter keys allowed for a row's event."""
        expr = string_array_sql(self.parameters)
        for event, keys in self.parameters_by_event.items():
            expr = (
                f"IF(event_name = {literal(event)}, {string_array_sql(keys)}, {expr})"
            )
        return expr

    def columns(self) -> dict[str, str]:
        """Map each selected column to its SQL expression. Colliding parameter names get a trailing ``_``."""
        attribute_exprs = {
            **self.attributes,
            **{
                name: f"get(array_compact(items.{name}), 0)"
                for name in self.item_attributes
            },
        }
        keys = dict.fromkeys(chain(self.parameters, *self.parameters_by_event.values()))
        names = resolve_name_collisions(
            map(snake_name, keys),
            taken=[*attribute_exprs, *EVENT_KEY, "event_date", *LOAD_COLUMNS],
        )
        exprs = (
            f"IF(array_contains({self.allowed_keys()}, {literal(key)}), {parameter_sql(key)}, NULL)"
            for key in keys
        )
        return attribute_exprs | dict(zip(names, exprs))


def format_shard_name(day: date | None) -> str | None:
    return day and f"{day:%Y%m%d}"


def filter_shards(
    events: DataFrame,
    kind: ShardKind,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Filter events by shard kind and an inclusive date range. Either bound may be omitted."""
    return events.where(
        (col("shard_kind") == kind)
        & in_range("event_date", format_shard_name(first), format_shard_name(last))
    )


def parameter_sql(key: str) -> str:
    """Return SQL for the first non-null value of parameter ``key`` in any typed value field, cast to string.

    The first matching entry almost always has a value, so the slower array scan rarely runs.
    """
    position_sql = f"int(array_position(event_params.key, {literal(key)}))"
    fallback_sql = (
        "aggregate(event_params, string(NULL), "
        f"(found, entry) -> IF(found IS NULL AND entry.key = {literal(key)}, {_coalesce_value_sql('entry')}, found))"
    )
    return f"IF({position_sql} > 0, coalesce({_coalesce_value_sql(f'get(event_params, {position_sql} - 1)')}, {fallback_sql}), NULL)"


def extract_visits(
    events: DataFrame,
    event_names: Sequence[str] | None = None,
    since: date | None = None,
) -> DataFrame:
    """Extract each event's local ``event_day``, attributes and parameters into columns, keeping duplicates.

    Spark prunes unused columns, so only the parameters that a model uses are extracted.
    """
    events = events.where(one_of("event_name", event_names))
    if since:
        events = events.where(
            col("event_timestamp")
            >= int(start_of_day(since, SHOP_OFFSET_HOURS).timestamp()) * 10**6
        )
    return events.withColumn("event_day", to_local_date(EVENT_TIME)).selectExpr(
        "event_day",
        *EVENT_KEY,
        *(f"{source} AS {name}" for name, source in ATTRIBUTES.items()),
        *(f"{parameter_sql(key)} AS {key}" for key in (*PARAMETERS, "value")),
    )


def extract_order_mentions(rows: DataFrame) -> DataFrame:
    """Filter visits to purchase and order events with a valid ``order_reference``."""
    # The explode keeps the reference check separate from the much cheaper event name filter.
    mentions = rows.where(one_of("event_name", ORDER_EVENTS)).selectExpr(
        "*",
        "event_name = 'purchase' AS is_purchase",
        "explode(array(IF(event_name = 'purchase', transaction_id, order_id))) AS order_reference",
    )
    return mentions.where("contains(order_reference, '--')")


def flatten(
    events: DataFrame, spec: FlattenSpec = FlattenSpec(), per_shard: bool = False
) -> DataFrame:
    """Flatten events to one row per event name, timestamp and user, and per shard date if ``per_shard`` is set.

    Rows without a user or without any allowed parameter are dropped. Duplicates are merged by taking
    the minimum of each column. The result is partitioned by event name and month for writing,
    which eagerly counts the keys of ``events``.
    """
    valid_events = events.where(
        f"user_pseudo_id IS NOT NULL AND arrays_overlap(event_params.key, {spec.allowed_keys()})"
    )
    key_exprs = (
        "event_name",
        f"{EVENT_TIME} AS event_timestamp",
        "user_pseudo_id",
        "try_cast(event_date AS bigint) AS event_date",
    )
    flattened = valid_events.selectExpr(
        *key_exprs,
        *(f"{expr} AS {quoted(name)}" for name, expr in spec.columns().items()),
    )
    return reduce_by_output_partition(
        repartition_if_needed(flattened),
        (*EVENT_KEY, "event_date") if per_shard else EVENT_KEY,
        merge_repeats,
        folders=[col("event_name"), trunc("event_timestamp", "month")],
        outline=events.where("user_pseudo_id IS NOT NULL").selectExpr(*key_exprs),
    )


def merge_repeats(rows: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Deduplicate rows by ``keys``, taking the minimum of each non-key column.

    Spark uses sort-based aggregation for string minimums. The timestamp goes first because sorting
    is fastest when the leading key rarely ties.
    """
    group_keys = sorted(keys, key=lambda name: name != "event_timestamp")
    min_exprs = {
        name: f"min({quoted(name)})" for name in rows.columns if name not in keys
    }
    return aggregate(rows, group_keys, **min_exprs).selectExpr(
        *map(quoted, rows.columns)
    )


def build_event_log(events: DataFrame) -> DataFrame:
    """Return one narrow row per shard date and event with a non-null user, regardless of its parameters."""
    valid_events = events.where("user_pseudo_id IS NOT NULL").withColumn(
        "event_timestamp", F.expr(EVENT_TIME)
    )
    keys = ("event_date", *EVENT_KEY)
    return merge_repeats(
        valid_events.select(*keys, "shard_kind", "traffic_source.source"), keys
    )


def _coalesce_value_sql(entry: str) -> str:
    return f"coalesce({entry}.value.string_value, string({entry}.value.int_value), string({entry}.value.double_value))"
