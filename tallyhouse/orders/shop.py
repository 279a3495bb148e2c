"""Read both feeds' orders, items and states in a common schema, unioning lake history with later loads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import SHOP_OFFSET_HOURS, start_of_day
from tallyhouse.functions.predicates import one_of
from tallyhouse.operators.cleaning import cast_to_schema, union_with_schema
from tallyhouse.operators.joins import KeySet, union_by_name
from tallyhouse.orders import split_feed, tables
from tallyhouse.session import materialize
from tallyhouse.sinks.table import TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

# The id comes first because Spark sorts fastest when the leading key has high cardinality.
ORDER_KEY = ("fk_sales_order", "business_type", "feed")
ITEM_KEY = (*ORDER_KEY, "item_id")
# The column that holds an order's city depends on the feed and tenant.
ORDER_CITY_EXPR = "CASE WHEN feed = 'split' THEN city_name WHEN business_type = 'b2c' THEN address3 ELSE address2 END"

# Warehouse tables to union with each history table, as (table spec, feed, column renames).
_ORDER_SOURCES = (
    (tables.FLAT_ORDERS, "flat", {}),
    (tables.BACKFILLED_ORDERS, "flat", {}),
    (tables.RESTORED["orders"], "flat", {}),
)
_FLAT_ITEM_RENAMES = {
    "id_sales_order_item": "item_id",
    "fk_sku_simple": "sku",
    "discount_amount_aggregation": "discount_amount",
    "discount_amount_full_aggregation": "discount_amount_full",
}
_ITEM_SOURCES = (
    (tables.FLAT_ITEMS, "flat", _FLAT_ITEM_RENAMES),
    (tables.BACKFILLED_ITEMS, "flat", _FLAT_ITEM_RENAMES),
    (tables.RESTORED["order_items"], "flat", _FLAT_ITEM_RENAMES),
    (tables.SPLIT_ITEMS, "split", {"fk_sku_simple": "item_id", "sk_sku_simple": "sku"}),
)
_DUMP_STATE_RENAMES = {
    "fk_sales_order_item": "item_id",
    "id_sales_order_item_state": "state_id",
}
_STATE_SOURCES = (
    (tables.FLAT_STATES, "flat", {}),
    (tables.BACKFILLED_STATES, "flat", {}),
    (tables.RESTORED["item_states"], "flat", _DUMP_STATE_RENAMES),
    (tables.SPLIT_STATES, "split", {"fk_sku_simple": "item_id"}),
)


def stored_orders(lake: Lake, warehouse: Warehouse) -> DataFrame:
    orders = _union_history_with_sources(
        lake.history("shop_orders"), warehouse, _ORDER_SOURCES
    )
    split_table = warehouse.table(tables.SPLIT_ORDERS)
    if not split_table.exists():
        return orders
    version_key = ["business_type", *split_feed.ORDER_FIELDS, "is_test"]
    order_versions = (
        split_table.read()
        .groupBy(version_key)
        .agg(F.min("inserted_at").alias("inserted_at"))
    )
    return _union_feed_rows(
        orders, order_versions, "split", {"channel_name": "channel"}
    )


def read_items(lake: Lake, warehouse: Warehouse) -> DataFrame:
    return _union_history_with_sources(
        lake.history("shop_order_items"), warehouse, _ITEM_SOURCES
    )


def read_states(lake: Lake, warehouse: Warehouse) -> DataFrame:
    return _union_history_with_sources(
        lake.history("shop_item_states"), warehouse, _STATE_SOURCES
    )


def read_load_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the order key, ``source_table`` and load timestamp of every row loaded from messages or dumps."""
    sources = (
        *_ORDER_SOURCES,
        (tables.SPLIT_ORDERS, "split", {}),
        *_ITEM_SOURCES,
        *_STATE_SOURCES,
    )
    source_dfs = (
        table.read()
        .withColumnRenamed("id_sales_order", "fk_sales_order")
        .withColumns({"feed": lit(feed), "source_table": lit(spec.name)})
        for spec, feed, _ in sources
        if (table := warehouse.table(spec)).exists()
    )
    schema = "fk_sales_order bigint, business_type string, feed string, source_table string, inserted_at timestamp"
    return union_with_schema(warehouse.spark, schema, source_dfs).where(
        "inserted_at IS NOT NULL"
    )


@dataclass(frozen=True)
class Shop:
    """The three tables from which item facts are built."""

    orders: DataFrame
    items: DataFrame
    states: DataFrame

    @classmethod
    def load(
        cls, lake: Lake, warehouse: Warehouse, tenants: Sequence[str] | None = None
    ) -> "Shop":
        shop = cls(
            stored_orders(lake, warehouse),
            read_items(lake, warehouse),
            read_states(lake, warehouse),
        )
        return shop.where(one_of("business_type", tenants))

    def where(self, condition: Column | str) -> "Shop":
        return Shop(
            self.orders.where(condition),
            self.items.where(condition),
            self.states.where(condition),
        )

    def ordered_since(self, start_date: date | None) -> "Shop":
        """Filter to the rows needed to build facts dated on or after ``start_date``, in shop local time."""
        if start_date is None:
            return self
        recent = self.where(
            col("created_at") >= start_of_day(start_date, SHOP_OFFSET_HOURS)
        )
        return self.of_orders(
            self.whole_purchases(union_by_name([recent._keyed(), recent.items]))
        )

    def whole_purchases(self, df: DataFrame) -> DataFrame:
        """Return the keys of the orders in ``df``, their parent orders and all child orders of either."""
        order_keys = materialize(df.select(*ORDER_KEY).distinct())
        return self._with_relatives(self._with_relatives(order_keys, "up"), "down")

    def of_orders(self, order_keys: DataFrame) -> "Shop":
        """Filter to all rows of the given orders, regardless of date, plus their parent order headers."""
        header_keys = KeySet(self._with_relatives(order_keys, "up"))
        line_keys = KeySet(order_keys)
        orders = header_keys.members(self._keyed()).drop("fk_sales_order")
        return Shop(
            orders, line_keys.members(self.items), line_keys.members(self.states)
        )

    def _keyed(self) -> DataFrame:
        return self.orders.withColumn("fk_sales_order", col("id_sales_order"))

    def _with_relatives(
        self, order_keys: DataFrame, direction: Literal["up", "down"]
    ) -> DataFrame:
        """Return ``order_keys`` plus the keys of their parent (``"up"``) or child (``"down"``) orders."""
        join_col, related_col = ("id_sales_order", "fk_parent_order")[
            :: 1 if direction == "up" else -1
        ]
        child_orders = self.orders.where("fk_parent_order IS NOT NULL")
        matched_orders = KeySet(order_keys).members(
            child_orders.withColumnRenamed(join_col, "fk_sales_order")
        )
        return materialize(
            order_keys.union(
                matched_orders.select(related_col, *ORDER_KEY[1:])
            ).distinct()
        )


def _union_history_with_sources(
    history: DataFrame,
    warehouse: Warehouse,
    sources: Sequence[tuple[TableSpec, str, Mapping[str, str]]],
) -> DataFrame:
    for spec, feed, renames in sources:
        table = warehouse.table(spec)
        if table.exists():
            history = _union_feed_rows(history, table.read(), feed, renames)
    return history


def _union_feed_rows(
    history: DataFrame, feed_df: DataFrame, feed: str, renames: Mapping[str, str]
) -> DataFrame:
    renamed_df = feed_df.withColumnsRenamed(dict(renames)).withColumn("feed", lit(feed))
    return history.union(cast_to_schema(renamed_df, history.schema))
