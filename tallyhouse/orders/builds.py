"""Jobs that build the shop's fact tables and state dimension.

A job processes all tenants if ``tenants`` is omitted, and the full history if it has no lookback. Jobs that
overwrite a tenant's data treat an empty result as missing input and leave the existing data unchanged.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.catalog.builds import get_current_products
from tallyhouse.functions.dates import (
    SHOP_OFFSET_HOURS,
    Lookback,
    start_of_day,
    get_window_start,
)
from tallyhouse.functions.predicates import in_range, one_of
from tallyhouse.operators.joins import KeySet
from tallyhouse.orders import item_fact, tables
from tallyhouse.orders.insights import compute_revenue_cohorts
from tallyhouse.orders.mappings import get_used_states
from tallyhouse.orders.order_fact import (
    SPLIT_START_DATE,
    compute_order_dates,
    compute_order_fact,
    with_date_keys,
)
from tallyhouse.orders.shop import Shop, read_load_lineage, stored_orders, read_states
from tallyhouse.sinks.maintenance import restate
from tallyhouse.sinks.marks import WatermarkLog
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

ITEM_KEY_COLUMNS = ("business_type", "fk_sales_order", "item_id")
LIFECYCLE_COLUMNS = {
    "flat": ("state_id", "state_name", "days_in_process_num", "days_delivery_num"),
    "split": (
        "id_sales_order_item",
        "order_reference",
        "state_id",
        "quantity",
        "item_discount",
    ),
}
SPLIT_ONLY_COLUMNS = (
    "order_reference",
    "order_date",
    "quantity",
    "item_price",
    "item_discount",
    "state_id",
)


def build_state_dimension(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_date: date,
    tenants: Sequence[str] | None = None,
    lookback: Lookback = Lookback(months=1),
) -> Table:
    """Overwrite each tenant's state dimension with the mapped states used within the lookback window."""
    states_df = get_used_states(
        read_states(lake, warehouse), lake.sheet("status"), lookback.start(run_date)
    )
    table = warehouse.table(tables.DIM_ITEM_STATES)
    table.overwrite_partitions(states_df.where(one_of("business_type", tenants)))
    return table


def build_order_fact(
    lake: Lake,
    warehouse: Warehouse,
    *,
    tenants: Sequence[str] | None = None,
    split_from: date = SPLIT_START_DATE,
    consistent_offsets: bool = False,
) -> Table:
    """Overwrite each tenant's order fact. Always a full refresh, as late-arriving orders shift subsequent ranks."""
    orders = stored_orders(lake, warehouse).where(one_of("business_type", tenants))
    table = warehouse.table(tables.FACT_ORDERS)
    table.overwrite_partitions(
        with_date_keys(
            compute_order_fact(
                orders, lake.sheet("cities"), split_from, consistent_offsets
            )
        )
    )
    return table


def build_item_fact(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    tenants: Sequence[str] | None = None,
    lookback: Lookback | None = None,
) -> Table:
    """Build or restate the full item fact from both feeds."""
    since = get_window_start(run_at.date(), lookback)
    fact_df = _build_item_fact_rows(
        Shop.load(lake, warehouse, tenants).ordered_since(since),
        lake,
        warehouse,
        run_at,
    )
    return restate(
        warehouse.table(tables.FACT_ITEMS), fact_df, since, business_type=tenants
    )


def update_item_fact(lake: Lake, warehouse: Warehouse, *, run_at: datetime) -> Table:
    """Incrementally restate the items of every purchase with rows loaded since the last run, regardless of its age.

    The first run builds the full fact table. Unaffected items keep the durations and mappings from their last build.
    """
    shop = Shop.load(lake, warehouse)
    table = warehouse.table(tables.FACT_ITEMS)
    watermarks = WatermarkLog(
        warehouse, table.name, ["source_table", *tables.TENANT_KEY]
    )
    batch = watermarks.next_batch(
        read_load_lineage(warehouse).withColumnRenamed("inserted_at", "modified_at")
    )
    if not watermarks.table.exists():
        build_item_fact(lake, warehouse, run_at=run_at)
        watermarks.table.create(watermarks.entries().schema)
    elif not batch.is_empty:
        order_keys = shop.whole_purchases(batch.files)
        table.replace_keys(
            _build_item_fact_rows(shop.of_orders(order_keys), lake, warehouse, run_at),
            KeySet(order_keys),
        )
    watermarks.commit(batch, run_at)
    return table


def build_item_lifecycles(
    lake: Lake,
    warehouse: Warehouse,
    *,
    feed: tables.Feed,
    run_at: datetime,
    tenants: Sequence[str] | None = None,
    lookback: Lookback | None = None,
) -> Table:
    """Build or restate one feed's narrow fact table of final item states and lifecycle flags."""
    since = get_window_start(run_at.date(), lookback)
    shop = (
        Shop.load(lake, warehouse, tenants)
        .where(col("feed") == feed)
        .ordered_since(since)
    )
    lifecycles = item_fact.compute_item_lifecycles(shop, lake.sheet("status"), run_at)
    fact_df = lifecycles.select(
        *ITEM_KEY_COLUMNS, "order_date_nk", *LIFECYCLE_COLUMNS[feed], *item_fact.FLAGS
    )
    table = warehouse.table(
        TableSpec(f"fact_items_{feed}_lifecycle", tables.TENANT_KEY, "order_date_nk")
    )
    return restate(table, fact_df, since, business_type=tenants)


def build_split_only_items(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    tenants: Sequence[str] | None = None,
    lookback: Lookback = Lookback(months=2),
    detailed: bool = False,
) -> Table:
    """Restate recent items from the split feed only, without requiring parent orders.

    ``detailed`` writes all columns of the full item fact to a separate table.
    """
    since = lookback.start(run_at.date())
    shop = Shop.load(lake, warehouse, tenants).where(
        col("created_at") >= start_of_day(since)
    )
    products = get_current_products(lake, warehouse) if detailed else None
    lifecycles = item_fact.compute_split_only_lifecycles(
        shop, lake.sheet("status"), run_at, products
    )
    if detailed:
        table = warehouse.table(tables.FACT_SPLIT_ONLY_DETAILS)
        fact_df = item_fact.compute_item_fact(
            lifecycles, lake.sheet("cities"), lake.sheet("customers")
        )
    else:
        table = warehouse.table(tables.FACT_SPLIT_ONLY_ITEMS)
        fact_df = lifecycles.select(
            *ITEM_KEY_COLUMNS, "order_date_nk", *SPLIT_ONLY_COLUMNS, *item_fact.FLAGS
        )
    # The inputs start at UTC midnight, so rows from the first local hours of that day must not be overwritten.
    is_recomputed = col("order_date") >= start_of_day(since, -SHOP_OFFSET_HOURS)
    table.replace_where(
        fact_df, table.dated(since) & is_recomputed & one_of("business_type", tenants)
    )
    return table


def build_revenue_cohorts(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    tenants: Sequence[str] | None = None,
    lookback: Lookback | None = None,
    include_split: bool = False,
) -> Table:
    """Build revenue cohorts from the flat feed, or restate whole order months.

    ``include_split`` includes both feeds and writes to a separate table.
    """
    since = get_window_start(run_at.date(), lookback, "month")
    shop = Shop.load(lake, warehouse, tenants)
    filtered_shop = shop if include_split else shop.where("feed = 'flat'")
    lifecycles = item_fact.compute_item_lifecycles(
        filtered_shop.ordered_since(since), lake.sheet("status"), run_at
    )
    cohorts_df = compute_revenue_cohorts(compute_order_dates(shop.orders), lifecycles)
    table = warehouse.table(
        tables.FACT_COHORTS_OF_BOTH_FEEDS
        if include_split
        else tables.FACT_REVENUE_COHORTS
    )
    table.replace_where(
        cohorts_df, in_range("order_month", since) & one_of("business_type", tenants)
    )
    return table


def _build_item_fact_rows(
    shop: Shop, lake: Lake, warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    lifecycles = item_fact.compute_item_lifecycles(
        shop, lake.sheet("status"), run_at, get_current_products(lake, warehouse)
    )
    return item_fact.compute_item_fact(
        lifecycles, lake.sheet("cities"), lake.sheet("customers")
    )
