"""Jobs that load product feeds and build the catalog tables."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.catalog import models, wholesale
from tallyhouse.catalog.feeds import (
    FLAT_FEED,
    SPLIT_FEED,
    FeedLayout,
    parse_feed_products,
)
from tallyhouse.functions.naming import plain_name_of
from tallyhouse.functions.predicates import in_range, one_of
from tallyhouse.operators.cleaning import cast_to_schema, add_load_timestamp
from tallyhouse.session import run_together
from tallyhouse.sinks.maintenance import append_weekly_snapshots
from tallyhouse.sinks.marks import resuming
from tallyhouse.sinks.rejects import unpacked_once
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.delimited import (
    parse_tables,
    find_malformed_records,
    read_blocks,
)
from tallyhouse.sources.lake import Lake

TENANT_KEY = ("business_type",)
FEED_TABLE_PREFIX = "catalog_feed_"
DIM_PRODUCTS = TableSpec(
    "dim_products", TENANT_KEY, cluster_by=("sku",), few_partitions=True
)
DIM_CATEGORIES = TableSpec("dim_product_categories", TENANT_KEY, few_partitions=True)
CURRENT_CATALOG = TableSpec("current_catalog", TENANT_KEY, few_partitions=True)
CURRENT_CATALOG_COLUMNS = """business_type string, feed string, id_sku_simple string, id_sku_config string,
    id_category bigint, brand_name_en string, simple_quantity bigint, if_simple_active bigint,
    gross_default_price double, inserted_at timestamp"""
CATALOG_HISTORY = TableSpec(
    "catalog_history",
    month_of="snapshot_date",
    cluster_by=("snapshot_date", "id_sku_simple"),
)
HISTORY_FIELDS = (
    "id_sku_config",
    "id_sku_simple",
    "id_category",
    "category_name_en",
    "brand_name_en",
    "if_simple_active",
    "gross_default_price",
    "net_default_price",
    "merchant_name_en",
)


def read_catalog_loads(
    lake: Lake, warehouse: Warehouse, tenants: Sequence[str] | None = None
) -> DataFrame:
    """Union the historical catalog loads in the lake with the feed tables in the warehouse."""
    loads_df = lake.history("catalog_products")
    for name in warehouse.table_names(FEED_TABLE_PREFIX):
        loads_df = loads_df.union(
            cast_to_schema(warehouse.table(name).read(), loads_df.schema)
        )
    return loads_df.where(one_of("business_type", tenants))


def get_current_products(
    lake: Lake, warehouse: Warehouse, tenants: Sequence[str] | None = None
) -> DataFrame:
    """Return the product dimension as of the latest loads."""
    return models.product_dimension(
        models.get_latest_loads(read_catalog_loads(lake, warehouse, tenants))
    )


def load_catalog_feeds(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    layouts: Sequence[FeedLayout] = (FLAT_FEED, SPLIT_FEED),
    tenant: str = "b2c",
    folder: str = "feeds",
) -> list[Table]:
    """Overwrite the tenant's partition of each feed table and write malformed records to a rejects table.

    A feed with no products leaves its catalog table unchanged.
    """

    def load_feed(layout: FeedLayout) -> Table:
        table = warehouse.table(
            TableSpec(FEED_TABLE_PREFIX + layout.name, TENANT_KEY, few_partitions=True)
        )
        rejects_table = warehouse.table(f"rejected_{layout.name}_feed_records")
        files_df = lake.files(f"{folder}/*/{layout.name}.csv")
        with unpacked_once(
            read_blocks(files_df, layout.separator, plain_name_of),
            warehouse,
            table.name,
        ) as blocks_df:
            products_df = parse_feed_products(blocks_df, layout).withColumn(
                "business_type", lit(tenant)
            )
            table.overwrite_partitions(add_load_timestamp(products_df, run_at))
            rejects_table.replace(
                add_load_timestamp(find_malformed_records(blocks_df), run_at),
                even_if_empty=True,
            )
        return table

    return run_together(lake.spark, [partial(load_feed, layout) for layout in layouts])


def declare_current_catalog(warehouse: Warehouse) -> Table:
    """Create the current catalog table with the fixed schema that downstream consumers depend on."""
    table = warehouse.table(CURRENT_CATALOG)
    table.create(StructType.fromDDL(CURRENT_CATALOG_COLUMNS))
    return table


def reload_current_catalog(lake: Lake, warehouse: Warehouse) -> Table:
    """Truncate and reload the current catalog from the latest loads. Existing rows are kept if there are no loads."""
    table = declare_current_catalog(warehouse)
    table.truncate_reload(
        models.get_latest_loads(read_catalog_loads(lake, warehouse)).select(
            table.schema().names
        )
    )
    return table


def build_wholesale_catalog(
    lake: Lake,
    warehouse: Warehouse,
    *,
    source: Literal["offers", "tables"] = "offers",
    folder: str = "wholesale",
) -> Table:
    """Rebuild the wholesale catalog from either the offer feed or the six product tables."""
    exports, build_catalog = {
        "offers": (wholesale.OFFER_EXPORTS, wholesale.catalog_from_offers),
        "tables": (wholesale.PRODUCT_EXPORTS, wholesale.catalog_from_tables),
    }[source]
    files_df = lake.files(*(f"{folder}/*/{name}.csv" for name in exports))
    table = warehouse.table("wholesale_catalog")
    with unpacked_once(
        read_blocks(files_df, rename=plain_name_of), warehouse, table.name
    ) as blocks_df:
        table.replace(build_catalog(parse_tables(blocks_df, exports)))
    return table


def build_product_dimension(
    lake: Lake, warehouse: Warehouse, *, tenants: Sequence[str] | None = None
) -> Table:
    """Overwrite each tenant's partition of the product dimension."""
    table = warehouse.table(DIM_PRODUCTS)
    table.overwrite_partitions(get_current_products(lake, warehouse, tenants))
    return table


def build_category_dimension(
    lake: Lake, warehouse: Warehouse, *, tenants: Sequence[str] | None = None
) -> Table:
    """Overwrite each tenant's partition of the category dimension."""
    catalog_df = models.get_latest_loads(read_catalog_loads(lake, warehouse, tenants))
    table = warehouse.table(DIM_CATEGORIES)
    table.overwrite_partitions(
        models.category_dimension(catalog_df, lake.sheet("categories"))
    )
    return table


def snapshot_catalog(
    lake: Lake,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    only_new: bool = False,
    fields: Sequence[str] = HISTORY_FIELDS,
) -> Table:
    """Append the loads that fall on a snapshot day to the weekly history, skipping loads before ``since``."""
    if only_new:
        with resuming(
            warehouse,
            CATALOG_HISTORY.name,
            read_catalog_loads(lake, warehouse),
            "inserted_at",
            models.SOURCE_KEY,
        ) as resume_date:
            return snapshot_catalog(lake, warehouse, since=resume_date, fields=fields)
    history_table = warehouse.table(CATALOG_HISTORY)
    loads_df = read_catalog_loads(lake, warehouse).where(in_range("inserted_at", since))
    append_weekly_snapshots(history_table, loads_df, models.SOURCE_KEY, fields)
    return history_table
