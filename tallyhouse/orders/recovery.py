"""Recover orders missing from the message feeds, using shop database exports and legacy dumps."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from tallyhouse.functions.predicates import in_range
from tallyhouse.operators.cleaning import add_load_timestamp
from tallyhouse.operators.joins import left_join_children
from tallyhouse.orders import flat_feed, tables
from tallyhouse.orders.denylist import flag_by_customer_id
from tallyhouse.session import run_together
from tallyhouse.sinks.rejects import unpacked_once
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.delimited import parse_tables, read_blocks, parse_typed_records
from tallyhouse.sources.lake import Lake

# Both sources share the flat feed's fields, but encode booleans as 0 and 1. Missing columns are null.
_ORDER_FIELDS = {
    **flat_feed.ORDER_FIELDS,
    "is_test": "flag",
    "order_exchange_rate": "double",
    "cart_note": "string",
}
_ITEM_FIELDS = {**flat_feed.ITEM_FIELDS, "is_quantity_splittable": "flag"}

# Schemas of the shop database tables.
SHOP_TABLE_SCHEMAS = {
    "sales_order": {**_ORDER_FIELDS, "fk_sales_order_address_billing": "bigint"},
    "customer": {
        "id_customer": "bigint",
        "customer_reference": "string",
        "created_at": "timestamp",
    },
    "order_totals": {**flat_feed.TOTALS_FIELDS, "fk_sales_order": "bigint"},
    "expense": {**flat_feed.EXPENSE_FIELDS, "fk_sales_order": "bigint"},
    "address": flat_feed.ADDRESS_FIELDS,
    "order_item": {**_ITEM_FIELDS, "sku": "string", "merchant_reference": "string"},
    "state_history": {
        "fk_sales_order_item": "bigint",
        "fk_oms_order_item_state": "bigint",
        "created_at": "timestamp",
    },
}

# Schemas of the text dumps.
DUMP_SCHEMAS = {
    "orders": {
        **_ORDER_FIELDS,
        **flat_feed.TOTALS_FIELDS,
        **flat_feed.ADDRESS_FIELDS,
        "customer_created_at": "timestamp",
    },
    "order_items": {**_ITEM_FIELDS, "fk_sku_simple": "string", "merchant_id": "string"},
    "item_states": {
        "id_sales_order_item_state": "bigint",
        "fk_sales_order": "bigint",
        "fk_sales_order_item": "bigint",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
}


def backfill_orders(
    lake: Lake,
    warehouse: Warehouse,
    *,
    first_id: int | None = None,
    last_id: int | None = None,
    tenant: str = "b2c",
    folder: str = "shopdb",
) -> list[Table]:
    """Backfill orders, items and states for a range of order ids from a tenant's shop database exports.

    Both bounds are inclusive and optional. Rerunning a range overwrites its rows.
    """
    export_files = lake.files(
        *(f"{folder}/*/{name}.csv" for name in SHOP_TABLE_SCHEMAS)
    )
    with unpacked_once(read_blocks(export_files), warehouse, "backfill") as blocks:
        source_tables = parse_tables(blocks, SHOP_TABLE_SCHEMAS)
        outputs = (
            (
                tables.BACKFILLED_ORDERS,
                denormalize_orders(source_tables),
                "id_sales_order",
            ),
            (
                tables.BACKFILLED_ITEMS,
                rename_item_columns(source_tables),
                "fk_sales_order",
            ),
            (
                tables.BACKFILLED_STATES,
                denormalize_states(source_tables),
                "fk_sales_order",
            ),
        )

        def overwrite_range(spec: TableSpec, df: DataFrame, order_id_col: str) -> Table:
            table = warehouse.table(spec)
            predicate = (col("business_type") == tenant) & in_range(
                order_id_col, first_id, last_id
            )
            table.replace_where(df.withColumn("business_type", lit(tenant)), predicate)
            return table

        return run_together(
            lake.spark, [partial(overwrite_range, *output) for output in outputs]
        )


def denormalize_orders(source_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join orders to their customer, billing address, totals and expenses, with one row per combination."""
    customers = source_tables["customer"].withColumnsRenamed(
        {"id_customer": "fk_customer", "created_at": "customer_created_at"}
    )
    addresses = source_tables["address"].withColumnRenamed(
        "id_sales_order_address", "fk_sales_order_address_billing"
    )
    totals = source_tables["order_totals"].withColumnRenamed(
        "fk_sales_order", "id_sales_order"
    )
    expense_renames = {
        name: f"expense_{name}"
        for name in flat_feed.EXPENSE_FIELDS
        if name != "id_sales_expense"
    }
    expenses = source_tables["expense"].withColumnsRenamed(
        {"fk_sales_order": "id_sales_order", **expense_renames}
    )
    return left_join_children(
        source_tables["sales_order"].drop("fk_customer"),
        (customers, "customer_reference"),
        (addresses, "fk_sales_order_address_billing"),
        (totals, "id_sales_order"),
        (expenses, "id_sales_order"),
    )


def rename_item_columns(source_tables: Mapping[str, DataFrame]) -> DataFrame:
    return source_tables["order_item"].withColumnsRenamed(
        {"sku": "fk_sku_simple", "merchant_reference": "merchant_id"}
    )


def denormalize_states(source_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each state history row to its item's order id and creation time.

    The history row's own timestamp becomes ``updated_at``.
    """
    items = source_tables["order_item"].selectExpr(
        "id_sales_order_item AS item_id", "fk_sales_order", "created_at"
    )
    history = source_tables["state_history"].selectExpr(
        "fk_sales_order_item AS item_id",
        "fk_oms_order_item_state AS state_id",
        "created_at AS updated_at",
    )
    return items.join(history, "item_id")


def restore_dumps(
    lake: Lake, warehouse: Warehouse, *, run_at: datetime, folder: str = "dumps"
) -> list[Table]:
    """Overwrite each tenant's restored orders, items and states with typed records parsed from its text dumps.

    Records with unparseable values are retained. ``is_test`` is derived from the denylist, not the dump.
    """
    filename_pattern = rf"^(.+?)_({'|'.join(DUMP_SCHEMAS)})\.csv$"
    labelled_blocks = read_blocks(
        lake.files(*(f"{folder}/*/*_{name}.csv" for name in DUMP_SCHEMAS))
    ).withColumns(
        {
            "business_type": regexp_extract("member", filename_pattern, 1),
            "dump": regexp_extract("member", filename_pattern, 2),
        }
    )
    with unpacked_once(labelled_blocks, warehouse, "dump") as blocks:

        def restore_table(name: str) -> Table:
            df = parse_typed_records(
                blocks.where(col("dump") == name),
                DUMP_SCHEMAS[name],
                keep=tables.TENANT_KEY,
            )
            if name == "orders":
                df = flag_by_customer_id(df, lake.sheet("denylist"))
            table = warehouse.table(tables.RESTORED[name])
            table.overwrite_partitions(add_load_timestamp(df, run_at))
            return table

        return run_together(
            lake.spark, [partial(restore_table, name) for name in DUMP_SCHEMAS]
        )
