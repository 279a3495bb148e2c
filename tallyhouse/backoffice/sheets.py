"""Publish manually maintained spreadsheet tabs as mapping tables and find missing mappings."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.catalog.builds import read_catalog_loads
from tallyhouse.catalog.models import get_latest_loads
from tallyhouse.functions.casts import safe_cast_sql
from tallyhouse.functions.naming import literal
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.cleaning import fill_missing_strings, add_load_timestamp
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.orders.shop import ORDER_CITY_EXPR, stored_orders, read_states
from tallyhouse.session import run_together
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.schemas import SHEETS
from tallyhouse.web.jobs import final_visits

# Join key expressions for each sheet, as (source data expressions, sheet expressions).
_JOIN_KEYS = {
    "status": (
        ["lower(feed)", "string(state_id)"],
        ["lower(feed)", f"string({safe_cast_sql('state_id', 'bigint')})"],
    ),
    "cities": ([ORDER_CITY_EXPR], ["order_city_name"]),
    "categories": (["string(id_category)"], ["id_product_category"]),
    "channels": (
        ["source", "medium", "traffic_name"],
        ["traffic_source", "traffic_medium", "traffic_name"],
    ),
}
# Target expression for each sheet. It must be non-blank for a row's key to count as mapped.
_TARGET_EXPRS = {
    "status": f"string({safe_cast_sql('reporting_rank', 'bigint')})",
    "cities": "city_name_en",
    "categories": "category_l1_name_en",
    "channels": "marketing_channel",
}


def publish_sheets(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    sheets: Sequence[str] = tuple(SHEETS),
) -> list[Table]:
    """Overwrite each sheet's string-typed ``map_<sheet>`` table. An empty sheet leaves its table unchanged."""

    def publish_sheet(sheet_name: str) -> Table:
        table = warehouse.table(f"map_{sheet_name}")
        table.replace(add_load_timestamp(clean_sheet(lake.sheet(sheet_name)), run_at))
        return table

    return run_together(
        lake.spark, [partial(publish_sheet, sheet_name) for sheet_name in sheets]
    )


def clean_sheet(sheet_df: DataFrame) -> DataFrame:
    """Drop rows with a null first cell and deduplicate, keeping the first occurrence. Conflicting rows are kept."""
    data_cols = [name for name in sheet_df.columns if name != "row_no"]
    return fill_missing_strings(
        aggregate(
            sheet_df.dropna(subset=data_cols[:1]), data_cols, row_no="min(row_no)"
        )
    )


def find_missing_mappings(
    lake: Lake, warehouse: Warehouse, web_tenant: str = "b2c"
) -> DataFrame:
    """Return the source data keys missing from each tenant's sheets, with the affected row count per key.

    Keys with a blank target and states with a non-integer rank also count as missing.
    The parts of a composite key are separated by `` / ``.
    """
    source_dfs = {
        "status": read_states(lake, warehouse),
        "cities": stored_orders(lake, warehouse),
        "categories": get_latest_loads(read_catalog_loads(lake, warehouse)),
        "channels": final_visits(lake)
        .fillna("undefined")
        .selectExpr("*", f"{literal(web_tenant)} AS business_type"),
    }
    source_keys = union_by_name(
        _keys(source_dfs[sheet], sheet, parts)
        for sheet, (parts, _) in _JOIN_KEYS.items()
    )
    mapping_dfs = {
        sheet: lake.sheet(sheet).where(f"trim({target}) <> ''")
        for sheet, target in _TARGET_EXPRS.items()
    }
    mapped_keys = union_by_name(
        _keys(mapping_dfs[sheet], sheet, parts)
        for sheet, (_, parts) in _JOIN_KEYS.items()
    )
    return lookup(
        aggregate(source_keys, source_keys.columns, row_count="count(*)"),
        mapped_keys,
        source_keys.columns,
        "left_anti",
    )


def _keys(df: DataFrame, sheet_name: str, parts: Sequence[str]) -> DataFrame:
    key_expr = " || ' / ' || ".join(parts)
    return df.selectExpr(
        f"'{sheet_name}' AS sheet", "business_type", f"{key_expr} AS key"
    ).where("key <> ''")
