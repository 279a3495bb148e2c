"""Parse delimited product feeds with different layouts into a common catalog schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.casts import build_cast_exprs
from tallyhouse.functions.naming import literal
from tallyhouse.sources.delimited import parse_valid_records

# Data types of the numeric catalog columns. All other feed columns are strings.
NUMERIC_COLUMNS = {
    "id_category": "bigint",
    "simple_quantity": "bigint",
    "if_simple_active": "bigint",
    "simple_price": "double",
    "gross_default_price": "double",
    "gross_original_price": "double",
    "net_default_price": "double",
    "net_original_price": "double",
}


@dataclass(frozen=True)
class FeedLayout:
    """Layout of the ``<name>.csv`` feed files. ``fields`` maps each normalized header to a catalog column."""

    name: str
    separator: str
    fields: Mapping[str, str]


# Source header to catalog column mappings for the two shop systems.
FLAT_FEED = FeedLayout(
    "flat",
    ",",
    {
        "sku_id": "id_sku_config",
        "concrete_sku": "id_sku_simple",
        "category_id": "id_category",
        "category_name": "category_name_en",
        "brand_name": "brand_name_en",
        "product_name": "config_name_en",
        "concrete_product_name": "simple_name_en",
        "available_quantity": "simple_quantity",
        "concrete_product_active": "if_simple_active",
        "concrete_price": "simple_price",
        "gross_default_price": "gross_default_price",
        "gross_original_price": "gross_original_price",
        "net_default_price": "net_default_price",
        "net_original_price": "net_original_price",
        "merchant_name": "merchant_name_en",
    },
)
SPLIT_FEED = FeedLayout(
    "split",
    ";",
    {
        "sku_id": "id_sku_config",
        "concrete_sku": "id_sku_simple",
        "category_id": "id_category",
        "category_name": "category_name_en",
        "brand": "brand_name_en",
        "product_name": "config_name_en",
        "product_description": "simple_name_en",
        "stock_level": "simple_quantity",
        "is_enabled": "if_simple_active",
        "variant_price": "net_default_price",
        "list_price": "gross_default_price",
        "merchant_name": "merchant_name_en",
    },
)


def parse_feed_products(blocks_df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Parse and deduplicate a feed's products. Short records are padded; records with extra fields are dropped."""
    column_to_header = {column: header for header, column in layout.fields.items()}
    valid_df = parse_valid_records(blocks_df, column_to_header)
    column_types = {
        column: NUMERIC_COLUMNS.get(column, "string") for column in column_to_header
    }
    return valid_df.selectExpr(
        f"{literal(layout.name)} AS feed", *build_cast_exprs(column_types)
    ).distinct()
