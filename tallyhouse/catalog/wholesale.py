"""Build the wholesale catalogue from either of the source system's two export formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import (
    aggregate,
    concat_sorted_values,
    get_two_lowest,
)
from tallyhouse.operators.joins import left_join_children, lookup, union_by_name

# Schema of the columns used from each export file, by normalised column name.
OFFER_EXPORTS = {
    "offers": {
        "concrete_sku": "string",
        "category_name": "string",
        "concrete_product_name": "string",
        "concrete_product_active": "bigint",
        "offer_price_net": "double",
        "offer_price_gross": "double",
        "merchant_ref": "string",
    },
    "offer_attributes": {
        "sku": "string",
        "attribute_name": "string",
        "attribute_value": "string",
    },
}
PRODUCT_EXPORTS = {
    "product_abstract": {
        "abstract_sku": "string",
        "category_key": "string",
        "brand": "string",
        "name_en_us": "string",
    },
    "product_concrete": {
        "abstract_sku": "string",
        "concrete_sku": "string",
        "name_en_us": "string",
    },
    "product_approval": {"sku": "string", "approval_status": "string"},
    "product_stock": {"concrete_sku": "string", "quantity": "bigint"},
    "product_price": {
        "concrete_sku": "string",
        "value_net": "double",
        "value_gross": "double",
    },
    "category": {"category_key": "string", "name_en_us": "string"},
}

_SKU_KEY = ["concrete_sku"]
# A product's lowest price is its selling price; the second lowest is its original price before discount.
_PRICE_EXPRS = (
    "coalesce(lowest_gross, 0) AS simple_price",
    "coalesce(lowest_gross, 0) AS gross_default_price",
    "coalesce(second_gross, 0) AS gross_original_price",
    "coalesce(lowest_net, 0) AS net_default_price",
    "coalesce(second_net, 0) AS net_original_price",
)


def catalog_from_offers(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per offered SKU, concatenating the string values of its offers with ``|``.

    An offer counts once for each brand record of its product family, and a brand record once for
    each offer. Rows are weighted by these counts to avoid materialising the many-to-many join.
    """
    family_expr = "substring_index(concrete_sku, '-', 1)"
    brand_records = (
        exports["offer_attributes"]
        .where("attribute_name = 'brand'")
        .withColumnRenamed("sku", "family")
    )
    brands = aggregate(
        brand_records, ["family", "attribute_value"], brand_count="count(*)"
    )
    offers = lookup(
        exports["offers"].selectExpr("*", f"{family_expr} AS family"),
        aggregate(brand_records, ["family"], brand_count="count(*)"),
        ["family"],
    ).selectExpr("*", "coalesce(brand_count, 1) AS copies")
    products = aggregate(
        exports["offers"],
        _SKU_KEY,
        offer_count="count(*)",
        active="max(concrete_product_active)",
    )
    products = products.selectExpr("*", f"{family_expr} AS family")
    product_brands = lookup(products, brands, ["family"], "inner").selectExpr(
        *_SKU_KEY, "attribute_value", "offer_count * brand_count AS copies"
    )

    concat_exprs = {
        "id_category": "lower(category_name)",
        "category_name_en": "category_name",
        "brand_name_en": "attribute_value",
        "product_names": "concrete_product_name",
        "merchants": "merchant_ref",
    }
    attributes = concat_sorted_values(
        union_by_name([offers, product_brands]), _SKU_KEY, concat_exprs, "copies"
    )
    prices = get_two_lowest(
        offers,
        _SKU_KEY,
        {"gross": "offer_price_gross", "net": "offer_price_net"},
        "copies",
    )
    return lookup(
        lookup(products, attributes, _SKU_KEY, nulls_match=True),
        prices,
        _SKU_KEY,
        nulls_match=True,
    ).selectExpr(
        "concrete_sku AS id_sku_simple",
        "family AS id_sku_config",
        "id_category",
        "category_name_en",
        "brand_name_en",
        "product_names AS config_name_en",
        "product_names AS simple_name_en",
        "0L AS simple_quantity",
        "active AS if_simple_active",
        *_PRICE_EXPRS,
        "coalesce(merchants, brand_name_en) AS merchant_name_en",
    )


def catalog_from_tables(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per concrete SKU. Stock and prices are pre-aggregated to avoid join fan-out."""
    categories = aggregate(
        exports["category"], ["category_key"], category_name="max(name_en_us)"
    )
    approvals = aggregate(
        exports["product_approval"], ["sku"], approval="max(approval_status)"
    )
    enriched = lookup(exports["product_abstract"], categories, ["category_key"])
    enriched = lookup(
        enriched, approvals.withColumnRenamed("sku", "abstract_sku"), ["abstract_sku"]
    )
    max_exprs = {
        name: f"max({name})"
        for name in ("category_key", "category_name", "brand", "name_en_us", "approval")
    }
    families = aggregate(enriched, ["abstract_sku"], **max_exprs)

    variants = exports["product_concrete"].withColumnRenamed(
        "name_en_us", "variant_name"
    )
    products = aggregate(
        left_join_children(families, (variants, "abstract_sku")),
        _SKU_KEY,
        abstract_sku="max(abstract_sku)",
        variant_name="max(variant_name)",
        **max_exprs,
    )
    stock = aggregate(exports["product_stock"], _SKU_KEY, quantity="sum(quantity)")
    prices = get_two_lowest(
        exports["product_price"], _SKU_KEY, {"gross": "value_gross", "net": "value_net"}
    )
    return (
        products.join(stock, _SKU_KEY, "left")
        .join(prices, _SKU_KEY, "left")
        .selectExpr(
            "concrete_sku AS id_sku_simple",
            "abstract_sku AS id_sku_config",
            "category_key AS id_category",
            "category_name AS category_name_en",
            "brand AS brand_name_en",
            "name_en_us AS config_name_en",
            "variant_name AS simple_name_en",
            "coalesce(quantity, 0) AS simple_quantity",
            "bigint(approval <=> 'approved') AS if_simple_active",
            *_PRICE_EXPRS,
            "brand AS merchant_name_en",
        )
    )
