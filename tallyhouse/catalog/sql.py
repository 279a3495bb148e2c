"""DuckDB SQL equivalents of the catalogue queries."""

from tallyhouse.sources.sql import csv_table_sql, sheet

_CURRENT_CATALOG = "(FROM catalog_products QUALIFY inserted_at = max(inserted_at) OVER (PARTITION BY business_type, feed))"

# Catalogue column -> (type, flat feed header, split feed header).
_FEED_COLUMNS = {
    "id_sku_config": ("VARCHAR", "SKU ID", "sku_id"),
    "id_sku_simple": ("VARCHAR", "Concrete SKU", "concrete_sku"),
    "id_category": ("BIGINT", "Category ID", "category_id"),
    "category_name_en": ("VARCHAR", "Category Name", "category_name"),
    "brand_name_en": ("VARCHAR", "Brand Name", "Brand"),
    "config_name_en": ("VARCHAR", "Product Name", "Product Name"),
    "simple_name_en": ("VARCHAR", "Concrete Product Name", "Product Description"),
    "simple_quantity": ("BIGINT", "Available Quantity", "Stock Level"),
    "if_simple_active": ("BIGINT", "Concrete Product Active", "Is-Enabled"),
    "gross_default_price": ("DOUBLE", "Gross Default Price", "List Price"),
    "net_default_price": ("DOUBLE", "Net Default Price", "Variant Price"),
    "merchant_name_en": ("VARCHAR", "Merchant Name", "Merchant Name"),
}
_FLAT = csv_table_sql(
    "feeds/[^/]*/flat.csv",
    **{name: (header, dtype) for name, (dtype, header, _) in _FEED_COLUMNS.items()},
)
_SPLIT = csv_table_sql(
    "feeds/[^/]*/split.csv",
    ";",
    **{name: (header, dtype) for name, (dtype, _, header) in _FEED_COLUMNS.items()},
)

FEED_PRODUCTS = f"""
SELECT 'flat' AS feed, * EXCLUDE (file_path, overlong) FROM {_FLAT} WHERE NOT overlong
UNION
SELECT 'split', * EXCLUDE (file_path, overlong) FROM {_SPLIT} WHERE NOT overlong
"""


def _export_table_sql(name: str, /, *string_cols: str, **numeric_cols: str) -> str:
    columns = {header.replace(".", "_"): (header, "VARCHAR") for header in string_cols}
    return csv_table_sql(
        f"wholesale/[^/]*/{name}.csv",
        **columns,
        **{col: (col, dtype) for col, dtype in numeric_cols.items()},
    )


def _string_agg_sql(expr: str) -> str:
    return f"string_agg({expr}, '|' ORDER BY {expr})"


_PRICES = """coalesce(gross[1], 0) AS simple_price, coalesce(gross[1], 0) AS gross_default_price,
    coalesce(gross[2], 0) AS gross_original_price, coalesce(net[1], 0) AS net_default_price,
    coalesce(net[2], 0) AS net_original_price"""
_OFFERS = _export_table_sql(
    "offers",
    "concrete_sku",
    "category_name",
    "concrete_product_name",
    "merchant_ref",
    concrete_product_active="BIGINT",
    offer_price_net="DOUBLE",
    offer_price_gross="DOUBLE",
)

CATALOG_FROM_OFFERS = f"""
SELECT concrete_sku AS id_sku_simple, split_part(concrete_sku, '-', 1) AS id_sku_config, id_category,
    category_name_en, brand_name_en, names AS config_name_en, names AS simple_name_en, 0::BIGINT AS simple_quantity,
    if_simple_active, {_PRICES}, coalesce(merchants, brand_name_en) AS merchant_name_en
FROM (
    SELECT concrete_sku, {_string_agg_sql("lower(category_name)")} AS id_category,
        {_string_agg_sql("category_name")} AS category_name_en, {_string_agg_sql("attribute_value")} AS brand_name_en,
        {_string_agg_sql("concrete_product_name")} AS names, {_string_agg_sql("merchant_ref")} AS merchants,
        max(concrete_product_active) AS if_simple_active,
        list_sort(list(offer_price_gross)) AS gross, list_sort(list(offer_price_net)) AS net
    FROM {_OFFERS} o LEFT JOIN {_export_table_sql("offer_attributes", "sku", "attribute_name", "attribute_value")} a
        ON attribute_name = 'brand' AND sku = split_part(concrete_sku, '-', 1)
    GROUP BY ALL)
"""

CATALOG_FROM_TABLES = f"""
SELECT p.* EXCLUDE (approval), coalesce(stock, 0)::BIGINT AS simple_quantity,
    (approval IS NOT DISTINCT FROM 'approved')::BIGINT AS if_simple_active, {_PRICES}, brand_name_en AS merchant_name_en
FROM (
    SELECT concrete_sku AS id_sku_simple, max(a.abstract_sku) AS id_sku_config, max(a.category_key) AS id_category,
        max(g.name_en_US) AS category_name_en, max(brand) AS brand_name_en, max(a.name_en_US) AS config_name_en,
        max(c.name_en_US) AS simple_name_en, max(approval_status) AS approval
    FROM {_export_table_sql("product_abstract", "abstract_sku", "category_key", "brand", "name.en_US")} a
    LEFT JOIN {_export_table_sql("product_concrete", "abstract_sku", "concrete_sku", "name.en_US")} c USING (abstract_sku)
    LEFT JOIN {_export_table_sql("product_approval", "sku", "approval_status")} v ON sku = a.abstract_sku
    LEFT JOIN {_export_table_sql("category", "category_key", "name.en_US")} g USING (category_key)
    GROUP BY ALL) p
LEFT JOIN (
    SELECT concrete_sku, sum(quantity) AS stock
    FROM {_export_table_sql("product_stock", "concrete_sku", quantity="BIGINT")} GROUP BY ALL) s ON s.concrete_sku = id_sku_simple
LEFT JOIN (
    SELECT concrete_sku, list_sort(list(value_gross)) AS gross, list_sort(list(value_net)) AS net
    FROM {_export_table_sql("product_price", "concrete_sku", value_net="DOUBLE", value_gross="DOUBLE")} GROUP BY ALL) r
    ON r.concrete_sku = id_sku_simple
"""

PRODUCT_DIMENSION = f"""
SELECT business_type, coalesce(upper(id_sku_simple), 'undefined') AS sku, max(id_category) AS fk_product_category,
    max(merchant_name_en) AS merchant_name_en, max(brand_name_en) AS brand,
    max(if(feed = 'flat', simple_name_en, config_name_en)) AS simple_name_en, max(if_simple_active) AS if_sku_active
FROM {_CURRENT_CATALOG} GROUP BY ALL
"""

CATEGORY_DIMENSION = f"""
SELECT c.business_type, id_category AS id_product_category,
    {_string_agg_sql("coalesce(m.category_l1_name_en, c.category_name_en, 'unassigned')")} AS category_l1_name_en,
    {_string_agg_sql("c.category_name_en")} AS category_name_en,
    max(coalesce(try_cast(base_influencer_commission AS DOUBLE), 0)) AS base_influencer_commission
FROM (SELECT DISTINCT business_type, feed, id_category, category_name_en FROM {_CURRENT_CATALOG}) c
LEFT JOIN (SELECT DISTINCT * FROM {sheet("categories")}) m
    ON m.business_type = c.business_type AND m.id_product_category = id_category::VARCHAR
GROUP BY ALL
"""

WEEKLY_SNAPSHOTS = """
SELECT DISTINCT inserted_at::DATE AS snapshot_date, business_type, feed, id_sku_config, id_sku_simple, id_category,
    category_name_en, brand_name_en, if_simple_active, gross_default_price, net_default_price, merchant_name_en
FROM catalog_products WHERE dayname(inserted_at) = 'Wednesday'
QUALIFY inserted_at = max(inserted_at) OVER (PARTITION BY business_type, feed, inserted_at::DATE)
"""

PRICE_PERIODS = """
WITH loads AS (
    SELECT *, lag(inserted_at) OVER w AS before, lead(inserted_at) OVER w AS after
    FROM (SELECT DISTINCT business_type, feed, inserted_at FROM catalog_products)
    WINDOW w AS (PARTITION BY business_type, feed ORDER BY inserted_at)
), sightings AS (
    SELECT business_type, feed, upper(id_sku_simple) AS sku, inserted_at, before, after,
        max(gross_default_price) AS price, max(if_simple_active) AS active
    FROM catalog_products JOIN loads USING (business_type, feed, inserted_at)
    WHERE id_sku_simple IS NOT NULL GROUP BY ALL
), breaks AS (
    SELECT *, lag((inserted_at, price, active)) OVER (PARTITION BY business_type, feed, sku ORDER BY inserted_at)
        IS DISTINCT FROM (before, price, active) AS opens
    FROM sightings
)
SELECT business_type, feed, sku, min(inserted_at)::TIMESTAMP AS valid_from,
    arg_max_null(after, inserted_at)::TIMESTAMP AS valid_to, price AS gross_default_price, active AS if_simple_active,
    count(*) AS load_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY business_type, feed, sku ORDER BY inserted_at) AS run FROM breaks)
GROUP BY business_type, feed, sku, price, active, run
"""
