"""Models built on catalogue loads. A load is a full catalogue snapshot for one tenant and feed."""

from pyspark.sql import DataFrame

from tallyhouse.functions.casts import safe_cast_sql
from tallyhouse.operators.aggregates import aggregate, concat_sorted_values
from tallyhouse.operators.joins import KeySet, lookup

SOURCE_KEY = ("business_type", "feed")


def get_latest_loads(loads: DataFrame) -> DataFrame:
    """Return the current catalogue: the rows of the latest load for each tenant and feed."""
    return KeySet(aggregate(loads, SOURCE_KEY, inserted_at="max(inserted_at)")).members(
        loads
    )


def product_dimension(catalog: DataFrame) -> DataFrame:
    """Return one row per tenant and upper-cased SKU, taking the maximum value where feeds conflict."""
    return aggregate(
        catalog.selectExpr("*", "coalesce(upper(id_sku_simple), 'undefined') AS sku"),
        ["business_type", "sku"],
        fk_product_category="max(id_category)",
        merchant_name_en="max(merchant_name_en)",
        brand="max(brand_name_en)",
        simple_name_en="max(IF(feed = 'split', config_name_en, simple_name_en))",
        if_sku_active="max(if_simple_active)",
    )


def category_dimension(catalog: DataFrame, category_sheet: DataFrame) -> DataFrame:
    """Return one row per tenant and category with its names from all feeds, top-level category and commission."""
    category_key = ["business_type", "id_product_category"]
    categories = catalog.selectExpr(
        *SOURCE_KEY, "id_category AS id_product_category", "category_name_en"
    ).distinct()
    mapping = (
        category_sheet.drop("row_no")
        .distinct()
        .withColumnRenamed("id_product_category", "id_text")
    )
    categories = categories.selectExpr("*", "string(id_product_category) AS id_text")
    joined = lookup(categories, mapping, ["business_type", "id_text"])
    name_exprs = {
        "category_l1_name_en": "coalesce(category_l1_name_en, category_name_en, 'unassigned')",
        "category_name_en": "category_name_en",
    }
    commission_expr = (
        f"max(coalesce({safe_cast_sql('base_influencer_commission', 'double')}, 0))"
    )
    commissions = aggregate(
        joined, category_key, base_influencer_commission=commission_expr
    )
    return lookup(
        concat_sorted_values(joined, category_key, name_exprs),
        commissions,
        category_key,
        nulls_match=True,
    )


def build_price_history(loads: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: a row per product and run of consecutive loads with the same price and availability.

    A period also ends when the product is missing from a load. Each window partition has at most
    one row per load, even if a product has duplicate rows.
    """
    product_key = [*SOURCE_KEY, "sku"]
    tracked_cols = ["gross_default_price", "if_simple_active"]
    load_window = f"OVER (PARTITION BY {', '.join(SOURCE_KEY)} ORDER BY inserted_at)"
    load_sequence = (
        loads.select(*SOURCE_KEY, "inserted_at")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() {load_window} AS load_no",
            f"lead(inserted_at) {load_window} AS next_load",
        )
    )

    with_sku = loads.where("id_sku_simple IS NOT NULL").selectExpr(
        "*", "upper(id_sku_simple) AS sku"
    )
    snapshots = aggregate(
        with_sku,
        [*product_key, "inserted_at"],
        **{name: f"max({name})" for name in tracked_cols},
    )
    # Gaps and islands: the load number minus the row number per product and state is constant within a period.
    period_expr = f"load_no - row_number() OVER (PARTITION BY {', '.join(product_key + tracked_cols)} ORDER BY load_no)"
    periods = aggregate(
        lookup(
            snapshots, load_sequence, [*SOURCE_KEY, "inserted_at"], "inner"
        ).selectExpr("*", f"{period_expr} AS period"),
        [*product_key, *tracked_cols, "period"],
        valid_from="min(inserted_at)",
        valid_to="max_by(next_load, load_no)",
        load_count="count(*)",
    )
    return periods.select(
        *product_key, "valid_from", "valid_to", *tracked_cols, "load_count"
    )
