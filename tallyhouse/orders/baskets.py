"""Market basket analysis of products that customers buy together."""

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.orders.shop import ORDER_KEY, Shop
from tallyhouse.session import materialize

MIN_BASKETS = 2


def compute_product_pairs(shop: Shop, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Compute support, confidence and lift per tenant for product pairs in at least ``min_baskets`` baskets.

    A basket is a non-test order without a parent, so a split purchase counts once. Products below the
    threshold are pruned before pairs are generated. Baskets are never pruned, regardless of size.
    """
    orders = shop.orders.where("NOT is_test AND fk_parent_order IS NULL")
    line_items = shop.items.where("sku IS NOT NULL").selectExpr(
        *ORDER_KEY, "upper(sku) AS sku"
    )
    baskets = (
        orders.withColumnRenamed("id_sales_order", "fk_sales_order")
        .select(*ORDER_KEY)
        .distinct()
    )
    basket_items = materialize(
        lookup(line_items.distinct(), baskets, ORDER_KEY, "left_semi")
    )

    frequent_skus = aggregate(
        basket_items, ["business_type", "sku"], baskets="count(*)"
    ).where(f"baskets >= {min_baskets}")
    frequent_items = lookup(
        basket_items, frequent_skus, ["business_type", "sku"], "inner"
    )
    items_a, items_b = (
        frequent_items.withColumnsRenamed(
            {"sku": f"sku_{suffix}", "baskets": f"baskets_{suffix}"}
        )
        for suffix in "ab"
    )
    pair_key = ["business_type", "sku_a", "sku_b"]
    cooccurrences = lookup(items_a, items_b, ORDER_KEY, "inner").where("sku_a < sku_b")
    pair_counts = aggregate(
        cooccurrences, [*pair_key, "baskets_a", "baskets_b"], pair_baskets="count(*)"
    )
    totals = aggregate(
        basket_items,
        ["business_type"],
        all_baskets="count(DISTINCT feed, fk_sales_order)",
    )
    return lookup(
        pair_counts.where(f"pair_baskets >= {min_baskets}"), totals, ["business_type"]
    ).selectExpr(
        *pair_key,
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        "pair_baskets / all_baskets AS support",
        "pair_baskets / baskets_a AS confidence_a",
        "pair_baskets / baskets_b AS confidence_b",
        "confidence_a * all_baskets / baskets_b AS lift",
    )
