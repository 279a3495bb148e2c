"""Integrity checks on order headers, lines and states that explain why orders are missing from the fact tables."""

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import union_by_name
from tallyhouse.orders.shop import ITEM_KEY, ORDER_KEY, Shop

# Maps each check name to its failure condition on the per-order counts.
INTEGRITY_CHECKS = {
    "no_header": "header_rows = 0",
    "repeated_header": "header_rows > 1",
    "no_lines": "line_count = 0",
    "lines_without_states": "lines_without_states > 0 AND child_rows = 0",
    "states_without_line": "items_without_line > 0",
}


def find_invalid_orders(shop: Shop) -> DataFrame:
    """Return orders that fail an integrity check, with their ``faults`` and the underlying counts.

    Every order referenced by any row is checked. A parent order's lines need no states, because
    those are recorded on its children. The tables are unioned and aggregated rather than joined,
    so large orders cause no fan-out.
    """
    lines_and_states = shop.items.selectExpr(*ITEM_KEY, "true AS is_line").union(
        shop.states.selectExpr(*ITEM_KEY, "false")
    )
    item_flags = aggregate(
        lines_and_states,
        ITEM_KEY,
        has_line="bool_or(is_line)",
        has_state="bool_or(NOT is_line)",
    )
    order_refs = shop.orders.selectExpr(
        "business_type",
        "feed",
        "stack(2, id_sales_order, true, fk_parent_order, false) AS (fk_sales_order, is_own)",
    )
    counts = aggregate(
        union_by_name([item_flags, order_refs.where("fk_sales_order IS NOT NULL")]),
        ORDER_KEY,
        header_rows="count_if(is_own)",
        child_rows="count_if(NOT is_own)",
        line_count="count_if(has_line)",
        lines_without_states="count_if(NOT has_state)",
        items_without_line="count_if(NOT has_line)",
    )
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in INTEGRITY_CHECKS.items()
    )
    return counts.selectExpr("*", f"concat_ws(',', {checks_sql}) AS faults").where(
        "faults <> ''"
    )
