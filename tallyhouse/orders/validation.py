"""Validate order messages against the requirements of the load jobs."""

from pyspark.sql import DataFrame

from tallyhouse.functions.casts import safe_cast_sql
from tallyhouse.sources.documents import parse_bodies, build_string_struct

IS_MESSAGE_FILE = "endswith(file_path, 'json')"

_FLAT_ITEM_IDS = ("id_sales_order_item", "fk_sales_order", "fk_oms_order_item_state")
# One schema covers the required fields of both feeds because their JSON paths do not overlap.
_REQUIRED_FIELDS_SCHEMA = build_string_struct(
    items=f"array<{build_string_struct([*_FLAT_ITEM_IDS, 'sku', 'merchant_id', 'merchant_reference'])}>",
    order=build_string_struct(
        ["id_sales_order"],
        meta=build_string_struct(["idSalesOrder"]),
        items=f"array<{build_string_struct(['productVariantId', 'sku'])}>",
    ),
)


def with_validation_results(messages: DataFrame) -> DataFrame:
    """Add ``verdict`` (the first failed check, or ``ok``) and the total and invalid item counts to each message."""
    merchant = "IF(business_type = 'b2b', item.merchant_reference, item.merchant_id)"
    flat_checks = _findings(
        "document.order.id_sales_order",
        "document.items",
        _FLAT_ITEM_IDS,
        ("item.sku", merchant),
    )
    split_checks = _findings(
        "document.order.meta.idSalesOrder",
        "document.order.items",
        ("productVariantId",),
        ("item.sku",),
    )
    is_parsed = f"{IS_MESSAGE_FILE} AND document IS NOT NULL"
    checked_df = parse_bodies(messages, _REQUIRED_FIELDS_SCHEMA).selectExpr(
        *messages.columns,
        f"inline_outer(array(IF({is_parsed}, IF(feed = 'split', {split_checks}, {flat_checks}), NULL)))",
    )
    verdict_expr = f"""CASE
        WHEN NOT {IS_MESSAGE_FILE} THEN 'wrong_suffix'
        WHEN item_count IS NULL THEN 'unreadable'
        WHEN item_count = 0 THEN 'no_items'
        WHEN NOT has_order_id THEN 'no_order_id'
        WHEN bad_item_count > 0 THEN 'bad_item'
        ELSE 'ok' END"""
    return checked_df.selectExpr(
        *messages.columns, f"{verdict_expr} AS verdict", "item_count", "bad_item_count"
    )


def _findings(
    order_id: str, items: str, id_fields: tuple[str, ...], string_exprs: tuple[str, ...]
) -> str:
    required_exprs = [
        *(safe_cast_sql(f"item.{name}", "bigint") for name in id_fields),
        *string_exprs,
    ]
    is_incomplete = " OR ".join(f"{expr} IS NULL" for expr in required_exprs)
    return f"""named_struct(
        'has_order_id', {safe_cast_sql(order_id, "bigint")} IS NOT NULL,
        'item_count', coalesce(array_size({items}), 0L),
        'bad_item_count', coalesce(array_size(filter({items}, item -> {is_incomplete})), 0L))"""
