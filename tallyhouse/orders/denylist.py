"""Flag orders from denylisted test and fraud accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.casts import safe_cast_sql
from tallyhouse.operators.joins import lookup


def flag_by_reference(
    orders: DataFrame, denylist: DataFrame, reference_expr: str
) -> DataFrame:
    """Set ``is_test`` where ``reference_expr`` is on the tenant's denylist, ignoring case and surrounding spaces."""
    return _flag_denylisted(
        orders,
        denylist,
        f"lower(trim({reference_expr}))",
        "lower(trim(customer_reference))",
    )


def flag_by_customer_id(orders: DataFrame, denylist: DataFrame) -> DataFrame:
    """Set ``is_test`` where ``fk_customer`` is on the tenant's denylist."""
    return _flag_denylisted(
        orders, denylist, "fk_customer", safe_cast_sql("fk_customer", "bigint")
    )


def _flag_denylisted(
    orders: DataFrame, denylist: DataFrame, account_expr: str, denylist_expr: str
) -> DataFrame:
    denylist_keys = denylist.selectExpr(
        "business_type", f"{denylist_expr} AS _account", "true AS _listed"
    ).distinct()
    joined_df = lookup(
        orders.selectExpr("*", f"{account_expr} AS _account"),
        denylist_keys,
        ["business_type", "_account"],
    )
    return joined_df.withColumn("is_test", expr("_listed IS NOT NULL")).drop(
        "_account", "_listed"
    )
