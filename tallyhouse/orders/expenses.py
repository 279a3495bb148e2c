"""Order-level expenses, such as shipping charges."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import to_local_month
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.cleaning import union_with_schema
from tallyhouse.orders import tables
from tallyhouse.sinks.warehouse import Warehouse

AMOUNT_COLUMNS = (
    "gross_price",
    "net_price",
    "price",
    "discount_amount_aggregation",
    "price_to_pay_aggregation",
    "refundable_amount",
    "tax_amount",
)
# Maps each origin to its order table, expense ID column and the prefix of its other expense columns.
_EXPENSE_SOURCES = {
    "message": (tables.FLAT_ORDERS, "fk_sales_expense", "shipping_"),
    "backfill": (tables.BACKFILLED_ORDERS, "id_sales_expense", "expense_"),
}
_EXPENSE_SCHEMA = f"""origin string, business_type string, expense_id bigint, created_at timestamp, currency_iso_code string,
    name string, {", ".join(f"{amount} double" for amount in AMOUNT_COLUMNS)}"""


def read_expenses(warehouse: Warehouse) -> DataFrame:
    """Read expenses from flat-feed and backfilled orders, including duplicates."""
    source_dfs = (
        warehouse.table(spec)
        .read()
        .withColumnsRenamed(
            {
                id_col: "expense_id",
                **{prefix + name: name for name in ("name", *AMOUNT_COLUMNS)},
            }
        )
        .selectExpr("*", f"'{origin}' AS origin")
        for origin, (spec, id_col, prefix) in _EXPENSE_SOURCES.items()
        if warehouse.table(spec).exists()
    )
    return union_with_schema(warehouse.spark, _EXPENSE_SCHEMA, source_dfs).where(
        "expense_id IS NOT NULL"
    )


def compute_monthly_charges(expenses: DataFrame) -> DataFrame:
    """Aggregate expense counts and amounts by origin, tenant, local month, currency and name.

    Expenses are deduplicated first, taking the maximum of each column.
    """
    key = ["origin", "business_type", "expense_id"]
    deduped_df = aggregate(
        expenses,
        key,
        **{name: f"max({name})" for name in expenses.columns if name not in key},
    )
    return aggregate(
        deduped_df.withColumn(
            "order_month", to_local_month("created_at")
        ).withColumnRenamed("name", "expense_name"),
        ["origin", "business_type", "order_month", "currency_iso_code", "expense_name"],
        expense_count="count(*)",
        **{amount: f"sum({amount})" for amount in AMOUNT_COLUMNS},
    )
