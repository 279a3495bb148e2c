"""Compare the order and catalog models with their reference SQL on synthetic rows with ties, nulls and conflicts.

The Spark plans pre-aggregate each table before joining, whereas the SQL joins first. Sampling every
column from a small set of values exposes cases where the two approaches give different results.
"""

import random

import pytest

from tallyhouse.catalog import queries as catalog
from tallyhouse.orders import queries as orders
from tests.support import assert_same_rows, at, connect_duckdb, populate_lake, sheet
from tests.test_queries_against_sql import REFERENCE_SQL

# Timestamps on either side of the cutover dates at which the model logic changes.
TIMES = [
    None,
    *map(
        at,
        [
            "2023-12-31 23:00",
            "2024-01-01",
            "2024-11-04 22:00",
            "2024-11-05",
            "2024-11-30 22:30",
        ],
    ),
]
TIMES += map(at, ["2024-12-05", "2024-12-21 23:59", "2024-12-22"])
AMOUNTS = [None, 0, 150, 4_000]
QUANTITIES = [None, -1, 0, 1, 1, 2, 3]
NAMES = [None, "", "a", "A", " a", "b"]
SOURCE = {"feed": ["flat", "split"], "business_type": ["b2c", "b2b"]}
ITEM = {**SOURCE, "fk_sales_order": range(40), "item_id": [1, 2], "created_at": TIMES}
COLUMN_VALUES = {
    "shop_orders": {
        **SOURCE,
        **dict.fromkeys(
            [
                "order_reference",
                "customer_reference",
                "address2",
                "address3",
                "city_name",
            ],
            NAMES,
        ),
        **dict.fromkeys(["created_at", "customer_created_at"], TIMES),
        **dict.fromkeys(
            ["points_redeemed", "order_expense_total", "order_exchange_rate"], AMOUNTS
        ),
        "id_sales_order": range(40),
        "fk_parent_order": [None] * 15 + list(range(45)),
        "fk_customer": [None, *range(25)],
        "is_test": [None, True] + [False] * 12,
    },
    "shop_order_items": {
        **ITEM,
        **dict.fromkeys(["sku", "merchant_id", "discount_type"], NAMES),
        **dict.fromkeys(
            [
                "price",
                "gross_price",
                "net_price",
                "price_to_pay_aggregation",
                "discount_amount",
            ],
            AMOUNTS,
        ),
    },
    "shop_item_states": {
        **ITEM,
        **dict.fromkeys(["quantity", "remained_quantity"], QUANTITIES),
        "state_id": [None, 32, 99, *range(9)],
        "updated_at": TIMES,
    },
    "catalog_products": {
        **SOURCE,
        **dict.fromkeys(
            ["id_sku_simple", "category_name_en", "brand_name_en", "merchant_name_en"],
            NAMES,
        ),
        "id_category": [None, 1, 2],
        "gross_default_price": AMOUNTS,
        "inserted_at": TIMES[1:],
    },
}
STATES = [
    (str(state), feed, f"s{state}", str(state - 1))
    for state in range(8)
    for feed in ("flat", "Split")
]
STATES += [
    ("32", "split", "emptied", "0"),
    ("3", "flat", "twice", "10"),
    ("8", "flat", "unranked", ""),
]
MODELS = [
    orders.fact_orders,
    orders.fact_items,
    orders.fact_items_split_only,
    orders.fact_revenue_cohorts,
    orders.merchant_fulfilment,
    orders.order_integrity_faults,
    catalog.dim_product_categories,
    catalog.catalog_price_history,
]


@pytest.mark.parametrize("query", MODELS, ids=lambda query: query.__name__)
def test_model_matches_reference_sql_on_conflicting_rows(spark, lake, query):
    rng = random.Random(1)
    for table, columns in COLUMN_VALUES.items():
        populate_lake(
            lake,
            **{
                table: [
                    {name: rng.choice(values) for name, values in columns.items()}
                    for _ in range(500)
                ]
            },
        )
    for tenant in SOURCE["business_type"]:
        mappings = [
            sheet(name, ("a", "x"), ("a", "y"), ("b", ""), tenant=tenant)
            for name in ("cities", "customers")
        ]
        categories = sheet(
            "categories", ("1", "x", "0.5"), ("1", "y", "no"), tenant=tenant
        )
        populate_lake(
            lake,
            mapping_sheets=sum(
                mappings, categories + sheet("status", *STATES, tenant=tenant)
            ),
        )
    expected = connect_duckdb(lake.root).sql(REFERENCE_SQL[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, lake.root).toArrow(), expected)
