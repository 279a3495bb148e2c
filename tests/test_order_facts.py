"""Test the order and item fact tables on small inputs with hand-computed expected results."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import expr

from tallyhouse import Lake, Lookback
from tallyhouse.orders import builds, insights
from tests.support import at, populate_lake, collect_rows, sheet

RUN_AT = at("2025-01-05 12:00")
# Rank by state ID. The rank is the last digit of the ID, except for states that terminate a sale.
RANKS = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 7: 7, 8: 0, 9: -1, 32: 0}
STATUS = [
    row
    for tenant in ("b2c", "b2b")
    for feed in ("Flat", "split")
    for row in sheet(
        "status",
        *((str(i), feed, f"state {i}", str(rank)) for i, rank in RANKS.items()),
        tenant=tenant,
    )
]


def order(order_id, created="2025-01-01", feed="flat", tenant="b2c", **columns):
    key = {"id_sales_order": order_id, "feed": feed, "business_type": tenant}
    return {**key, "created_at": created and at(created), "is_test": False, **columns}


def add_item(lake, header, item_id, states, price=100, **columns):
    """Add a line item and its state history to an order. States are one day apart unless they set ``updated_at``."""
    common_fields = {
        name: header[name] for name in ("feed", "business_type", "created_at")
    }
    common_fields |= {"fk_sales_order": header["id_sales_order"], "item_id": item_id}
    history = [
        {
            **common_fields,
            "quantity": 1,
            "updated_at": header["created_at"] + timedelta(days=day),
        }
        | (state if isinstance(state, dict) else {"state_id": state})
        for day, state in enumerate(states)
    ]
    line_item = {
        **common_fields,
        "price_to_pay_aggregation": price,
        "net_price": price,
        **columns,
    }
    populate_lake(
        lake, shop_order_items=[line_item, line_item], shop_item_states=history
    )


@pytest.fixture(autouse=True)
def status_sheet(lake):
    populate_lake(lake, mapping_sheets=STATUS)


def test_tied_orders_share_rank_and_child_orders_roll_up_to_parent(lake, warehouse):
    populate_lake(
        lake,
        mapping_sheets=sheet("cities", ("old", "Old Town"), ("old", "")),
        shop_orders=[
            order(1, "2024-03-01", fk_customer=7, address3="old"),
            order(2, "2024-03-01", fk_customer=7, address3="Elsewhere"),
            order(3, "2024-03-05", "split", fk_customer=7, order_reference="parent"),
            order(4, "2024-03-05", "split", fk_customer=7, fk_parent_order=3),
            order(5, "2024-03-05", "split", fk_customer=7, fk_parent_order=3),
            order(6, "2024-03-06", "split", fk_customer=7, fk_parent_order=99),
            order(7, "2023-12-31", "split", fk_customer=7, fk_parent_order=3),
            order(8, None),
            order(9, "2024-03-01"),
        ],
    )
    fact = builds.build_order_fact(lake, warehouse)
    columns = (
        "id_sales_order",
        "customer_order_rank",
        "previous_order_date_nk",
        "order_reference",
        "city_name_en",
    )
    assert collect_rows(fact, *columns) == [
        (1, 1, None, None, "Old Town"),
        (2, 1, date(2024, 3, 1), None, "Elsewhere"),
        (3, 3, date(2024, 3, 5), "parent", None),
        (8, 1, None, None, None),
        (9, 2, None, None, None),
    ]


@pytest.mark.parametrize(
    ("consistent", "expected"),
    [(False, (at("2024-02-28 06:00"), 1, 1)), (True, (at("2024-02-28 03:00"), 0, 2))],
)
def test_uses_legacy_time_offsets_unless_consistent_offsets_enabled(
    lake, warehouse, consistent, expected
):
    customer = {"fk_customer": 7, "customer_created_at": at("2024-02-28")}
    populate_lake(
        lake,
        shop_orders=[
            order(1, "2024-03-01", **customer),
            order(2, "2024-03-01 22:00", **customer),
        ],
    )
    order_df = (
        builds.build_order_fact(lake, warehouse, consistent_offsets=consistent)
        .read()
        .where("id_sales_order = 2")
    )
    assert collect_rows(
        order_df,
        "customer_created_date",
        "previous_order_days",
        "customer_conversion_days",
    ) == [expected]


def test_flat_feed_item_lifecycles(lake, warehouse):
    real_order = order(1, "2024-12-01")
    test_order = order(2, is_test=True)
    populate_lake(lake, shop_orders=[real_order, real_order, test_order])
    add_item(lake, real_order, 1, [1, 2, 8])
    add_item(lake, real_order, 2, [1, {"state_id": 5, "updated_at": at("2024-12-22")}])
    add_item(
        lake,
        real_order,
        3,
        [1, {"state_id": 5, "updated_at": at("2024-12-21 23:59")}, 7],
    )
    add_item(lake, real_order, 4, [3, 1, 99, None])
    add_item(lake, real_order, 5, [7, 99])
    add_item(lake, test_order, 6, [1])
    fact = builds.build_item_lifecycles(lake, warehouse, feed="flat", run_at=RUN_AT)
    columns = (
        "item_id",
        "state_id",
        "state_name",
        "days_in_process_num",
        "days_delivery_num",
    )
    assert collect_rows(fact, *columns, "if_cancelled", "if_gross", "if_sold") == [
        (1, 8, "state 8", 2, None, 1, 1, 0),
        (2, 5, "state 5", 21, 21, 0, 1, 1),
        (3, 19, "closed", 20, 20, 0, 1, 1),
        (4, 3, "state 3", 35, None, 0, 1, 0),
    ]


def test_split_items_are_cancelled_by_quantity_with_prorated_discount(lake, warehouse):
    child = order(2, feed="split", fk_parent_order=1)
    orphan = order(3, feed="split", fk_parent_order=99)
    populate_lake(lake, shop_orders=[order(1, feed="split"), child, orphan])
    partial_cancellation = [
        {"state_id": 1, "quantity": 4, "remained_quantity": 4},
        {"state_id": 2, "quantity": 1},
    ]
    add_item(lake, child, 7, partial_cancellation, discount_amount=100)
    add_item(lake, child, 8, [1, {"state_id": 4, "quantity": 0}], discount_amount=100)
    add_item(lake, orphan, 7, partial_cancellation, discount_amount=100)

    fact = builds.build_item_lifecycles(lake, warehouse, feed="split", run_at=RUN_AT)
    assert collect_rows(
        fact,
        "id_sales_order_item",
        "order_reference",
        "state_id",
        "item_discount",
        "if_cancelled",
    ) == [
        ("2000000007", "1", 2, 25.0, 0),
        ("2000000008", "1", 32, 0.0, 1),
    ]
    split_only_items = builds.build_split_only_items(
        lake, warehouse, run_at=RUN_AT, detailed=True
    )
    columns = (
        "fk_sales_order",
        "sku",
        "fk_sales_order_item_state",
        "quantity",
        "item_discount_amount_aggregation",
    )
    assert collect_rows(split_only_items, *columns, "address_country_nk") == [
        (2, "7", 2, 4, 100, -9999),
        (2, "8", 4, None, 100, -9999),
        (3, "7", 2, 4, 100, -9999),
    ]


def test_redeemed_points_are_allocated_across_non_cancelled_items(lake, warehouse):
    headers = [
        order(1, points_redeemed=40),
        order(2, points_redeemed=500),
        order(3, tenant="b2b", points_redeemed=40),
    ]
    populate_lake(lake, shop_orders=headers)
    for header in headers:
        for item_id, (states, price) in enumerate(
            [([1], 100), ([1], 300), ([1, 8], 600), ([1], None)]
        ):
            add_item(lake, header, item_id, states, price)
    fact = builds.build_item_fact(lake, warehouse, run_at=RUN_AT)
    points = [
        row[-1]
        for row in collect_rows(
            fact, "fk_sales_order", "id_sales_order_item", "order_points_redeemed"
        )
    ]
    assert points == [10, 30, 0, None, 0.25, 0.75, 0, None, 0, 0, 0, 0]
    assert len(fact.schema()) == 2 + 40


def test_cohort_share_is_relative_to_order_month_and_retention_to_cohort_size(
    lake, warehouse
):
    purchases = [(1, "2024-01-31 20:59"), (5, "2024-01-10"), (1, "2024-01-31 21:00")]
    purchases += [(customer, "2024-02-10") for customer in (2, 3, 4)]
    for order_id, (customer, created) in enumerate(purchases):
        header = order(
            order_id, created, fk_customer=customer, customer_reference=f"cu-{customer}"
        )
        populate_lake(lake, shop_orders=[header])
        add_item(lake, header, order_id, [2], price=250)
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    fact = builds.build_revenue_cohorts(lake, warehouse, run_at=RUN_AT)
    assert collect_rows(
        fact,
        "cohort_month",
        "order_month",
        "cohort_customers",
        "customers_share",
        "cohort_revenue",
    ) == [
        (january, january, 2, 1.0, 5.0),
        (january, february, 1, 0.25, 2.5),
        (february, february, 4, 1.0, 10.0),
    ]
    retention_df = insights.compute_customer_retention(lake.table("shop_orders"))
    assert collect_rows(retention_df, "cohort_month", "months_since", "retention") == [
        (january, 0, 1.0),
        (january, 1, 0.5),
        (february, 0, 1.0),
    ]


def test_rebuild_overwrites_only_selected_tenant_and_empty_rebuild_keeps_data(
    lake, warehouse
):
    for tenant in ("b2c", "b2b"):
        add_item(lake, order(1, "2024-12-05", tenant=tenant), 1, [1, 99])
        add_item(lake, order(2, "2024-12-04 23:59", tenant=tenant), 2, [2])
    dimension = builds.build_state_dimension(lake, warehouse, run_date=date(2025, 1, 5))
    assert collect_rows(dimension, "business_type", "state_id") == [
        ("b2b", 1),
        ("b2c", 1),
    ]
    for run_date in (date(2025, 1, 4), date(2025, 3, 1)):
        builds.build_state_dimension(
            lake, warehouse, run_date=run_date, tenants=["b2c"]
        )
        assert collect_rows(dimension, "business_type", "state_id") == [
            ("b2b", 1),
            ("b2c", 1),
            ("b2c", 2),
        ]


@pytest.mark.parametrize(
    ("build", "window"),
    [
        (builds.build_item_fact, "order_date_nk >= '2024-11-05'"),
        (builds.build_revenue_cohorts, "order_month >= '2024-11-01'"),
    ],
    ids=["items", "cohorts"],
)
def test_lookback_rebuild_matches_full_build(
    spark, sample_lakes, warehouse, build, window
):
    lake = Lake(spark, str(sample_lakes / "sf0.01"))
    table = build(lake, warehouse, run_at=RUN_AT)
    full_build_rows = collect_rows(table)
    table.replace_where(
        table.read().limit(0), expr(f"{window} AND business_type = 'b2c'")
    )
    assert 0 < table.read().count() < len(full_build_rows)
    build(lake, warehouse, run_at=RUN_AT, tenants=["b2c"], lookback=Lookback(months=2))
    assert collect_rows(table) == full_build_rows


def test_lookback_rebuild_keeps_orders_with_year_old_related_rows(lake, warehouse):
    buyer = {"fk_customer": 7, "customer_reference": "cu-7"}
    parent = order(1, "2024-01-02", "split", order_reference="parent", **buyer)
    flat = order(4, "2025-01-02", **buyer)
    child = order(2, "2025-01-02", "split", fk_parent_order=1)
    sibling = order(3, "2024-06-01", "split", fk_parent_order=1)
    old_header = order(5, "2024-01-02", **buyer)
    populate_lake(lake, shop_orders=[parent, child, sibling, flat, old_header])
    add_item(lake, child, 1, [1, 2])
    add_item(lake, sibling, 1, [1, 2])
    add_item(lake, flat, 1, [1, {"state_id": 4, "created_at": at("2024-01-02")}])
    add_item(lake, old_header, 1, [2], created_at=at("2025-01-02"))
    for build in (
        partial(builds.build_revenue_cohorts, include_split=True),
        builds.build_item_fact,
    ):
        full_build_rows = collect_rows(build(lake, warehouse, run_at=RUN_AT))
        table = build(lake, warehouse, run_at=RUN_AT, lookback=Lookback(days=7))
        assert collect_rows(table) == full_build_rows
    recent_rows = collect_rows(
        table.read(date(2025, 1, 1)), "fk_sales_order", "order_reference", "if_sold"
    )
    assert recent_rows == [(2, "parent", 0), (4, None, 1), (5, None, 0)]
