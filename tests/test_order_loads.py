"""Test order loading and recovery. All messages and dumps, including the malformed ones, are synthetic."""

from datetime import date

import pytest

from tallyhouse import Lake
from tallyhouse.orders import builds, loads, recovery, tables
from tallyhouse.plans.runs import item_run, order_run
from tests.support import (
    at,
    list_data_files,
    make_file_row,
    populate_lake,
    make_message,
    collect_rows,
    sheet,
    stopping_before_write_to,
)

RUN_AT = at("2025-01-05 12:00")


def make_flat_body(
    order_id,
    state=1,
    process=4,
    event="",
    updated="2025-01-01 10:00:00",
    item=None,
    **sections,
):
    line_item = {
        "id_sales_order_item": f"{order_id}0",
        "fk_sales_order": order_id,
        "fk_oms_order_process": process,
        "fk_oms_order_item_state": state,
        "sku": "P-1",
        "merchant_id": "by id",
        "merchant_reference": "by reference",
        "created_at": "2025-01-01 10:00:00",
        "updated_at": updated,
        **(item or {}),
    }
    header = {
        "id_sales_order": order_id,
        "is_test": True,
        "created_at": "2025-01-01 10:00:00",
    }
    return {"eventName": event, "order": header, "items": [line_item], **sections}


def make_split_body(
    order_id, state="PaymentSettled", parent=None, discounts=(), **sections
):
    meta = {
        "state": state,
        "idSalesOrder": order_id,
        "aggregateOrderId": parent,
        "createdAt": "2025-01-01T13:00+03:00",
    }
    item = {
        "sku": "P-1",
        "productVariantId": "7",
        "quantity": 1,
        "discounts": list(discounts),
    }
    return {"order": {"meta": meta, "items": [item], **sections}}


def make_split_message(path, modified_at, body):
    return make_message(path, modified_at, body, feed="split")


def test_flat_feed_loads_orders_only_from_new_order_messages(lake, warehouse):
    detailed_body = make_flat_body(
        1,
        customer={"customer_reference": " CU-1 "},
        order_totals=[{"grandTotal": "500"}, {"grand_total": 9}],
        shipping_address="",
        discounts=["B", "A"],
        loyalty={"redeemedPoints": 40},
    )
    populate_lake(
        lake,
        mapping_sheets=sheet("denylist", ("cu-1",), ("Cu-1 ",)),
        order_messages=[
            make_message("1.json", "2025-01-02", detailed_body),
            make_message("1 again.json", "2025-01-03", detailed_body),
            make_message(
                "2.json",
                "2025-01-02",
                make_flat_body(2, process=2, state=5, discounts=[]),
            ),
            make_message("changed.json", "2025-01-02", make_flat_body(3, state=6)),
            make_message(
                "retail place.json", "2025-01-02", make_flat_body(4, event="place")
            ),
            make_message(
                "5.json",
                "2025-01-02",
                make_flat_body(5, event="place", state=9, discounts=["X"]),
                tenant="b2b",
            ),
            make_message("cut.json", "2025-01-02", '{"eventName": "", "order": {'),
            make_message("6.json.tmp", "2025-01-04", make_flat_body(6)),
        ],
    )
    orders, items, states = loads.load_order_feed(
        lake, warehouse, feed="flat", run_at=RUN_AT
    )
    columns = (
        "id_sales_order",
        "grand_total",
        "cart_note",
        "points_redeemed",
        "is_test",
        "inserted_at",
    )
    assert collect_rows(orders, *columns) == [
        (1, 500.0, "B|A", 40.0, True, at("2025-01-03")),
        (2, None, "", None, False, at("2025-01-03")),
        (5, None, None, None, False, at("2025-01-02")),
    ]
    assert collect_rows(items, "fk_sales_order", "merchant_id") == [
        (1, "by id"),
        (2, "by id"),
        (5, "by reference"),
    ]
    assert collect_rows(states, "item_id", "state_id") == [
        (10, 1),
        (20, 5),
        (30, 6),
        (40, 1),
        (50, 9),
    ]
    assert collect_rows(
        warehouse.table(tables.UNREADABLE_MESSAGES["flat"]), "file_path"
    ) == [("cut.json",)]


def test_states_are_deduplicated_against_last_62_days(lake, warehouse):
    def make_state(item_id, created_at):
        key = {
            "feed": "flat",
            "business_type": "b2c",
            "item_id": item_id,
            "state_id": 1,
        }
        return {**key, "created_at": created_at and at(created_at)}

    bodies = [
        make_flat_body(1),
        make_flat_body(2),
        make_flat_body(3),
        make_flat_body(3, updated="2025-01-02"),
        make_flat_body(3, updated=None),
    ]
    populate_lake(
        lake,
        shop_item_states=[
            make_state(10, "2024-11-04 12:00"),
            make_state(20, "2024-11-04 11:59"),
            make_state(30, None),
        ],
        order_messages=[
            *(
                make_message(f"{index}.json", "2025-01-02", body)
                for index, body in enumerate(bodies)
            ),
            make_message("no state.json", "2025-01-02", make_flat_body(4, state=None)),
        ],
    )
    (states,) = loads.load_order_feed(
        lake, warehouse, feed="flat", run_at=RUN_AT, parts=["states"]
    )
    loads.load_order_feed(
        lake,
        warehouse,
        feed="flat",
        run_at=RUN_AT,
        parts=["states"],
        replay_date=date(2025, 1, 1),
    )
    assert collect_rows(states, "item_id", "updated_at") == [
        (20, at("2025-01-01 10:00")),
        (30, at("2025-01-02")),
    ]
    assert collect_rows(warehouse.table(tables.REJECTED_STATES), "file_path") == [
        ("no state.json",)
    ]


def test_split_feed_loads_orders_items_and_states(lake, warehouse):
    discounts = [
        {"amount": -5, "adjustmentSource": "A"},
        {"amount": "-2", "adjustmentSource": ""},
    ] * 2
    billing = {"billingAddress": {"city": "Billed"}}
    customer = {
        "user": {"createdAt": "2024-01-01T00:00:00Z"},
        "customFields": {"customerReference": "cu-1"},
    }
    populate_lake(
        lake,
        mapping_sheets=sheet("denylist", ("undefined",))
        + sheet(
            "status",
            ("20", "split", "PaymentSettled"),
            ("1", "flat", "Lost"),
            ("21", "split", "Packed"),
        )
        + sheet("status", ("22", "split", "Packed"), tenant="b2b"),
        order_messages=[
            make_split_message(
                "1.json",
                "2025-01-02",
                make_split_body(1, discounts=discounts, shippingAddress={}, **billing),
            ),
            make_split_message(
                "2.json",
                "2025-01-02",
                make_split_body(
                    2, customer=customer, shippingAddress={"x": 1}, **billing
                ),
            ),
            make_split_message(
                "3.json", "2025-01-02", make_split_body(3, state="Packed")
            ),
            make_split_message(
                "4.json", "2025-01-02", make_split_body(4, state="Lost")
            ),
        ],
    )
    orders, items, states = loads.load_order_feed(
        lake, warehouse, feed="split", run_at=RUN_AT
    )
    assert collect_rows(
        orders,
        "id_sales_order",
        "created_at",
        "city_name",
        "customer_created_at",
        "is_test",
    ) == [
        (1, at("2025-01-01 10:00"), "Billed", None, True),
        (2, at("2025-01-01 10:00"), None, at("2024-01-01"), False),
    ]
    assert collect_rows(
        items, "fk_sales_order", "discount_amount", "discount_type"
    ) == [(1, -14, "A|A"), (2, 0, "")]
    assert collect_rows(states, "fk_sales_order", "state_id") == [
        (1, 20),
        (2, 20),
        (3, 21),
        (3, 22),
        (4, None),
    ]


@pytest.mark.parametrize(
    "stop_at", ["split_order_items", "marks_split_orders_items_states"]
)
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    lake, warehouse, stop_at
):
    populate_lake(
        lake,
        order_messages=[make_split_message("1.json", "2025-01-02", make_split_body(1))],
    )
    with stopping_before_write_to(stop_at):
        loads.load_order_feed(lake, warehouse, feed="split", run_at=RUN_AT)
    populate_lake(
        lake,
        order_messages=[make_split_message("2.json", "2025-01-03", make_split_body(2))],
    )
    orders, items, states = loads.load_order_feed(
        lake, warehouse, feed="split", run_at=RUN_AT
    )
    assert collect_rows(orders, "id_sales_order") == [(1,), (2,)]
    assert (
        collect_rows(items, "fk_sales_order")
        == collect_rows(states, "fk_sales_order")
        == [(1,), (2,)]
    )

    files_before_rerun = list_data_files(warehouse.root)
    loads.load_order_feed(lake, warehouse, feed="split", run_at=RUN_AT)
    assert list_data_files(warehouse.root) == files_before_rerun


def test_replay_in_replace_mode_preserves_other_tenants(lake, warehouse):
    populate_lake(
        lake,
        order_messages=[
            make_split_message(
                "2025/1/2/split/b2c/1.json", "2025-01-02", make_split_body(1)
            ),
            make_split_message(
                "2025/01/04/split/b2c/2.json", "2025-01-04", make_split_body(2)
            ),
            make_split_message(
                "2025/01/02/split/b2c/late.json", "2025-01-04", make_split_body(3)
            ),
            make_message(
                "2025/1/2/split/b2b/4.json",
                "2025-01-02",
                make_split_body(4),
                "split",
                "b2b",
            ),
        ],
    )
    loads.load_order_feed(
        lake, warehouse, feed="split", run_at=RUN_AT, parts=["orders"]
    )
    replay_options = {
        "mode": "replace",
        "replay_date": date(2025, 1, 3),
        "tenants": ["b2c"],
    }
    (orders,) = loads.load_order_feed(
        lake, warehouse, feed="split", run_at=RUN_AT, parts=["orders"], **replay_options
    )
    assert collect_rows(orders, "business_type", "id_sales_order") == [
        ("b2b", 4),
        ("b2c", 2),
        ("b2c", 3),
    ]


def test_order_run_resumes_from_history_and_recovers_from_failure_before_fact_write(
    lake, warehouse
):
    existing = {
        "feed": "split",
        "business_type": "b2c",
        "created_at": at("2025-01-01"),
        "inserted_at": at("2025-01-02"),
    }
    populate_lake(
        lake,
        shop_orders=[
            {**existing, "id_sales_order": 1},
            {**existing, "id_sales_order": 4, "fk_parent_order": 3},
        ],
        order_messages=[
            make_split_message(
                "loaded before.json", "2025-01-02", make_split_body(9, parent=1)
            ),
            make_split_message(
                "new child.json", "2025-01-03", make_split_body(2, parent=1)
            ),
            make_split_message("new parent.json", "2025-01-03", make_split_body(3)),
        ],
    )
    with stopping_before_write_to("fact_orders"):
        order_run(lake, warehouse, run_at=RUN_AT)
    *_, fact = order_run(lake, warehouse, run_at=RUN_AT)
    assert collect_rows(fact, "id_sales_order", "customer_order_rank") == [
        (1, 2),
        (3, 1),
    ]


def test_validation_reports_first_failed_check_per_message(lake, warehouse):
    cases = {
        "a.tmp": (make_flat_body(1), "wrong_suffix", None, None),
        "b.json": ("<html>", "unreadable", None, None),
        "c.json": ({"order": {}, "items": []}, "no_items", 0, 0),
        "d.json": (make_flat_body("x"), "no_order_id", 1, 1),
        "e.json": (make_flat_body(1, item={"merchant_id": None}), "bad_item", 1, 1),
        "f.json": (make_flat_body("1", item={"sku": ""}), "ok", 1, 0),
    }
    populate_lake(
        lake,
        order_messages=[
            make_message(path, "2025-01-02", body) for path, (body, *_) in cases.items()
        ],
    )
    validation_results, quarantine = loads.validate_messages(lake, warehouse)
    actual = collect_rows(
        validation_results, "file_path", "verdict", "item_count", "bad_item_count"
    )
    assert actual == [(path, *expected) for path, (_, *expected) in cases.items()]
    quarantined_rows = collect_rows(quarantine, "verdict", "body")
    assert len(quarantined_rows) == 5 and ("unreadable", "<html>") in quarantined_rows


def test_backfill_loads_id_range_and_overwrites_it_on_rerun(lake, warehouse):
    exports = {
        "0/sales_order": "id_sales_order,is_test\n1,1\n2,true\n3,0",
        "0/order_totals": "id_sales_order_totals,fk_sales_order\n10,1\n11,1",
        "1/expense": "fk_sales_order,id_sales_expense\n1,20\n1,21\n,22",
        "1/order_item": "id_sales_order_item,fk_sales_order,sku,merchant_reference,created_at\n5,2,P,M,2023-01-01\n6,3",
        "0/state_history": "fk_sales_order_item,fk_oms_order_item_state,created_at\n5,4,2023-01-09\n6,4,",
    }
    populate_lake(
        lake,
        landing_files=[
            make_file_row(f"shopdb/{name}.csv", text) for name, text in exports.items()
        ],
    )
    recovery.backfill_orders(lake, warehouse, first_id=1, last_id=2)
    orders, items, states = recovery.backfill_orders(
        lake, warehouse, first_id=2, last_id=2
    )
    assert collect_rows(
        orders, "id_sales_order", "is_test", "id_sales_order_totals", "id_sales_expense"
    ) == [
        *((1, True, totals, expense) for totals in (10, 11) for expense in (20, 21)),
        (2, False, None, None),
    ]
    assert collect_rows(items, "fk_sku_simple", "merchant_id") == [("P", "M")]
    assert collect_rows(states, "item_id", "created_at", "updated_at") == [
        (5, at("2023-01-01"), at("2023-01-09"))
    ]


def test_restore_dumps_casts_columns_without_dropping_records(lake, warehouse):
    order_dump = "id_sales_order,fk_customer,is_test,created_at\n1,25.0,0,0000-00-00 00:00:00\nNULL,n/a,1,2022-04-06"
    populate_lake(
        lake,
        mapping_sheets=sheet("denylist", ("a", "25"), ("b", "25.0"), ("c", "none")),
        landing_files=[
            make_file_row("dumps/0/b2c_orders.csv", order_dump),
            make_file_row("dumps/0/b2b_orders.csv", "fk_customer\n25"),
            make_file_row(
                "dumps/0/b2c_order_items.csv",
                "id_sales_order_item,is_quantity_splittable\n1,1\n2,true",
            ),
            make_file_row(
                "dumps/0/b2c_item_states.csv", "id_sales_order_item_state\n4"
            ),
        ],
    )
    orders, items, states = recovery.restore_dumps(lake, warehouse, run_at=RUN_AT)
    assert collect_rows(
        orders, "business_type", "id_sales_order", "is_test", "created_at"
    ) == [
        ("b2b", None, False, None),
        ("b2c", None, False, at("2022-04-06")),
        ("b2c", 1, True, None),
    ]
    assert collect_rows(items, "id_sales_order_item", "is_quantity_splittable") == [
        (1, True),
        (2, False),
    ]
    assert collect_rows(states, "id_sales_order_item_state", "inserted_at") == [
        (4, RUN_AT)
    ]


def test_item_run_matches_full_build_after_failure_before_fact_write(
    spark, sample_lakes, warehouse
):
    lake = Lake(spark, str(sample_lakes / "sf0.001"))
    initial_rows = collect_rows(builds.update_item_fact(lake, warehouse, run_at=RUN_AT))
    with stopping_before_write_to(tables.FACT_ITEMS.name):
        item_run(lake, warehouse, run_at=RUN_AT)
    updated_rows = collect_rows(item_run(lake, warehouse, run_at=RUN_AT)[-1])
    assert (
        initial_rows
        != updated_rows
        == collect_rows(builds.build_item_fact(lake, warehouse, run_at=RUN_AT))
    )
