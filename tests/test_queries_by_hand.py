"""Test built-in queries on small synthetic lakes against hand-computed expected rows."""

from datetime import date

import pytest

from tallyhouse.backoffice import queries as backoffice
from tallyhouse.crm import queries as crm
from tallyhouse.crm.history import track_fields
from tallyhouse.marketing import queries as marketing
from tallyhouse.orders import queries as orders
from tallyhouse.plans import queries as plans
from tallyhouse.realestate import queries as realestate
from tallyhouse.web import jobs as web_jobs
from tallyhouse.web import queries as web
from tests.support import (
    at,
    make_crm_version,
    make_file_row,
    populate_lake,
    make_gzip,
    make_message,
    make_api_page,
    collect_rows,
    sheet,
    make_web_event,
)
from tests.test_order_facts import STATUS, add_item, order
from tests.test_order_loads import make_flat_body, make_split_body
from tests.test_realestate import make_listing_snapshot

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
UNDEFINED = "undefined"
PAID = {
    "platform": "WEB",
    "traffic_source": {"name": "sale", "medium": "cpc", "source": "search"},
}
PAID_TRAFFIC = ("WEB", "sale", UNDEFINED, UNDEFINED, "cpc", "search", UNDEFINED)
NO_TRAFFIC = (UNDEFINED,) * 7
VISITS = [
    make_web_event(
        "view", "2024-12-31 21:00", "u", ga_session_id=1, page_location="/EN/shop"
    )
    | PAID,
    make_web_event(
        "view", "2025-01-01 10:00", "u", ga_session_id="1", page_location="/en/shop/2"
    )
    | PAID,
    make_web_event("view", "2025-01-02", "u", ga_session_id=2, page_location="/About")
    | PAID,
    make_web_event("view", "2024-12-31 20:59", None),
]


@pytest.fixture
def run(lake):
    """Return a helper that adds rows to the lake's tables, runs a query and collects the result."""

    def populate_and_run(query, *columns, **tables):
        populate_lake(lake, **tables)
        return collect_rows(query(lake.spark, lake.root), *columns)

    return populate_and_run


def make_registry_page(api, *records):
    """Build a registry API page of flats in one area from (amount, square metres, extra fields) tuples."""
    defaults = {
        "INSTANCE_DATE": "2025-01-01",
        "REGISTRATION_DATE": "2025-01-01",
        "AREA_EN": " North",
    }
    defaults |= {
        "TRANSACTION_NUMBER": "1",
        "CONTRACT_NUMBER": "1",
        "PROP_TYPE_EN": "Unit",
        "GROUP_EN": "Sales",
    }
    result = [
        defaults
        | {"TRANS_VALUE": amount, "ANNUAL_AMOUNT": amount, "ACTUAL_AREA": size}
        | overrides
        for amount, size, overrides in records
    ]
    return make_api_page(
        api,
        "2025-01-02",
        {"response": {"result": result}},
        date_from=JANUARY,
        date_to=JANUARY,
    )


def test_channel_funnels_count_events_for_each_mapped_channel(run):
    channels = sheet(
        "channels",
        *(("search", "cpc", "sale", name, "Winter") for name in ("Ads", "Ads", "Paid")),
    )
    channels += sheet(
        "channels", (UNDEFINED, UNDEFINED, UNDEFINED, "Other tenant"), tenant="b2b"
    )
    assert run(
        web.funnel_daily_channels, web_events=VISITS, mapping_sheets=channels
    ) == [
        (date(2024, 12, 31), "view", *NO_TRAFFIC, None, None, 0, 0, 0, 0),
        (JANUARY, "view", *PAID_TRAFFIC, "Ads", "Winter", 2, 1, 2, 1),
        (JANUARY, "view", *PAID_TRAFFIC, "Paid", "Winter", 2, 1, 2, 1),
        (date(2025, 1, 2), "view", *PAID_TRAFFIC, "Ads", "Winter", 1, 1, 1, 1),
        (date(2025, 1, 2), "view", *PAID_TRAFFIC, "Paid", "Winter", 1, 1, 1, 1),
    ]
    assert run(web.funnel_monthly_channels) == [
        (DECEMBER, "view", *NO_TRAFFIC, None, None, 0, 0, 0, 0),
        (JANUARY, "view", *PAID_TRAFFIC, "Ads", "Winter", 3, 1, 3, 2),
        (JANUARY, "view", *PAID_TRAFFIC, "Paid", "Winter", 3, 1, 3, 2),
    ]


def test_page_traffic_by_source_lists_ungrouped_pages_only_at_monthly_grain(run):
    assert run(
        web.page_traffic_daily_extended,
        web_events=VISITS,
        mapping_sheets=sheet("page_groups", ("Shop",)),
    ) == [
        (date(2024, 12, 31), "view", *NO_TRAFFIC, "other", 0, 0, 0, 0),
        (JANUARY, "view", *PAID_TRAFFIC, "shop", 2, 1, 2, 1),
        (date(2025, 1, 2), "view", *PAID_TRAFFIC, "other", 1, 1, 1, 1),
    ]
    assert run(web.page_traffic_monthly_extended) == [
        (DECEMBER, "view", *NO_TRAFFIC, None, None, 0, 0, 0, 0),
        (
            JANUARY,
            "view",
            *PAID_TRAFFIC,
            "other - /about",
            "other - /about",
            1,
            1,
            1,
            1,
        ),
        (JANUARY, "view", *PAID_TRAFFIC, "shop", "shop", 2, 1, 2, 1),
    ]


def test_sessions_are_scoped_by_user_and_use_first_page_as_landing_page(run):
    events = [
        make_web_event("start", "2025-01-01 10:00", "u", ga_session_id=1) | PAID,
        make_web_event(
            "add_to_cart", "2025-01-01 10:01", "u", ga_session_id=1, page_location="/z"
        ),
        make_web_event(
            "view", "2025-01-01 10:02", "u", ga_session_id=1, page_location="/a"
        ),
        make_web_event("purchase", "2025-01-01 10:03", "v", ga_session_id=1),
        make_web_event("purchase", "2025-01-01 10:04", "u"),
    ]
    assert run(web.web_sessions, web_events=events) == [
        (
            "u",
            "1",
            JANUARY,
            at("2025-01-01 10:00"),
            120,
            "WEB",
            "search",
            "cpc",
            "/z",
            True,
            False,
        ),
        (
            "v",
            "1",
            JANUARY,
            at("2025-01-01 10:03"),
            0,
            None,
            None,
            None,
            None,
            False,
            True,
        ),
    ]


def test_item_funnel_counts_item_entries_per_step(run):
    def make_item_event(name, user, *items):
        return make_web_event(name, "2025-01-01", user) | {"items": list(items)}

    purchased_items = [{"item_id": "P", "price": 2.5, "quantity": 4}, {"price": 9.0}]
    events = [
        make_item_event("view_item", user, {"item_id": "p"})
        for user in ("u", "u", "v", None)
    ]
    events += [
        make_item_event("add_to_cart", "u", purchased_items[0]),
        make_item_event("purchase", "u", *purchased_items),
        make_item_event("scroll", "u", *purchased_items),
    ]
    assert run(web.web_item_funnel, web_events=events) == [
        (JANUARY, "P", 4, 1, 0, 1, 2, 4, 10.0),
        (JANUARY, UNDEFINED, 0, 0, 0, 1, 0, 0, 0.0),
    ]


def test_parameter_inventory_counts_and_cumulative_shard_lateness(run):
    duplicate_param_event = make_web_event(
        "view", "2025-01-01", "u", shard="20250104", size="L"
    )
    duplicate_param_event["event_params"].append({"key": "size", "value": {}})
    events = [
        duplicate_param_event,
        make_web_event("view", "2025-01-01", "u", size=1),
        *[make_web_event("view", "2025-01-02", "u")] * 2,
    ]
    assert run(web.web_parameter_inventory, web_events=events) == [
        ("view", "size", 3, 2, 1, 1, 0, 1, 0.5, "20250101", "20250104")
    ]
    assert run(web.web_shard_lateness) == [("view", 0, 3, 0.75), ("view", 3, 1, 1.0)]


def test_reconciliation_compares_web_amounts_with_shop_totals(run):
    web_amounts = {"A--1": 1.1, "A--2": 2.0, "A--3": "n/a", "A--4": 4}
    shop_totals = {"A--1": 110, "A--2": 250, "A--3": 300, "A--5": 500}
    events = [
        make_web_event(
            "purchase", "2025-01-01", "u", transaction_id=reference, value=amount
        )
        for reference, amount in web_amounts.items()
    ]
    headers = [
        order(1, order_reference=reference, grand_total=total)
        for reference, total in shop_totals.items()
    ]
    headers += [
        order(2, order_reference="A--4", fk_parent_order=1),
        order(3, tenant="b2b", order_reference="A--4"),
    ]
    assert run(
        web.web_order_reconciliation,
        web_events=[*events, events[0]],
        shop_orders=headers,
    ) == [
        ("A--1", 2, 1, 110, 110, "equal"),
        ("A--2", 1, 1, 200, 250, "differs"),
        ("A--3", 1, 1, None, 300, "unpriced"),
        ("A--4", 1, 0, 400, None, "web_only"),
        ("A--5", 0, 1, None, 500, "shop_only"),
    ]


def test_order_trail_includes_referencing_events_and_their_sessions(lake, warehouse):
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", "2025-01-01 00:00:01", "u", ga_session_id=1),
            make_web_event(
                "purchase",
                "2025-01-01 00:00:02",
                "u",
                ga_session_id=1,
                transaction_id="A--1",
            ),
            make_web_event(
                "purchase",
                "2025-01-01 00:00:03",
                "u",
                ga_session_id=1,
                transaction_id="A--2",
            ),
            make_web_event("Order", "2025-01-01 00:00:03", "w", order_id="A--1"),
            make_web_event("view", "2025-01-01 00:00:04", "w", ga_session_id=1),
        ],
    )
    web_jobs.load_web_events(lake, warehouse, run_at=at("2025-01-05"))
    trails = web_jobs.trace_orders(lake, warehouse, references=["A--1"])
    assert collect_rows(
        trails,
        "order_reference",
        "step_no",
        "event_name",
        "is_mention",
        "micros_from_order",
    ) == [
        ("A--1", 1, "view", False, -1_000_000),
        ("A--1", 2, "purchase", True, 0),
        ("A--1", 3, "Order", True, 1_000_000),
        ("A--1", 4, "purchase", False, 1_000_000),
    ]


def test_order_trails_use_merged_duplicate_events_and_keep_null_timestamps(
    lake, warehouse
):
    populate_lake(
        lake,
        web_events=[
            make_web_event(
                "purchase",
                "2025-01-01 01:00",
                "u",
                ga_session_id=2,
                transaction_id="A--1",
            ),
            make_web_event(
                "purchase", "2025-01-01 01:00", "u", "20250102", transaction_id="A--9"
            ),
            make_web_event("stays", "2025-01-01 00:59:59", "u", ga_session_id=2),
            make_web_event(
                "stays",
                "2025-01-01 00:59:59",
                "u",
                "20250102",
                ga_session_id=3,
                page_location="/late",
            ),
            make_web_event("leaves", "2025-01-01 00:30", "u", ga_session_id=2),
            make_web_event(
                "leaves", "2025-01-01 00:30", "u", "20250102", ga_session_id=1
            ),
            make_web_event("sessionless", "2025-01-01 00:30", "u", campaign="c"),
            make_web_event("Order", "2025-01-01 00:59:58", "u", order_id="A--1"),
            make_web_event("Order", "2025-01-01", "w", ga_session_id=2, order_id="A--2")
            | {"event_timestamp": None},
        ],
    )
    web_jobs.load_web_events(lake, warehouse, run_at=at("2025-01-05"), per_shard=True)
    trails = web_jobs.trace_orders(lake, warehouse)
    assert collect_rows(
        trails,
        "order_reference",
        "step_no",
        "event_name",
        "page_location",
        "micros_from_order",
    ) == [
        ("A--1", 1, "Order", None, 0),
        ("A--1", 2, "stays", "/late", 1_000_000),
        ("A--1", 3, "purchase", None, 2_000_000),
        ("A--2", 1, "Order", None, None),
    ]


def test_attribution_window_is_720_hours_with_inclusive_bounds(run):
    session_starts = {
        "too old": "2024-12-01 23:59:59",
        "a": "2024-12-02",
        "b": "2025-01-01",
        "too late": "2025-01-01 00:00:01",
    }
    events = [
        make_web_event("view", timestamp, "u", ga_session_id=name, campaign_id=name)
        for name, timestamp in session_starts.items()
    ]
    events += [
        make_web_event("purchase", "2025-01-01", "u", transaction_id="A--1", value=10),
        make_web_event(
            "purchase", "2025-01-03", "later", transaction_id="A--1", value=30
        ),
        make_web_event("purchase", "2025-01-01", "stranger", transaction_id="A--2"),
    ]
    assert run(web.campaign_touch_credit, web_events=events) == [
        ("first", "a", 1, 30),
        ("first", "unattributed", 1, 0),
        ("last", "b", 1, 30),
        ("last", "unattributed", 1, 0),
        ("linear", "a", 0.5, 15),
        ("linear", "b", 0.5, 15),
        ("linear", "unattributed", 1, 0),
    ]


def test_state_transitions_count_reentries_and_ignore_consecutive_duplicates(run, lake):
    add_item(lake, order(1), 1, [1, 1, 2, 1, 2, 1, 3])
    assert run(orders.item_state_transitions) == [
        ("b2c", "flat", 1, 2, 1, 2, 36, 48),
        ("b2c", "flat", 1, 3, 1, 1, 24, 24),
        ("b2c", "flat", 2, 1, 1, 2, 24, 24),
    ]


def test_fulfilment_counts_item_cancelled_after_delivery_as_lost(run, lake):
    for item_id, states in enumerate([[1, 5], [1, 2, 3, 5], [1, 5, 8], [1]]):
        add_item(lake, order(1), item_id, states, merchant_id="m")
    rows = run(
        orders.merchant_fulfilment, mapping_sheets=STATUS, shop_orders=[order(1)]
    )
    assert rows == [("b2c", "m", JANUARY, 4, 1, 2, 1, 0.25, 2.0, 3)]


def test_integrity_check_reports_violations_and_allows_parent_without_lines(run, lake):
    parent = order(4, feed="split")
    child = order(5, feed="split", fk_parent_order=4)
    for header, states in ((order(2), [1]), (order(3), []), (parent, []), (child, [1])):
        add_item(lake, header, 1, states)
    orphan_state = {
        "fk_sales_order": 3,
        "item_id": 9,
        "feed": "flat",
        "business_type": "b2c",
    }
    headers = [order(1), order(1), order(3), parent, child]
    assert run(
        orders.order_integrity_faults,
        shop_orders=headers,
        shop_item_states=[orphan_state],
    ) == [
        (1, "b2c", "flat", 2, 0, 0, 0, 0, "repeated_header,no_lines"),
        (2, "b2c", "flat", 0, 0, 1, 0, 0, "no_header"),
        (3, "b2c", "flat", 1, 0, 1, 1, 1, "lines_without_states,states_without_line"),
    ]


def test_revenue_cohorts_roll_up_split_orders_to_parent(run, lake):
    customer = {"fk_customer": 7, "customer_reference": "cu-7"}
    orders_with_items = [
        order(1, "2024-12-10", **customer),
        *(
            order(order_id, feed="split", fk_parent_order=2, **customer)
            for order_id in (3, 4)
        ),
    ]
    for header in orders_with_items:
        add_item(lake, header, 1, [2], price=100 * header["id_sales_order"])
    columns = (
        "cohort_month",
        "order_month",
        "cohort_customers",
        "cohort_orders",
        "cohort_revenue",
        "revenue_share",
    )
    headers = [*orders_with_items, order(2, feed="split", **customer)]
    assert run(
        orders.fact_revenue_cohorts_both_feeds,
        *columns,
        mapping_sheets=STATUS,
        shop_orders=headers,
    ) == [
        (DECEMBER, DECEMBER, 1, 1, 1.0, 1.0),
        (DECEMBER, JANUARY, 1, 1, 7.0, 1.0),
    ]


def test_product_pairs_exclude_test_and_child_orders(run):
    headers = [
        *map(order, range(4)),
        order(4, is_test=True),
        order(5, fk_parent_order=0),
        order(6),
    ]
    baskets = ["abB", "Abc", "a", "c", "ac", "ac", [None]]
    key = {"feed": "flat", "business_type": "b2c"}
    lines = [
        key | {"fk_sales_order": order_id, "sku": sku}
        for order_id, skus in enumerate(baskets)
        for sku in skus
    ]
    rows = run(
        orders.products_bought_together, shop_orders=headers, shop_order_items=lines
    )
    assert rows == [("b2c", "A", "B", 2, 3, 2, 0.5, 2 / 3, 1.0, 4 / 3)]


def test_shipping_charges_deduplicate_expenses_and_keep_all_amounts(run):
    def make_shipping_message(path, **expense):
        return make_message(
            path,
            "2025-01-02",
            make_flat_body(1, shipping_expense=[{"name": "Post", **expense}]),
        )

    amount_columns = "gross_price,net_price,price,discount_amount_aggregation,price_to_pay_aggregation,refundable_amount"
    exports = {
        "sales_order": "id_sales_order,currency_iso_code,created_at\n9,AED,2024-11-30 21:00:00",
        "order_totals": "id_sales_order_totals,fk_sales_order\n1,9\n2,9",
        "expense": f"id_sales_expense,fk_sales_order,name,{amount_columns},tax_amount\n1,9,Van,1,2,3,4,5,6,7\n2,9,Van,10,n/a",
    }
    files = [
        make_file_row(f"shopdb/0/{name}.csv", csv_text)
        for name, csv_text in exports.items()
    ]
    messages = [
        make_shipping_message("a.json", idSalesExpense="1", grossPrice="5"),
        make_shipping_message("no id.json", price=9),
    ]
    messages += [
        make_shipping_message("again.json", id_sales_expense=1, gross_price=3, price=4)
    ]
    assert run(
        orders.shipping_charges_monthly, landing_files=files, order_messages=messages
    ) == [
        ("backfill", "b2c", DECEMBER, "AED", "Van", 2, 11, 2, 3, 4, 5, 6, 7),
        (
            "message",
            "b2c",
            JANUARY,
            None,
            "Post",
            1,
            5,
            None,
            4,
            None,
            None,
            None,
            None,
        ),
    ]


def test_new_messages_restate_existing_items_siblings_and_children_of_late_parents(
    run, lake
):
    load_metadata = {"inserted_at": at("2025-01-01")}
    old_order = order(1, "2023-01-01", points_redeemed=40, **load_metadata)
    unchanged_order = order(2, inserted_at=at("2025-01-04"))
    orphan_order = order(4, "2023-01-01", "split", fk_parent_order=3, **load_metadata)
    for header, item_id in (
        (old_order, 10),
        (old_order, 11),
        (unchanged_order, 20),
        (orphan_order, 7),
    ):
        add_item(
            lake, header, item_id, [{"state_id": 1, **load_metadata}], **load_metadata
        )
    messages = [
        make_message("cancelled.json", "2025-01-02", make_flat_body(1, state=8)),
        make_message("seen before.json", "2025-01-01", make_flat_body(2, state=8)),
        make_message("parent.json", "2025-01-02", make_split_body(3), "split"),
    ]
    columns = ("item_id", "if_cancelled", "order_points_redeemed", "row_change")
    tables = {
        "mapping_sheets": STATUS,
        "shop_orders": [old_order, unchanged_order, orphan_order],
        "order_messages": messages,
    }
    assert run(plans.orders_messages_to_item_facts, *columns, **tables) == [
        (7, 0, 0, "new"),
        (10, 1, 0, "changed"),
        (11, 0, 40, "changed"),
        (20, 0, 0, "same"),
    ]


def test_purchases_are_attributed_to_network_or_marked_unattributed(run):
    def make_attribution_event(day, device_id, revenue=None, network=None):
        event_fields = (
            {"event_name": "Revenue", "revenue_usd": revenue}
            if revenue
            else {"activity_kind": "install"}
        )
        return {
            "created_at": at(day),
            "os_name": "ios",
            "idfv": device_id,
            "network_name": network,
            **event_fields,
        }

    installs = [
        make_attribution_event("2024-12-10", "a", network="First"),
        make_attribution_event("2025-01-01", "a"),
        make_attribution_event("2024-12-01", "00-00"),
    ]
    purchases = [
        make_attribution_event("2024-12-10", "a", 1),
        make_attribution_event("2024-12-20", "a", 2),
        make_attribution_event("2024-12-20", "a", 2),
    ]
    unattributed_purchases = [
        make_attribution_event("2024-12-09", "a", 10),
        make_attribution_event("2024-12-10", "00-00", 20),
        make_attribution_event("2019-01-01", "b", 40),
    ]
    assert run(
        marketing.install_network_value,
        attribution_events=installs + purchases + unattributed_purchases,
    ) == [
        (None, "unattributed", 0, 2, 0, 0, 0, 70),
        (DECEMBER, "First", 1, 1, 1, 1, 3, 3),
    ]


def test_install_cohorts_ingest_only_files_modified_after_last_load(run):
    def make_purchase_file(amount, modified_at):
        csv_text = f"{{created_at}},{{event_name}},{{os_name}},{{idfv}},{{revenue_usd}}\n2025-01-01,Revenue,ios,a,{amount}"
        return make_file_row(
            f"attribution/app{amount}_2020-01-01.csv.gz",
            make_gzip(csv_text),
            modified_at,
        )

    install = {
        "created_at": at("2024-12-01"),
        "activity_kind": "install",
        "os_name": "ios",
        "idfv": "a",
    }
    history = [install | {"inserted_at": at("2025-01-01")}]
    files = [make_purchase_file(1, "2025-01-01"), make_purchase_file(2, "2025-01-02")]
    rows = run(
        plans.attribution_files_to_cohorts,
        attribution_events=history,
        landing_files=files,
    )
    assert rows == [(JANUARY, "ios", 2, DECEMBER, 1, 31, 1, 2)]


def test_unpriced_snapshots_count_for_time_on_market_but_not_price_changes(run):
    price_histories = {
        1: ["nan", "100", "100", "0", "50", "nan"],
        2: ["0"] * 6,
        3: ["70"],
    }
    snapshots = [
        make_listing_snapshot(
            listing_id, crawled=f"2024-12-0{day}", default_price=price
        )
        for listing_id, history in price_histories.items()
        for day, price in enumerate(history, 1)
    ]
    assert run(realestate.listing_time_on_market, listing_snapshots=snapshots) == [
        ("a", 1, DECEMBER, date(2024, 12, 6), 6, 100, 50, 5, True),
        ("a", 2, DECEMBER, date(2024, 12, 6), 6, None, None, 5, True),
        ("a", 3, DECEMBER, DECEMBER, 1, 70, 70, 0, False),
    ]
    assert run(realestate.listing_price_changes) == [
        ("a", 1, date(2024, 12, 5), date(2024, 12, 3), 100, 50, -0.5, 1)
    ]


def test_asking_prices_and_rents_are_compared_with_sales_only(run):
    sales = make_registry_page(
        "registry_sales",
        (1000, 1, {}),
        (6000, 2, {}),
        (99_000, 1, {"GROUP_EN": "Mortgage"}),
    )
    pages = [sales, make_registry_page("registry_rents", (400, 4, {}), (500, 0, {}))]
    snapshots = [
        make_listing_snapshot(
            1,
            crawled=day,
            default_price=price,
            size="10",
            location_tree_path="NORTH,City",
        )
        for day, price in (("2024-11-01", "9000"), ("2024-12-01", "3000"))
    ]
    sold_price_per_sqft = 2000 / 10.7639
    rows = run(
        realestate.asking_versus_sold_prices,
        api_pages=pages,
        listing_snapshots=snapshots,
    )
    assert rows == [
        (
            "north",
            1,
            2,
            300,
            pytest.approx(sold_price_per_sqft),
            pytest.approx(300 / sold_price_per_sqft - 1),
        )
    ]
    assert run(realestate.rental_yields) == [("north", "Unit", 2, 1, 2000, 100, 0.05)]


def test_supply_calendar_deduplicates_listings_and_fills_date_gaps(run):
    def make_snapshot(listing_id, listed_at, city, crawled="2024-12-30"):
        return make_listing_snapshot(
            listing_id,
            crawled=crawled,
            date_insert=listed_at,
            location_tree_path=city,
            default_price="8",
        )

    snapshots = [
        make_snapshot(1, "2024-11-30 20:00", " Old"),
        make_snapshot(1, "2024-12-05", "Old", "2025-01-01"),
    ]
    snapshots += [
        make_snapshot(2, "2024-12-29", None),
        make_snapshot(3, "2021-01-01", "Ancient"),
    ]
    rows = run(realestate.listing_supply_calendar, listing_snapshots=snapshots)
    assert len(rows) == 1 + 29 and [*rows[:2], *rows[-2:]] == [
        (0, None, date(2024, 12, 29), "2024-52", 1, 1, 8, 24),
        (0, "Old", DECEMBER, "2024-48", 1, 1, 8, 700),
        (0, "Old", date(2024, 12, 28), "2024-52", 0, 1, None, None),
        (0, "Old", date(2024, 12, 29), "2024-52", 0, 0, None, None),
    ]


def test_lead_funnel_uses_latest_version_of_each_lead(run):
    def make_version(object_name, record_id, modified_at="2025-01-01", **body):
        return make_crm_version(
            object_name, record_id, "2024-12-31 23:00", modified_at, **body
        )

    leads = [
        make_version("Lead", "a", "2024-12-31", LeadSource="Old"),
        make_version("Lead", "a", IsConverted=True),
    ]
    opportunities = [
        make_version("Opportunity", str(i), LeadNumber__c=lead_id, IsWon=i < 2)
        for i, lead_id in enumerate("aabz")
    ]
    rows = run(
        crm.crm_lead_funnel,
        crm_records=[
            *leads,
            *(make_version("Lead", lead_id) for lead_id in "bcd"),
            *opportunities,
        ],
    )
    assert rows == [(DECEMBER, UNDEFINED, UNDEFINED, 4, 1, 2, 1, 0.25)]


def test_field_history_stores_only_tracked_fields_with_validity_intervals(
    lake, warehouse
):
    bodies = [
        '{"Price": 1.50}',
        '{"Price": 1.50, "Name": "x"}',
        '{"Price',
        '{"Id": "a", "Price": 1.50, "Name": "y"}',
    ]
    days = [f"2025-01-0{day}" for day in range(1, 5)]
    versions = [
        make_crm_version("Deal", "a", days[0], day) | {"body": body}
        for day, body in zip(days, bodies)
    ]
    populate_lake(
        lake,
        crm_records=[
            *versions,
            versions[0],
            make_crm_version("Unlisted", "a", days[0], days[0], Price=1),
        ],
    )
    history, current = track_fields(
        lake, warehouse, run_at=at("2025-01-05"), fields={"Deal": ["Price", "name"]}
    )
    assert collect_rows(history) == [
        ("Deal", "a", "Price", at(days[0]), None, "1.50", at(days[2])),
        ("Deal", "a", "Price", at(days[2]), "1.50", None, at(days[3])),
        ("Deal", "a", "Price", at(days[3]), None, "1.50", None),
    ]
    assert {"id", "price", "name"}.intersection(current.schema().names) == {
        "id",
        "price",
    }


def test_mapping_gaps_reports_keys_without_valid_target(run, lake):
    add_item(lake, order(1), 1, [1, 2, 2, 3])
    headers = [
        order(order_id, address3=city)
        for order_id, city in enumerate(["known", "blank", "blank", "new", None])
    ]
    sheets = sheet("cities", ("known", "Known"), ("known", ""), ("blank", " "))
    sheets += sheet("status", ("1", "Flat", "new", "1"), ("2", "flat", "odd", "two"))
    assert run(backoffice.mapping_gaps, shop_orders=headers, mapping_sheets=sheets) == [
        ("cities", "b2c", "blank", 2),
        ("cities", "b2c", "new", 1),
        ("status", "b2c", "flat / 2", 2),
        ("status", "b2c", "flat / 3", 1),
    ]


def test_source_freshness_allows_final_shard_lag_and_flags_single_delivery(run):
    deliveries = {
        "daily": ["2025-01-01", "2025-01-02", "2025-01-02"],
        "weekly": ["2024-12-23", "2024-12-30"],
    }
    files = [
        make_file_row(f"{source}/x", "", day)
        for source, days in deliveries.items()
        for day in days
    ]
    events = [make_web_event("view", day, "u") for day in ("2025-01-02", "2025-01-03")]
    columns = ("source", "last_day_rows", "silent_days", "status")
    tables = {
        "landing_files": [*files, make_file_row("once/x", "", "2024-12-20")],
        "web_events": events,
    }
    assert run(backoffice.source_freshness, *columns, **tables) == [
        ("daily", 2, 3, "overdue"),
        ("final", 1, 0, "on_time"),
        ("once", 1, 16, "delivered_once"),
        ("weekly", 1, 6, "on_time"),
    ]


def test_header_only_csv_is_profiled_with_zero_counts(run):
    rows = run(
        backoffice.ingest_csv_directory,
        landing_files=[make_file_row("wholesale/0/stock.csv", "sku,updatedAt\n")],
    )
    assert rows == [
        ("b2b_stock", "sku", 0, 0, 0, False),
        ("b2b_stock", "updated_at", 0, 0, 0, True),
    ]
