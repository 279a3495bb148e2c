"""Tests for listing crawls, land registry loads, market views and the price model."""

import random
import statistics
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import Lookback
from tallyhouse.operators.profile import profile_column_history
from tallyhouse.plans.runs import listing_run
from tallyhouse.realestate import jobs, market, portals, price_model
from tallyhouse.sources.documents import try_parse_bodies
from tests.support import (
    at,
    populate_lake,
    make_api_page,
    collect_rows,
    stopping_before_write_to,
)


def make_listing_entry(listing_id, price_text="", **attributes):
    return {
        "type": "property",
        "id": listing_id,
        "meta": {"price_text": price_text},
        "attributes": {"name": "n", **attributes},
    }


def make_listing_snapshot(listing_id, portal="a", crawled="2024-11-01", **columns):
    return {
        "listing_nk": str(listing_id),
        "portal": portal,
        "inserted_at": at(crawled),
        "price_text": "1",
        **columns,
    }


def make_sales_page(fetched_at, date_from, date_to, *sales, status_code=200):
    result = [
        {
            "TRANSACTION_NUMBER": transaction_number,
            "INSTANCE_DATE": timestamp,
            "AREA_ID": 1,
            "AREA_AR": "x",
            "ACTUAL_AREA": "",
        }
        for transaction_number, timestamp in sales
    ]
    date_range = {"date_from": at(date_from).date(), "date_to": at(date_to).date()}
    return make_api_page(
        "registry_sales",
        fetched_at,
        {"response": {"result": result}},
        status_code,
        **date_range,
    )


def test_listing_run_loads_both_portals_into_one_fact_table_after_interruption(
    lake, warehouse
):
    valid_entries = [
        make_listing_entry(1, default_price=100, verified=True),
        make_listing_entry(1, default_price=300),
        make_listing_entry(2, "Ask for price"),
    ]
    ignored_entries = [
        make_listing_entry(3, name=""),
        {"type": "agent", "id": 4, "attributes": {"name": "n"}},
    ]
    hit = {
        "id": 1,
        "name": {"en": "n"},
        "price": 50,
        "bedrooms": 0,
        "promoted": True,
        "is_premium_ad": True,
    }
    hit |= {
        "agent_profile": "",
        "neighborhoods": {"name": {"en": ["North", "Old"]}},
        "added": 86400,
    }
    populate_lake(
        lake,
        api_pages=[
            make_api_page(
                "portal_a", "2025-01-01", {"included": valid_entries + ignored_entries}
            ),
            make_api_page("portal_a", "2025-01-01", None, status_code=503),
            make_api_page(
                "portal_b",
                "2025-01-01",
                {"results": [{"hits": [hit, {"id": 2}]}, {"hits": [hit]}]},
            ),
        ],
    )
    with stopping_before_write_to("fact_listings"):
        listing_run(lake, warehouse)
    portal_a, portal_b, fact = listing_run(lake, warehouse, only_new=True)
    assert collect_rows(portal_a, "listing_nk", "price_text", "verified") == [
        ("1", "1", "True"),
        ("1", "1", "nan"),
        ("2", "0", "nan"),
    ]
    assert collect_rows(
        portal_b, "location_tree_path", "listing_level_label", "agent_id", "date_insert"
    ) == [
        (
            "unknown_city,North|/|Old,unknown_building",
            "|premium|promoted",
            "-9999",
            "1970-01-02 00:00:00",
        )
    ]
    columns = (
        "listing_source_nk",
        "listing_nk",
        "price_aed",
        "property_type_l1_name_en",
        "area_name_en",
    )
    assert collect_rows(fact, *columns) == [
        (0, 1, 200.0, "nan", None),
        (1, 1, 50.0, "studio", "North"),
    ]


def test_attribute_is_null_only_when_missing_from_entire_crawl(lake, warehouse):
    populate_lake(
        lake,
        api_pages=[
            make_api_page(
                "portal_a",
                "2025-01-08",
                {"included": [make_listing_entry(1, added=[1]), make_listing_entry(2)]},
            ),
            make_api_page(
                "portal_a",
                "2025-01-01",
                {"included": [make_listing_entry(1, dropped=None)]},
            ),
        ],
    )
    jobs.archive_portal_attributes(lake, warehouse, since=date(2025, 1, 1))
    assert collect_rows(
        profile_column_history(jobs.archive_portal_attributes(lake, warehouse).read())
    ) == [
        ("added", at("2025-01-08"), 1, 1, 1),
        ("dropped", at("2025-01-01"), 2, 1, 0),
        ("name", at("2025-01-01"), 0, 0, 3),
    ]


def test_location_levels_and_bedroom_buckets(lake, warehouse):
    populate_lake(
        lake,
        listing_snapshots=[
            make_listing_snapshot(1, location_tree_path="Tower,Marina,City"),
            make_listing_snapshot(2, location_tree_path="City", bedroom_value="nan"),
            make_listing_snapshot(
                3, "b", location_tree_path="City,Marina,Tower", bedroom_value="10"
            ),
            make_listing_snapshot(3, "b", bedroom_value="9"),
            make_listing_snapshot("nan"),
        ],
    )
    columns = (
        "city_name_en",
        "area_name_en",
        "district_name_en",
        "property_type_l1_name_en",
        "bedrooms_num",
    )
    assert collect_rows(
        jobs.build_listing_fact(lake, warehouse), "listing_nk", *columns
    ) == [
        (1, "City", "Marina", "Tower", None, -9999),
        (2, "City", None, "undefined", None, -9999),
        (3, "City", "Marina", "City", "7+", 10),
    ]


def test_registry_reload_overwrites_date_range_across_years_and_ignores_failed_fetch(
    lake, warehouse
):
    initial_sales = [
        ("kept", "2024-12-29T20:00:00"),
        ("withdrawn", "2024-12-31T09:00:00"),
        ("emptied", "2025-01-01"),
    ]
    populate_lake(
        lake,
        api_pages=[
            make_sales_page("2025-01-02", "2024-12-20", "2025-01-02", *initial_sales)
        ],
    )
    jobs.reload_registry(lake, warehouse, datasets=["sales"])
    jobs.build_property_transactions(lake, warehouse, run_date=date(2025, 1, 2))

    refetched_sales = [
        ("new", "2024-12-30"),
        ("outside", "2024-12-01"),
        ("", "2024-12-30"),
        ("undated", "soon"),
    ]
    failed_page = make_sales_page(
        "2025-01-04", "2024-12-20", "2025-01-04", status_code=500
    )
    populate_lake(
        lake,
        api_pages=[
            make_sales_page("2025-01-03", "2024-12-30", "2025-01-03", *refetched_sales),
            failed_page,
        ],
    )
    for _ in range(2):
        (sales,) = jobs.reload_registry(
            lake, warehouse, datasets=["sales"], date_from=date(2024, 12, 30)
        )
        assert collect_rows(sales, "transaction_number", "area__id") == [
            ("kept", "1"),
            ("new", "1"),
        ]
    assert "area_ar" not in sales.schema().names

    fact = jobs.build_property_transactions(
        lake, warehouse, run_date=date(2025, 1, 5), lookback=Lookback(days=6)
    )
    assert collect_rows(
        fact, "transaction_nk", "transaction_date_nk", "building_name_en", "size"
    ) == [
        (transaction_number, date(2024, 12, 30), "unidentified", Decimal(-9999))
        for transaction_number in ("kept", "new")
    ]


def test_approximate_quantiles_are_within_rank_error_tolerance(lake):
    rng = random.Random(4)
    prices = {"flat": rng.sample(range(1, 10**6), 12_000), None: [5]}
    priced_snapshots = [
        make_listing_snapshot(
            1, type_identifier=property_type, default_price=str(price), size="2"
        )
        for property_type in prices
        for price in prices[property_type]
    ]
    populate_lake(
        lake,
        listing_snapshots=[
            *priced_snapshots,
            make_listing_snapshot(2, default_price="nan", size="1"),
            make_listing_snapshot(3, default_price="9"),
        ],
    )
    estimates = collect_rows(
        market.compute_unit_price_quantiles(lake.table("listing_snapshots"))
    )
    assert [row[2:4] for row in estimates] == [(None, 1), ("flat", 12_000)]
    for _, _, property_type, count, *quantiles in estimates:
        ranks = [
            sorted(prices[property_type]).index(unit_price * 2) + 1
            for unit_price in quantiles
        ]
        assert ranks == pytest.approx(
            [count * 0.1, count * 0.5, count * 0.9], abs=count / 100 + 1
        )


def test_price_model_beats_median_baseline_without_holdout_leakage(lake, warehouse):
    rng = random.Random(9)
    unit_prices = {"Marina": 3000, "Hills": 1500, "Sands": 600}

    def make_random_listing(listing_id, crawled, is_outlier=False):
        area = rng.choice(list(unit_prices))
        size = rng.randrange(400, 4000)
        price = (
            size
            * unit_prices[area]
            * rng.uniform(0.95, 1.05)
            * (100 if is_outlier else 1)
        )
        return make_listing_snapshot(
            listing_id,
            "a",
            crawled,
            default_price=str(price),
            size=str(size),
            location_tree_path=f"{area},C",
        )

    training_listings = [
        make_random_listing(listing_id, "2024-11-01", is_outlier=listing_id % 20 == 0)
        for listing_id in range(300)
    ]
    holdout_listings = [
        make_random_listing(listing_id, "2024-12-01") for listing_id in range(300, 360)
    ]
    unseen_category_listing = make_listing_snapshot(
        999, "b", "2024-12-01", default_price="1", size="500", type_identifier="castle"
    )
    populate_lake(
        lake,
        listing_snapshots=[
            *training_listings,
            *holdout_listings,
            unseen_category_listing,
        ],
    )
    estimates, metrics = price_model.estimate_prices(
        lake, warehouse, holdout_from=date(2024, 11, 23)
    )
    first_run = collect_rows(
        estimates, "listing_nk", "is_holdout", "price", "predicted_price"
    )
    assert len(first_run) == 361 and all(predicted > 0 for *_, predicted in first_run)
    holdout_error = statistics.median(
        abs(predicted / price - 1)
        for _, is_holdout, price, predicted in first_run
        if is_holdout
    )
    ((reported_error, baseline_error),) = collect_rows(
        metrics, "model_error", "baseline_error"
    )
    assert (
        reported_error == pytest.approx(holdout_error)
        and holdout_error < 0.06 < baseline_error / 4
    )

    populate_lake(
        lake,
        listing_snapshots=[
            make_random_listing(listing_id, "2024-12-01", is_outlier=True)
            for listing_id in range(1000, 1500)
        ],
    )
    price_model.estimate_prices(lake, warehouse, holdout_from=date(2024, 11, 23))
    assert (
        collect_rows(estimates, "listing_nk", "is_holdout", "price", "predicted_price")[
            :361
        ]
        == first_run
    )


def test_nested_json_numbers_preserve_type_and_formatting(lake, warehouse):
    attributes = '{"name": "n", "size": 1.50, "plans": [{"area":12.50,"label":"7.5"},[2.0,-1e3,4]]}'
    body = f'{{"included": [{{"type": "property", "id": 7.0, "attributes": {attributes}}}]}}'
    populate_lake(lake, api_pages=[make_api_page("portal_a", "2025-01-01", body)])
    stored_rows = collect_rows(
        jobs.load_listings(lake, warehouse, portal="a"), "listing_nk", "size", "plans"
    )
    assert stored_rows == [
        ("7.0", "1.50", '[{"area":12.50,"label":"7.5"},[2.0,-1e3,4]]')
    ]


def test_valid_page_with_coordinates_needs_no_fallback_parse(lake, warehouse):
    hit = {
        "id": 1,
        "name": {"en": "n"},
        "price": 1.5,
        "_geoloc": {"lat": 25.25, "lng": 55},
    }
    populate_lake(
        lake,
        api_pages=[
            make_api_page("portal_b", "2025-01-01", {"results": [{"hits": [hit]}]})
        ],
    )
    parsed_df = try_parse_bodies(
        lake.table("api_pages"), portals.PORTAL_B_PAGE_SCHEMA, numbers_as_written=True
    )
    assert collect_rows(parsed_df, "complete", "_misfit") == [(True, None)]
    assert collect_rows(
        jobs.load_listings(lake, warehouse, portal="b"), "coordinates"
    ) == [('{"lat":25.25,"lng":55.0}',)]
