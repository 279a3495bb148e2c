"""Tests for product feeds, the wholesale catalog, dimensions and history tables."""

from datetime import date

from tallyhouse.catalog import builds, models
from tallyhouse.catalog.feeds import FeedLayout
from tests.support import at, make_file_row, populate_lake, collect_rows, sheet

RUN_AT = at("2025-01-05 12:00")


def make_product(sku, loaded_at, feed="flat", **columns):
    return {
        "id_sku_simple": sku,
        "inserted_at": at(loaded_at),
        "feed": feed,
        "business_type": "b2c",
        **columns,
    }


def test_feed_load_pads_short_records_rejects_extra_fields_and_handles_empty_files(
    lake, warehouse
):
    layouts = [
        FeedLayout(
            "outlet", "|", {"article_no_": "id_sku_simple", "stock": "simple_quantity"}
        )
    ]
    populate_lake(
        lake,
        landing_files=[
            make_file_row(
                "feeds/0/outlet.csv",
                'Article No.|Stock\n"a|1"|12.0\n"a|1"|12\nshort\nlong|1|2',
            ),
            make_file_row("later/0/outlet.csv", "Article No.|Stock\n"),
        ],
    )
    (table,) = builds.load_catalog_feeds(
        lake, warehouse, run_at=RUN_AT, layouts=layouts
    )
    rejected = collect_rows(
        warehouse.table("rejected_outlet_feed_records"),
        "file_path",
        "record_no",
        "fields",
    )
    assert rejected == [("feeds/0/outlet.csv", 4, ["long", "1", "2"])]
    builds.load_catalog_feeds(
        lake, warehouse, run_at=at("2025-01-06"), layouts=layouts, folder="later"
    )
    columns = ("id_sku_simple", "simple_quantity", "inserted_at")
    assert collect_rows(table, *columns) == [
        ("a|1", 12, RUN_AT),
        ("short", None, RUN_AT),
    ]
    assert collect_rows(
        builds.reload_current_catalog(lake, warehouse), *columns
    ) == collect_rows(table, *columns)


def test_offers_fan_out_per_brand_record(lake, warehouse):
    offers = "concrete_sku,category_name,offer_price_gross,merchant_ref\nA-1,Rugs,100,\nA-1,Bags,9,\nB-1,,5,M"
    attributes = "sku,attribute_name,attribute_value\nA,brand,Y\nA,brand,X\nB,Brand,Z"
    files = {"offers": offers, "offer_attributes": attributes}
    populate_lake(
        lake,
        landing_files=[
            make_file_row(f"wholesale/0/{name}.csv", text)
            for name, text in files.items()
        ],
    )
    catalog = builds.build_wholesale_catalog(lake, warehouse, source="offers")
    columns = (
        "id_sku_simple",
        "id_category",
        "merchant_name_en",
        "gross_default_price",
        "gross_original_price",
    )
    assert collect_rows(catalog, *columns) == [
        ("A-1", "bags|bags|rugs|rugs", "X|X|Y|Y", 9, 9),
        ("B-1", None, "M", 5, 0),
    ]


def test_price_join_does_not_inflate_stock(lake, warehouse):
    files = {
        "product_abstract": "abstract_sku,brand\nA,X\nA,X\nLONE,Y",
        "product_concrete": "abstract_sku,concrete_sku\nA,A-1\nA,A-1",
        "product_approval": "sku,approval_status\nA,Approved\nA,approved\nLONE,approved\nLONE,draft",
        "product_stock": "concrete_sku,quantity\nA-1,2\nA-1,3\n,50",
        "product_price": "concrete_sku,value_gross\nA-1,100\nA-1,20\nA-1,300",
    }
    populate_lake(
        lake,
        landing_files=[
            make_file_row(f"wholesale/0/{name}.csv", text)
            for name, text in files.items()
        ],
    )
    catalog = builds.build_wholesale_catalog(lake, warehouse, source="tables")
    columns = (
        "id_sku_simple",
        "simple_quantity",
        "if_simple_active",
        "gross_default_price",
        "gross_original_price",
    )
    assert collect_rows(catalog, *columns) == [
        (None, 0, 0, 0, 0),
        ("A-1", 5, 1, 20, 100),
    ]


def test_dimensions_use_latest_load_per_feed(lake, warehouse):
    rugs_category = {"id_category": 1, "category_name_en": "Rugs"}
    populate_lake(
        lake,
        mapping_sheets=sheet(
            "categories", ("1", "Home", "0.1"), ("1", "Home", "0.1"), ("2", "", "ten")
        ),
        catalog_products=[
            make_product("gone", "2025-01-01"),
            make_product(
                "a-1", "2025-01-02", simple_name_en="flat name", **rugs_category
            ),
            make_product(
                "A-1",
                "2025-01-01",
                "split",
                simple_name_en="z",
                config_name_en="split name",
                **rugs_category,
            ),
            make_product(None, "2025-01-02", id_category=2),
        ],
    )
    products = builds.build_product_dimension(lake, warehouse)
    assert collect_rows(products, "sku", "simple_name_en") == [
        ("A-1", "split name"),
        ("undefined", None),
    ]
    assert collect_rows(builds.build_category_dimension(lake, warehouse)) == [
        ("b2c", 1, "Home|Home", "Rugs|Rugs", 0.1),
        ("b2c", 2, "unassigned", None, 0.0),
    ]


def test_incremental_weekly_history_matches_full_rerun(lake, warehouse):
    load_times = {
        "morning": "2024-12-04 06:00",
        "evening": "2024-12-04 18:00",
        "late": "2024-12-12",
        "next": "2024-12-18",
    }
    for sku, loaded_at in load_times.items():
        populate_lake(lake, catalog_products=[make_product(sku, loaded_at)] * 2)
        builds.snapshot_catalog(lake, warehouse, since=at(loaded_at).date())
    expected = [(date(2024, 12, 4), "evening"), (date(2024, 12, 18), "next")]
    assert (
        collect_rows(
            warehouse.table(builds.CATALOG_HISTORY), "snapshot_date", "id_sku_simple"
        )
        == expected
    )
    assert (
        collect_rows(
            builds.snapshot_catalog(lake, warehouse), "snapshot_date", "id_sku_simple"
        )
        == expected
    )


def test_price_period_closes_when_product_is_missing_from_load(lake):
    prices = {1: 5.0, 2: 5.0, 4: 5.0, 5: None, 6: None}
    product_rows = [
        make_product("a", f"2025-01-0{day}", gross_default_price=price)
        for day, price in prices.items()
    ]
    populate_lake(
        lake, catalog_products=[*product_rows, make_product(None, "2025-01-03")]
    )
    history_df = models.build_price_history(lake.table("catalog_products"))
    assert collect_rows(
        history_df, "valid_from", "valid_to", "gross_default_price", "load_count"
    ) == [
        (at("2025-01-01"), at("2025-01-03"), 5.0, 2),
        (at("2025-01-04"), at("2025-01-05"), 5.0, 1),
        (at("2025-01-05"), None, None, 2),
    ]
