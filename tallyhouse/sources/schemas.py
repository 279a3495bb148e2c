"""Schemas for the lake tables and the manually maintained mapping sheets."""

TABLES = {
    "order_messages": "file_path string, modified_at timestamp, feed string, business_type string, body string",
    "shop_orders": """
        id_sales_order bigint, feed string, business_type string, fk_parent_order bigint,
        order_reference string, fk_customer bigint, customer_reference string, is_test boolean,
        currency_iso_code string, order_exchange_rate double, channel string, cart_note string,
        points_redeemed double, fk_country bigint, address1 string, address2 string, address3 string,
        city_name string, order_expense_total bigint, grand_total bigint, customer_created_at timestamp,
        created_at timestamp, inserted_at timestamp""",
    "shop_order_items": """
        fk_sales_order bigint, item_id bigint, feed string, business_type string, sku string,
        merchant_id string, quantity bigint, price bigint, gross_price bigint, net_price bigint,
        price_to_pay_aggregation bigint, refundable_amount bigint, subtotal_aggregation bigint,
        discount_amount bigint, discount_amount_full bigint, discount_type string, created_at timestamp,
        inserted_at timestamp""",
    "shop_item_states": """
        fk_sales_order bigint, item_id bigint, feed string, business_type string, state_id bigint,
        quantity bigint, remained_quantity bigint, created_at timestamp, updated_at timestamp,
        inserted_at timestamp""",
    "catalog_products": """
        id_sku_simple string, feed string, business_type string, id_sku_config string, id_category bigint,
        category_name_en string, brand_name_en string, config_name_en string, simple_name_en string,
        simple_quantity bigint, if_simple_active bigint, gross_default_price double,
        net_default_price double, merchant_name_en string, inserted_at timestamp""",
    "mapping_sheets": """
        sheet string, row_no bigint, business_type string, state_id string, feed string, state_name string,
        reporting_rank string, reporting_name string, order_city_name string, city_name_en string,
        customer_reference string, customer_category string, id_product_category string,
        category_l1_name_en string, base_influencer_commission string, traffic_source string,
        traffic_medium string, traffic_name string, marketing_channel string, marketing_campaign string,
        page_location string, fk_customer string""",
    "web_events": """
        event_timestamp bigint, event_date string, shard_kind string, event_name string,
        user_pseudo_id string, platform string,
        device struct<category: string, operating_system: string, browser: string>,
        geo struct<country: string, city: string>,
        app_info struct<id: string, version: string, install_source: string>,
        traffic_source struct<name: string, medium: string, source: string>,
        event_params array<struct<key: string,
            value: struct<string_value: string, int_value: bigint, double_value: double>>>,
        items array<struct<item_id: string, item_brand: string, item_variant: string, price: double,
            quantity: bigint>>""",
    "attribution_events": """
        created_at timestamp, activity_kind string, event_name string, os_name string, gps_adid string,
        idfv string, revenue_usd double, network_name string, country string, file_name string,
        inserted_at timestamp""",
    "listing_snapshots": """
        listing_nk string, portal string, inserted_at timestamp, type_identifier string, bedroom_name string,
        bedroom_value string, bathroom_value string, size string, default_price string, price_text string,
        date_insert string, completion_status string, verified string, verified_by_owner string,
        location_tree_path string, share_url string""",
    "api_pages": """
        page_id bigint, api string, fetched_at timestamp, date_from date, date_to date, status_code bigint,
        body string""",
    "crm_records": """
        record_id string, object_name string, created_date timestamp, last_modified_date timestamp,
        seen_at timestamp, body string""",
    "landing_files": "file_path string, modified_at timestamp, content binary",
}

# Sheet-specific columns, in order. Every sheet also has business_type.
SHEETS = {
    "status": ("state_id", "feed", "state_name", "reporting_rank", "reporting_name"),
    "cities": ("order_city_name", "city_name_en"),
    "customers": ("customer_reference", "customer_category"),
    "categories": (
        "id_product_category",
        "category_l1_name_en",
        "base_influencer_commission",
    ),
    "channels": (
        "traffic_source",
        "traffic_medium",
        "traffic_name",
        "marketing_channel",
        "marketing_campaign",
    ),
    "page_groups": ("page_location",),
    "denylist": ("customer_reference", "fk_customer"),
}
