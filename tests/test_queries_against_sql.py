"""Compare each built-in query that has a SQL equivalent with its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.backoffice import queries as backoffice
from tallyhouse.backoffice import sql as backoffice_sql
from tallyhouse.catalog import queries as catalog
from tallyhouse.catalog import sql as catalog_sql
from tallyhouse.crm import queries as crm
from tallyhouse.crm import sql as crm_sql
from tallyhouse.marketing import queries as marketing
from tallyhouse.marketing import sql as marketing_sql
from tallyhouse.orders import queries as orders
from tallyhouse.orders import sql as orders_sql
from tallyhouse.plans import queries as plans
from tallyhouse.realestate import queries as realestate
from tallyhouse.realestate import sql as realestate_sql
from tallyhouse.streaming import queries as streaming
from tallyhouse.streaming import sql as streaming_sql
from tallyhouse.web import queries as web
from tallyhouse.web import sql as web_sql
from tests.support import assert_same_rows, connect_duckdb

REFERENCE_SQL = {
    orders.ingest_flat_orders: orders_sql.FLAT_ORDERS,
    orders.ingest_flat_order_items: orders_sql.FLAT_ORDER_ITEMS,
    orders.ingest_flat_item_states: orders_sql.NEW_FLAT_STATES,
    orders.ingest_split_orders: orders_sql.SPLIT_ORDERS,
    orders.ingest_split_order_items: orders_sql.SPLIT_ORDER_ITEMS,
    orders.ingest_split_item_states: orders_sql.SPLIT_ITEM_STATES,
    orders.validate_order_messages: orders_sql.MESSAGE_VALIDATION_RESULTS,
    orders.backfill_orders: orders_sql.BACKFILLED_ORDERS,
    orders.restore_order_dumps: orders_sql.RESTORED_ORDERS,
    orders.write_month_partitions: orders_sql.ORDER_LINE_MONTHS,
    orders.dim_item_states: orders_sql.STATE_DIMENSION,
    orders.fact_orders: orders_sql.ORDER_FACT,
    plans.orders_messages_to_facts: orders_sql.ORDER_FACT_AFTER_LOAD,
    orders.fact_items: orders_sql.ITEM_FACT,
    orders.fact_items_flat_lifecycle: orders_sql.FLAT_LIFECYCLES,
    orders.fact_items_split_lifecycle: orders_sql.SPLIT_LIFECYCLES,
    orders.fact_items_details: orders_sql.ITEM_DETAILS,
    orders.fact_items_points: orders_sql.ITEM_POINTS,
    orders.fact_items_split_only: orders_sql.SPLIT_ONLY_ITEMS,
    orders.fact_revenue_cohorts: orders_sql.REVENUE_COHORTS,
    orders.fact_revenue_cohorts_both_feeds: orders_sql.REVENUE_COHORTS_OF_BOTH_FEEDS,
    orders.order_integrity_faults: orders_sql.INVALID_ORDERS,
    orders.customer_retention: orders_sql.CUSTOMER_RETENTION,
    orders.merchant_fulfilment: orders_sql.MERCHANT_FULFILMENT,
    orders.products_bought_together: orders_sql.PRODUCT_PAIRS,
    orders.shipping_charges_monthly: orders_sql.MONTHLY_CHARGES,
    orders.item_state_transitions: orders_sql.STATE_TRANSITIONS,
    catalog.ingest_catalog_feeds: catalog_sql.FEED_PRODUCTS,
    catalog.catalog_from_offers: catalog_sql.CATALOG_FROM_OFFERS,
    catalog.catalog_from_tables: catalog_sql.CATALOG_FROM_TABLES,
    catalog.dim_products: catalog_sql.PRODUCT_DIMENSION,
    catalog.dim_product_categories: catalog_sql.CATEGORY_DIMENSION,
    catalog.snapshot_catalog_weekly: catalog_sql.WEEKLY_SNAPSHOTS,
    catalog.catalog_price_history: catalog_sql.PRICE_PERIODS,
    web.ingest_web_events: web_sql.FLATTENED_EVENTS,
    web.restate_late_web_events: web_sql.RESTATED_EVENT_LOG,
    plans.web_shards_to_funnel: web_sql.DAILY_FUNNEL_OF_STORED_EVENTS,
    web.funnel_daily: web_sql.DAILY_FUNNEL,
    web.funnel_monthly: web_sql.MONTHLY_FUNNEL,
    web.funnel_monthly_totals: web_sql.MONTHLY_FUNNEL_WITH_TOTALS,
    web.funnel_daily_channels: web_sql.DAILY_CHANNEL_FUNNEL,
    web.funnel_monthly_channels: web_sql.MONTHLY_CHANNEL_FUNNEL,
    web.page_traffic_daily: web_sql.DAILY_PAGE_TRAFFIC,
    web.page_traffic_daily_extended: web_sql.DAILY_PAGE_TRAFFIC_BY_SOURCE,
    web.page_traffic_monthly: web_sql.MONTHLY_PAGE_TRAFFIC,
    web.page_traffic_monthly_extended: web_sql.MONTHLY_PAGE_TRAFFIC_BY_SOURCE,
    web.fact_web_transactions: web_sql.WEB_TRANSACTIONS,
    web.refresh_daily_window: web_sql.REFRESHED_DAILY_TOTALS,
    web.refresh_monthly_window: web_sql.REFRESHED_MONTHLY_TOTALS,
    web.web_sessions: web_sql.SESSIONS,
    web.web_item_funnel: web_sql.ITEM_FUNNEL,
    web.web_parameter_inventory: web_sql.PARAMETER_INVENTORY,
    web.web_shard_lateness: web_sql.SHARD_LATENESS,
    web.web_order_reconciliation: web_sql.ORDER_RECONCILIATION,
    web.order_event_trails: web_sql.ORDER_TRAILS,
    web.campaign_touch_credit: web_sql.TOUCH_CREDIT,
    web.customer_identity_groups: web_sql.IDENTITY_GROUPS,
    marketing.fact_install_cohorts: marketing_sql.INSTALL_COHORTS,
    marketing.install_network_value: marketing_sql.NETWORK_VALUE,
    marketing.ingest_ad_actions: marketing_sql.AD_ACTIONS,
    marketing.campaign_spend_return: marketing_sql.CAMPAIGN_RETURNS,
    realestate.ingest_portal_a_listings: realestate_sql.PORTAL_A_LISTINGS,
    realestate.ingest_portal_b_listings: realestate_sql.PORTAL_B_LISTINGS,
    realestate.append_with_schema_growth: realestate_sql.ATTRIBUTE_HISTORY,
    realestate.reload_registry_records: realestate_sql.REGISTRY_RECORDS,
    realestate.fact_listings_a: realestate_sql.PORTAL_A_FACT,
    realestate.fact_listings_b: realestate_sql.PORTAL_B_FACT,
    plans.listings_pages_to_facts: realestate_sql.LISTING_FACT_AFTER_LOAD,
    realestate.fact_property_transactions: realestate_sql.PROPERTY_TRANSACTIONS,
    realestate.listing_price_changes: realestate_sql.PRICE_CHANGES,
    realestate.asking_versus_sold_prices: realestate_sql.ASKING_VERSUS_SOLD,
    realestate.rental_yields: realestate_sql.RENTAL_YIELDS,
    realestate.listing_supply_calendar: realestate_sql.SUPPLY_CALENDAR,
    realestate.listing_time_on_market: realestate_sql.TIME_ON_MARKET,
    crm.sync_crm_objects: crm_sql.SYNCED_RECORDS,
    crm.crm_field_history: crm_sql.FIELD_CHANGES,
    crm.crm_keyset_pages: crm_sql.KEYSET_PAGES,
    crm.crm_lead_funnel: crm_sql.LEAD_FUNNEL,
    crm.crm_receivables: crm_sql.RECEIVABLES,
    crm.crm_team_rollup: crm_sql.TEAM_ROLLUP,
    backoffice.ingest_mapping_sheets: backoffice_sql.SHEET_CELLS,
    backoffice.mapping_gaps: backoffice_sql.MISSING_MAPPINGS,
    backoffice.snapshot_database_tables: backoffice_sql.DATABASE_PROFILE,
    backoffice.dim_dates: backoffice_sql.CALENDAR,
    backoffice.export_sorted_report: backoffice_sql.ORDER_REPORT_LINES,
    backoffice.discover_new_files: backoffice_sql.PENDING_FILES,
    backoffice.source_freshness: backoffice_sql.SOURCE_FRESHNESS,
    backoffice.load_since_mark: backoffice_sql.ARCHIVE_WATERMARKS,
    streaming.stream_split_messages: streaming_sql.SPLIT_MESSAGE_TOTALS,
    streaming.stream_flat_item_states: streaming_sql.DEDUPLICATED_FLAT_STATES,
    streaming.stream_crm_upserts: streaming_sql.CURRENT_CRM_STATE,
    streaming.stream_funnel_daily: streaming_sql.DAILY_EVENT_COUNTS,
    streaming.stream_purchase_matching: streaming_sql.CONFIRMED_PURCHASES,
}


@pytest.fixture(scope="module")
def folder(sample_lakes):
    return str(sample_lakes / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Run the selected queries concurrently, since no single query saturates the CPU cores."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        query: executor.submit(
            lambda query_fn: query_fn(spark, folder).toArrow(), query
        )
        for query in selected_queries
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(folder, results, query):
    expected = connect_duckdb(folder).sql(REFERENCE_SQL[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)
