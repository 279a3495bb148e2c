"""Registry of all jobs, keyed by name.

A job is a function that takes ``(lake, warehouse)`` plus keyword options and returns the tables or reports it wrote.
"""

from tallyhouse.backoffice import (
    calendar,
    copies,
    exports,
    extracts,
    housekeeping,
    sheets,
)
from tallyhouse.catalog import builds as catalog
from tallyhouse.crm import history, lead_model, sync
from tallyhouse.marketing import ads, attribution, mailings
from tallyhouse.orders import builds, loads, recovery
from tallyhouse.plans import analyses, runs, sql_models
from tallyhouse.realestate import jobs as realestate
from tallyhouse.realestate import price_model
from tallyhouse.web import jobs as web

JOBS = {
    job.__name__: job
    for job in (
        loads.load_order_feed,
        loads.validate_messages,
        loads.store_order_lines,
        recovery.backfill_orders,
        recovery.restore_dumps,
        builds.build_state_dimension,
        builds.build_order_fact,
        builds.build_item_fact,
        builds.update_item_fact,
        builds.build_item_lifecycles,
        builds.build_split_only_items,
        builds.build_revenue_cohorts,
        catalog.load_catalog_feeds,
        catalog.reload_current_catalog,
        catalog.build_wholesale_catalog,
        catalog.build_product_dimension,
        catalog.build_category_dimension,
        catalog.snapshot_catalog,
        web.load_web_events,
        web.backfill_event_log,
        web.restate_event_log,
        web.build_funnel,
        web.build_web_transactions,
        web.trace_orders,
        web.build_user_sketches,
        attribution.load_attribution_files,
        attribution.build_install_cohorts,
        ads.load_ad_actions,
        mailings.load_mailing_archives,
        realestate.load_listings,
        realestate.archive_portal_attributes,
        realestate.build_listing_fact,
        realestate.reload_registry,
        realestate.build_property_transactions,
        price_model.estimate_prices,
        sync.sync_objects,
        history.track_fields,
        lead_model.score_leads,
        sheets.publish_sheets,
        extracts.load_latest_extracts,
        copies.load_csv_folders,
        copies.load_delimited_files,
        copies.keep_weekly_history,
        copies.snapshot_database,
        calendar.build_calendar,
        housekeeping.list_pending_files,
        housekeeping.archive_messages,
        housekeeping.audit_headers,
        exports.export_report,
        analyses.publish_analyses,
        sql_models.build_sql_model,
        runs.order_run,
        runs.item_run,
        runs.app_run,
        runs.web_run,
        runs.listing_run,
    )
}
