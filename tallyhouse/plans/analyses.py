"""Analyses that are fully recomputed from all stored data, and the job that publishes them as tables."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.backoffice.freshness import arrivals, compute_freshness
from tallyhouse.backoffice.sheets import find_missing_mappings
from tallyhouse.catalog.builds import read_catalog_loads
from tallyhouse.catalog.models import build_price_history
from tallyhouse.crm import reports
from tallyhouse.crm.records import paginate_by_keyset
from tallyhouse.crm.sync import INITIAL_LOAD_LOOKBACK
from tallyhouse.functions.predicates import one_of
from tallyhouse.marketing import ads, attribution, installs, mailings
from tallyhouse.orders import baskets, expenses, insights, integrity
from tallyhouse.orders.item_fact import compute_item_lifecycles
from tallyhouse.orders.shop import Shop, stored_orders, read_states
from tallyhouse.realestate import market
from tallyhouse.realestate.jobs import FACT_LISTINGS, REGISTRY, stored_snapshots
from tallyhouse.realestate.listing_fact import compute_listing_fact
from tallyhouse.realestate.registry import build_transaction_fact
from tallyhouse.session import run_together
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake
from tallyhouse.web import audiences, commerce, events, inventory, journeys
from tallyhouse.web.jobs import USER_SKETCHES, final_visits


def publish_analyses(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    names: Sequence[str],
    web_tenant: str = "b2c",
) -> list[Table]:
    """Overwrite ``analysis_<name>`` for each name. Unknown names raise a ``ValueError`` listing the valid ones."""
    analyses = get_analyses(lake, warehouse, run_at, web_tenant)
    unknown_names = [name for name in names if name not in analyses]
    if unknown_names:
        raise ValueError(
            f"There is no analysis {', '.join(unknown_names)}. Choose from {', '.join(analyses)}."
        )

    def publish(name: str) -> Table:
        table = warehouse.table(f"analysis_{name}")
        table.replace(analyses[name](), even_if_empty=True)
        return table

    return run_together(lake.spark, [partial(publish, name) for name in names])


def get_analyses(
    lake: Lake, warehouse: Warehouse, run_at: datetime, web_tenant: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return the analysis functions keyed by name. Each reads its inputs only when called."""
    read_orders = partial(stored_orders, lake, warehouse)
    read_snapshots = partial(stored_snapshots, lake, warehouse)
    read_visits = partial(final_visits, lake)
    read_crm = partial(lake.table, "crm_records")
    read_sales = warehouse.table(REGISTRY["sales"]).read
    read_rents = warehouse.table(REGISTRY["rents"]).read
    read_listings = warehouse.table(FACT_LISTINGS).read

    def read_final_shards() -> DataFrame:
        return events.filter_shards(lake.table("web_events"), "final")

    def read_web_orders() -> DataFrame:
        return read_orders().where(one_of("business_type", [web_tenant]))

    def compute_flat_lifecycles() -> DataFrame:
        return compute_item_lifecycles(
            Shop.load(lake, warehouse).where("feed = 'flat'"),
            lake.sheet("status"),
            run_at,
        )

    return {
        "customer_retention": lambda: insights.compute_customer_retention(
            read_orders()
        ),
        "merchant_fulfilment": lambda: insights.compute_merchant_fulfilment(
            compute_flat_lifecycles()
        ),
        "state_transitions": lambda: insights.compute_state_transitions(
            read_states(lake, warehouse)
        ),
        "faulty_orders": lambda: integrity.find_invalid_orders(
            Shop.load(lake, warehouse)
        ),
        "product_pairs": lambda: baskets.compute_product_pairs(
            Shop.load(lake, warehouse)
        ),
        "monthly_charges": lambda: expenses.compute_monthly_charges(
            expenses.read_expenses(warehouse)
        ),
        "price_history": lambda: build_price_history(
            read_catalog_loads(lake, warehouse)
        ),
        "item_funnel": lambda: commerce.build_item_funnel(read_final_shards()),
        "order_reconciliation": lambda: commerce.reconcile_orders(
            read_visits(), read_web_orders()
        ),
        "sessions": lambda: audiences.build_sessions(read_visits()),
        "identity_groups": lambda: audiences.resolve_identities(
            read_visits(), read_web_orders()
        ),
        "reach": lambda: audiences.estimate_rolling_reach(
            warehouse.table(USER_SKETCHES).read()
        ),
        "parameter_inventory": lambda: inventory.build_parameter_inventory(
            lake.table("web_events")
        ),
        "shard_lateness": lambda: inventory.compute_shard_lateness(read_final_shards()),
        "network_value": lambda: installs.compute_network_value(
            attribution.read_events(lake, warehouse)
        ),
        "campaign_returns": lambda: ads.compute_campaign_returns(
            lake.table("api_pages"), read_visits()
        ),
        "touch_credit": lambda: journeys.touch_credit(read_visits()),
        "mailing_engagement": lambda: mailings.compute_engagement(
            mailings.read_activity(warehouse)
        ),
        "price_changes": lambda: market.detect_price_changes(read_snapshots()),
        "rate_quantiles": lambda: market.compute_unit_price_quantiles(read_snapshots()),
        "time_on_market": lambda: market.compute_time_on_market(read_snapshots()),
        "asking_versus_sold": lambda: market.compare_asking_and_sold_prices(
            compute_listing_fact(read_snapshots()), build_transaction_fact(read_sales())
        ),
        "supply_calendar": lambda: market.compute_daily_supply(
            read_listings(), warehouse.table("dim_dates").read()
        ),
        "rental_yields": lambda: market.compute_rental_yields(
            read_sales(), read_rents()
        ),
        "record_pages": lambda: paginate_by_keyset(
            read_crm(), cursor=run_at - INITIAL_LOAD_LOOKBACK
        ),
        "lead_funnel": lambda: reports.build_lead_funnel(read_crm()),
        "receivables": lambda: reports.compute_receivables(read_crm(), run_at.date()),
        "team_rollup": lambda: reports.build_team_rollup(read_crm()),
        "source_freshness": lambda: compute_freshness(arrivals(lake), run_at),
        "mapping_gaps": lambda: find_missing_mappings(lake, warehouse, web_tenant),
    }
