"""Jobs that load listings and registry records and build the real estate fact tables.

Jobs process crawls from ``since`` onward, or all crawls by default. Reloading a crawl date overwrites it.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tallyhouse.functions.dates import Lookback, get_window_start
from tallyhouse.functions.predicates import in_range, one_of
from tallyhouse.operators.cleaning import cast_to_schema, fill_missing_strings
from tallyhouse.operators.joins import KeySet
from tallyhouse.realestate import portals, registry
from tallyhouse.realestate.listing_fact import compute_listing_fact
from tallyhouse.session import cached, run_together
from tallyhouse.sinks.maintenance import restate
from tallyhouse.sinks.marks import resuming
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.documents import (
    collect_field_names,
    collect_field_names_by,
    expand_map_to_columns,
)
from tallyhouse.sources.lake import Lake

log = logging.getLogger(__name__)

Portal = Literal["a", "b"]
ALL_PORTALS: Sequence[Portal] = ("a", "b")

SNAPSHOTS = {
    portal: TableSpec(f"portal_{portal}_listings", ("crawl_date",))
    for portal in ALL_PORTALS
}
RAW_ATTRIBUTES = TableSpec("portal_a_attributes", month_of="inserted_at")
REGISTRY = {
    name: TableSpec(dataset.api, month_of="record_date")
    for name, dataset in registry.DATASETS.items()
}
FACT_LISTINGS = TableSpec("fact_listings", ("listing_source_nk", "crawl_date"))
FACT_TRANSACTIONS = TableSpec(
    "fact_property_transactions", month_of="transaction_date_nk"
)


def load_listings(
    lake: Lake,
    warehouse: Warehouse,
    *,
    portal: Portal,
    since: date | None = None,
    only_new: bool = False,
) -> Table:
    """Load a portal's crawls into its string-typed snapshot table. New attributes become new columns."""
    pages_df = lake.table("api_pages").where(col("api") == f"portal_{portal}")
    if only_new:
        with resuming(
            warehouse, SNAPSHOTS[portal].name, pages_df, "fetched_at", ["api"]
        ) as resume_date:
            return load_listings(lake, warehouse, portal=portal, since=resume_date)
    pages_df = pages_df.where(in_range("fetched_at", since))
    table = warehouse.table(SNAPSHOTS[portal])

    def write_snapshots(listings_df: DataFrame) -> None:
        table.overwrite_partitions(
            listings_df.withColumn("crawl_date", to_date("inserted_at"))
        )

    if portal == "b":
        write_snapshots(portals.extract_portal_b_listings(pages_df))
        return table
    with cached(portals.extract_portal_a_entries(pages_df)) as entries_df:
        write_snapshots(
            portals.extract_portal_a_listings(
                entries_df, collect_field_names(entries_df, "map_keys(attributes)")
            )
        )
    return table


def archive_portal_attributes(
    lake: Lake, warehouse: Warehouse, *, since: date | None = None
) -> Table:
    """Archive portal A's attributes one crawl at a time, writing only the columns present in each crawl.

    A null in this table therefore means that the portal did not send the attribute in that crawl.
    """
    table = warehouse.table(RAW_ATTRIBUTES)
    pages_df = lake.table("api_pages").where(in_range("fetched_at", since))
    with cached(
        portals.extract_portal_a_entries(pages_df).select("attributes", "inserted_at")
    ) as entries_df:
        table.create(entries_df.select("inserted_at").schema)
        for crawled_at, keys in collect_field_names_by(
            entries_df, "map_keys(attributes)", by="inserted_at"
        ).items():
            crawl_filter = (col("inserted_at") == crawled_at) & table.dated(
                crawled_at.date(), crawled_at.date()
            )
            table.replace_where(
                fill_missing_strings(
                    expand_map_to_columns(entries_df, "attributes", keys)
                ),
                crawl_filter,
            )
            log.info(
                "Columns of %s after the crawl of %s: %s",
                table.name,
                crawled_at,
                table.describe(),
            )
    return table


def stored_snapshots(
    lake: Lake, warehouse: Warehouse, since: date | None = None
) -> DataFrame:
    """Union both portals' historical snapshots from the lake with those loaded into the warehouse."""
    snapshots_df = lake.history("listing_snapshots").where(
        in_range("inserted_at", since)
    )
    for portal, spec in SNAPSHOTS.items():
        table = warehouse.table(spec)
        if table.exists():
            loaded_df = table.read().where(in_range("crawl_date", since))
            snapshots_df = snapshots_df.union(
                cast_to_schema(
                    loaded_df.withColumn("portal", lit(portal)), snapshots_df.schema
                )
            )
    return snapshots_df


def build_listing_fact(
    lake: Lake,
    warehouse: Warehouse,
    *,
    portals: Sequence[Portal] = ALL_PORTALS,
    since: date | None = None,
    only_new: bool = False,
) -> Table:
    """Build the shared listing fact, overwriting the partition of each processed portal and crawl date."""
    if only_new:
        snapshots_df = stored_snapshots(lake, warehouse).where(
            one_of("portal", portals)
        )
        with resuming(
            warehouse, FACT_LISTINGS.name, snapshots_df, "inserted_at", ["portal"]
        ) as resume_date:
            return build_listing_fact(
                lake, warehouse, portals=portals, since=resume_date
            )
    table = warehouse.table(FACT_LISTINGS)
    snapshots_df = stored_snapshots(lake, warehouse, since).where(
        one_of("portal", portals)
    )
    table.overwrite_partitions(compute_listing_fact(snapshots_df))
    return table


def reload_registry(
    lake: Lake,
    warehouse: Warehouse,
    *,
    datasets: Sequence[Literal["sales", "rents"]] = ("sales", "rents"),
    date_from: date | None = None,
    date_to: date | None = None,
    only_new: bool = False,
) -> list[Table]:
    """Overwrite the registry records for each date in the range that is covered by a valid fetch.

    Failed fetches delete nothing. A record withdrawn at the source is deleted when its date is refetched.
    """

    def load_incremental(name: str) -> Table:
        pages_df = lake.table("api_pages").where(
            col("api") == registry.DATASETS[name].api
        )
        with resuming(
            warehouse, REGISTRY[name].name, pages_df, "fetched_at", ["api"]
        ) as resume_date:
            (start_date,) = (
                pages_df.where(in_range("fetched_at", resume_date))
                .agg(F.min("date_from"))
                .first()
            )
            return reload_registry(
                lake, warehouse, datasets=[name], date_from=start_date
            )[0]

    def reload_dataset(name: str) -> Table:
        dataset = registry.DATASETS[name]
        table = warehouse.table(REGISTRY[name])
        with cached(
            registry.parse_valid_pages(
                lake.table("api_pages"), dataset, date_from, date_to
            )
        ) as pages_df:
            fetches_df = registry.get_latest_fetches(pages_df, date_from, date_to)
            fields = collect_field_names(
                pages_df.selectExpr("explode(records) AS record"), "map_keys(record)"
            )
            records_df = registry.get_current_records(
                pages_df, fetches_df, dataset, fields
            )
            table.replace_keys(
                records_df, KeySet(fetches_df.select("record_date")), since=date_from
            )
        return table

    return run_together(
        lake.spark,
        [
            partial(load_incremental if only_new else reload_dataset, name)
            for name in datasets
        ],
    )


def build_property_transactions(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_date: date,
    lookback: Lookback | None = None,
) -> Table:
    """Build or restate the property transaction fact from the stored registry sales records."""
    since = get_window_start(run_date, lookback)
    sales_df = warehouse.table(REGISTRY["sales"]).read(
        since and since - timedelta(days=1)
    )
    return restate(
        warehouse.table(FACT_TRANSACTIONS),
        registry.build_transaction_fact(sales_df),
        since,
    )
