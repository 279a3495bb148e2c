"""Query entry points that run the real estate jobs against a lake snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.backoffice.calendar import build_calendar
from tallyhouse.functions.casts import build_mapping_exprs
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.profile import profile_column_history
from tallyhouse.realestate import jobs, market, price_model, registry
from tallyhouse.realestate.listing_fact import MEASURE_TYPE, compute_listing_fact
from tallyhouse.session import materialize
from tallyhouse.snapshot import RUN_DATE, open_snapshot
from tallyhouse.sources.lake import Lake


def ingest_portal_a_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest portal A's saved pages as string-typed snapshots and return the main columns."""
    columns = """name listing_nk price_text type_identifier bedroom_name bedroom_value bathroom_value size
        default_price date_insert completion_status verified location_tree_path share_url inserted_at"""
    return (
        jobs.load_listings(*open_snapshot(spark, data_dir), portal="a")
        .read()
        .select(columns.split())
    )


def ingest_portal_b_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest portal B's saved search hits as string-typed snapshots and return the main columns."""
    columns = """name listing_nk default_price bedroom_value category_identifier offering_type type_identifier
        broker_id agent_id listed_by listing_level_label location_tree_path is_expired date_insert
        size_unit_identifier price_period_label inserted_at"""
    return (
        jobs.load_listings(*open_snapshot(spark, data_dir), portal="b")
        .read()
        .select(columns.split())
    )


def append_with_schema_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append portal A's crawls with schema evolution and return each column's first-seen time and completeness."""
    return profile_column_history(
        jobs.archive_portal_attributes(*open_snapshot(spark, data_dir)).read()
    )


def reload_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all registry fetches and return the main fields of the current sale and rent records."""
    tables = jobs.reload_registry(
        *open_snapshot(spark, data_dir), datasets=list(registry.DATASETS)
    )
    return union_by_name(
        table.read().selectExpr(
            f"'{dataset.api}' AS api",
            f"{dataset.number} AS record_number",
            *build_mapping_exprs(
                {
                    "record_time": (dataset.time, "timestamp"),
                    "amount": (dataset.amount, MEASURE_TYPE),
                }
            ),
            "area_en",
            "project_en",
            "inserted_at AS fetched_at",
        )
        for table, dataset in zip(tables, registry.DATASETS.values())
    )


def fact_listings_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build portal A's listing fact table, with one typed row per priced listing and crawl."""
    return _build_portal_listing_fact(spark, data_dir, "a")


def fact_listings_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build portal B's listing fact table, with the same schema as portal A's and bucketed bedroom counts."""
    return _build_portal_listing_fact(spark, data_dir, "b")


def fact_property_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load registered sales and build the typed transaction fact table, with dates in local time."""
    lake, warehouse = open_snapshot(spark, data_dir)
    jobs.reload_registry(lake, warehouse, datasets=["sales"])
    return jobs.build_property_transactions(lake, warehouse, run_date=RUN_DATE).read()


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in a listing's asking price between crawls."""
    return market.detect_price_changes(Lake(spark, data_dir).table("listing_snapshots"))


def approx_listing_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of asking price per square foot by portal, crawl and property type."""
    return market.compute_unit_price_quantiles(
        Lake(spark, data_dir).table("listing_snapshots")
    )


def asking_versus_sold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median asking and registered sale prices per square foot by area."""
    lake = Lake(spark, data_dir)
    sales = registry.build_transaction_fact(_read_registry_records(lake, "sales"))
    return market.compare_asking_and_sold_prices(
        compute_listing_fact(lake.table("listing_snapshots")), sales
    )


def rental_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross rental yields by area and property type from registered rents and sale prices."""
    lake = Lake(spark, data_dir)
    return market.compute_rental_yields(
        _read_registry_records(lake, "sales"), _read_registry_records(lake, "rents")
    )


def listing_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's time on market, its first and last price, and whether it is still listed."""
    return market.compute_time_on_market(
        Lake(spark, data_dir).table("listing_snapshots")
    )


def listing_supply_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing fact and calendar tables, and return new listing counts by portal, city and day."""
    lake, warehouse = open_snapshot(spark, data_dir)
    fact = jobs.build_listing_fact(lake, warehouse)
    calendar = build_calendar(lake, warehouse, run_date=RUN_DATE)
    return market.compute_daily_supply(fact.read(), calendar.read())


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on listings first seen before 23 November 2024 and score every listing."""
    predictions, _ = price_model.estimate_prices(
        *open_snapshot(spark, data_dir), holdout_from=date(2024, 11, 23)
    )
    return predictions.read()


def _build_portal_listing_fact(
    spark: SparkSession, data_dir: str, portal: jobs.Portal
) -> DataFrame:
    fact = jobs.build_listing_fact(*open_snapshot(spark, data_dir), portals=[portal])
    return fact.read().drop("listing_date_nk", "inserted_at")


def _read_registry_records(lake: Lake, dataset_name: str) -> DataFrame:
    dataset = registry.DATASETS[dataset_name]
    pages = materialize(registry.parse_valid_pages(lake.table("api_pages"), dataset))
    return registry.get_current_records(
        pages, registry.get_latest_fetches(pages), dataset
    )
