"""Preconfigured queries that run the catalogue jobs against a lake snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import builds, models
from tallyhouse.operators.joins import union_by_name
from tallyhouse.snapshot import RUN_AT, open_snapshot


def ingest_catalog_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both product feeds and return the deduplicated union of their common columns."""
    feeds = builds.load_catalog_feeds(*open_snapshot(spark, data_dir), run_at=RUN_AT)
    columns = """feed id_sku_config id_sku_simple id_category category_name_en brand_name_en config_name_en
        simple_name_en simple_quantity if_simple_active gross_default_price net_default_price merchant_name_en"""
    return union_by_name(
        feed.read().select(columns.split()) for feed in feeds
    ).distinct()


def catalog_from_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wholesale catalogue from the offer feed and its attributes."""
    return builds.build_wholesale_catalog(
        *open_snapshot(spark, data_dir), source="offers"
    ).read()


def catalog_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wholesale catalogue from the six product tables."""
    return builds.build_wholesale_catalog(
        *open_snapshot(spark, data_dir), source="tables"
    ).read()


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per tenant and SKU across both feeds."""
    return builds.build_product_dimension(*open_snapshot(spark, data_dir)).read()


def dim_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension with mapped top-level names and commission."""
    return builds.build_category_dimension(*open_snapshot(spark, data_dir)).read()


def snapshot_catalog_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly catalogue snapshots from loads that arrived at irregular intervals."""
    return builds.snapshot_catalog(*open_snapshot(spark, data_dir)).read()


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's periods of unchanged price and availability."""
    return models.build_price_history(
        builds.read_catalog_loads(*open_snapshot(spark, data_dir))
    )
