"""Entry points that run the marketing jobs against a lake snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marketing import ads, attribution, installs, mailings
from tallyhouse.snapshot import RUN_AT, open_snapshot
from tallyhouse.sources.lake import Lake
from tallyhouse.web.jobs import final_visits


def ingest_attribution_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all attribution files, handling schema drift, and return the known event columns."""
    events = attribution.load_attribution_files(
        *open_snapshot(spark, data_dir), run_at=RUN_AT
    )
    return events.read().select("file_name", *attribution.KNOWN_COLUMNS, "inserted_at")


def fact_install_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily app revenue by install date cohort."""
    return attribution.build_install_cohorts(*open_snapshot(spark, data_dir)).read()


def install_network_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1-, 7- and 30-day revenue by acquisition network and install month."""
    return installs.compute_network_value(
        attribution.read_events(*open_snapshot(spark, data_dir))
    )


def ingest_ad_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all advertising responses and return one row per campaign page and action."""
    actions = ads.load_ad_actions(*open_snapshot(spark, data_dir))
    return actions.read().select(
        "page_id", *ads.INSIGHT_FIELDS, "action_type", "action_value", "inserted_at"
    )


def campaign_spend_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's latest spend with its attributed web purchases."""
    lake = Lake(spark, data_dir)
    return ads.compute_campaign_returns(lake.table("api_pages"), final_visits(lake))


def ingest_marketing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all mailing archives into one table per member and return the union of those tables."""
    lake, warehouse = open_snapshot(spark, data_dir)
    mailings.load_mailing_archives(lake, warehouse)
    return mailings.read_activity(warehouse)


def mailing_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mailing archives and return each mailing's recipients, opens and bounces."""
    return mailings.compute_engagement(ingest_marketing_archives(spark, data_dir))
