"""Preconfigured queries that run the CRM jobs against a lake snapshot."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.crm import history, lead_model, records, reports, sync
from tallyhouse.operators.cleaning import union_with_schema
from tallyhouse.snapshot import RUN_AT, RUN_DATE, open_snapshot
from tallyhouse.sources.lake import Lake


def sync_crm_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every object as of 1 December 2024, sync again at the snapshot's end and return the stored records."""
    lake, warehouse = open_snapshot(spark, data_dir)
    run_times = (datetime(2024, 12, 1, tzinfo=UTC), RUN_AT)
    tables = {
        table.name: table
        for run_at in run_times
        for table in sync.sync_objects(lake, warehouse, run_at=run_at)
    }
    object_dfs = (
        t.read().withColumn("object_name", lit(name.removeprefix("crm_")))
        for name, t in tables.items()
    )
    schema = """object_name string, record_id string, created_date timestamp, last_modified_date timestamp,
        name string, status__c string, inserted_at timestamp"""
    return (
        union_with_schema(spark, schema, object_dfs)
        .withColumnRenamed("status__c", "status")
        .withColumn("loaded_in_run", when(col("inserted_at") == RUN_AT, 2).otherwise(1))
        .drop("inserted_at")
    )


def crm_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the tracked fields of each object and return their change history."""
    history_table, *_ = history.track_fields(
        *open_snapshot(spark, data_dir), run_at=RUN_AT
    )
    return history_table.read()


def crm_keyset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record created in the last five years with its page number and position, at 2,000 per page."""
    return records.paginate_by_keyset(
        _versions(spark, data_dir), cursor=RUN_AT - sync.INITIAL_LOAD_LOOKBACK
    )


def crm_lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads, conversions and won opportunities by month, source and project."""
    return reports.build_lead_funnel(_versions(spark, data_dir))


def crm_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed, paid and overdue amounts for each property booking."""
    return reports.compute_receivables(_versions(spark, data_dir), RUN_DATE)


def crm_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up booked property sales through the management hierarchy."""
    return reports.build_team_rollup(_versions(spark, data_dir))


def lead_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the conversion model on leads created before October 2024 and score every lead."""
    scores_table, _ = lead_model.score_leads(
        *open_snapshot(spark, data_dir), holdout_from=date(2024, 10, 1)
    )
    return scores_table.read()


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).table("crm_records")
