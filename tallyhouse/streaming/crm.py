"""Maintain a current-state CRM table from record versions that may arrive out of order."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.crm.records import RECORD_KEY, extract_body_fields
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.session import cached, materialize
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.streaming.inbox import Inbox

CURRENT_RECORDS = TableSpec(
    "streamed_crm_records", bucket_of="record_id", buckets=16, cluster_by=("record_id",)
)


def consume_crm_versions(
    inbox: Inbox, warehouse: Warehouse, buckets: int = CURRENT_RECORDS.buckets
) -> Table:
    """Upsert each record's last-seen version along with its first-seen timestamp.

    A micro-batch reads and rewrites only the buckets of its records. The bucket count is fixed at table creation.
    """
    spec = replace(CURRENT_RECORDS, buckets=buckets)
    versions_df = extract_body_fields(
        inbox.read(warehouse.spark, "crm_records"), {"status": ("Status__c", "string")}
    )
    updates_df = versions_df.selectExpr("*", "seen_at AS first_seen_at")
    inbox.drain(updates_df, warehouse, "crm_versions", partial(_merge_batch, spec))
    return warehouse.table(spec)


def _merge_batch(
    spec: TableSpec, warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    table = warehouse.table(spec)
    if not table.exists():
        table.append(_merge_versions(batch))
        return
    table.repair()
    with cached(batch) as incoming_df:
        existing_df = table.read_keys(incoming_df.select(*RECORD_KEY))
        table.upsert(
            materialize(_merge_versions(incoming_df.unionByName(existing_df))),
            RECORD_KEY,
        )


def _merge_versions(versions_df: DataFrame) -> DataFrame:
    """Merge versions into one row per record. Using only min and max makes this idempotent and order-independent."""
    latest_expr = "max(struct(seen_at, created_date, last_modified_date, status))"
    records_df = aggregate(
        versions_df, RECORD_KEY, first_seen_at="min(first_seen_at)", last=latest_expr
    )
    return records_df.select(*RECORD_KEY, "first_seen_at", "last.*")
