"""Change history for tracked CRM fields. Names and remarks are not tracked, so they are never stored."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.crm.records import RECORD_KEY, field_list_sql
from tallyhouse.crm.sync import sync_objects
from tallyhouse.functions.predicates import one_of
from tallyhouse.operators.ordered import with_preceding
from tallyhouse.operators.sizing import repartition_if_needed
from tallyhouse.session import run_together
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.documents import (
    NUMBER_MARKER,
    parse_bodies,
    strip_number_markers,
)
from tallyhouse.sources.lake import Lake

FIELD_HISTORY = TableSpec(
    "field_history", ("object_name",), cluster_by=("record_id", "changed_at")
)
# The fields of each object that reports need.
TRACKED_FIELDS = {
    "Lead": (
        "Status__c",
        "LeadSource",
        "Lead_Channel__c",
        "Project__c",
        "Country_Code__c",
        "IsConverted",
    ),
    "Opportunity": ("LeadNumber__c", "Status__c", "OwnerId", "Project__c", "IsWon"),
    "SalesOrder__c": ("Status__c", "OwnerId", "ProjectName__c", "SellingPrice__c"),
    "InstallmentLines__c": ("SalesOrder__c", "InstallmentAmount__c", "Due_Date__c"),
    "ReceiptAllocation__c": (
        "SalesOrder__c",
        "InstallmentLine__c",
        "AmountApplied__c",
        "Unapply__c",
    ),
    "User": ("ManagerId", "Department", "IsActive"),
}


def track_fields(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    fields: Mapping[str, Sequence[str]] = TRACKED_FIELDS,
) -> list[Table]:
    """Overwrite the history of the objects in ``fields`` and sync their current tables with only those fields."""
    versions = lake.table("crm_records").where(col("seen_at") <= run_at)
    history = warehouse.table(FIELD_HISTORY)
    sync = partial(
        sync_objects,
        lake,
        warehouse,
        run_at=run_at,
        objects=list(fields),
        fields=fields,
    )
    _, current_tables = run_together(
        lake.spark,
        [
            lambda: history.overwrite_partitions(
                detect_field_changes(versions, fields)
            ),
            sync,
        ],
    )
    return [history, *current_tables]


def detect_field_changes(
    versions: DataFrame, fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per change to a tracked field between consecutive versions, valid until its next change.

    Values are strings, as written in the body. They are null if missing or unparseable, and before the first version.
    """
    tracked_versions = repartition_if_needed(
        versions.where(one_of("object_name", list(fields)))
    )
    parsed = parse_bodies(
        tracked_versions,
        "map<string, string>",
        numbers_as_written=True,
        mark=NUMBER_MARKER,
    )
    values_expr = f"transform({field_list_sql(fields)}, name -> {strip_number_markers('document[name]')}) AS field_values"
    snapshots = parsed.selectExpr(*RECORD_KEY, "seen_at", values_expr).distinct()
    changes = (
        with_preceding(
            snapshots,
            RECORD_KEY,
            ["seen_at"],
            before=("max", "struct(seen_at, field_values)"),
        )
        .selectExpr("*", "posexplode(field_values) AS (place, new_value)")
        .selectExpr(
            "object_name",
            "record_id",
            f"{field_list_sql(fields)}[place] AS field_name",
            "seen_at AS changed_at",
            "before.field_values[place] AS old_value",
            "new_value",
            "-unix_micros(seen_at) AS age",
        )
        .where("NOT old_value <=> new_value")
    )
    return with_preceding(
        changes, [*RECORD_KEY, "field_name"], ["age"], valid_to=("min", "changed_at")
    ).drop("age")
