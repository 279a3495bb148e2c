"""Incrementally sync each CRM object to its own warehouse table."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tallyhouse.crm.records import RECORD_KEY, field_list_sql
from tallyhouse.functions.predicates import any_of, one_of
from tallyhouse.operators.aggregates import aggregate, get_last_per_key
from tallyhouse.operators.cleaning import add_load_timestamp
from tallyhouse.operators.joins import KeySet, lookup
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.session import cached, run_together
from tallyhouse.sinks.marks import WatermarkLog, compute_watermarks
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.documents import (
    VARIANT_MAP_TYPE,
    to_string_map,
    collect_field_names_by,
    parse_bodies,
    expand_map_to_columns,
)
from tallyhouse.sources.lake import Lake

# Lookback window for an object's initial load.
INITIAL_LOAD_LOOKBACK = timedelta(days=5 * 365)
# Each object has a watermark on both of these columns.
WATERMARK_COLUMNS = ["created_date", "last_modified_date"]
WATERMARK_KEY = ("object_name", "marked_column")
# Body fields that are always stored, regardless of the object's field list.
IDENTIFYING_FIELDS = ("Id", "CreatedDate", "LastModifiedDate")


def sync_objects(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    objects: Sequence[str] | None = None,
    fields: Mapping[str, Sequence[str]] | None = None,
    keep_versions: bool = False,
) -> list[Table]:
    """Sync each object's table to the CRM state as of ``run_at`` and return the tables that changed.

    An object's initial load overwrites its table. Later runs upsert records created or modified since
    its watermarks, or append them as new versions if ``keep_versions`` is set. For an object listed in
    ``fields``, only the listed body fields and ``IDENTIFYING_FIELDS`` are stored.
    """
    watermark_log = WatermarkLog(warehouse, "crm", WATERMARK_KEY)
    watermarks = watermark_log.marks()
    versions_df = lake.table("crm_records").where(
        one_of("object_name", objects) & (col("seen_at") <= run_at)
    )
    changed_records_df = _get_changed_records(
        versions_df, watermark_log.entries() if watermarks else None, run_at
    )
    with cached(_to_table_rows(changed_records_df, fields or {})) as updates_df:

        def write_object_table(object_name: str, field_names: list[str]) -> Table:
            object_df = updates_df.where(col("object_name") == object_name).drop(
                "object_name"
            )
            output_df = add_load_timestamp(
                expand_map_to_columns(object_df, "fields", field_names, str.lower),
                run_at,
            )
            table = warehouse.table(get_object_table_spec(object_name))
            if (object_name, "created_date") not in watermarks:
                table.replace(output_df)
            elif keep_versions:
                table.append_absent(output_df, ["record_id", "seen_at"])
            else:
                table.upsert(output_df, ["record_id"])
            return table

        fields_by_object = collect_field_names_by(
            updates_df, "map_keys(fields)", by="object_name"
        )
        tables = run_together(
            lake.spark,
            [partial(write_object_table, *item) for item in fields_by_object.items()],
        )
        timestamps_df = updates_df.unpivot(
            "object_name", WATERMARK_COLUMNS, "marked_column", "time"
        )
        watermark_log.record(
            compute_watermarks(timestamps_df, WATERMARK_KEY, "time"), run_at
        )
    return tables


def get_object_table_spec(object_name: str) -> TableSpec:
    """Return a spec partitioned by creation year. Mostly recent records change, so few partitions are rewritten."""
    return TableSpec(f"crm_{object_name}", ("created_year",), cluster_by=("record_id",))


def _get_changed_records(
    versions_df: DataFrame, watermark_log_df: DataFrame | None, run_at: datetime
) -> DataFrame:
    """Return the latest version of each record if it is at or after either of its object's watermarks.

    Objects without watermarks use the initial load lookback instead. After the first run, only records with a
    qualifying version are deduplicated.
    """
    is_recent = col("created_date") >= run_at - INITIAL_LOAD_LOOKBACK
    if watermark_log_df is None:
        return get_last_per_key(versions_df, RECORD_KEY, ["seen_at"]).where(is_recent)
    max_watermarks_sql = ", ".join(
        f"max(IF(marked_column = '{column}', mark, NULL)) AS {column}"
        for column in WATERMARK_COLUMNS
    )
    watermarks_df = aggregate(
        watermark_log_df, ["object_name"], marks=f"struct({max_watermarks_sql})"
    )
    is_at_or_after_watermark = any_of(
        col(column) >= col(f"marks.{column}") for column in WATERMARK_COLUMNS
    )
    joined_df = lookup(
        versions_df, broadcast_if_small(watermarks_df) or watermarks_df, ["object_name"]
    )
    flagged_df = joined_df.withColumn(
        "is_due", when(isnull("marks"), is_recent).otherwise(is_at_or_after_watermark)
    ).drop("marks")
    affected_df = KeySet(flagged_df.where("is_due").select(*RECORD_KEY)).members(
        flagged_df
    )
    return (
        get_last_per_key(affected_df, RECORD_KEY, ["seen_at"])
        .where("is_due")
        .drop("is_due")
    )


def _to_table_rows(
    records: DataFrame, fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    selected_fields_sql = field_list_sql(
        {
            name: [*IDENTIFYING_FIELDS, *field_names]
            for name, field_names in fields.items()
        }
    )
    filtered_map_sql = f"map_filter(document, (key, value) -> array_contains({selected_fields_sql}, key) IS NOT FALSE)"
    return parse_bodies(records, VARIANT_MAP_TYPE).selectExpr(
        "* EXCEPT (body, document)",
        f"{to_string_map(filtered_map_sql, objects=False)} AS fields",
        "year(created_date) AS created_year",
    )
