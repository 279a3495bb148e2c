"""Jobs that load the attribution provider's event files and build the install cohorts."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.casts import safe_cast
from tallyhouse.functions.naming import resolve_name_collisions, plain_name_of
from tallyhouse.marketing.installs import COHORT_START_DATE, compute_install_cohorts
from tallyhouse.operators.cleaning import cast_to_schema, coerce_timestamps
from tallyhouse.sinks.maintenance import WriteMode
from tallyhouse.sinks.marks import WatermarkLog, compute_watermarks
from tallyhouse.sinks.rejects import unpacked_once
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.delimited import read_blocks, parse_records
from tallyhouse.sources.documents import collect_field_names
from tallyhouse.sources.lake import Lake

EVENTS = TableSpec("attribution_events", month_of="inserted_at")
# Columns that are always in the table schema, even if the first files loaded lack them.
KNOWN_COLUMNS = (
    "_created_at_",
    "_activity_kind_",
    "_event_name_",
    "_os_name_",
    "_gps_adid_",
    "_idfv_",
    "_revenue_usd_",
    "_network_name_",
    "_country_",
    "_app_version_",
)


def load_attribution_files(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    mode: WriteMode = "append",
    replay_date: date | None = None,
    after_history: bool = False,
    folder: str = "attribution",
) -> Table:
    """Load the gzip CSV files modified since the last run, adding new columns as strings.

    Files reprocessed after an interrupted run or in a replay replace their own rows. With ``after_history``,
    the first run resumes from the last load in the lake's history instead of from the beginning.
    """
    files = lake.files(f"{folder}/**csv.gz").withColumn("folder", lit(folder))
    watermark_log = WatermarkLog(warehouse, "attribution", ["folder"])
    table = warehouse.table(EVENTS)
    history = lake.history("attribution_events").withColumn("folder", lit(folder))
    initial_watermarks = (
        compute_watermarks(history, ["folder"], "inserted_at")
        if after_history
        else None
    )
    batch = watermark_log.next_batch(files, replay_date, initial_watermarks)
    if batch.is_empty and table.exists():
        return table

    with unpacked_once(
        read_blocks(batch.files, rename=plain_name_of), warehouse, "attribution"
    ) as blocks:
        field_names = dict.fromkeys(
            [*KNOWN_COLUMNS, *collect_field_names(blocks, "header")]
        )
        columns = resolve_name_collisions(
            field_names, taken=["file_name", "inserted_at"]
        )
        events = coerce_timestamps(
            parse_records(blocks, columns, keep=["file_path AS file_name"])
        ).withColumns(
            {
                "_revenue_usd_": safe_cast("_revenue_usd_", "double"),
                "inserted_at": lit(batch.newest or run_at),
            }
        )
        if mode == "replace":
            table.replace(events)
        else:
            table.upsert(events, ["file_name"], since=batch.covers_from)
    watermark_log.commit(batch, run_at)
    return table


def read_events(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Union the lake's historical events with the events loaded into the warehouse."""
    history = lake.history("attribution_events")
    table = warehouse.table(EVENTS)
    if not table.exists():
        return history
    renamed = table.read().selectExpr(
        "file_name", "inserted_at", *(f"{n} AS {n.strip('_')}" for n in KNOWN_COLUMNS)
    )
    return history.union(cast_to_schema(renamed, history.schema))


def build_install_cohorts(
    lake: Lake, warehouse: Warehouse, *, since: date = COHORT_START_DATE
) -> Table:
    """Rebuild the install cohorts table from historical and newly loaded events."""
    table = warehouse.table("fact_install_cohorts")
    table.replace(compute_install_cohorts(read_events(lake, warehouse), since))
    return table
