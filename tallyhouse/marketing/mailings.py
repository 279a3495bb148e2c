"""Mailing activity, which arrives as one zip archive of pipe-delimited files per sender and day."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.casts import safe_cast
from tallyhouse.functions.naming import resolve_name_collisions, snake_name_of
from tallyhouse.functions.predicates import one_of
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.cleaning import coerce_timestamps, union_with_schema
from tallyhouse.operators.sizing import collect_distinct_values
from tallyhouse.session import run_together
from tallyhouse.sinks.marks import WatermarkLog
from tallyhouse.sinks.rejects import unpacked_once
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.delimited import read_blocks, parse_records
from tallyhouse.sources.documents import collect_field_names_by
from tallyhouse.sources.lake import Lake

TABLE_PREFIX = "sftp_"
# The combined schema of all archive members.
ACTIVITY_SCHEMA = """file_path string, archive_date date, target_table string, send_id string, subscriber_key string,
    email_address string, created_at timestamp, bounce_reason string, device_attribute string"""

_ARCHIVE_DATE_EXPR = r"try_cast(regexp_replace(file_path, r'^.*(\d\d)(\d\d)(\d{4})\.zip$', '$3-$2-$1') AS date)"
_TARGET_TABLE_EXPR = f"'{TABLE_PREFIX}' || substring_index(member, '.', 1)"
_LINEAGE_COLUMNS = ("file_path", "archive_date")


def load_mailing_archives(
    lake: Lake,
    warehouse: Warehouse,
    *,
    days: Sequence[date] | None = None,
    only_new: bool = False,
    folder: str = "marketing",
) -> list[Table]:
    """Load the archives for ``days`` (default: all), upserting each member into the table named after it.

    Days without an archive are skipped. Reloading an archive replaces its rows.
    """
    archives = lake.files(f"{folder}/*/mail_########.zip").withColumn(
        "archive_date", expr(_ARCHIVE_DATE_EXPR)
    )
    if not only_new:
        return _load_archives(
            archives.where(one_of("archive_date", days)),
            warehouse,
            min(days) if days else None,
        )
    watermark_log = WatermarkLog(warehouse, "mailings", ["folder"])
    batch = watermark_log.next_batch(archives.withColumn("folder", lit(folder)))
    dates = collect_distinct_values(batch.files, "archive_date")
    tables = _load_archives(
        batch.files, warehouse, min(dates) if dates and all(dates) else None
    )
    watermark_log.commit(batch, run_at=None)
    return tables


def _load_archives(
    archives: DataFrame, warehouse: Warehouse, start_date: date | None
) -> list[Table]:
    raw_blocks = read_blocks(archives, "|", snake_name_of)
    tagged_blocks = raw_blocks.selectExpr(
        "*", f"{_ARCHIVE_DATE_EXPR} AS archive_date", f"{_TARGET_TABLE_EXPR} AS target"
    )
    with unpacked_once(tagged_blocks, warehouse, "mailings") as blocks:

        def load_table(target: str, header: list[str]) -> Table:
            records = parse_records(
                blocks.where(col("target") == target),
                resolve_name_collisions(header, _LINEAGE_COLUMNS),
                keep=_LINEAGE_COLUMNS,
            )
            table = warehouse.table(TableSpec(target, month_of="archive_date"))
            table.upsert(coerce_timestamps(records), ["file_path"], since=start_date)
            return table

        headers = collect_field_names_by(blocks, "header", by="target")
        return run_together(
            warehouse.spark,
            [partial(load_table, *member) for member in headers.items()],
        )


def read_activity(warehouse: Warehouse) -> DataFrame:
    """Union all mailing tables, recording each row's table name in ``target_table``."""
    table_names = warehouse.table_names(TABLE_PREFIX)
    dfs = (
        warehouse.table(name).read().withColumn("target_table", lit(name))
        for name in table_names
    )
    return union_with_schema(warehouse.spark, ACTIVITY_SCHEMA, dfs).withColumn(
        "send_id", safe_cast("send_id", "bigint")
    )


def compute_engagement(activity: DataFrame) -> DataFrame:
    """Count each mailing's recipients and compute open and bounce counts and rates among them."""
    member_by_flag = {"sent": "Sent", "opened": "Opens", "bounced": "Bounces"}
    subscribers = aggregate(
        activity.where("send_id IS NOT NULL AND subscriber_key IS NOT NULL"),
        ["send_id", "subscriber_key"],
        **{
            flag: f"bool_or(target_table = '{TABLE_PREFIX}{member}')"
            for flag, member in member_by_flag.items()
        },
    )
    return aggregate(
        subscribers.where("sent"),
        ["send_id"],
        recipient_count="count(*)",
        opened_count="count_if(opened)",
        bounced_count="count_if(bounced)",
        open_rate="count_if(opened) / count(*)",
        bounce_rate="count_if(bounced) / count(*)",
    )
