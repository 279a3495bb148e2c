"""Landing file housekeeping: new file discovery, message archiving and header normalization audits."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    lit,
    transform,
)

from tallyhouse.functions.naming import TIME_SUFFIX, plain_name_of, snake_name_of
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import union_by_name
from tallyhouse.orders.validation import IS_MESSAGE_FILE
from tallyhouse.session import cached, run_together
from tallyhouse.sinks.marks import FileBatch, WatermarkLog
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources import files
from tallyhouse.sources.delimited import read_headers
from tallyhouse.sources.lake import Lake

MESSAGE_SOURCE_KEY = ("feed", "business_type")
MESSAGE_ARCHIVE = TableSpec("message_archive", MESSAGE_SOURCE_KEY, "modified_at")

_DELIMITER_SQL = """CASE
    WHEN startswith(file_path, 'marketing/') THEN '|'
    WHEN substring_index(file_path, '/', -1) = 'split.csv' THEN ';'
    ELSE ',' END"""


def pending_files(
    lake: Lake, today: date, mark: datetime, start: date | None = None
) -> DataFrame:
    """List the message and attribution files pending since the watermark ``mark``, without reading their content."""
    search_days = files.get_search_days(today, start)
    messages_df = lake.messages(days=search_days).where(IS_MESSAGE_FILE)
    messages_df = messages_df.withColumns(
        {
            "load_name": concat_ws("_", *MESSAGE_SOURCE_KEY),
            "folder_date": files.extract_folder_date(),
        }
    )
    attribution_df = lake.files("attribution/**csv.gz").withColumns(
        {"load_name": lit("attribution"), "folder_date": files.extract_file_name_date()}
    )
    return files.filter_new_files(
        union_by_name([messages_df, attribution_df]), search_days, mark
    )


def list_pending_files(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_date: date,
    mark: datetime,
    start: date | None = None,
) -> Table:
    """Overwrite the table of files pending since ``mark``, searching from ``start`` (default: a week ago)."""
    table = warehouse.table("pending_files")
    table.replace(pending_files(lake, run_date, mark, start), even_if_empty=True)
    return table


def archive_messages(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    replay_date: date | None = None,
) -> Table:
    """Archive the messages received since the watermark for their feed and tenant, then commit the new watermarks."""
    batch = copy_new_messages(lake, warehouse, run_at, replay_date)
    archive_table = warehouse.table(MESSAGE_ARCHIVE)
    get_archive_watermark_log(warehouse).commit(
        batch, run_at, stored=archive_table.read()
    )
    return archive_table


def get_archive_watermark_log(warehouse: Warehouse) -> WatermarkLog:
    return WatermarkLog(warehouse, MESSAGE_ARCHIVE.name, MESSAGE_SOURCE_KEY)


def copy_new_messages(
    lake: Lake, warehouse: Warehouse, run_at: datetime, replay_date: date | None = None
) -> FileBatch:
    """Run the write step of :func:`archive_messages`. Idempotent: each file is stored only once."""
    messages_df = lake.messages().where(col("modified_at") <= run_at)
    batch = get_archive_watermark_log(warehouse).next_batch(messages_df, replay_date)
    archive_table = warehouse.table(MESSAGE_ARCHIVE)
    if batch.is_empty:
        archive_table.create(batch.files.schema)
    else:
        archive_table.append_absent(
            batch.files, ["file_path", "modified_at", *MESSAGE_SOURCE_KEY]
        )
    return batch


def audit_headers(lake: Lake, warehouse: Warehouse) -> list[Table]:
    """Write audit tables of normalized landing file headers and the name collisions within each file."""
    names_table = warehouse.table("header_names")
    collisions_table = warehouse.table("header_collisions")
    with cached(
        read_headers(lake.files("**.csv", "**.csv.gz", "**.zip"), expr(_DELIMITER_SQL))
    ) as headers_df:
        run_together(
            lake.spark,
            [
                lambda: names_table.replace(summarize_header_names(headers_df)),
                lambda: collisions_table.replace(
                    find_header_collisions(headers_df), even_if_empty=True
                ),
            ],
        )
    return [names_table, collisions_table]


def summarize_header_names(headers_df: DataFrame) -> DataFrame:
    """Count the header rows containing each raw name per top-level folder, and add its plain and snake_case forms."""
    raw_headers_df = headers_df.selectExpr(
        "substring_index(file_path, '/', 1) AS top_folder",
        "explode(array_distinct(header)) AS raw_header",
    )
    snake_name = snake_name_of(col("raw_header"))
    return aggregate(
        raw_headers_df, raw_headers_df.columns, header_count="count(*)"
    ).select(
        *raw_headers_df.columns,
        plain_name_of(col("raw_header")).alias("plain_name"),
        snake_name.alias("snake_name"),
        snake_name.rlike(TIME_SUFFIX).alias("is_time"),
        "header_count",
    )


def find_header_collisions(headers_df: DataFrame) -> DataFrame:
    """Find headers within a file that normalize to the same name, per naming rule. Loads read only the first one."""
    names_by_rule = create_map(
        lit("plain"),
        transform("header", plain_name_of),
        lit("snake"),
        transform("header", snake_name_of),
    )
    duplicate_names_sql = "array_distinct(filter(names, (name, place) -> array_position(names, name) <= place))"
    return (
        headers_df.select("*", explode(names_by_rule).alias("rule", "names"))
        .selectExpr("*", f"explode({duplicate_names_sql}) AS name")
        .selectExpr(
            "* EXCEPT (header, names)",
            "filter(header, (raw, place) -> names[place] = name) AS raw_headers",
        )
    )
