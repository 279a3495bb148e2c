"""Replicate tables from external systems into the warehouse."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql.functions import col

from tallyhouse.functions.naming import (
    resolve_name_collisions,
    plain_name_of,
    snake_name_of,
)
from tallyhouse.operators.cleaning import (
    coerce_timestamps,
    add_load_timestamp,
    stringify,
)
from tallyhouse.session import run_together
from tallyhouse.sinks.maintenance import append_weekly_snapshots
from tallyhouse.sinks.rejects import unpacked_once
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.databases import ExportedDatabase, JdbcDatabase
from tallyhouse.sources.delimited import (
    parse_valid_records,
    find_malformed_records,
    read_blocks,
    parse_records,
)
from tallyhouse.sources.documents import collect_field_names, collect_field_names_by
from tallyhouse.sources.lake import Lake

log = logging.getLogger(__name__)


def load_csv_folders(
    lake: Lake, warehouse: Warehouse, *, prefixes: Sequence[str], tenant: str
) -> list[Table]:
    """For each file stem, overwrite the table ``<tenant>_<stem>`` with all files matching ``<prefix>/*/<stem>.csv``.

    Files are unioned by snake_case column name. Columns ending in ``_at`` are cast to timestamps.
    """
    files_df = lake.files(*(f"{prefix}/*/*.csv" for prefix in prefixes))
    with unpacked_once(
        read_blocks(files_df, rename=snake_name_of), warehouse, f"{tenant}_export"
    ) as blocks_df:

        def load_table(file_name: str, header: list[str]) -> Table:
            table = warehouse.table(f"{tenant}_{file_name.removesuffix('.csv')}")
            table.replace(
                coerce_timestamps(
                    parse_records(
                        blocks_df.where(col("member") == file_name),
                        resolve_name_collisions(header),
                    )
                )
            )
            return table

        headers_by_file = collect_field_names_by(blocks_df, "header", by="member")
        return run_together(
            lake.spark, [partial(load_table, *item) for item in headers_by_file.items()]
        )


def load_delimited_files(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    pattern: str,
    target: str,
    separator: str = ",",
    truncate: bool = False,
) -> Table:
    """Overwrite ``target`` with the deduplicated records from the files matching ``pattern``.

    Records with more fields than their header go to a rejects table. With ``truncate``, an existing
    table keeps its schema, and files with different columns are rejected.
    """
    table = warehouse.table(target)
    with unpacked_once(
        read_blocks(lake.files(pattern), separator, plain_name_of), warehouse, target
    ) as blocks_df:
        column_to_header = resolve_name_collisions(
            collect_field_names(blocks_df, "header"), taken=["inserted_at"]
        )
        records_df = add_load_timestamp(
            coerce_timestamps(parse_valid_records(blocks_df, column_to_header)), run_at
        ).distinct()
        if truncate and table.exists():
            table.truncate_reload(records_df)
        else:
            table.replace(records_df)
        warehouse.table(f"rejected_{target}_records").replace(
            find_malformed_records(blocks_df), even_if_empty=True
        )
    return table


def keep_weekly_history(
    lake: Lake,
    warehouse: Warehouse,
    *,
    table: str,
    fields: Sequence[str],
    scope: Sequence[str] = (),
) -> Table:
    """Append the distinct ``fields`` of a full-refresh table to ``<table>_history`` if loaded on a snapshot day.

    ``scope`` lists the columns, such as the tenant, that identify independently loaded subsets.
    """
    history_table = warehouse.table(
        TableSpec(f"{table}_history", month_of="snapshot_date")
    )
    append_weekly_snapshots(history_table, warehouse.table(table).read(), scope, fields)
    return history_table


def snapshot_database(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    source_schema: str,
    target_schema: str,
    jdbc_url: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
    only: Sequence[str] | None = None,
) -> list[Table]:
    """Overwrite ``<target_schema>_<table>`` with a copy of each source table, casting its columns to strings.

    ``source_schema`` is a database schema if ``jdbc_url`` is set, otherwise a directory of Parquet exports.
    Empty tables are skipped.
    """
    spark = lake.spark
    if jdbc_url:
        source_db = JdbcDatabase(spark, jdbc_url, source_schema, jdbc_options)
    else:
        source_db = ExportedDatabase(spark, source_schema)

    def copy_table(name: str) -> Table | None:
        source_df = source_db.read(name)
        if source_df.isEmpty():
            log.warning("Skipped the empty source table %s.", name)
            return None
        table = warehouse.table(f"{target_schema}_{name}")
        table.replace(add_load_timestamp(stringify(source_df), run_at))
        return table

    table_names = [
        name for name in source_db.table_names() if only is None or name in only
    ]
    return [
        table
        for table in run_together(
            spark, [partial(copy_table, name) for name in table_names]
        )
        if table
    ]
