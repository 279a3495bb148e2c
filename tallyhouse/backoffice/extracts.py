"""Load ledger extracts. Each source delivers zip files periodically, and only its latest one is loaded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, substring_index

from tallyhouse.functions.naming import resolve_name_collisions, literal, quoted
from tallyhouse.operators.cleaning import add_load_timestamp
from tallyhouse.operators.joins import KeySet, lookup
from tallyhouse.sinks.rejects import unpacked_once
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.delimited import (
    RECORD_NO,
    find_populated_headers,
    read_blocks,
    parse_records,
)
from tallyhouse.sources.documents import collect_field_names
from tallyhouse.sources.lake import Lake

_SOURCE_FOLDER_SQL = "regexp_replace(file_path, '/[^/]*$', '')"
# ``filled_columns`` maps the header of each populated column in a row's source file to its target column.
_LINEAGE_COLUMNS = (
    "source_folder",
    "file_path",
    "record_no",
    "filled_columns",
    "inserted_at",
)


def load_latest_extracts(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_at: datetime,
    fragment: str,
    target: str,
    folder: str = "erp",
) -> Table:
    """Replace each source's rows in ``target`` with its latest extract whose file name contains ``fragment``.

    All values are stored as strings, and columns that are empty in every extract are dropped. If a source's
    latest extract is empty or unreadable, its existing rows are preserved.
    """
    table = warehouse.table(
        TableSpec(
            target, bucket_of="source_folder", cluster_by=("file_path", "record_no")
        )
    )
    extracts_df = get_latest_extracts(lake.files(f"{folder}/*/*"), fragment)
    with unpacked_once(read_blocks(extracts_df), warehouse, target) as blocks_df:
        populated_headers_df = find_populated_headers(blocks_df)
        column_to_header = resolve_name_collisions(
            collect_field_names(populated_headers_df, "headers"), _LINEAGE_COLUMNS
        )
        map_args_sql = ", ".join(
            f"{literal(header)}, {literal(column)}"
            for column, header in column_to_header.items()
        )
        filled_columns_sql = f"map_filter(CAST(map({map_args_sql}) AS map<string, string>), (h, c) -> array_contains(headers, h))"
        records_df = parse_records(
            blocks_df,
            column_to_header,
            keep=[
                f"{_SOURCE_FOLDER_SQL} AS source_folder",
                "file_path",
                f"{RECORD_NO} AS record_no",
            ],
        )
        records_df = lookup(
            records_df,
            populated_headers_df.selectExpr(
                "file_path", f"{filled_columns_sql} AS filled_columns"
            ),
            ["file_path"],
        )
        table.upsert(add_load_timestamp(records_df, run_at), ["source_folder"])
    return table


def get_latest_extracts(files_df: DataFrame, fragment: str) -> DataFrame:
    """Return each folder's latest zip file whose name contains ``fragment``, based only on path sort order."""
    file_name = substring_index("file_path", "/", -1)
    extracts_df = files_df.where(
        file_name.contains(fragment) & file_name.contains(".zip")
    )
    latest_paths_df = extracts_df.groupBy(expr(_SOURCE_FOLDER_SQL)).agg(
        F.max("file_path").alias("file_path")
    )
    return KeySet(latest_paths_df.select("file_path")).members(extracts_df)


def unpivot_extract(extract_df: DataFrame) -> DataFrame:
    """Unpivot a loaded extract to one row per record and column, limited to columns populated in its source file."""
    map_args_sql = ", ".join(
        f"lower({literal(name)}), {quoted(name)}"
        for name in extract_df.columns
        if name not in _LINEAGE_COLUMNS
    )
    return extract_df.selectExpr(
        "file_path",
        "record_no",
        f"CAST(map({map_args_sql}) AS map<string, string>) AS cells",
        "explode(filled_columns) AS (column_name, stored_as)",
    ).selectExpr(
        "file_path", "record_no", "column_name", "cells[lower(stored_as)] AS cell_value"
    )
