"""Quarantine invalid input so that it neither fails a load nor gets silently dropped."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import KeySet
from tallyhouse.session import cached, run_together
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

LARGE_FILE_RECORDS = 50_000


@contextmanager
def unpacked_once(
    blocks: DataFrame, warehouse: Warehouse, load: str
) -> Iterator[DataFrame]:
    """Cache ``blocks``, yield those from valid files, and record corrupt files in ``rejected_<load>_files``.

    Each file must be unpacked by a single task, so blocks are repartitioned to process large files in parallel.
    """
    with cached(blocks):
        corrupt_count, max_record_offset = blocks.selectExpr(
            "count(error)", "coalesce(max(first_record_no), 0)"
        ).first()
        valid_blocks = blocks
        if corrupt_count:
            rejects_table = warehouse.table(f"rejected_{load}_files")
            corrupt_files = blocks.select("file_path", "error").dropna()
            rejects_table.append_absent(corrupt_files, corrupt_files.columns)
            log.warning(
                "Skipped %d damaged files; see table %s.",
                corrupt_count,
                rejects_table.name,
            )
            valid_blocks = KeySet(corrupt_files.select("file_path")).others(blocks)
        yield (
            valid_blocks.repartition("file_path", "first_record_no")
            if max_record_offset > LARGE_FILE_RECORDS
            else valid_blocks
        )


def validate_and_replace(
    table: Table,
    rejects_table: Table,
    df: DataFrame,
    required_columns: Mapping[str, str],
) -> None:
    """Overwrite ``table`` with the rows that pass the not-null checks, and ``rejects_table`` with the rest.

    ``required_columns`` maps each column to the SQL condition under which it must not be null. Rejected rows
    list the columns that failed in ``missing_columns``.
    """
    null_checks = ", ".join(
        f"IF(({condition}) AND {name} IS NULL, '{name}', NULL)"
        for name, condition in required_columns.items()
    )
    checked_df = df.selectExpr("*", f"concat_ws(',', {null_checks}) AS missing_columns")
    valid_df = checked_df.where("missing_columns = ''").drop("missing_columns")
    rejected_df = checked_df.where("missing_columns <> ''")
    run_together(
        table.spark,
        [
            lambda: table.replace(valid_df),
            lambda: rejects_table.replace(rejected_df, even_if_empty=True),
        ],
    )
