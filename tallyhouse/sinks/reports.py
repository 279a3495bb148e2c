"""Sorted, string-typed CSV reports for manual review and spreadsheet import."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format, lit, spark_partition_id

from tallyhouse.functions.casts import MISSING_VALUE
from tallyhouse.functions.naming import quoted
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.cleaning import select_existing_columns, stringify
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.storage import Location

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_RECORDS_PER_FILE = 1_000_000
_VERSION_COLUMN = "report_edition"


class Report:
    """A directory of CSV files whose rows are globally sorted when read in part-file order.

    The directory is written as a partition, because Spark only overwrites a partition once the new data is complete.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = name
        self._parent = warehouse.path("reports", name)
        self.path = f"{self._parent}/{_VERSION_COLUMN}=current"

    def replace(self, rows: DataFrame, fields: Sequence[str]) -> bool:
        """Overwrite the report with the ``fields`` present in ``rows``, sorted lexicographically in field order.

        If ``rows`` is empty and a report already exists, leave it unchanged and return ``False``.
        """
        selected_df = select_existing_columns(rows, fields)
        if not selected_df.columns:
            raise ValueError(
                f"Report {self.name} names none of the columns {rows.columns}."
            )
        existing_files = Location(self.spark, self.path).children()
        if not all(name.startswith(("part-", "_", ".")) for name in existing_files):
            raise FileExistsError(
                f"{self.path} holds files that are no part of a report."
            )
        is_empty = selected_df.isEmpty()
        if existing_files and is_empty:
            log.warning("Skipped an empty export; report %s is unchanged.", self.name)
            return False
        timestamp_columns = [
            name for name, dtype in selected_df.dtypes if dtype.startswith("timestamp")
        ]
        selected_df = selected_df.withColumns(
            {
                name: date_format(quoted(name), "yyyy-MM-dd HH:mm:ss")
                for name in timestamp_columns
            }
        )
        # Use the source partition ID as the last sort key so that many identical rows can spread across files.
        string_df = (
            stringify(selected_df)
            .fillna(MISSING_VALUE)
            .withColumn("_origin", spark_partition_id())
        )
        sorted_df = string_df.orderBy(*map(quoted, string_df.columns)).drop("_origin")
        options = {
            **CSV_OPTIONS,
            "quoteAll": True,
            "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
        }
        if is_empty:
            sorted_df.write.options(**options).csv(self.path, mode="append")
        else:
            writer = sorted_df.withColumn(
                _VERSION_COLUMN, lit("current")
            ).write.partitionBy(_VERSION_COLUMN)
            writer.options(**options, partitionOverwriteMode="dynamic").csv(
                self._parent, mode="overwrite"
            )
        return True

    def read(self) -> DataFrame:
        """Read the report, adding a 1-based ``line_no`` that is consecutive across all files."""
        records = self.spark.read.options(**CSV_OPTIONS, multiLine=True).csv(self.path)
        file_key = ["_task", "_piece"]
        indexed_df = records.selectExpr(
            *(
                f"coalesce({quoted(name)}, '') AS {quoted(name)}"
                for name in records.columns
            ),
            r"int(regexp_extract(_metadata.file_name, r'^part-(\d+)')) AS _task",
            r"int(regexp_extract(_metadata.file_name, r'c(\d+)\.csv$')) AS _piece",
            "monotonically_increasing_id() AS _place",
        )
        row_counts = aggregate(indexed_df, file_key, _records="count(*)")
        offsets = with_preceding(row_counts, [], file_key, _before=("sum", "_records"))
        line_no = "_before + row_number() OVER (PARTITION BY _task, _piece ORDER BY _place) AS line_no"
        return lookup(indexed_df, offsets, file_key).selectExpr(
            line_no, *map(quoted, records.columns)
        )
