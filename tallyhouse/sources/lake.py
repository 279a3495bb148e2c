"""Read-only input sources for all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.naming import resolve_name_collisions, plain_name_of
from tallyhouse.functions.predicates import any_of, one_of
from tallyhouse.operators.cleaning import create_empty_df
from tallyhouse.session import configure
from tallyhouse.sources import files
from tallyhouse.sources.delimited import RECORD_NO, read_blocks, parse_records
from tallyhouse.sources.documents import collect_field_names
from tallyhouse.sources.schemas import SHEETS, TABLES
from tallyhouse.storage import Location


@dataclass(frozen=True)
class Lake:
    """A directory with one ``<name>.parquet`` file or subdirectory per input table.

    Three inputs can also be read directly from their landing directories. ``files_root`` replaces the
    ``landing_files`` table, ``messages_root`` replaces ``order_messages``, and ``sheets_root``, a directory
    with one ``<sheet>.csv`` per spreadsheet tab, replaces ``mapping_sheets``.
    """

    spark: SparkSession
    root: str
    files_root: str | None = None
    messages_root: str | None = None
    sheets_root: str | None = None

    def __post_init__(self) -> None:
        configure(self.spark)
        for directory in filter(
            None, (self.root, self.files_root, self.messages_root, self.sheets_root)
        ):
            if not Location(self.spark, directory).exists():
                raise FileNotFoundError(f"There is no folder {directory}.")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(TABLES[name]) if name in TABLES else self.spark.read
        )
        return reader.parquet(self.path(name))

    def history(self, name: str) -> DataFrame:
        """Read a historical table that predates this warehouse. Empty if it is missing, as for a new business."""
        if Location(self.spark, self.path(name)).exists():
            return self.table(name)
        return create_empty_df(self.spark, TABLES[name])

    def sheet(self, name: str) -> DataFrame:
        """Read a mapping sheet as ``row_no``, its declared columns and ``business_type``. Empty cells are null.

        ``sheets_root`` may contain sheets that the models do not use. Their columns are inferred from the header.
        """
        columns = (*SHEETS[name], "business_type") if name in SHEETS else None
        if self.sheets_root:
            blocks_df = read_blocks(
                files.read_folders(self.spark, self.sheets_root, [f"{name}.csv"]),
                ",",
                plain_name_of,
            )
            columns = columns or resolve_name_collisions(
                collect_field_names(blocks_df, "header"), taken=["row_no"]
            )
            if columns:
                return parse_records(
                    blocks_df, columns, keep=[f"{RECORD_NO} AS row_no"]
                )
        if not columns:
            raise FileNotFoundError(f"There is no sheet {name}.")
        column_exprs = (f"nullif({column}, '') AS {column}" for column in columns)
        return (
            self.table("mapping_sheets")
            .where(col("sheet") == name)
            .selectExpr("row_no", *column_exprs)
        )

    def files(self, *patterns: str) -> DataFrame:
        """Return ``file_path``, ``modified_at`` and ``content`` for the landing files that match any pattern."""
        if self.files_root:
            base_dirs = {files.get_base_dir(pattern) for pattern in patterns}
            files_df = files.read_folders(
                self.spark, self.files_root, base_dirs, any_size=True
            )
        else:
            files_df = self.table("landing_files")
        return files_df.where(any_of(map(files.path_matches, patterns)))

    def messages(
        self, feed: str | None = None, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read order messages, optionally filtered by feed and by date directory."""
        if self.messages_root:
            messages_df = files.read_message_folders(
                self.spark, self.messages_root, days
            )
        else:
            messages_df = self.table("order_messages")
            if days is not None:
                messages_df = messages_df.where(
                    files.extract_folder_date().isin(list(days))
                )
        return messages_df.where(one_of("feed", feed and [feed]))
