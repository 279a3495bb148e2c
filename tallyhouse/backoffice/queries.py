"""Predefined queries that run the back-office jobs against a lake snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.backoffice import (
    calendar,
    copies,
    exports,
    extracts,
    freshness,
    housekeeping,
    sheets,
)
from tallyhouse.functions.dates import start_of_day
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.profile import profile_tables
from tallyhouse.snapshot import RUN_AT, RUN_DATE, open_snapshot
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.schemas import SHEETS

# Lake tables exported from the trading database.
TRADING_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)


def ingest_mapping_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every mapping sheet as a table and return the tables unpivoted to one row per cell."""
    tables = sheets.publish_sheets(*open_snapshot(spark, data_dir), run_at=RUN_AT)
    return union_by_name(
        table.read()
        .selectExpr(f"'{sheet}' AS sheet", "* EXCEPT (inserted_at)")
        .unpivot(["sheet", "row_no"], None, "column_name", "cell_value")
        for sheet, table in zip(SHEETS, tables)
    )


def mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped states, cities, categories and traffic sources, with the affected row count for each."""
    return sheets.find_missing_mappings(*open_snapshot(spark, data_dir))


def ingest_latest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ledger source's latest invoice extract and return its populated columns in long format."""
    lake, warehouse = open_snapshot(spark, data_dir)
    table = extracts.load_latest_extracts(
        lake, warehouse, run_at=RUN_AT, fragment="invoices", target="ledger_invoices"
    )
    return extracts.unpivot_extract(table.read())


def ingest_csv_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wholesale exports as one table per file name and return a profile of their columns."""
    tables = copies.load_csv_folders(
        *open_snapshot(spark, data_dir), prefixes=["wholesale"], tenant="b2b"
    )
    return profile_tables(
        spark, {table.name: table.read() for table in tables}
    ).selectExpr(
        "* EXCEPT (column_position, stored_type)",
        "stored_type = 'timestamp' AS is_timestamp",
    )


def snapshot_database_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the trading database with columns cast to strings and return a column profile of the copied tables."""
    lake, warehouse = open_snapshot(spark, data_dir)
    tables = copies.snapshot_database(
        lake,
        warehouse,
        run_at=RUN_AT,
        source_schema=lake.root,
        target_schema="trading",
        only=TRADING_TABLES,
    )
    return profile_tables(
        spark, {table.name.removeprefix("trading_"): table.read() for table in tables}
    ).selectExpr(
        "* EXCEPT (filled_count, distinct_count)",
        "row_count - filled_count AS null_count",
        "distinct_count",
    )


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from 2022 through the date of the latest order message."""
    return calendar.build_calendar(*open_snapshot(spark, data_dir)).read()


def export_sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shop's orders as a sorted CSV report and return its rows with line numbers."""
    fields = [
        "id_sales_order",
        "order_reference",
        "business_type",
        "grand_total",
        "is_test",
        "created_at",
        "voucher",
    ]
    lake, warehouse = open_snapshot(spark, data_dir)
    return exports.export_report(
        lake, warehouse, table="shop_orders", source="lake", fields=fields
    ).read()


def discover_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the past week's folders that were modified after 2024-12-30 00:00."""
    return housekeeping.pending_files(
        Lake(spark, data_dir), RUN_DATE, mark=start_of_day(date(2024, 12, 30))
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's latest delivery date, volume and freshness status."""
    return freshness.compute_freshness(
        freshness.arrivals(Lake(spark, data_dir)), RUN_AT
    )


def load_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages in five incremental runs and return the watermark log. The third run skips its commit."""
    lake, warehouse = open_snapshot(spark, data_dir)
    housekeeping.archive_messages(
        lake, warehouse, run_at=start_of_day(date(2024, 12, 29))
    )
    housekeeping.archive_messages(
        lake, warehouse, run_at=start_of_day(date(2025, 1, 1))
    )
    housekeeping.copy_new_messages(
        lake, warehouse, run_at=start_of_day(date(2025, 1, 3))
    )
    housekeeping.archive_messages(lake, warehouse, run_at=RUN_AT)
    housekeeping.archive_messages(lake, warehouse, run_at=RUN_AT)
    return housekeeping.get_archive_watermark_log(warehouse).entries()


def normalize_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized plain and snake_case names for every landing file header."""
    names_table, _ = housekeeping.audit_headers(*open_snapshot(spark, data_dir))
    return names_table.read()
