"""Tests for sheets, extracts, table copies, the calendar and landing file housekeeping. Corrupt files are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tallyhouse import Lake
from tallyhouse.backoffice import calendar, copies, extracts, housekeeping, sheets
from tallyhouse.functions.dates import date_range
from tests.support import (
    at,
    make_file_row,
    populate_lake,
    make_gzip,
    make_message,
    collect_rows,
    sheet,
    stopping_before_write_to,
    make_zip,
)

RUN_AT = at("2025-01-05 12:00")


def test_calendar_matches_strftime(lake, warehouse):
    formats = (
        "%m/%d/%y",
        "%Y%m%d",
        "%Y",
        "%m",
        "%B",
        "%b",
        "%Y-%m",
        "%Y%m",
        "%Y-%b",
        "%W",
        "%V",
        "%Y-%W",
    )
    days = date_range(date(2022, 1, 1), date(2030, 1, 7))
    expected = [(day, *map(day.strftime, formats)) for day in days]
    assert (
        collect_rows(calendar.build_calendar(lake, warehouse, run_date=days[-1]))
        == expected
    )


def test_publish_sheets_keeps_conflicts_and_drops_blank_and_duplicate_rows(
    lake, warehouse
):
    populate_lake(
        lake,
        mapping_sheets=sheet(
            "cities", ("a", ""), ("a", None), ("a", "A"), ("", "blank"), (" a", "A")
        ),
    )
    (table,) = sheets.publish_sheets(lake, warehouse, run_at=RUN_AT, sheets=["cities"])
    assert collect_rows(
        table, "row_no", "order_city_name", "city_name_en", "inserted_at"
    ) == [
        (1, "a", "nan", RUN_AT),
        (3, "a", "A", RUN_AT),
        (5, " a", "A", RUN_AT),
    ]


def test_last_listed_extract_overwrites_each_source(lake, warehouse):
    def make_extract(name, text, modified_at="2025-01-01"):
        return make_file_row(
            f"erp/{name}.zip", make_zip({"ledger.csv": text}), modified_at
        )

    def load_and_collect_cells():
        table = extracts.load_latest_extracts(
            lake, warehouse, run_at=RUN_AT, fragment="invoices", target="ledger"
        )
        return collect_rows(extracts.unpivot_extract(table.read()))

    populate_lake(
        lake,
        landing_files=[
            make_extract("a/invoices_1", "Id\nearlier", modified_at="2025-01-04"),
            make_extract("a/invoices_2", "Id,Empty,file_path\n007,,x\n007,,"),
            make_extract("a/payments_3", "Id\nother kind"),
            make_extract("b/invoices_1", "ID,Empty\n1,filled"),
            make_extract("c/invoices_1", "Id\nsuperseded"),
            make_file_row("erp/c/invoices_2.zip", b"PK"),
        ],
    )
    expected_a = [
        ("erp/a/invoices_2.zip", record_no, column, value)
        for record_no, path_value in ((1, "x"), (2, None))
        for column, value in (("Id", "007"), ("file_path", path_value))
    ]
    expected_b = [
        ("erp/b/invoices_1.zip", 1, "Empty", "filled"),
        ("erp/b/invoices_1.zip", 1, "ID", "1"),
    ]
    assert load_and_collect_cells() == expected_a + expected_b

    populate_lake(
        lake,
        landing_files=[
            make_extract("a/invoices_3", "Id\n"),
            make_extract("b/invoices_2", "ID\n2"),
        ],
    )
    assert load_and_collect_cells() == [
        *expected_a,
        ("erp/b/invoices_2.zip", 1, "ID", "2"),
    ]


def test_files_with_same_name_load_into_one_table(lake, warehouse):
    populate_lake(
        lake,
        landing_files=[
            make_file_row(
                "exports/0/stock.csv", "STORE_ID,updatedAt\n1,86400\n1,86400"
            ),
            make_file_row(
                "exports/1/stock.csv", "updatedAt,name.en_US\n2025-01-01 00:00:00,x"
            ),
            make_file_row("exports/1/stock.csv.tmp", "ignored\n1"),
            make_file_row("other/1/stock.csv", "ignored\n1"),
        ],
    )
    (table,) = copies.load_csv_folders(
        lake, warehouse, prefixes=["exports"], tenant="b2b"
    )
    assert table.name == "b2b_stock"
    assert collect_rows(table, "store__id", "updated_at", "name_en_us") == [
        (None, at("2025-01-01"), "x"),
        *[("1", at("1970-01-02"), None)] * 2,
    ]


def test_database_snapshot_casts_to_string_and_skips_empty_tables(
    lake, warehouse, tmp_path
):
    pq.write_table(
        pa.table({"id": [1, None], "tags": [["a"], None]}), tmp_path / "units.parquet"
    )
    pq.write_table(
        pa.table({"id": pa.array([], pa.int64())}), tmp_path / "empty.parquet"
    )
    schemas = {"source_schema": str(tmp_path), "target_schema": "s"}
    for _ in range(2):
        (snapshot,) = copies.snapshot_database(
            lake, warehouse, run_at=RUN_AT, **schemas
        )
    assert snapshot.name == "s_units"
    assert collect_rows(snapshot) == [(None, None, RUN_AT), ("1", '["a"]', RUN_AT)]


def test_pending_files_are_filtered_by_lookback_path_format_and_watermark(
    lake, warehouse
):
    modified_times = {
        "2024/12/29/due.json": "2025-01-01",
        "2025/1/5/due.json": "2025-01-02",
        "2024/12/28/old folder.json": "2025-01-03",
        "2025/01/06/future folder.json": "2025-01-03",
        "2025/01/01/at the mark.json": "2024-12-30",
        "2025/01/01/suffix.json.tmp": "2025-01-03",
        "2025/13/01/no date.json": "2025-01-03",
    }
    populate_lake(
        lake,
        order_messages=[
            make_message(path, time, "") for path, time in modified_times.items()
        ],
    )
    pending = housekeeping.list_pending_files(
        lake, warehouse, run_date=date(2025, 1, 5), mark=at("2024-12-30")
    )
    assert collect_rows(pending, "file_path", "new_mark") == [
        (path, at("2025-01-02")) for path in list(modified_times)[:2]
    ]


def test_message_archive_is_idempotent_across_failures_and_replays(lake, warehouse):
    populate_lake(
        lake,
        order_messages=[
            make_message(f"{day}.json", f"2025-01-0{day} 09:00", "")
            for day in (1, 2, 3)
        ],
    )
    housekeeping.archive_messages(lake, warehouse, run_at=at("2025-01-02"))
    with stopping_before_write_to("marks_message_archive"):
        housekeeping.archive_messages(lake, warehouse, run_at=at("2025-01-03"))
    housekeeping.archive_messages(lake, warehouse, run_at=at("2025-01-04"))
    housekeeping.archive_messages(
        lake, warehouse, run_at=RUN_AT, replay_date=date(2025, 1, 1)
    )
    log_entries = collect_rows(
        housekeeping.get_archive_watermark_log(warehouse).entries(),
        "run_at",
        "file_count",
        "stored_count",
    )
    assert log_entries == [
        (at("2025-01-02"), 1, 1),
        (at("2025-01-04"), 2, 3),
        (RUN_AT, 3, 3),
    ]


def test_header_audit_counts_headers_and_reports_collisions(lake, warehouse):
    populate_lake(
        lake,
        landing_files=[
            make_file_row("feeds/0/split.csv", "createdAt;created at;createdAt\n"),
            make_file_row("feeds/0/flat.csv.gz", make_gzip('createdAt,"a,b"\n')),
            make_file_row("feeds/0/cut.csv.gz", make_gzip("lost\n1\n")[:-4]),
            make_file_row(
                "marketing/0/mail.zip", make_zip({"one": "SendID|x", "two": "SendID"})
            ),
            make_file_row("feeds/0/notes.txt", "ignored"),
        ],
    )
    headers, collisions = housekeeping.audit_headers(lake, warehouse)
    assert collect_rows(headers) == [
        ("feeds", "a,b", "a_b", "a_b", False, 1),
        ("feeds", "created at", "created_at", "created_at", True, 1),
        ("feeds", "createdAt", "createdat", "created_at", True, 2),
        ("marketing", "SendID", "sendid", "send_id", False, 2),
        ("marketing", "x", "x", "x", False, 1),
    ]
    assert collect_rows(collisions, "rule", "name", "raw_headers") == [
        ("plain", "createdat", ["createdAt", "createdAt"]),
        ("snake", "created_at", ["createdAt", "created at", "createdAt"]),
    ]


def test_publishes_arbitrary_sheet_export(spark, warehouse, tmp_path):
    (tmp_path / "targets.csv").write_text(
        "Sales Team,Target\nnorth,5\nnorth,5\n,7\nsouth,\n"
    )
    lake = Lake(spark, str(tmp_path), sheets_root=str(tmp_path))
    (table,) = sheets.publish_sheets(lake, warehouse, run_at=RUN_AT, sheets=["targets"])
    assert collect_rows(table, "sales_team", "target") == [
        ("north", "5"),
        ("south", "nan"),
    ]
    with pytest.raises(FileNotFoundError, match="misspelt"):
        lake.sheet("misspelt")


def test_delimited_files_reload_existing_table_and_populate_history(lake, warehouse):
    files = {
        "a.txt": "Price;SKU\n1.5;a\n2;b;surplus",
        "b.txt": "SKU;Price\na;1.5\nc",
        "c.gz": make_gzip("x\n1")[:-4],
    }
    populate_lake(
        lake,
        landing_files=[
            make_file_row(f"prices/{name}", content) for name, content in files.items()
        ],
    )
    warehouse.table("prices").create(
        StructType.fromDDL("sku string, price double, inserted_at timestamp")
    )
    wednesday = at("2025-01-01")
    options = {
        "pattern": "prices/*",
        "target": "prices",
        "separator": ";",
        "truncate": True,
    }
    table = copies.load_delimited_files(lake, warehouse, run_at=wednesday, **options)
    assert collect_rows(table) == [("a", 1.5, wednesday), ("c", None, wednesday)]
    assert collect_rows(warehouse.table("rejected_prices_records"), "record_no") == [
        (2,)
    ]
    assert collect_rows(warehouse.table("rejected_prices_files"), "file_path") == [
        ("prices/c.gz",)
    ]
    history = copies.keep_weekly_history(
        lake, warehouse, table="prices", fields=["sku"]
    )
    assert collect_rows(history) == [(wednesday.date(), "a"), (wednesday.date(), "c")]
