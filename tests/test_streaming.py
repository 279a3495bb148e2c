"""Tests for the streaming jobs, covering incremental input and recovery from mid-batch failures."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse import Warehouse
from tallyhouse.sources.schemas import TABLES
from tallyhouse.streaming import crm, orders, web
from tallyhouse.streaming.inbox import Inbox
from tests.support import (
    at,
    make_crm_version,
    list_data_files,
    populate_lake,
    make_df,
    make_message,
    collect_rows,
    stopping_before_write_to,
    make_web_event,
)


@pytest.fixture
def messages(lake):
    return Inbox(lake.path("order_messages"))


@pytest.fixture
def events(lake):
    return Inbox(lake.path("web_events"))


def test_split_messages_are_written_to_each_table_exactly_once(
    lake, warehouse, messages
):
    def make_split_message(path, state, order_id="1"):
        body = {
            "order": {
                "meta": {"state": state, "idSalesOrder": order_id},
                "items": [{"sku": "a"}, {"sku": "b"}],
            }
        }
        return make_message(path, "2025-01-01", body, feed="split")

    populate_lake(
        lake,
        order_messages=[
            make_split_message("1.json", "PaymentSettled"),
            make_split_message("no id.json", "Packed", None),
        ],
    )
    with stopping_before_write_to("streamed_split_item_states"):
        orders.consume_split_messages(messages, warehouse)
    populate_lake(
        lake,
        order_messages=[
            make_split_message("again.json", "PaymentSettled"),
            make_split_message("2.json", "Packed"),
        ],
    )
    *tables, rejects = orders.consume_split_messages(messages, warehouse)
    assert [table.read().count() for table in tables] == [2, 4, 6]
    assert collect_rows(rejects, "file_path") == [("no id.json",)]

    files_before = list_data_files(warehouse.root)
    orders.consume_split_messages(messages, warehouse)
    assert list_data_files(warehouse.root) == files_before


def test_streams_raw_messages_from_landing_directories(warehouse, tmp_path):
    inbox = Inbox(str(tmp_path / "messages"), raw_messages=True)
    for order_id, day in ((1, "2025/1/5"), (2, "2024/11/01")):
        path = Path(inbox.path, day, "split/b2b/order.json")
        path.parent.mkdir(parents=True)
        path.write_text(
            json.dumps(
                {"order": {"meta": {"idSalesOrder": order_id}, "items": [{}]}}, indent=2
            )
        )
        os.utime(path, (0, datetime.strptime(day, "%Y/%m/%d").timestamp()))
        _, _, states, _ = orders.consume_split_messages(inbox, warehouse)
    assert collect_rows(states, "business_type", "fk_sales_order") == [
        ("b2b", 1),
        ("b2b", 2),
    ]


def test_keeps_latest_state_per_day_and_deduplicates_within_62_days(
    lake, warehouse, messages
):
    created_at_by_item = {1: "2025-01-01", 2: "2024-11-01", 3: None}

    def make_state_message(day, hour):
        state_change = {
            "fk_oms_order_item_state": "4",
            "updated_at": f"{day} {hour}:00",
        }
        items = [
            {"id_sales_order_item": item_id, "created_at": created_at, **state_change}
            for item_id, created_at in created_at_by_item.items()
        ]
        return make_message(f"{day}-{hour}.json", day, {"items": items})

    populate_lake(
        lake,
        order_messages=[
            make_state_message("2025-01-01", 11),
            make_state_message("2025-01-01", 10),
        ],
    )
    orders.consume_flat_states(messages, warehouse)
    populate_lake(
        lake,
        order_messages=[
            make_state_message("2025-01-03", 10),
            make_state_message("2025-01-02", 10),
        ],
    )
    with stopping_before_write_to(orders.FLAT_STATES.name):
        orders.consume_flat_states(messages, warehouse)
    day1_ts = at("2025-01-01 11:00")
    day2_ts = at("2025-01-02 10:00")
    day3_ts = at("2025-01-03 10:00")
    stored_rows = collect_rows(
        orders.consume_flat_states(messages, warehouse), "item_id", "updated_at"
    )
    assert stored_rows == [
        (1, day1_ts),
        (2, day1_ts),
        (2, day3_ts),
        (3, day1_ts),
        (3, day2_ts),
        (3, day3_ts),
    ]


def test_one_file_per_trigger_stores_same_states_as_single_batch(lake, warehouse):
    update_times = [
        ("2025-01-02", "09:00"),
        ("2025-01-01", "08:00"),
        ("2025-01-01", "11:00"),
        ("2025-01-01", "10:00"),
    ]
    inbox = Inbox(lake.path("order_messages"), files_per_batch=1)
    for day, time_of_day in update_times:
        state_change = {
            "fk_oms_order_item_state": 4,
            "updated_at": f"{day} {time_of_day}",
        }
        items = [
            {"id_sales_order_item": 1, "created_at": "2025-01-01", **state_change},
            {"id_sales_order_item": 2, **state_change},
        ]
        populate_lake(
            lake,
            order_messages=[
                make_message(f"{day} {time_of_day}.json", day, {"items": items})
            ],
        )
        states = orders.consume_flat_states(inbox, warehouse)
    day1_latest_ts = at("2025-01-01 11:00")
    day2_ts = at("2025-01-02 09:00")
    assert collect_rows(states, "item_id", "updated_at") == [
        (1, day1_latest_ts),
        (2, day1_latest_ts),
        (2, day2_ts),
    ]
    assert collect_rows(
        orders.consume_flat_states(Inbox(inbox.path), Warehouse.scratch(lake.spark))
    ) == collect_rows(states)


def test_single_record_update_rewrites_one_bucket(lake, warehouse):
    inbox = Inbox(lake.path("crm_records"))
    populate_lake(
        lake,
        crm_records=[
            make_crm_version("Lead", str(record_id), "2024-01-01", "2024-01-01")
            for record_id in range(200)
        ],
    )
    files_before = list_data_files(crm.consume_crm_versions(inbox, warehouse).path)
    populate_lake(
        lake, crm_records=[make_crm_version("Lead", "7", "2024-01-01", "2024-02-01")]
    )
    table = crm.consume_crm_versions(inbox, warehouse)
    assert (
        len({Path(name).parent for name in files_before ^ list_data_files(table.path)})
        == 1
        and table.read().count() == 200
    )


def test_late_event_updates_daily_counts_incrementally(lake, warehouse, events):
    for users in ("abc", "cd"):
        populate_lake(
            lake,
            web_events=[make_web_event("view", "2025-01-01", user) for user in users],
        )
        counts = web.consume_daily_counts(events, warehouse)
    assert collect_rows(
        warehouse.table(web.BATCH_COUNTS), "batch_id", "number_of_unique_users"
    ) == [(0, 3), (1, 1)]
    assert collect_rows(counts, "number_of_unique_users") == [(4,)]


def test_older_crm_version_never_overwrites_newer_version(lake, warehouse):
    inbox = Inbox(lake.path("crm_records"), files_per_batch=1)
    populate_lake(
        lake,
        crm_records=[
            make_crm_version(
                "Lead", "a", "2023-01-01", "2024-02-01", Status__c="second"
            )
        ],
    )
    crm.consume_crm_versions(inbox, warehouse)
    populate_lake(
        lake,
        crm_records=[
            make_crm_version("Lead", "a", "2024-01-01", "2024-03-01", Status__c="third")
        ],
    )
    with stopping_before_write_to(crm.CURRENT_RECORDS.name):
        crm.consume_crm_versions(inbox, warehouse)
    oldest_versions = [
        make_crm_version(
            object_name, "a", "2022-01-01", "2024-01-01", Status__c="first"
        )
        for object_name in ("Lead", "User")
    ]
    populate_lake(lake, crm_records=oldest_versions)
    assert collect_rows(
        crm.consume_crm_versions(inbox, warehouse),
        "object_name",
        "status",
        "first_seen_at",
        "seen_at",
    ) == [
        ("Lead", "third", at("2024-01-01"), at("2024-03-01")),
        ("User", "first", at("2024-01-01"), at("2024-01-01")),
    ]


def test_polling_stream_runs_until_stopped(spark, lake, warehouse):
    inbox = Inbox(lake.path("crm_records"), poll_every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(crm.consume_crm_versions, inbox, warehouse)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            inbox.deliver(
                make_df(
                    spark,
                    TABLES["crm_records"],
                    [make_crm_version("Lead", "a", "2024-01-01", "2024-01-01")],
                )
            )
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
    assert collect_rows(future.result(), "record_id") == [("a",)]


@pytest.mark.parametrize("busy_day_rows", [1, web.BUSY_DAY_ROWS])
def test_daily_counts_deduplicate_and_assign_late_events_by_event_date(
    lake, warehouse, events, monkeypatch, busy_day_rows
):
    monkeypatch.setattr(web, "BUSY_DAY_ROWS", busy_day_rows)
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", "2025-01-01", "u", kind="intraday", ga_session_id=1)
        ]
        * 2,
    )
    with stopping_before_write_to(web.DAILY_COUNTS.name):
        web.consume_daily_counts(events, warehouse)
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", "2025-01-01", "u", ga_session_id="2"),
            make_web_event("view", "2025-01-01 01:00", "u", ga_session_id="1"),
            make_web_event("view", "2025-01-01", None, ga_session_id=3),
            make_web_event("view", "2024-06-01", "u", shard="20250101"),
        ],
    )
    assert collect_rows(web.consume_daily_counts(events, warehouse)) == [
        (date(2024, 6, 1), "view", 1, 1, 0),
        (date(2025, 1, 1), "view", 2, 1, 2),
    ]


def test_purchase_pairs_match_when_either_side_arrives_late(lake, warehouse, events):
    purchase = make_web_event(
        "purchase", "2024-12-31 20:30", "u", transaction_id="S--1"
    )
    populate_lake(
        lake,
        web_events=[
            purchase,
            make_web_event("Order", "2024-06-01 10:00", None, order_id="S--2"),
        ],
    )
    web.consume_purchase_pairs(events, warehouse)
    populate_lake(
        lake,
        web_events=[
            purchase,
            make_web_event("Order", "2024-12-31 21:30", "v", order_id="S--1"),
            make_web_event("Order", "2024-12-31 21:30:00.000001", "v", order_id="S--1"),
            make_web_event("Order", "2024-12-31 20:30", "v", order_id="s--1"),
            make_web_event(
                "purchase", "2024-06-01 10:00:01", "u", transaction_id="S--2"
            ),
        ],
    )
    with stopping_before_write_to(web.PURCHASE_PAIRS.name):
        web.consume_purchase_pairs(events, warehouse)
    populate_lake(lake, web_events=[purchase])
    pairs = web.consume_purchase_pairs(events, warehouse)
    assert collect_rows(pairs, "order_reference", "gap_micros") == [
        ("S--1", 3_600_000_000),
        ("S--2", -1_000_000),
    ]


@pytest.mark.parametrize("file_count", [1, 4])
def test_stored_table_is_replayed_in_place_when_it_has_enough_files(
    spark, lake, file_count
):
    for file_no in range(file_count):
        populate_lake(
            lake,
            order_messages=[
                make_message(f"{file_no}-{row_no}.json", "2025-01-01", "")
                for row_no in range(5)
            ],
        )
    inbox = Inbox.replaying(lake.messages(), lake.path("order_messages"), batches=2)
    replayed_df = spark.read.parquet(inbox.path)
    assert (inbox.path == lake.path("order_messages")) == (file_count > 1)
    assert (
        inbox.files_per_batch
        < len(replayed_df.inputFiles())
        <= 2 * inbox.files_per_batch
    )
    assert collect_rows(replayed_df) == collect_rows(lake.messages())
