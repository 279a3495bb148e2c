"""Tests for web event flattening, late-arriving shards, funnels and reach estimates."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from tallyhouse import Lookback
from tallyhouse.plans.runs import web_run
from tallyhouse.web import audiences, jobs
from tallyhouse.web.events import FlattenSpec
from tests.support import (
    at,
    list_data_files,
    populate_lake,
    collect_rows,
    sheet,
    stopping_before_write_to,
    make_web_event,
)

RUN_AT = at("2025-01-05 12:00")
RUN_DATE = RUN_AT.date()


def test_event_parameter_resolves_to_first_non_null_value_of_any_type(lake):
    def make_campaign_event(user, *values):
        entries = [None, *({"key": "campaign", "value": value} for value in values)]
        return make_web_event("view", "2025-01-01", user) | {"event_params": entries}

    populate_lake(
        lake,
        web_events=[
            make_campaign_event(
                "later entry", None, {}, {"int_value": 7}, {"string_value": "too late"}
            ),
            make_campaign_event("first slot", {"string_value": "text", "int_value": 7}),
            make_campaign_event("no value", {}),
            make_web_event("view", "2025-01-01", "no list") | {"event_params": None},
        ],
    )
    actual = dict(collect_rows(jobs.final_visits(lake), "user_pseudo_id", "campaign"))
    assert actual == {
        "later entry": "7",
        "first slot": "text",
        "no value": None,
        "no list": None,
    }


def test_flattening_merges_rows_and_later_loads_add_parameter_columns(
    spark, lake, warehouse
):
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", "2025-01-01", "u", campaign="b", ga_session_id=1)
            | {"items": [{}, {"item_id": "P"}]},
            make_web_event("view", "2025-01-01", "u", campaign="a"),
            make_web_event("view", "2025-01-01", "no allowed parameter", other="x"),
            make_web_event("view", "2025-01-01", None, campaign="a"),
            make_web_event("buy", "2025-01-02", "u", coupon="TEN"),
        ],
    )
    jobs.load_web_events(lake, warehouse, run_at=RUN_AT, last_day=date(2025, 1, 1))
    for _ in range(2):
        spec = FlattenSpec(parameters=["coupon"])
        table = jobs.load_web_events(
            lake, warehouse, run_at=RUN_AT, first_day=date(2025, 1, 2), keep=spec
        )
    assert collect_rows(
        table, "event_name", "campaign", "ga_session_id", "item_id", "coupon"
    ) == [
        ("buy", None, None, None, "TEN"),
        ("view", "a", "1", "P", None),
    ]
    partition_df = spark.read.parquet(f"{table.path}/event_folder=view")
    assert partition_df.columns[0] == "inserted_at" and partition_df.count() == 1


def test_load_handles_empty_input_null_keys_and_duplicates_across_shards(
    lake, warehouse
):
    assert collect_rows(jobs.load_web_events(lake, warehouse, run_at=RUN_AT)) == []
    for shard, campaign in (("20241231", "b"), ("20250102", "a")):
        event = make_web_event("view", "2024-12-31", "u", shard, campaign=campaign)
        overrides = (
            {},
            {},
            {"event_name": None},
            {"event_timestamp": None},
            {"user_pseudo_id": ""},
        )
        populate_lake(lake, web_events=[event | override for override in overrides])
    table = jobs.load_web_events(lake, warehouse, run_at=RUN_AT)
    assert collect_rows(
        table,
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        "event_date",
        "campaign",
    ) == [
        (None, at("2024-12-31"), "u", 20241231, "a"),
        ("view", None, "u", 20241231, "a"),
        ("view", at("2024-12-31"), "", 20241231, "a"),
        ("view", at("2024-12-31"), "u", 20241231, "a"),
    ]


def test_per_event_parameters_override_default_parameters(lake, warehouse):
    parameters = {"ga_session_id": 1, "cartID": "c", "source": "banner"}
    populate_lake(
        lake,
        web_events=[
            make_web_event(name, "2025-01-01", "u", **parameters)
            for name in ("buy", "view")
        ],
    )
    spec = FlattenSpec(
        parameters=["ga_session_id"], parameters_by_event={"buy": ["cartID", "source"]}
    )
    table = jobs.load_web_events(lake, warehouse, run_at=RUN_AT, keep=spec)
    columns = ("event_name", "ga_session_id", "cart_id", "source_")
    assert collect_rows(table, *columns) == [
        ("buy", None, "c", "banner"),
        ("view", "1", None, None),
    ]

    jobs.load_web_events(
        lake, warehouse, run_at=RUN_AT, mode="replace", event_names=["buy"]
    )
    assert collect_rows(table, *columns) == [
        ("buy", "1", None, None),
        ("view", "1", None, None),
    ]


def test_load_preserves_event_names_and_sorts_files_by_per_event_keys(
    spark, lake, warehouse
):
    names = ["", "Order", "_", "__HIVE_DEFAULT_PARTITION__"]
    orders = [("b", "S--1"), ("c", "S--3"), ("a", "S--2")]
    populate_lake(
        lake,
        web_events=[
            make_web_event(name, "2025-01-01", user, order_id=order_id)
            for name in names
            for user, order_id in orders
        ],
    )
    jobs.load_web_events(lake, warehouse, run_at=RUN_AT)
    table = jobs.load_web_events(lake, warehouse, run_at=RUN_AT, event_names=[""])
    assert collect_rows(table.read().groupBy("event_name").count()) == [
        (name, 3) for name in names
    ]
    for partition, expected_users in (("Order", "bac"), ("_", "abc")):
        rows = spark.read.parquet(f"{table.path}/event_folder={partition}").collect()
        assert "".join(row["user_pseudo_id"] for row in rows) == expected_users


def test_incremental_load_prunes_earlier_shard_month_partitions(lake, warehouse):
    shards = ("20241230", "20250102")
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", "2024-12-30", "u", shard, campaign="c")
            for shard in shards
        ],
    )
    table = jobs.load_web_events(lake, warehouse, run_at=RUN_AT, per_shard=True)
    (december_file,) = (
        name for name in list_data_files(table.path) if "shard_month=202412" in name
    )
    Path(table.path, december_file).write_bytes(b"damaged on purpose")
    jobs.load_web_events(
        lake, warehouse, run_at=RUN_AT, first_day=date(2025, 1, 2), per_shard=True
    )
    assert collect_rows(table.read().where("shard_month = 202501"), "event_date") == [
        (20250102,)
    ]


def test_final_shard_supersedes_intraday_shard_even_when_final_is_missing(
    lake, warehouse
):
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", "2025-01-01", "final"),
            make_web_event("view", "2025-01-02", "provisional only", kind="intraday"),
            make_web_event("view", "2025-01-03", "provisional", kind="intraday"),
            make_web_event("view", "2024-12-20", "late", shard="20250103"),
            make_web_event("view", "2025-01-05", "today", kind="intraday"),
            make_web_event("view", "2025-01-06", "future", kind="intraday"),
        ],
    )
    event_log = jobs.restate_event_log(lake, warehouse, run_date=date(2025, 1, 3))
    first_day_files = {
        name for name in list_data_files(event_log.path) if "20250101" in name
    }
    assert collect_rows(event_log, "user_pseudo_id") == [
        ("final",),
        ("provisional",),
        ("provisional only",),
    ]
    for day in (4, 5, 5):
        jobs.restate_event_log(lake, warehouse, run_date=date(2025, 1, day))
    assert collect_rows(event_log, "user_pseudo_id") == [
        ("final",),
        ("late",),
        ("today",),
    ]
    assert first_day_files <= list_data_files(event_log.path)


def test_web_run_counts_each_event_once_across_failures_missed_days_and_reruns(
    lake, warehouse
):
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", "2025-01-02", "u", ga_session_id=1),
            make_web_event(
                "view", "2025-01-02", "u", shard="20250103", ga_session_id=1
            ),
            make_web_event("view", "2025-01-03", "v", kind="intraday", ga_session_id=2),
            make_web_event(
                "view", "2025-01-03", "withdrawn", kind="intraday", ga_session_id=2
            ),
            make_web_event("view", "2025-01-03", "v", ga_session_id=2),
        ],
    )
    web_run(lake, warehouse, run_at=at("2025-01-04"))
    with stopping_before_write_to("fact_funnel_by_day_and_platform"):
        web_run(lake, warehouse, run_at=RUN_AT)
    for run_at in (at("2025-01-07"), at("2025-01-04")):
        _, funnel = web_run(lake, warehouse, run_at=run_at)
        assert collect_rows(funnel, "event_date_nk", "number_of_users") == [
            (date(2025, 1, 2), 1),
            (date(2025, 1, 3), 1),
        ]


@pytest.mark.parametrize("tasks", [1, 7])
def test_stored_funnel_merges_duplicates_and_distinguishes_null_segments_from_totals(
    lake, warehouse, monkeypatch, tasks
):
    monkeypatch.setattr(jobs, "task_count", lambda df, row_count: tasks)
    hourly_events = [
        make_web_event("view", f"2025-01-01 0{hour}:00", "u", ga_session_id=1)
        for hour in range(5)
    ]
    populate_lake(
        lake,
        web_events=[
            *hourly_events,
            hourly_events[0] | {"event_date": "20250102", "platform": "WEB"},
            hourly_events[0] | {"event_date": "20250103", "platform": "IOS"},
            hourly_events[0] | {"event_name": None},
            hourly_events[0] | {"event_timestamp": None},
            make_web_event("view", "2025-01-01", "1", ga_session_id=1),
            make_web_event("view", "2025-01-01", "no session", campaign="c"),
        ],
    )
    _, funnel = web_run(lake, warehouse, run_at=RUN_AT)
    assert collect_rows(funnel) == [
        (None, "view", None, None, 1, 1, 1, 1, 1, 1, 1),
        (date(2025, 1, 1), None, None, None, 1, 1, 1, 1, 1, 1, 1),
        (date(2025, 1, 1), "view", None, None, 6, 1, 3, 6, 3, 5, 1),
        (date(2025, 1, 1), "view", None, "IOS", 6, 1, 3, 1, 1, 1, 1),
    ]


@pytest.mark.parametrize(("overall", "expected"), [("day", 2), ("period", 7)])
def test_monthly_overall_is_daily_minimum_or_period_total(
    lake, warehouse, overall, expected
):
    timestamps = ["2024-11-30 21:00"] * 5 + ["2024-12-31 20:59"] * 2
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", ts, None, ga_session_id=1) for ts in timestamps
        ],
    )
    funnel = jobs.build_funnel(
        lake, warehouse, run_date=RUN_DATE, grain="month", overall=overall
    )
    columns = (
        "number_of_users",
        "number_of_sessions",
        "number_of_unique_sessions",
        "number_of_sessions_overall",
    )
    assert collect_rows(funnel, "event_date_nk", *columns) == [
        (date(2024, 12, 1), 0, 7, 1, expected)
    ]


def test_page_is_counted_under_every_matching_pattern(lake, warehouse):
    urls = ["/EN/shop", "/fr/about", "/" + "x" * 59 + "shop"]
    populate_lake(
        lake,
        mapping_sheets=sheet("page_groups", ("/en/",), ("SH_P",))
        + sheet("page_groups", ("about",), tenant="b2b"),
        web_events=[
            make_web_event("view", "2025-01-01", "u", page_location=url) for url in urls
        ],
    )
    monthly_funnel = jobs.build_funnel(
        lake, warehouse, run_date=RUN_DATE, breakdown="page", grain="month"
    )
    pages = [page for (page,) in collect_rows(monthly_funnel, "page_location")]
    assert pages == ["/en/", "other - /fr/about", "other - /" + "x" * 59, "sh_p"]


def test_lookback_restates_only_selected_events_and_dates(lake, warehouse):
    boundary_timestamps = ("2024-12-28 20:59", "2024-12-28 21:00")
    for user in ("first", "late"):
        populate_lake(
            lake,
            web_events=[
                make_web_event(name, ts, user)
                for name in ("buy", "view")
                for ts in boundary_timestamps
            ],
        )
        lookback_kwargs = (
            {"event_names": ["view"], "lookback": Lookback(days=7)}
            if user == "late"
            else {}
        )
        funnel = jobs.build_funnel(
            lake, warehouse, run_date=RUN_DATE, **lookback_kwargs
        )
    assert [
        row[-1]
        for row in collect_rows(
            funnel, "event_name", "event_date_nk", "number_of_users"
        )
    ] == [1, 1, 1, 2]


def test_purchase_repeated_in_lookback_window_is_not_duplicated(lake, warehouse):
    populate_lake(
        lake,
        web_events=[
            make_web_event("purchase", "2024-03-01", "u", transaction_id="S--1")
        ],
    )
    jobs.build_web_transactions(lake, warehouse, run_date=RUN_DATE)
    populate_lake(
        lake,
        web_events=[
            make_web_event("purchase", "2025-01-02", "u", transaction_id="S--1"),
            make_web_event("purchase", "2025-01-02", None, transaction_id="S--2"),
            make_web_event("Order", "2023-12-01", "from order", order_id="S--2"),
            make_web_event("Order", "2025-01-02", "u", order_id="S--3"),
            make_web_event("purchase", "2025-01-02", "u", transaction_id="junk"),
        ],
    )
    fact = jobs.build_web_transactions(
        lake, warehouse, run_date=RUN_DATE, lookback=Lookback(days=7)
    )
    assert collect_rows(
        fact,
        "order_reference",
        "event_date_nk",
        "user_pseudo_id",
        "platform",
        "if_order",
    ) == [
        ("S--1", date(2024, 3, 1), "u", "undefined", 0),
        ("S--2", date(2025, 1, 2), "from order", "undefined", 1),
    ]


def test_estimated_reach_is_close_to_exact_count(lake, warehouse):
    rng = random.Random(2)
    sizes = {
        date(2024, 11, 24): 3,
        date(2024, 11, 30): 25_000,
        date(2024, 12, 1): 25_000,
        date(2024, 12, 20): 40,
    }
    users = {
        day: [f"u{rng.randrange(90_000)}" for _ in range(size)]
        for day, size in sizes.items()
    }
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", str(day), user)
            for day in users
            for user in [*users[day], None]
        ],
    )
    reach = collect_rows(
        audiences.estimate_rolling_reach(
            jobs.build_user_sketches(lake, warehouse, run_date=RUN_DATE).read()
        )
    )
    assert [row[:3] for row in reach] == [
        (day, "view", size) for day, size in sizes.items()
    ]
    for day, _, _, *estimates in reach:
        window_starts = (day, day - timedelta(days=6), day.replace(day=1))
        exact_counts = [
            len(
                {
                    user
                    for event_date in users
                    if start <= event_date <= day
                    for user in users[event_date]
                }
            )
            for start in window_starts
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)
