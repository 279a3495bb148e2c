"""Tests for attribution, advertising and mailings. Corrupt files and email addresses are synthetic."""

from datetime import date
from decimal import Decimal

from tallyhouse.marketing import ads, attribution, mailings
from tallyhouse.web.jobs import final_visits
from tests.support import (
    at,
    make_file_row,
    populate_lake,
    make_gzip,
    make_api_page,
    collect_rows,
    stopping_before_write_to,
    make_web_event,
    make_zip,
)

RUN_AT = at("2025-01-05 12:00")


def test_attribution_files_load_once_by_name_after_failure(lake, warehouse):
    first_file = make_gzip(
        "{created_at},{revenue_usd},{App Version}\n86400,1.5,007\n86400,1.5,007\n"
    )
    populate_lake(
        lake,
        landing_files=[
            make_file_row("attribution/a_2025-01-01.csv.gz", first_file, "2025-01-01"),
            make_file_row(
                "attribution/cut_2025-01-01.csv.gz", first_file[:-6], "2025-01-02"
            ),
            make_file_row("attribution/notes.txt", "x", "2025-01-05"),
        ],
    )
    with stopping_before_write_to("marks_attribution"):
        attribution.load_attribution_files(lake, warehouse, run_at=RUN_AT)
    attribution.load_attribution_files(lake, warehouse, run_at=RUN_AT)
    second_file = make_gzip(
        "{new},{revenue_usd},{created_at}\nx,n/a,2025-01-03 01:00:00\n"
    )
    populate_lake(
        lake,
        landing_files=[
            make_file_row(
                "attribution/b_2025-01-03.csv.gz", second_file, "2025-01-03 05:00"
            )
        ],
    )
    events = attribution.load_attribution_files(lake, warehouse, run_at=RUN_AT)
    assert collect_rows(
        events, "_created_at_", "_revenue_usd_", "_app_version_", "_new_", "inserted_at"
    ) == [
        *[(at("1970-01-02"), 1.5, "007", None, at("2025-01-02"))] * 2,
        (at("2025-01-03 01:00"), None, None, "x", at("2025-01-03 05:00")),
    ]
    rejected = collect_rows(warehouse.table("rejected_attribution_files"), "file_path")
    assert rejected == [("attribution/cut_2025-01-01.csv.gz",)]

    attribution.load_attribution_files(
        lake, warehouse, run_at=RUN_AT, mode="replace", replay_date=date(2025, 1, 3)
    )
    assert collect_rows(events, "_new_") == [("x",)]


def test_reinstall_counts_device_purchases_in_each_install_cohort(lake, warehouse):
    def make_event(day, device_id, revenue=None):
        event_fields = (
            {"event_name": "Revenue", "revenue_usd": revenue}
            if revenue
            else {"activity_kind": "Install_update"}
        )
        return {
            "created_at": at(day),
            "os_name": "Android",
            "gps_adid": device_id,
            "idfv": "unused",
            **event_fields,
        }

    installs = [
        make_event("2024-10-01", "a"),
        make_event("2024-10-01", None),
        make_event("2024-10-09", "a"),
        make_event("2019-01-01", "b"),
    ]
    purchases = [
        make_event("2024-10-05", "a", 1.25),
        make_event("2024-10-05", "a", 2.0),
        make_event("2024-10-05", "b", 10.0),
    ]
    populate_lake(lake, attribution_events=installs + purchases)
    cohorts = attribution.build_install_cohorts(lake, warehouse)
    assert collect_rows(cohorts) == [
        (
            date(2024, 10, 5),
            "android",
            Decimal("13.25"),
            date(2024, 10, 1),
            2,
            4,
            2,
            Decimal("3.25"),
        ),
        (
            date(2024, 10, 5),
            "android",
            Decimal("13.25"),
            date(2024, 10, 9),
            1,
            -4,
            2,
            Decimal("3.25"),
        ),
    ]


def test_ad_pages_explode_to_one_row_per_action_and_spend_joins_to_purchases(
    lake, warehouse
):
    period = {"campaign_id": "1", "date_start": "2025-01-01", "date_stop": "2025-01-02"}
    actions = [
        {"action_type": "click", "value": "3"},
        {"action_type": "lead", "value": "many"},
    ]
    populate_lake(
        lake,
        api_pages=[
            make_api_page(
                "ad_insights",
                "2025-01-02",
                {"data": [{**period, "spend": "5", "actions": actions}, period]},
            ),
            make_api_page(
                "ad_insights",
                "2025-01-03",
                {"data": [{**period, "spend": 20, "actions": [], "Reach": 9}]},
            ),
            make_api_page("ad_insights", "2025-01-04", {"data": []}),
            make_api_page(
                "ad_insights", "2025-01-04", {"data": [period]}, status_code=500
            ),
            make_api_page("ad_insights", "2025-01-04", '{"data": [{"campaign_id": "1"'),
        ],
        web_events=[
            make_web_event(
                "purchase",
                "2025-01-01",
                "u",
                campaign_id=1,
                transaction_id="S--1",
                value=30.0,
            ),
            make_web_event(
                "purchase",
                "2025-01-02",
                "u",
                campaign_id="1",
                transaction_id="S--1",
                value=50,
            ),
            make_web_event(
                "purchase",
                "2025-01-02 21:00",
                "u",
                campaign_id=1,
                transaction_id="S--2",
                value=9.0,
            ),
        ],
    )
    ads.load_ad_actions(lake, warehouse)
    table = ads.load_ad_actions(lake, warehouse, since=date(2025, 1, 3))
    assert collect_rows(table, "spend", "action_type", "action_value", "reach") == [
        (5.0, "click", 3.0, None),
        (5.0, "lead", None, None),
        (20.0, None, None, "9"),
    ]
    returns_df = ads.compute_campaign_returns(
        lake.table("api_pages"), final_visits(lake)
    )
    assert collect_rows(
        returns_df, "spend", "order_count", "revenue", "return_on_spend"
    ) == [(20.0, 1, 50.0, 2.5)]


def test_mailing_archive_members_load_into_separate_tables(lake, warehouse):
    sent = "SendID|SubscriberKey|EmailAddress|createdAt\r\n1|a|a@mail.example|86400\r\n1|b||\r\n1|b||\r\n"
    opens = "SubscriberKey|SendID|createdAt\na|1|2025-01-02T03:00:00+03:00\nstranger|1|never\n"
    bounces = 'SendID|SubscriberKey|BounceReason\n1|b|"full | ""again"""\n'
    populate_lake(
        lake,
        landing_files=[
            make_file_row(
                "marketing/0/mail_01012025.zip", make_zip({"Sent.csv": sent})
            ),
            make_file_row(
                "marketing/0/mail_02012025.zip",
                make_zip({"Opens.csv": opens, "Bounces.daily.csv": bounces}),
            ),
            make_file_row("marketing/1/mail_02012025.zip", b"PK"),
        ],
    )
    assert (
        mailings.load_mailing_archives(lake, warehouse, days=[date(2024, 1, 1)]) == []
    )
    mailings.load_mailing_archives(lake, warehouse, days=[date(2025, 1, 1)])
    mailings.load_mailing_archives(lake, warehouse)
    activity_df = mailings.read_activity(warehouse)
    assert collect_rows(
        activity_df,
        "target_table",
        "archive_date",
        "subscriber_key",
        "created_at",
        "bounce_reason",
    ) == [
        ("sftp_Bounces", date(2025, 1, 2), "b", None, 'full | "again"'),
        ("sftp_Opens", date(2025, 1, 2), "a", at("2025-01-02"), None),
        ("sftp_Opens", date(2025, 1, 2), "stranger", None, None),
        ("sftp_Sent", date(2025, 1, 1), "a", at("1970-01-02"), None),
        *[("sftp_Sent", date(2025, 1, 1), "b", None, None)] * 2,
    ]
    assert collect_rows(mailings.compute_engagement(activity_df)) == [
        (1, 2, 1, 1, 0.5, 0.5)
    ]
    assert collect_rows(warehouse.table("rejected_mailings_files"), "file_path") == [
        ("marketing/1/mail_02012025.zip",)
    ]
