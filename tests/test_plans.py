"""Test job lists, SQL models, published analyses and the CLI."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse import Lake, Lookback, Warehouse, cli
from tallyhouse.plans import analyses
from tallyhouse.plans.job_list import (
    parse_job_list,
    run_schedule,
    load_standard_job_list,
)
from tallyhouse.plans.jobs import JOBS
from tallyhouse.plans.options import bind_options
from tallyhouse.plans.sql_models import build_sql_model
from tallyhouse.session import run_together
from tallyhouse.sources.schemas import TABLES
from tallyhouse.web.events import FlattenSpec
from tests.support import (
    assert_same_rows,
    at,
    make_file_row,
    populate_lake,
    make_gzip,
    make_message,
    make_api_page,
    collect_rows,
    sheet,
    stopping_before_write_to,
    make_web_event,
    make_zip,
)

RUN_AT = at("2025-01-05 12:00")
JOBS_TOML = """
[[job]]
name = "report"
run = "export_report"
schedules = ["daily"]
stage = 2
options = { table = "dim_dates", fields = ["date_code"] }

[[job]]
name = "calendar"
run = "build_calendar"
schedules = ["daily"]
options = { start = 2025-01-04 }

[[job]]
name = "switched off"
run = "publish_sheets"
schedules = ["daily"]
enabled = false

[[job]]
name = "not due"
run = "publish_sheets"
schedules = ["weekly"]
"""


def test_schedule_runs_enabled_jobs_in_stage_order(lake, warehouse):
    outputs = run_schedule(lake, warehouse, parse_job_list(JOBS_TOML), "daily", RUN_AT)
    assert list(outputs) == ["calendar", "report"]
    assert collect_rows(outputs["report"][0].read()) == [
        (1, "20250104"),
        (2, "20250105"),
    ]


def test_job_failure_skips_downstream_stages(lake, warehouse, tmp_path):
    with stopping_before_write_to("dim_dates"):
        run_schedule(lake, warehouse, parse_job_list(JOBS_TOML), "daily", RUN_AT)
    assert not (tmp_path / "warehouse" / "reports").exists()


@pytest.mark.parametrize(
    ("sound", "faulty", "complaint"),
    [
        ("export_report", "export_everything", "unknown jobs"),
        ("not due", "report", "twice"),
        ("fields =", "columns =", "no option columns"),
        ('table = "dim_dates", ', "", "needs the option table"),
        ('table = "dim_dates"', 'table = "dim_dates", source = "moon"', "not one of"),
        ('table = "dim_dates"', "table = 5", "not of type"),
    ],
)
def test_invalid_job_list_is_rejected_before_any_job_runs(
    lake, warehouse, sound, faulty, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_schedule(
            lake,
            warehouse,
            parse_job_list(JOBS_TOML.replace(sound, faulty)),
            "daily",
            RUN_AT,
        )
    assert warehouse.table_names() == []


def test_options_are_parsed_from_strings():
    raw_options = {
        "first_day": "today-3",
        "event_names": "view",
        "keep": '{"parameters": ["coupon"]}',
    }
    assert bind_options(JOBS["load_web_events"], raw_options, RUN_AT) == {
        "run_at": RUN_AT,
        "first_day": date(2025, 1, 2),
        "event_names": ["view"],
        "keep": FlattenSpec(parameters=["coupon"]),
    }


def test_full_history_run_omits_lookback():
    (job,) = (job for job in load_standard_job_list() if job.run == "web_run")
    assert job.arguments(RUN_AT, full_history=False) == {
        "run_at": RUN_AT,
        "lookback": Lookback(days=30),
    }
    assert job.arguments(RUN_AT, full_history=True) == {"run_at": RUN_AT}


def test_incremental_runs_match_full_run_even_after_ten_missed_days(
    spark, sample_lakes, tmp_path
):
    all_jobs = [replace(job, schedules=["all"]) for job in load_standard_job_list()]
    resumable_jobs = (
        job
        for job in all_jobs
        if "only_new" in job.window or "after_history" in job.options
    )
    load_jobs = [job for job in resumable_jobs if job.stage == 1]
    lake = Lake(spark, str(sample_lakes / "sf0.001"))
    ten_days_ago = RUN_AT - timedelta(days=10)
    for name in TABLES:
        table = pq.read_table(lake.path(name))
        for arrival_column in {"modified_at", "fetched_at"}.intersection(
            table.column_names
        ):
            table = table.filter(
                pc.less_equal(
                    table[arrival_column].cast(pa.timestamp("us", "UTC")), ten_days_ago
                )
            )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    full, interrupted = (
        Warehouse(spark, str(tmp_path / name)) for name in ("full", "interrupted")
    )

    def collect_outputs(outputs):
        arrow_tables = run_together(
            spark, [output.read().drop("inserted_at").toArrow for output in outputs]
        )
        return {
            output.name: arrow_table
            for output, arrow_table in zip(outputs, arrow_tables)
        }

    def run_jobs(warehouse, jobs, full_history=False):
        return collect_outputs(
            list(
                chain(
                    *run_schedule(
                        lake, warehouse, jobs, "all", RUN_AT, full_history
                    ).values()
                )
            )
        )

    full_results = run_jobs(full, all_jobs, full_history=True)
    run_schedule(
        Lake(spark, str(tmp_path)), interrupted, load_jobs, "all", ten_days_ago
    )
    for results in run_together(
        spark,
        [partial(run_jobs, full, all_jobs), partial(run_jobs, interrupted, load_jobs)],
    ):
        for name, rows in results.items():
            assert_same_rows(
                rows.select(full_results[name].column_names), full_results[name]
            )
    names = list(analyses.get_analyses(lake, full, RUN_AT, "b2c"))
    full_results |= collect_outputs(
        analyses.publish_analyses(lake, full, run_at=RUN_AT, names=names)
    )
    assert [name for name, rows in full_results.items() if not rows.num_rows] == []


def test_incremental_loads_ingest_late_arriving_files_and_future_dated_folders(
    lake, warehouse
):
    job_names = ("split feed", "attribution", "advertising", "mailings")
    load_jobs = [
        replace(job, schedules=["loads"])
        for job in load_standard_job_list()
        if job.name in job_names
    ]

    def add_batch(batch_id, day, arrived_at):
        body = {
            "order": {
                "meta": {"state": "PaymentSettled", "idSalesOrder": batch_id},
                "items": [{}],
            }
        }
        populate_lake(
            lake,
            order_messages=[
                make_message(
                    f"{day:%Y/%m/%d}/split/b2c/{batch_id}.json",
                    arrived_at,
                    body,
                    "split",
                )
            ],
            api_pages=[
                make_api_page(
                    "ad_insights", arrived_at, {"data": [{"impressions": batch_id}]}
                )
            ],
            landing_files=[
                make_file_row(
                    f"attribution/app_{day}.csv.gz",
                    make_gzip(f"{{revenue_usd}}\n{batch_id}"),
                    arrived_at,
                ),
                make_file_row(
                    f"marketing/0/mail_{day:%d%m%Y}.zip",
                    make_zip({"Sent.csv": f"n\n{batch_id}"}),
                    arrived_at,
                ),
            ],
        )

    add_batch(1, date(2024, 12, 24), "2024-12-24 08:00")
    run_schedule(lake, warehouse, load_jobs, "loads", at("2024-12-24 09:00"))
    add_batch(2, date(2024, 6, 1), "2024-12-24 10:00")
    add_batch(3, date(2025, 6, 1), "2025-01-04")
    run_schedule(lake, warehouse, load_jobs, "loads", RUN_AT)
    column_by_table = {
        "split_orders": "id_sales_order",
        "ad_actions": "impressions",
        "attribution_events": "_revenue_usd_",
    }
    for name, column in (column_by_table | {"sftp_Sent": "n"}).items():
        assert [
            int(value) for (value,) in collect_rows(warehouse.table(name), column)
        ] == [1, 2, 3]


def test_sql_model_overwrites_only_its_lookback_window_and_scope(
    lake, warehouse, tmp_path
):
    sql_path = tmp_path / "orders_per_day.sql"
    sql_path.write_text(
        "SELECT business_type, date(created_at) AS day, count(*) AS n FROM {shop_orders} GROUP BY ALL"
    )
    orders = [
        {"business_type": t, "created_at": at(d)}
        for t in ("b2b", "b2c")
        for d in ("2024-12-01", "2025-01-04")
    ]
    options = {
        "run_date": RUN_AT.date(),
        "target": "orders_per_day",
        "sql": str(sql_path),
        "date_column": "day",
    }
    populate_lake(lake, shop_orders=orders)
    build_sql_model(lake, warehouse, **options)
    populate_lake(lake, shop_orders=orders)
    table = build_sql_model(
        lake,
        warehouse,
        **options,
        lookback=Lookback(days=7),
        scope={"business_type": "b2c"},
    )
    assert [count for *_, count in collect_rows(table)] == [1, 1, 1, 2]


def test_cli_runs_jobs_streams_and_schedules(lake, warehouse, tmp_path, capsys):
    populate_lake(
        lake,
        mapping_sheets=sheet("page_groups", ("shop",)),
        web_events=[
            make_web_event(name, "2025-01-04", "u", page_location="/shop")
            for name in ("view", "buy")
        ],
    )
    (tmp_path / "jobs.toml").write_text(JOBS_TOML)
    common_args = [
        "--lake",
        lake.root,
        "--warehouse",
        warehouse.root,
        "--run-at",
        "2025-01-05",
    ]
    cli.main(
        [
            "build_funnel",
            *common_args,
            "--breakdown",
            "page",
            "--event-names",
            "view",
            "--lookback",
            "7d",
        ]
    )
    cli.main(
        [
            "consume_daily_counts",
            "--inbox",
            lake.path("web_events"),
            "--warehouse",
            warehouse.root,
        ]
    )
    cli.main(
        [
            "run_schedule",
            "daily",
            *common_args,
            "--job-list",
            str(tmp_path / "jobs.toml"),
        ]
    )
    output_names = [
        line.split("\t")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert output_names == [
        "fact_funnel_by_day_and_page",
        "streamed_daily_counts",
        "dim_dates",
        "dim_dates",
    ]
    assert collect_rows(
        warehouse.table(output_names[0]), "event_name", "page_location"
    ) == [("view", "shop")]
    cli.main(["list_tables", "--warehouse", warehouse.root])
    assert (
        'dim_dates\t[{"name": "date_nk", "type": "date"}, ' in capsys.readouterr().out
    )


def test_cli_reports_invalid_option(lake, warehouse, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "build_funnel",
                "--lake",
                lake.root,
                "--warehouse",
                warehouse.root,
                "--lookback",
                "a while",
            ]
        )
    assert "look-back reads like" in capsys.readouterr().err


@pytest.mark.parametrize("command", [*JOBS, *cli.STREAMS, "run_schedule"])
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--warehouse" in capsys.readouterr().out
