"""The command line: run one job, one stream, or a schedule of a job list."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from tallyhouse.plans import job_list
from tallyhouse.plans.jobs import JOBS
from tallyhouse.plans.options import (
    CLOCK_OPTIONS,
    bind_options,
    get_job_options,
    utc_time,
    unwrap_optional,
)
from tallyhouse.session import build_session
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming import crm, orders, web
from tallyhouse.streaming.inbox import Inbox

STREAMS = {
    stream.__name__: stream
    for stream in (
        orders.consume_split_messages,
        orders.consume_flat_states,
        crm.consume_crm_versions,
        web.consume_daily_counts,
        web.consume_purchase_pairs,
    )
}
# Help text for options shared by several jobs. Job-specific options are documented in the job's docstring.
OPTION_HELP = {
    "tenants": "only these business types (default: all)",
    "event_names": "only these events (default: all)",
    "lookback": "restate only this far back from the run date, as in 7d or 2m",
    "mode": "add to the stored rows, or put the loaded rows in their place",
    "replay_date": "read again from this day on, whatever the mark says",
    "since": "only input from this day on (default: all)",
    "only_new": "continue from the mark of the last such run, in place of any given days",
    "holdout_from": "learn from what is older than this day, and measure on the rest",
    "folder": "where among the dropped files to look",
    "target": "name of the table to write",
    "grain": "the period that a row covers",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the name and path of each output."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list_tables":
        warehouse = Warehouse(build_session(), args.warehouse)
        for name in warehouse.table_names():
            print(f"{name}\t{warehouse.table(name).describe()}")
        return
    if args.command in STREAMS:
        inbox = Inbox(
            args.inbox, args.files_per_batch, args.raw_messages, args.poll_every
        )
        result = STREAMS[args.command](
            inbox, Warehouse(build_session(), args.warehouse)
        )
    elif args.command in JOBS:
        job = JOBS[args.command]
        job_args = {
            name: value
            for name, value in vars(args).items()
            if name in get_job_options(job) and value is not None
        }
        try:
            options = bind_options(job, job_args, args.run_at)
        except ValueError as exc:
            parser.error(str(exc))
        result = job(*_open(args), **options)
    else:
        jobs = (
            job_list.parse_job_list(args.job_list.read_text())
            if args.job_list
            else job_list.load_standard_job_list()
        )
        outputs_by_job = job_list.run_schedule(
            *_open(args), jobs, args.schedule, args.run_at, args.full_history
        )
        result = [output for outputs in outputs_by_job.values() for output in outputs]
    for output in result if isinstance(result, list) else [result]:
        print(f"{output.name}\t{output.path}")


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse", required=True, help="folder that the tables are written to"
    )
    batch_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    batch_parser.add_argument(
        "--lake", required=True, help="folder with the input tables"
    )
    batch_parser.add_argument(
        "--files-root", help="read dropped files from this folder, not from the lake"
    )
    batch_parser.add_argument(
        "--messages-root",
        help="read order messages from this folder, not from the lake",
    )
    batch_parser.add_argument(
        "--sheets-root", help="read mapping sheets from the CSV files in this folder"
    )
    batch_parser.add_argument(
        "--run-at",
        type=utc_time,
        default=datetime.now(UTC),
        help="run date or time (default: now)",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list_tables",
        parents=[common_parser],
        help="Print each stored table with its columns as JSON.",
    )
    schedule_parser = subparsers.add_parser(
        "run_schedule",
        parents=[batch_parser],
        **_get_help_kwargs(job_list.run_schedule),
    )
    schedule_parser.add_argument("schedule")
    schedule_parser.add_argument(
        "--job-list", type=Path, help="TOML file (default: the standard list)"
    )
    schedule_parser.add_argument(
        "--full-history", action="store_true", help="leave out every job's window"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, parents=[batch_parser], **_get_help_kwargs(job)
        )
        for option in get_job_options(job).values():
            if option.name not in CLOCK_OPTIONS:
                subparser.add_argument(
                    f"--{option.name.replace('_', '-')}", **_get_argument_kwargs(option)
                )
    for name, stream in STREAMS.items():
        subparser = subparsers.add_parser(
            name, parents=[common_parser], **_get_help_kwargs(stream)
        )
        subparser.add_argument(
            "--inbox", required=True, help="folder in which Parquet files arrive"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all new files"
        )
        subparser.add_argument(
            "--raw-messages",
            action="store_true",
            help="the files are JSON order messages",
        )
        subparser.add_argument(
            "--poll-every",
            help="keep running, as in '1 minute' (default: stop when caught up)",
        )
    return parser


def _open(args: argparse.Namespace) -> tuple[Lake, Warehouse]:
    spark = build_session()
    lake = Lake(spark, args.lake, args.files_root, args.messages_root, args.sheets_root)
    return lake, Warehouse(spark, args.warehouse)


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(function).replace("``", "")
    return {"help": docstring.splitlines()[0], "description": docstring}


def _get_argument_kwargs(option: inspect.Parameter) -> dict[str, object]:
    option_type = unwrap_optional(option.annotation)
    required = option.default is option.empty
    if option_type is bool:
        return {"action": "store_true"}
    default_help = (
        f"(default: {option.default})"
        if isinstance(option.default, (str, date))
        else ""
    )
    kwargs = {
        "required": required,
        "help": f"{OPTION_HELP.get(option.name, '')} {default_help}".strip(),
    }
    if typing.get_origin(option_type) is Sequence:
        (option_type,) = typing.get_args(option_type)
        kwargs["nargs"] = "+"
    if typing.get_origin(option_type) is typing.Literal:
        kwargs["choices"] = typing.get_args(option_type)
    return kwargs
