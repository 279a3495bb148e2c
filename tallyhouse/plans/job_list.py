"""Job lists: TOML files that define the jobs, execution order and options for each schedule.

Triggering a schedule is left to the external scheduler that launches the Spark application.
"""

import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from importlib import resources

from tallyhouse.plans.jobs import JOBS
from tallyhouse.plans.options import bind_options
from tallyhouse.session import run_together
from tallyhouse.sinks.reports import Report
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobConfig:
    """A ``[[job]]`` entry in a job list. Stages run in ascending order; jobs within a stage run concurrently.

    ``window`` holds the options that limit an incremental run to recent data.
    """

    name: str
    run: str
    schedules: Sequence[str]
    stage: int = 1
    enabled: bool = True
    options: Mapping[str, object] = field(default_factory=dict)
    window: Mapping[str, object] = field(default_factory=dict)

    def arguments(self, run_at: datetime, full_history: bool) -> dict[str, object]:
        return bind_options(
            JOBS[self.run],
            self.options if full_history else {**self.options, **self.window},
            run_at,
        )


def parse_job_list(text: str) -> list[JobConfig]:
    jobs = [JobConfig(**entry) for entry in tomllib.loads(text).get("job", [])]
    unknown_names = [job.run for job in jobs if job.run not in JOBS]
    if unknown_names:
        raise ValueError(
            f"The job list names unknown jobs: {', '.join(unknown_names)}."
        )
    if len({job.name for job in jobs}) < len(jobs):
        raise ValueError("The job list uses a name twice.")
    return jobs


def load_standard_job_list() -> list[JobConfig]:
    return parse_job_list(
        resources.files(__package__).joinpath("standard_jobs.toml").read_text()
    )


def run_schedule(
    lake: Lake,
    warehouse: Warehouse,
    job_list: Sequence[JobConfig],
    schedule: str,
    run_at: datetime,
    full_history: bool = False,
) -> dict[str, list[Table | Report]]:
    """Run a schedule's enabled jobs and return their outputs keyed by job name.

    All options are validated before any job runs, and a failure prevents later stages from starting.
    ``full_history`` ignores each job's window options; use it for an initial load or a full rebuild.
    """
    scheduled_jobs = [
        job for job in job_list if job.enabled and schedule in job.schedules
    ]
    if not scheduled_jobs:
        raise ValueError(f"The schedule {schedule!r} has no enabled jobs.")
    tasks = {
        job.name: partial(
            JOBS[job.run], lake, warehouse, **job.arguments(run_at, full_history)
        )
        for job in scheduled_jobs
    }
    outputs_by_job = {}
    for stage in sorted({job.stage for job in scheduled_jobs}):
        names = [job.name for job in scheduled_jobs if job.stage == stage]
        log.info("Stage %s of %s: %s", stage, schedule, ", ".join(names))
        for name, outputs in zip(
            names, run_together(lake.spark, map(tasks.get, names))
        ):
            outputs_by_job[name] = outputs if isinstance(outputs, list) else [outputs]
    return outputs_by_job
