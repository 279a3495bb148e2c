"""Parse and validate job options from the command line or a job list against the job's signature."""

import dataclasses
import inspect
import json
import re
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from tallyhouse.functions.dates import Lookback

CLOCK_OPTIONS = ("run_at", "run_date")


def get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def bind_options(
    job: Callable, raw_options: Mapping[str, object], run_at: datetime
) -> dict[str, object]:
    """Validate ``raw_options`` and convert them to the job's declared types, filling in the run time and date."""
    job_options = get_job_options(job)
    clock_defaults = {
        name: value
        for name, value in zip(CLOCK_OPTIONS, (run_at, run_at.date()))
        if name in job_options
    }
    values = {**clock_defaults, **raw_options}
    unknown = sorted(values.keys() - job_options.keys())
    missing = [
        name
        for name, option in job_options.items()
        if option.default is option.empty and name not in values
    ]
    if unknown:
        raise ValueError(f"{job.__name__} has no option {', '.join(unknown)}.")
    if missing:
        raise ValueError(f"{job.__name__} needs the option {', '.join(missing)}.")
    return {
        name: _convert_option(value, job_options[name].annotation, run_at.date())
        for name, value in values.items()
    }


def unwrap_optional(annotation: object) -> object:
    """Return ``X`` for the annotation ``X | None``."""
    return (
        typing.get_args(annotation)[0]
        if typing.get_origin(annotation) in (typing.Union, types.UnionType)
        else annotation
    )


def utc_time(value: str | datetime) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be in UTC."""
    timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _convert_option(value: object, target_type: object, today: date) -> object:
    target_type = unwrap_optional(target_type)
    origin = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if origin is Sequence:
        items = value if isinstance(value, (list, tuple)) else [value]
        return [_convert_option(item, type_args[0], today) for item in items]
    if origin is typing.Literal:
        if value not in type_args:
            raise ValueError(f"{value!r} is not one of {', '.join(type_args)}.")
        return value
    target_type = origin or target_type
    parsers = {
        date: partial(_read_date, today=today),
        datetime: utc_time,
        Lookback: Lookback.parse,
        str: str,
    }
    if isinstance(value, str):
        value = parsers.get(target_type, json.loads)(value)
    if isinstance(value, Mapping) and dataclasses.is_dataclass(target_type):
        value = target_type(**value)
    if not isinstance(value, target_type):
        raise ValueError(f"{value!r} is not of type {target_type.__name__}.")
    return utc_time(value) if target_type is datetime else value


def _read_date(text: str, today: date) -> date:
    """Parse an ISO date or a date relative to the run date, such as ``today`` or ``today-7``."""
    relative_match = re.fullmatch(r"today([+-]\d+)?", text)
    return (
        today + timedelta(days=int(relative_match[1] or 0))
        if relative_match
        else date.fromisoformat(text)
    )
