"""Helpers for local time, durations and lookback windows. None of them depend on the system clock."""

import calendar
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_date, trunc

# Local time uses a fixed UTC offset, in hours.
SHOP_OFFSET_HOURS = 3
PROPERTY_OFFSET_HOURS = 4

MICROS_PER_HOUR = 3_600_000_000

Grain = Literal["day", "month"]


def to_local_time(timestamp: str, offset_hours: int = SHOP_OFFSET_HOURS) -> Column:
    return expr(f"{timestamp} + INTERVAL {offset_hours} HOURS")


def to_local_date(timestamp: str, offset_hours: int = SHOP_OFFSET_HOURS) -> Column:
    return to_date(to_local_time(timestamp, offset_hours))


def to_local_month(timestamp: str, offset_hours: int = SHOP_OFFSET_HOURS) -> Column:
    return trunc(to_local_date(timestamp, offset_hours), "month")


def full_days_between(start: str, end: str) -> Column:
    """Return the number of full 24-hour periods between two timestamps, truncated toward zero."""
    return expr(
        f"(unix_micros({end}) - unix_micros({start})) div {24 * MICROS_PER_HOUR}"
    )


def start_of_day(day: date, offset_hours: int = 0) -> datetime:
    """Return the UTC timestamp at which ``day`` starts in a time zone ``offset_hours`` ahead of UTC."""
    return datetime.combine(day, time(), UTC) - timedelta(hours=offset_hours)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class Lookback:
    """The period before the run date for which a job reprocesses a table."""

    days: int = 0
    months: int = 0

    @classmethod
    def parse(cls, text: str) -> "Lookback":
        """Parse a lookback such as ``7d``, ``7 days``, ``2m`` or ``2 months``."""
        match = re.fullmatch(r"(\d+) ?(d|days?|m|months?)", text.strip().lower())
        if not match:
            raise ValueError(f"A look-back reads like '7d' or '2m', not {text!r}.")
        return (
            cls(days=int(match[1]))
            if match[2].startswith("d")
            else cls(months=int(match[1]))
        )

    def start(self, run_date: date, grain: Grain = "day") -> date:
        """Return the first date in the window. Monthly windows start on the first of the month."""
        year, month_index = divmod(
            run_date.year * 12 + run_date.month - 1 - self.months, 12
        )
        day = min(run_date.day, calendar.monthrange(year, month_index + 1)[1])
        start_date = date(year, month_index + 1, day) - timedelta(days=self.days)
        return start_date.replace(day=1) if grain == "month" else start_date


def get_window_start(
    run_date: date, lookback: Lookback | None, grain: Grain = "day"
) -> date | None:
    """Return the first date to reprocess, or ``None`` for the full history."""
    return lookback.start(run_date, grain) if lookback else None
