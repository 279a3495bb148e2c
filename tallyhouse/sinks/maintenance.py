"""Table maintenance helpers: trailing-window refreshes and weekly snapshots."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, to_date

from tallyhouse.functions.dates import Grain, Lookback
from tallyhouse.functions.predicates import all_of, one_of
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import KeySet, lookup
from tallyhouse.session import materialize
from tallyhouse.sinks.table import Table

WriteMode = Literal["append", "replace"]

# The weekly schedule is anchored to this Wednesday when there is no recent snapshot.
SNAPSHOT_ANCHOR = date(2023, 3, 8)


def restate(
    table: Table, rows: DataFrame, since: date | None, **scope: Sequence | None
) -> Table:
    """Overwrite fact rows matching ``scope`` from ``since`` onward, or for all dates if ``since`` is ``None``."""
    scope_filter = all_of(one_of(column, values) for column, values in scope.items())
    table.replace_where(rows, table.dated(since) & scope_filter)
    return table


def refresh_window(
    table: Table,
    rows: DataFrame,
    run_date: date,
    lookback: Lookback | None,
    grain: Grain = "day",
    **scope: Sequence | None,
) -> Table:
    """Overwrite the table's trailing window, or append if ``lookback`` is ``None``."""
    if lookback is None:
        table.append(rows)
        return table
    return restate(table, rows, lookback.start(run_date, grain), **scope)


def append_weekly_snapshots(
    history: Table,
    loads: DataFrame,
    scope: Sequence[str],
    fields: Sequence[str],
    anchor: date = SNAPSHOT_ANCHOR,
) -> None:
    """Upsert into ``history`` the distinct ``fields`` of each load that is due for a snapshot.

    A load is a group of rows with the same ``scope`` and ``inserted_at``. It is due when a whole number of weeks
    has passed since the scope's latest snapshot in the past month, or since ``anchor`` if there is none.
    The latest load of each day replaces that day's snapshot, so reruns are idempotent.
    """
    key_columns = [*scope, "snapshot_date"]
    loads = loads.withColumn("snapshot_date", to_date("inserted_at"))
    daily_loads = aggregate(
        loads, key_columns, inserted_at="max(inserted_at)"
    ).withColumn("counted_from", lit(anchor))
    if history.exists():
        history.repair()
        snapshot_dates = (
            history.read().selectExpr(*scope, "snapshot_date AS taken_on").distinct()
        )
        candidate_dates = snapshot_dates.selectExpr(
            "*", "explode(sequence(taken_on, taken_on + 31)) AS snapshot_date"
        )
        latest_snapshots = aggregate(
            candidate_dates.where("taken_on > add_months(snapshot_date, -1)"),
            key_columns,
            taken_on="max(taken_on)",
        )
        daily_loads = materialize(
            lookup(daily_loads, latest_snapshots, key_columns).withColumn(
                "counted_from", coalesce("taken_on", "counted_from")
            )
        )
    due_loads = daily_loads.where(
        "pmod(datediff(snapshot_date, counted_from), 7) = 0"
    ).select(*scope, "inserted_at")
    history.upsert(
        KeySet(due_loads)
        .members(loads)
        .select("snapshot_date", *scope, *fields)
        .distinct(),
        key_columns,
    )
