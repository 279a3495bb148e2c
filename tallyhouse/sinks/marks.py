"""Watermarks for tracking the progress of incremental loads."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import start_of_day
from tallyhouse.functions.predicates import all_of, has_values
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.cleaning import create_empty_df
from tallyhouse.operators.sizing import collect_metadata
from tallyhouse.sinks.warehouse import Warehouse

Scope = tuple[str, ...]
Watermarks = Mapping[Scope, datetime]


@dataclass(frozen=True)
class ArrivalStats:
    """The modification time range and count of a scope's new files."""

    oldest: datetime
    newest: datetime
    file_count: int


@dataclass(frozen=True)
class FileBatch:
    """The ``files`` to load in one run, with their scope's latest modification time as ``inserted_at``."""

    files: DataFrame
    arrivals: Mapping[Scope, ArrivalStats]

    @property
    def is_empty(self) -> bool:
        return not self.arrivals

    @property
    def newest(self) -> datetime | None:
        return max((stats.newest for stats in self.arrivals.values()), default=None)

    @property
    def covers_from(self) -> date | None:
        """The earliest ``inserted_at`` date that a previous run could have assigned to any of these files."""
        return min(
            (stats.oldest.date() for stats in self.arrivals.values()), default=None
        )


class WatermarkLog:
    """An append-only log for one load, with a watermark for each combination of ``scope`` column values.

    Callers get a batch from :meth:`next_batch`, write it idempotently and only then call
    :meth:`commit`. If a run fails before committing, the next run reprocesses the same files.
    """

    def __init__(self, warehouse: Warehouse, load: str, scope: Sequence[str]):
        self.table = warehouse.table(f"marks_{load}")
        self.scope = tuple(scope)
        scope_ddl = ", ".join(f"{name} string" for name in scope)
        self._columns = f"{scope_ddl}, run_at timestamp, mark timestamp, file_count bigint, stored_count bigint"

    def entries(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else create_empty_df(self.table.spark, self._columns)
        )

    def marks(self) -> Watermarks:
        """Return the highest logged watermark for each scope."""
        return (
            compute_watermarks(self.table.read(), self.scope, "mark")
            if self.table.exists()
            else {}
        )

    def next_batch(
        self,
        files: DataFrame,
        replay_date: date | None = None,
        initial_watermarks: Watermarks | None = None,
    ) -> FileBatch:
        """Return a batch of the ``files`` modified strictly after their scope's watermark.

        ``initial_watermarks`` provides defaults for scopes with no log entries. ``replay_date`` overrides all
        watermarks with midnight UTC on that date. Watermarks are literals, which allows predicate pushdown.
        """
        modified_at = col("modified_at")
        if replay_date:
            files = files.where(modified_at > start_of_day(replay_date))
        else:
            watermarks = {**(initial_watermarks or {}), **self.marks()}
            files = files.where(
                all_of(
                    ~self._is(scope) | (modified_at > watermark)
                    for scope, watermark in watermarks.items()
                )
            )
        metrics_by_scope = _aggregate_by_scope(
            files,
            self.scope,
            oldest="min(modified_at)",
            newest="max(modified_at)",
            file_count="count(*)",
        )
        arrivals = {
            scope: ArrivalStats(**metrics)
            for scope, metrics in metrics_by_scope.items()
        }
        inserted_at_exprs = (
            when(self._is(scope), stats.newest) for scope, stats in arrivals.items()
        )
        return FileBatch(
            files.withColumn("inserted_at", coalesce(*inserted_at_exprs, modified_at)),
            arrivals,
        )

    def commit(
        self, batch: FileBatch, run_at: datetime | None, stored: DataFrame | None = None
    ) -> None:
        """Log the watermarks of a written batch, optionally with per-scope row counts from ``stored``."""
        if batch.is_empty:
            return
        counts = (
            {}
            if stored is None
            else _aggregate_by_scope(stored, self.scope, stored_count="count(*)")
        )
        self._append(
            (
                scope,
                dict(
                    run_at=run_at,
                    mark=stats.newest,
                    file_count=stats.file_count,
                    **counts.get(scope, {}),
                ),
            )
            for scope, stats in batch.arrivals.items()
        )

    def record(self, marks: Watermarks, run_at: datetime) -> None:
        """Log watermarks for a load whose source is not file-based."""
        if marks:
            self._append(
                (scope, dict(run_at=run_at, mark=watermark))
                for scope, watermark in marks.items()
            )

    def _append(self, entries: Iterable[tuple[Scope, dict]]) -> None:
        """Append a run's entries as a single file so that they become visible atomically."""
        schema = StructType.fromDDL(self._columns)
        rows = [dict(zip(self.scope, scope), **values) for scope, values in entries]
        entries_df = self.table.spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )
        self.table.append(entries_df.coalesce(1))

    def _is(self, scope: Scope) -> Column:
        return has_values(dict(zip(self.scope, scope)))


@contextmanager
def resuming(
    warehouse: Warehouse, job: str, inputs: DataFrame, time: str, scope: Sequence[str]
) -> Iterator[date | None]:
    """Yield the date from which to reprocess ``inputs``, and commit their latest ``time`` if the job succeeds.

    This is the date of the oldest input after its scope's watermark, regardless of how many runs were missed. It is
    capped at the latest watermark's date, whose data may have been incomplete. ``None`` means the full history.
    """
    watermark_log = WatermarkLog(warehouse, job, scope)
    batch = watermark_log.next_batch(
        inputs.select(*scope, col(time).alias("modified_at"))
    )
    watermarks = watermark_log.marks()
    yield (
        min(max(watermarks.values()).date(), batch.covers_from or date.max)
        if watermarks
        else None
    )
    watermark_log.commit(batch, run_at=None)


def compute_watermarks(df: DataFrame, scope: Sequence[str], column: str) -> Watermarks:
    """Return the maximum timestamp in ``column`` for each scope, omitting scopes with only nulls."""
    metrics_by_scope = _aggregate_by_scope(
        df.where(col(column).isNotNull()), scope, mark=f"max({column})"
    )
    return {
        scope_values: metrics["mark"]
        for scope_values, metrics in metrics_by_scope.items()
    }


def _aggregate_by_scope(
    df: DataFrame, scope: Sequence[str], **measures: str
) -> dict[Scope, dict]:
    rows = collect_metadata(aggregate(df, scope, **measures), "scopes").to_pylist()
    return {
        tuple(row[name] for name in scope): {name: row[name] for name in measures}
        for row in rows
    }
