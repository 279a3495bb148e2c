"""A Parquet table that supports appends, full reloads, upserts and partial overwrites.

All rows go through Spark's native writer and are replaced with dynamic partition overwrite, which
swaps a partition only once its replacement is fully written. A table supports one writer at a time,
and writes are not atomic across partitions. Every operation except a plain append is idempotent, so
an interrupted job can be recovered by rerunning it.

A partition swap deletes the old files before renaming the new ones. Partitions that retain some of
their rows are therefore staged in ``<path>.staged`` first, and the next write completes an interrupted
swap. Rows derived from a table must be read after :meth:`Table.repair`, and materialized before they
overwrite that table.
"""

import json
import logging
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.naming import literal, quoted
from tallyhouse.functions.predicates import all_of, any_of, has_values, one_of
from tallyhouse.operators.cleaning import cast_to_schema, create_empty_df
from tallyhouse.operators.joins import KeySet, anti_join_null_safe
from tallyhouse.operators.sizing import collect_distinct_values, collect_metadata
from tallyhouse.session import cached
from tallyhouse.storage import Location

log = logging.getLogger(__name__)

MONTH_COLUMN = "part_month"
BUCKET_COLUMN = "part_bucket"
SCHEMA_DIR = ".schema"
STAGING_DIR = ".staged"
# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's name and partition layout.

    Partition directories are nested in this order: ``partition_by``, the month of the ``month_of`` column,
    one of ``buckets`` hash buckets of the ``bucket_of`` column, and ``subfolders``. Rows within each file
    are sorted by the ``cluster_by`` expressions. Set ``few_partitions`` to skip the rebalance shuffle when
    writes touch only a few partitions.
    """

    name: str
    partition_by: Sequence[str] = ()
    month_of: str | None = None
    bucket_of: str | None = None
    buckets: int = 8
    cluster_by: Sequence[str] = ()
    few_partitions: bool = False
    subfolders: Sequence[str] = ()

    def derived_columns(self) -> dict[str, tuple[str, DataType]]:
        """Return the SQL expression and data type of each derived partition column.

        An unpartitioned table gets a single bucket, because Spark would otherwise delete the existing
        data before writing its replacement.
        """
        derived = {}
        if self.month_of:
            derived[MONTH_COLUMN] = (
                f"trunc({quoted(self.month_of)}, 'month')",
                DateType(),
            )
        if self.bucket_of:
            derived[BUCKET_COLUMN] = (
                f"int(pmod(xxhash64({quoted(self.bucket_of)}), {self.buckets}))",
                IntegerType(),
            )
        if not self.is_divided:
            derived[BUCKET_COLUMN] = ("0", IntegerType())
        return derived

    @property
    def is_divided(self) -> bool:
        return bool(self.partition_by or self.month_of or self.bucket_of)

    @property
    def folders(self) -> list[str]:
        return [*self.partition_by, *self.derived_columns(), *self.subfolders]


class Table:
    """A Parquet table at ``path``, with its schema and partition layout stored in ``<path>.schema``.

    This metadata keeps column order and types stable, even when the table is empty, and avoids schema
    merging on read. Each schema change adds a numbered metadata version. For an existing table, the
    stored partition layout takes precedence over the one in ``spec``.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self._declarations = Location(spark, path + SCHEMA_DIR)
        self._staging = Location(spark, path + STAGING_DIR)
        self.spec = spec
        if self.exists():
            stored_spec = TableSpec(**self._declaration()["layout"])
            self.spec = replace(
                stored_spec, cluster_by=spec.cluster_by or stored_spec.cluster_by
            )

    @property
    def name(self) -> str:
        return self.spec.name

    def exists(self) -> bool:
        return bool(self._versions())

    def schema(self) -> StructType:
        return StructType.fromJson(self._declaration()["schema"])

    def describe(self) -> str:
        """Return the column names and types as JSON."""
        return json.dumps(
            [{"name": f.name, "type": f.dataType.simpleString()} for f in self.schema()]
        )

    def create(self, schema: StructType) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        A non-empty directory that is not a table is rejected, so unrelated files are never overwritten.
        """
        if self.exists():
            return False
        table_dir = Location(self.spark, self.path)
        if table_dir.children():
            raise FileExistsError(
                f"{self.path} holds files but is not a warehouse table."
            )
        table_dir.make_folder()
        self._declare(schema)
        return True

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read all rows, or those dated ``first`` through ``last``, listing and scanning only the matching months."""
        if not first and not last:
            return self._scan().drop(MONTH_COLUMN, BUCKET_COLUMN)
        paths = self._month_folders(
            lambda month: (first or date.min).replace(day=1)
            <= month
            <= (last or date.max)
        )
        return (
            self._scan(paths)
            .where(self.dated(first, last))
            .drop(MONTH_COLUMN, BUCKET_COLUMN)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days``, listing and scanning only the matching month partitions."""
        months = {day.replace(day=1) for day in days}
        paths = self._month_folders(lambda month: month in months)
        return (
            self._scan(paths)
            .where(self.on_days(days))
            .drop(MONTH_COLUMN, BUCKET_COLUMN)
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in ``keys_df``, pruning buckets that cannot contain a match."""
        return (
            KeySet(keys_df)
            .members(self._scan().where(self._in_buckets_of(keys_df)))
            .drop(MONTH_COLUMN, BUCKET_COLUMN)
        )

    def on_days(self, days: Collection[date]) -> Column:
        """Build a predicate like :meth:`dated`, for days that need not be consecutive."""
        if not days:
            return lit(False)
        dates_sql, months_sql = (
            ", ".join(f"DATE '{day}'" for day in sorted(values))
            for values in (days, {d.replace(day=1) for d in days})
        )
        return expr(
            f"date({quoted(self.spec.month_of)}) IN ({dates_sql}) AND {MONTH_COLUMN} IN ({months_sql})"
        )

    def dated(self, first: date | None = None, last: date | None = None) -> Column:
        """Build an inclusive range predicate on the table's date column that also prunes month partitions."""
        if (first or last) and not self.spec.month_of:
            raise ValueError(f"Table {self.name} is not laid out by date.")
        predicates = []
        if first:
            predicates += [
                col(self.spec.month_of) >= first,
                col(MONTH_COLUMN) >= first.replace(day=1),
            ]
        if last:
            predicates += [
                col(self.spec.month_of) < last + timedelta(days=1),
                col(MONTH_COLUMN) <= last,
            ]
        return all_of(predicates)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name. New columns are added as strings; missing columns are null."""
        self._write(self._conform(rows), "append")

    def append_absent(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table. The key must determine a row's partition."""
        if not self.exists():
            self.append(rows)
            return
        with cached(self._conform(rows)) as batch_df:
            existing_df = self._scan()
            if self.spec.is_divided:
                existing_df = existing_df.where(
                    self._within(self._partitions(batch_df))
                )
            self._write(
                anti_join_null_safe(batch_df, existing_df, key_columns), "append"
            )

    def replace(self, rows: DataFrame, even_if_empty: bool = False) -> bool:
        """Overwrite the data and schema. By default, an existing table skips an empty batch and returns False."""
        if self.create(rows.schema):
            self._write(self._with_folders(rows), "append")
            return True
        replaced = self._reload(self._with_folders(rows), even_if_empty)
        if replaced:
            self._declare(rows.schema)
        return replaced

    def truncate_reload(self, rows: DataFrame) -> bool:
        """Overwrite the data, preserving the schema and partition layout. An empty batch is skipped."""
        schema = self.schema()
        unknown_columns = [field.name for field in _new_fields(schema, rows.schema)]
        if unknown_columns:
            raise ValueError(f"Table {self.name} does not declare {unknown_columns}.")
        return self._reload(self._with_folders(cast_to_schema(rows, schema)))

    def overwrite_partitions(self, rows: DataFrame, also: Sequence[dict] = ()) -> None:
        """Overwrite the partitions present in ``rows`` without reading their existing data.

        The partitions listed in ``also`` are overwritten too, or truncated if they receive no rows.
        """
        batch_df = self._conform(rows)
        if not also:
            self._write(batch_df, "overwrite")
            return
        with cached(batch_df):
            batch_partitions = self._partitions(batch_df).values()
            self._write(batch_df, "overwrite")
        truncate_predicates = [
            has_values(partition)
            for partition in also
            if partition not in batch_partitions
        ]
        if truncate_predicates:
            self._clear_where(any_of(truncate_predicates))

    def replace_where(self, rows: DataFrame, condition: Column) -> None:
        """Replace the rows matching ``condition`` with ``rows``, even if ``rows`` is empty.

        The same predicate filters both deletes and inserts, so boundary rows are never lost or duplicated.
        """
        is_new = not self.exists()
        batch_df = self._conform(rows).where(condition)
        if is_new:
            self._write(batch_df, "append")
        else:
            self._swap(
                batch_df,
                lambda df: df.where(condition),
                lambda df: df.where(~condition.eqNullSafe(True)),
            )

    def replace_keys(
        self, rows: DataFrame, keys: KeySet, since: date | None = None
    ) -> None:
        """Delete the existing rows that match ``keys`` and insert ``rows``.

        ``since`` prunes older month partitions; the caller must guarantee that no matching row is dated earlier.
        """
        if self.exists():
            self._swap_keys(self._conform(rows), keys, self.dated(since))
        else:
            self.append(rows)

    def upsert(
        self, rows: DataFrame, key_columns: Sequence[str], since: date | None = None
    ) -> None:
        """Insert ``rows``, replacing any existing rows with the same key."""
        if not self.exists():
            self.append(rows)
            return
        with cached(self._conform(rows)) as batch_df:
            keys_df = batch_df.select(*key_columns)
            self._swap_keys(
                batch_df,
                KeySet(keys_df),
                self.dated(since) & self._in_buckets_of(keys_df),
            )

    def repair(self) -> None:
        """Complete any interrupted partition swap. Runs before every write and must only be called by writers."""
        for staging_dir in map(self._staging.child, self._staging.children()):
            if (
                staging_dir.child("pending").exists()
                and not staging_dir.child("finished").exists()
            ):
                log.warning(
                    "Finishing an interrupted swap of table %s. Afterwards, %s can go.",
                    self.name,
                    staging_dir,
                )
                self._finish_swap(staging_dir)
                staging_dir.child("finished").publish(b"")

    def _swap_keys(
        self, batch_df: DataFrame, keys: KeySet, scan_filter: Column
    ) -> None:
        self._swap(
            batch_df, lambda df: keys.members(df.where(scan_filter)), keys.others
        )

    def _swap(
        self,
        batch_df: DataFrame,
        filter_stale: Callable[[DataFrame], DataFrame],
        filter_retained: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions that contain stale rows, and append to those that only receive inserts."""
        existing_df = self._scan()
        stale_partitions = self._partitions(filter_stale(existing_df))
        if not stale_partitions:
            self._write(batch_df, "append")
            return
        needs_rewrite = self._within(stale_partitions)
        retained_df = filter_retained(existing_df.where(needs_rewrite))
        with cached(batch_df):
            batch_partitions = self._partitions(batch_df)
            empty_partition_ids = self._without_rows(
                stale_partitions.keys() - batch_partitions.keys(), retained_df
            )
            with self._staging.work_folder() as staging_dir:
                self._gathered(
                    retained_df.unionByName(batch_df.where(needs_rewrite))
                ).write.parquet(f"{staging_dir}/rows")
                staging_dir.child("pending").publish(
                    json.dumps(sorted(empty_partition_ids)).encode()
                )
                self._finish_swap(staging_dir)
            if batch_partitions.keys() - stale_partitions.keys():
                self._write(batch_df.where(~needs_rewrite), "append")

    def _finish_swap(self, staging_dir: Location) -> None:
        """Overwrite partitions with the staged rows, then truncate those listed in the ``pending`` marker file."""
        self._write(
            self.spark.read.schema(self._file_schema()).parquet(f"{staging_dir}/rows"),
            "overwrite",
            gathered=True,
        )
        if empty_partition_ids := json.loads(staging_dir.child("pending").read_text()):
            self._clear_where(self._within(empty_partition_ids))

    def _reload(self, batch_df: DataFrame, even_if_empty: bool = False) -> bool:
        self.repair()
        with cached(batch_df):
            batch_partitions = self._partitions(batch_df)
            if not batch_partitions and not even_if_empty:
                log.warning(
                    "Skipped an empty batch; table %s keeps its rows.", self.name
                )
                return False
            self._write(batch_df, "overwrite")
        self._clear_where(~self._within(batch_partitions))
        return True

    def _gathered(self, batch_df: DataFrame) -> DataFrame:
        """Rebalance by partition columns if needed, to avoid small files and split skewed partitions across tasks."""
        needs_rebalance = self.spec.is_divided and not self.spec.few_partitions
        return (
            batch_df.hint("rebalance", *self.spec.folders)
            if needs_rebalance
            else batch_df
        )

    def _write(self, batch_df: DataFrame, mode: str, gathered: bool = False) -> None:
        partition_columns = self.spec.folders
        batch_df = batch_df if gathered else self._gathered(batch_df)
        if self.spec.cluster_by:
            # Spark optimizes this sort away if it infers a constant partition column. A generator prevents that.
            columns_sql = ", ".join(partition_columns)
            batch_df = batch_df.selectExpr(
                f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
            )
            batch_df = batch_df.sortWithinPartitions(
                *partition_columns, *map(expr, self.spec.cluster_by)
            )
        # A killed write leaves committed task output in the temporary directory for its attempt ID.
        # If the next write reused that ID, it would commit the stale output along with its own.
        writer = batch_df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode, partition_columns
        )
        log.info("Wrote to table %s (%s).", self.name, mode)

    def _clear_where(self, condition: Column) -> None:
        for partition in self._partitions(self._scan().where(condition)).values():
            self._clear(partition)

    def _clear(self, partition: dict) -> None:
        """Truncate one partition with a static overwrite, since a dynamic overwrite cannot empty a partition."""
        partition_columns = self.spec.folders
        data_schema = StructType(
            [field for field in self.schema() if field.name not in partition_columns]
        )
        partition_spec = ", ".join(f"{name} = :{name}" for name in partition_columns)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {{table}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
            args={name: partition[name] for name in partition_columns},
            table=self._files(),
            nothing=create_empty_df(self.spark, data_schema),
        )

    def _partitions(self, df: DataFrame) -> dict[str, dict]:
        """Return the table partitions present in ``df``, as a mapping of partition ID to column values."""
        partitions_df = (
            df.select(*self.spec.folders)
            .distinct()
            .selectExpr("*", f"{self._partition_id()} AS _id")
        )
        return {
            partition.pop("_id"): partition
            for partition in collect_metadata(partitions_df, "partitions").to_pylist()
        }

    def _without_rows(self, partition_ids: set[str], df: DataFrame) -> set[str]:
        if not partition_ids:
            return set()
        return (
            partition_ids
            - self._partitions(df.where(self._within(partition_ids))).keys()
        )

    def _within(self, partition_ids: Collection[str]) -> Column:
        ids_sql = ", ".join(map(literal, partition_ids))
        return expr(f"{self._partition_id()} IN ({ids_sql})" if ids_sql else "false")

    def _in_buckets_of(self, keys_df: DataFrame) -> Column:
        if self.spec.bucket_of not in keys_df.columns:
            return lit(True)
        bucket_sql, _ = self.spec.derived_columns()[BUCKET_COLUMN]
        return one_of(
            BUCKET_COLUMN,
            collect_distinct_values(
                keys_df.selectExpr(f"{bucket_sql} AS {BUCKET_COLUMN}"), BUCKET_COLUMN
            ),
        )

    def _partition_id(self) -> str:
        values_sql = ", ".join(
            f"coalesce(hex(string({name})), '')" for name in self.spec.folders
        )
        return f"concat_ws('/', {values_sql})"

    def _file_schema(self, schema: StructType | None = None) -> StructType:
        derived_fields = [
            StructField(name, dtype)
            for name, (_, dtype) in self.spec.derived_columns().items()
        ]
        return StructType([*(schema or self.schema()), *derived_fields])

    def _month_folders(self, month_filter: Callable[[date], bool]) -> list[str]:
        """Return a glob pattern for each month partition matching ``month_filter``, without listing data files."""
        parent_glob = self.path + "/*=*" * len(self.spec.partition_by)
        names = Location(
            self.spark, f"{parent_glob}/{MONTH_COLUMN}=*"
        ).matching_names() - {f"{MONTH_COLUMN}={NULL_PARTITION}"}

        def should_scan(name: str) -> bool:
            try:
                return month_filter(date.fromisoformat(name.partition("=")[2]))
            except ValueError:
                # Spark supports years outside Python's date range. Leave those to the row-level filter.
                return True

        return [f"{parent_glob}/{name}" for name in sorted(names) if should_scan(name)]

    def _files(
        self, schema: StructType | None = None, paths: Sequence[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(self._file_schema(schema))
        if paths is None:
            return reader.option("partitionOverwriteMode", "static").parquet(self.path)
        if not paths:
            return create_empty_df(self.spark, self._file_schema(schema))
        return reader.option("basePath", self.path).parquet(*paths)

    def _scan(self, paths: Sequence[str] | None = None) -> DataFrame:
        schema = self.schema()
        return self._files(schema, paths).selectExpr(
            *map(quoted, schema.names), *self.spec.derived_columns()
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Create the table or evolve its schema, then cast ``rows`` to it and add derived partition columns."""
        if self.create(rows.schema):
            return self._with_folders(rows)
        self.repair()
        schema = self.schema()
        added_fields = [
            StructField(field.name, StringType())
            for field in _new_fields(schema, rows.schema)
        ]
        if added_fields:
            schema = StructType([*schema, *added_fields])
            self._declare(schema)
        return self._with_folders(cast_to_schema(rows, schema))

    def _with_folders(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*",
            *(
                f"{sql} AS {name}"
                for name, (sql, _) in self.spec.derived_columns().items()
            ),
        )

    def _declare(self, schema: StructType) -> None:
        nullable_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema.toNullable()]
        )
        versions = self._versions()
        if not versions or nullable_schema != self.schema():
            metadata_json = json.dumps(
                {"layout": asdict(self.spec), "schema": nullable_schema.jsonValue()}
            )
            self._declarations.child(f"{max(versions, default=0) + 1}.json").publish(
                metadata_json.encode()
            )

    def _declaration(self) -> dict:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return json.loads(self._declarations.child(f"{max(versions)}.json").read_text())

    def _versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._declarations.children()
            if name.endswith(".json")
        ]


def _new_fields(
    existing_schema: StructType, incoming_schema: StructType
) -> list[StructField]:
    existing_names = {name.lower() for name in existing_schema.names}
    return [
        field for field in incoming_schema if field.name.lower() not in existing_names
    ]
