"""Sources that list and read the tables of a relational database schema."""

import re
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from tallyhouse.operators.sizing import collect_metadata, repartition_if_needed
from tallyhouse.storage import Location

# Strings that are safe as single-quoted literals in any SQL dialect: printable ASCII except ' and backslash.
_SAFE_TEXT_PATTERN = re.compile(r"[ -&(-\[\]-~]+")


class ExportedDatabase:
    """A database schema exported as one ``<table>.parquet`` per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table_names(self) -> list[str]:
        entries = Location(self.spark, self.folder).children()
        return [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]

    def read(self, name: str) -> DataFrame:
        return repartition_if_needed(
            self.spark.read.parquet(f"{self.folder}/{name}.parquet"),
            "_metadata.row_index",
        )


class JdbcDatabase:
    """A schema read over JDBC. The database must support ``information_schema`` and ANSI quoting.

    Reads are split into up to ``connections`` range partitions on the table's first integer, date or
    timestamp column, falling back to its first string column.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.options = {"url": url, "fetchsize": "10000", **(options or {})}
        self.connections = connections

    def table_names(self) -> list[str]:
        escaped_schema = self.schema.replace("'", "''")
        tables_df = self._query(
            "SELECT table_name FROM information_schema.tables "
            f"WHERE table_schema = '{escaped_schema}' AND table_type = 'BASE TABLE'"
        )
        return sorted(collect_metadata(tables_df, "tables").column(0).to_pylist())

    def read(self, name: str) -> DataFrame:
        table = f"{_quote_identifier(self.schema)}.{_quote_identifier(name)}"
        unpartitioned_df = self._reader(dbtable=table).load()
        if column := _find_first_column_of_type(
            unpartitioned_df, IntegralType, DateType, TimestampType
        ):
            return self._read_even_ranges(table, column) or unpartitioned_df
        if column := _find_first_column_of_type(unpartitioned_df, StringType):
            return (
                self._read_text_ranges(table, _quote_identifier(column))
                or unpartitioned_df
            )
        return unpartitioned_df

    def _read_even_ranges(self, table: str, column: str) -> DataFrame | None:
        bounds_df = self._query(
            f"SELECT min({_quote_identifier(column)}) lo, max({_quote_identifier(column)}) hi FROM {table}"
        )
        lower_bound, upper_bound = bounds_df.selectExpr(
            "string(lo)", "string(hi)"
        ).first()
        if lower_bound is None:
            return None
        partition_options = {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return self._reader(
            dbtable=table, numPartitions=str(self.connections), **partition_options
        ).load()

    def _read_text_ranges(self, table: str, column: str) -> DataFrame | None:
        """Read a table in range partitions on a string column, or return None if there are no usable bounds.

        The database computes and orders the bounds, so they follow its collation. Any subset of the
        bounds still covers each row exactly once, so those that need escaping can be skipped.
        """
        ntile_sql = f"ntile({self.connections}) OVER (ORDER BY {column})"
        subquery = f"SELECT {column} AS val, {ntile_sql} AS tile FROM {table} WHERE {column} IS NOT NULL"
        tile_bounds = self._query(
            f"SELECT tile, max(val) AS hi FROM ({subquery}) tiled GROUP BY tile"
        ).collect()
        bounds = list(
            dict.fromkeys(
                high
                for _, high in sorted(tile_bounds)[:-1]
                if _SAFE_TEXT_PATTERN.fullmatch(high)
            )
        )
        if not bounds:
            return None
        predicates = [
            f"{column} <= '{bounds[0]}' OR {column} IS NULL",
            *(
                f"{column} > '{low}' AND {column} <= '{high}'"
                for low, high in pairwise(bounds)
            ),
            f"{column} > '{bounds[-1]}'",
        ]
        return self._reader().jdbc(self.options["url"], table, predicates=predicates)

    def _query(self, sql: str) -> DataFrame:
        return self._reader(query=sql).load()

    def _reader(self, **options: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options, **options)


def _find_first_column_of_type(df: DataFrame, *dtypes: type[DataType]) -> str | None:
    return next(
        (field.name for field in df.schema if isinstance(field.dataType, dtypes)), None
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
