"""Helpers for building small synthetic inputs and comparing results."""

import gzip
import io
import itertools
import json
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import Lake
from tallyhouse.sinks.table import Table
from tallyhouse.sources.schemas import SHEETS, TABLES

# Floating-point columns rounded to four decimal places, where ties may round in either direction.
ROUNDED_COLUMNS = {"item_points", "order_points_redeemed"}
_PAGE_IDS = itertools.count(1)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def populate_lake(lake: Lake, **tables: list) -> None:
    """Append rows to each named table as a new Parquet file."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows),
            f"{lake.path(name)}/{uuid.uuid4().hex}.parquet",
        )


def sheet(name: str, *rows: tuple, tenant: str = "b2c") -> list[dict]:
    """Build ``mapping_sheets`` rows from tuples of values for the sheet's leading columns."""
    return [
        dict(zip(SHEETS[name], cells), sheet=name, row_no=row_no, business_type=tenant)
        for row_no, cells in enumerate(rows, 1)
    ]


@contextmanager
def stopping_before_write_to(table_name: str) -> Iterator[None]:
    """Inject a failure just before a write to ``table_name`` and assert that the job raises it."""
    original_write = Table._write

    def write_or_fail(table: Table, *args, **kwargs) -> None:
        if table.name == table_name:
            raise RuntimeError("stopped on purpose")
        original_write(table, *args, **kwargs)

    with mock.patch.object(Table, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def collect_rows(result: Table | DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Timestamps are in UTC."""
    result = result.read() if isinstance(result, Table) else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table
    return sort_rows(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row):
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, actual_value, expected_value in zip(
            actual.column_names, actual_row, expected_row
        ):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                matches = math.isclose(
                    actual_value,
                    expected_value,
                    abs_tol=1.001e-4 if name in ROUNDED_COLUMNS else 1e-12,
                )
            else:
                matches = actual_value == expected_value and type(actual_value) is type(
                    expected_value
                )
            assert matches, f"{name} differs: {actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(directory: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``directory``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(directory).glob("*.parquet"):
        files = [
            str(file) for file in (path.glob("*.parquet") if path.is_dir() else [path])
        ]
        if files:
            connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet({files})")
    return connection


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_last_write(job: Callable[[], object]) -> DataFrame:
    """Run ``job`` and return the last DataFrame it wrote to Parquet."""
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as mock_write:
        job()
    return mock_write.call_args.args[0]._df


def list_data_files(directory: str | Path) -> set[str]:
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def make_message(
    path: str, modified_at: str, body: object, feed: str = "flat", tenant: str = "b2c"
) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "file_path": path,
        "modified_at": at(modified_at),
        "feed": feed,
        "business_type": tenant,
        "body": text,
    }


def make_file_row(
    path: str, content: str | bytes, modified_at: str = "2025-01-01"
) -> dict:
    content_bytes = content.encode() if isinstance(content, str) else content
    return {"file_path": path, "modified_at": at(modified_at), "content": content_bytes}


def make_api_page(
    api: str, fetched_at: str, body: object, status_code: int = 200, **columns
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    response = {
        "api": api,
        "fetched_at": at(fetched_at),
        "status_code": status_code,
        "body": text,
    }
    return {"page_id": next(_PAGE_IDS), **response, **columns}


def make_crm_version(
    object_name: str,
    record_id: str,
    created_at: str,
    seen_at: str,
    modified_at: str | None = None,
    **body,
) -> dict:
    return {
        "object_name": object_name,
        "record_id": record_id,
        "created_date": at(created_at),
        "last_modified_date": modified_at and at(modified_at),
        "seen_at": at(seen_at),
        "body": json.dumps(body),
    }


def make_gzip(text: str) -> bytes:
    return gzip.compress(text.encode())


def make_zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_web_event(
    name: str,
    time: str,
    user: str | None,
    shard: str = "",
    kind: str = "final",
    **parameters,
) -> dict:
    """Build a web export row, storing each parameter in the value field for its Python type."""
    value_fields = {str: "string_value", int: "int_value", float: "double_value"}
    return {
        "event_name": name,
        "event_timestamp": round(at(time).timestamp() * 10**6),
        "event_date": shard or f"{at(time):%Y%m%d}",
        "shard_kind": kind,
        "user_pseudo_id": user,
        "event_params": [
            {"key": key, "value": {value_fields[type(value)]: value}}
            for key, value in parameters.items()
        ],
    }


def _normalize_value(value: object) -> object:
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
