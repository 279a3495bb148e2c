"""Casts between strings and typed values that never fail on malformed input.

Sources are SQL expressions, usually a column name or a field path such as ``item.price``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

# Placeholder for missing values in string-only tables.
MISSING_VALUE = "nan"

# Strings are validated against these patterns before casting. A plain cast would accept 'nan' as a number and
# '12:00' as a timestamp on the current date, and it is slow on invalid values.
INTEGER_PATTERN = r"^\s*[+-]?\d+(\.0*)?\s*$"
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?\s*$"
DATE_PREFIX_PATTERN = r"^\s*\d{4}-\d\d?-\d\d?"
EPOCH_SECONDS_PATTERN = r"^\s*-?\d{1,10}(\.\d*)?\s*$"
# Spark only parses a time zone that follows seconds, which are optional in ISO 8601.
MINUTES_BEFORE_ZONE_PATTERN = r"[T ]\d\d:\d\d(?=[Z+-])"


def safe_cast_sql(source: str, target_type: str) -> str:
    """Return the SQL expression for :func:`safe_cast`."""
    if target_type == "string":
        return source
    if target_type == "bigint":
        double_sql = f"try_cast({source} AS double)"
        return f"""CASE
            WHEN {source} RLIKE r'{INTEGER_PATTERN}' THEN try_cast(substring_index({source}, '.', 1) AS bigint)
            WHEN contains({source}, 'E') AND {double_sql} % 1 = 0 THEN try_cast({double_sql} AS bigint) END"""
    if target_type == "double" or target_type.startswith("decimal"):
        return _cast_if_matches(
            source, NUMBER_PATTERN, f"try_cast({source} AS {target_type})"
        )
    if target_type == "date":
        return _cast_if_matches(
            source, DATE_PREFIX_PATTERN, f"try_cast({source} AS date)"
        )
    if target_type == "timestamp":
        with_seconds_sql = (
            f"regexp_replace({source}, r'{MINUTES_BEFORE_ZONE_PATTERN}', '$0:00')"
        )
        cast_sql = f"coalesce(try_cast({source} AS timestamp), try_cast({with_seconds_sql} AS timestamp))"
        return _cast_if_matches(source, DATE_PREFIX_PATTERN, cast_sql)
    if target_type == "instant":
        epoch_sql = _cast_if_matches(
            source,
            EPOCH_SECONDS_PATTERN,
            f"timestamp_seconds(try_cast({source} AS decimal(17, 6)))",
        )
        return f"coalesce({epoch_sql}, {safe_cast_sql(source, 'timestamp')})"
    if target_type == "boolean":
        return _cast_if_matches(
            source, r"(?i)^\s*(true|false|1|0)\s*$", f"try_cast({source} AS boolean)"
        )
    if target_type == "flag":
        return f"({source} <=> '1')"
    raise ValueError(f"Cannot read text as {target_type!r}.")


def safe_cast(source: str, target_type: str) -> Column:
    """Cast a string to ``target_type``, returning null for invalid values.

    ``target_type`` is a SQL type name, ``instant`` (a timestamp from epoch seconds or a timestamp string) or ``flag``
    (true for ``'1'``, otherwise false). ``bigint`` also accepts values such as ``12.0`` and ``1.2E7``.
    """
    return expr(safe_cast_sql(source, target_type))


def build_cast_exprs(
    column_types: Mapping[str, str], parent: str | None = None
) -> list[str]:
    """Build ``selectExpr`` arguments that cast string columns, or the fields of ``parent``, to the given types."""
    prefix = f"{parent}." if parent else ""
    return [
        f"{safe_cast_sql(prefix + name, target_type)} AS {name}"
        for name, target_type in column_types.items()
    ]


def build_mapping_exprs(fields: Mapping[str, tuple[str, str]]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of column name to ``(source, target_type)``."""
    return [
        f"{safe_cast_sql(source, target_type)} AS {name}"
        for name, (source, target_type) in fields.items()
    ]


def as_text_sql(source: str, data_type: DataType) -> str:
    """Return SQL that serializes any value to a string, keeping distinct values distinct and preserving nulls."""
    if isinstance(data_type, BooleanType):
        return f"initcap(CAST({source} AS string))"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"to_json({source})"
    if isinstance(data_type, BinaryType):
        return f"hex({source})"
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"IF({source} = 0, '0.0', CAST({source} AS string))"
    return f"CAST({source} AS string)"


def default_if_empty_sql(source: str, default: str = MISSING_VALUE) -> str:
    """Return SQL that replaces nulls and empty strings with ``default``."""
    return f"coalesce(nullif({source}, ''), '{default}')"


def _cast_if_matches(source: str, pattern: str, cast_sql: str) -> str:
    return f"CASE WHEN {source} RLIKE r'{pattern}' THEN {cast_sql} END"
