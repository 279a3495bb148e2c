"""Readers for delimited files with schema drift: columns may be reordered, added or dropped between files.

Spark's CSV reader matches columns by position and cannot open zip archives. This module splits each
file into *blocks* of raw records, each with its own ``header``. Python only decompresses and chunks the
files; the JVM decodes the records, splits them into fields and selects the values by name.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, transform
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.casts import build_cast_exprs
from tallyhouse.functions.naming import quoted, string_array_sql
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.sizing import repartition_if_needed
from tallyhouse.sources import unpacking

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(unpacking)

# SQL for a record's number within its file. It can be used in ``keep`` alongside the block columns.
RECORD_NO = "first_record_no + _index"
_HAS_EXTRA_FIELDS = "size(_fields) > size(header) AS _overlong"
# Matches a quoted field and captures the content between its quotes.
_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"'


def read_blocks(
    files_df: DataFrame,
    separator: str | Column = ",",
    rename: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Unpack plain, gzip and zip files into blocks, applying ``rename`` to each header name.

    ``member`` is the archive entry name, or the file name for other files. If a file cannot be fully
    unpacked, its last block has an ``error``. Invalid UTF-8 bytes are replaced with U+FFFD.
    The separator can be any single non-alphanumeric character.
    """
    blocks_df = _unpack(files_df, separator, headers_only=False)
    return (
        blocks_df.withColumn("header", transform("header", rename))
        if rename
        else blocks_df
    )


def read_headers(files_df: DataFrame, separator: str | Column = ",") -> DataFrame:
    """Read the ``header`` of each ``member`` of the files that unpack completely, without parsing records."""
    return _unpack(files_df, separator, headers_only=True).select(
        "file_path", "member", "header"
    )


def parse_records(
    blocks_df: DataFrame,
    columns: Mapping[str, str] | Iterable[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse blocks into one row per record, with the ``keep`` expressions followed by ``columns`` as strings.

    ``columns`` lists header names, or maps output column names to header names. Empty fields, missing
    trailing fields and columns absent from a file are null.
    """
    columns = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    positions_sql = f"transform({string_array_sql(columns.values())}, name -> int(array_position(header, name)) - 1)"
    indexed_df = blocks_df.selectExpr("*", f"{positions_sql} AS _positions")
    value_exprs = (
        f"nullif(get(_fields, _positions[{i}]), '') AS {quoted(name)}"
        for i, name in enumerate(columns)
    )
    return _explode_records(indexed_df).selectExpr(*keep, *value_exprs)


def find_populated_headers(blocks_df: DataFrame) -> DataFrame:
    """Return, for each file, the ``headers`` of the columns that have at least one non-empty value."""
    populated_sql = (
        "explode(filter(header, (name, place) -> get(_fields, place) <> '')) AS name"
    )
    headers_df = (
        _explode_records(blocks_df).selectExpr("file_path", populated_sql).distinct()
    )
    return aggregate(
        headers_df, ["file_path"], headers="sort_array(collect_list(name))"
    )


def parse_valid_records(blocks_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Like :func:`parse_records`, but exclude the records reported by :func:`find_malformed_records`."""
    return (
        parse_records(blocks_df, columns, [_HAS_EXTRA_FIELDS])
        .where("NOT _overlong")
        .drop("_overlong")
    )


def find_malformed_records(blocks_df: DataFrame) -> DataFrame:
    """Return the records with more fields than their header. Their values cannot be mapped to columns."""
    keep = [
        "file_path",
        f"{RECORD_NO} AS record_no",
        "_fields AS fields",
        _HAS_EXTRA_FIELDS,
    ]
    return parse_records(blocks_df, [], keep).where("_overlong").drop("_overlong")


def parse_typed_records(
    blocks_df: DataFrame, dtypes: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the block columns in ``keep`` followed by the fields cast to ``dtypes``. Invalid values are null."""
    return parse_records(blocks_df, list(dtypes), keep).selectExpr(
        *keep, *build_cast_exprs(dtypes)
    )


def parse_tables(
    blocks_df: DataFrame, schemas: Mapping[str, Mapping[str, str]]
) -> dict[str, DataFrame]:
    """Return, for each name in ``schemas``, the typed records of all files named ``<name>.csv``."""
    return {
        name: parse_typed_records(blocks_df.where(f"member = '{name}.csv'"), dtypes)
        for name, dtypes in schemas.items()
    }


def _unpack(
    files_df: DataFrame, separator: str | Column, headers_only: bool
) -> DataFrame:
    location = (
        col("location") if "location" in files_df.columns else lit(None).cast("string")
    )
    input_df = files_df.select(
        "file_path",
        lit(separator).alias("separator"),
        "content",
        location.alias("location"),
    )
    unpack = partial(unpacking.unpack_batches, headers_only=headers_only)
    blocks_df = repartition_if_needed(input_df, "file_path").mapInArrow(
        unpack, from_arrow_schema(unpacking.BLOCK_SCHEMA)
    )
    return blocks_df.withColumn(
        "header", expr(_split_fields_sql("make_valid_utf8(string(header))"))
    )


def _explode_records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with its ``_index`` in the block and its ``_fields``."""
    raw_df = blocks_df.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (_index, _record)"
    )
    decoded_df = raw_df.withColumn(
        "_record", make_valid_utf8(col("_record").cast("string"))
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-evaluate the split.
    return decoded_df.selectExpr(
        "*", f"explode(array({_split_fields_sql('_record')})) AS _fields"
    )


def _split_fields_sql(record_sql: str) -> str:
    """Build SQL that splits a record into fields. Most records have no quotes and only need a plain split."""
    separator_sql = r"'\\' || separator"
    pattern_sql = f"""'((?:{_QUOTED_FIELD_PATTERN})?[^' || {separator_sql} || ']*+)' || {separator_sql}"""
    unquoted_sql = f"""IF(startswith(field, '"'), replace(regexp_replace(field, '^{_QUOTED_FIELD_PATTERN}', '$1'), '""', '"'), field)"""
    quoted_split_sql = f"transform(regexp_extract_all({record_sql} || separator, {pattern_sql}), field -> {unquoted_sql})"
    return f"""IF(contains({record_sql}, '"'), {quoted_split_sql}, split({record_sql}, {separator_sql}))"""
