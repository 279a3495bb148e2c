"""Column-level cleaning transformations shared by the load jobs."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.casts import (
    MISSING_VALUE,
    as_text_sql,
    default_if_empty_sql,
    safe_cast,
)
from tallyhouse.functions.naming import is_timestamp_name, quoted


def coerce_timestamps(df: DataFrame) -> DataFrame:
    """Parse string columns ending in ``_at`` as timestamps, from epoch seconds or timestamp strings."""
    timestamp_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and is_timestamp_name(name)
    ]
    return df.withColumns(
        {name: safe_cast(quoted(name), "instant") for name in timestamp_columns}
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema``, matching by name. Missing columns are filled with nulls."""
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def build_cast_sql(field: StructField) -> str:
        source_type = source_types.get(field.name.lower())
        if source_type is not None and field.dataType == StringType():
            return as_text_sql(quoted(field.name), source_type)
        return f"CAST({'NULL' if source_type is None else quoted(field.name)} AS {field.dataType.simpleString()})"

    return df.selectExpr(
        *(f"{build_cast_sql(field)} AS {quoted(field.name)}" for field in schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return cast_to_schema(spark.range(1).select(), schema).limit(0)


def union_with_schema(
    spark: SparkSession, schema: str, dfs: Iterable[DataFrame]
) -> DataFrame:
    """Cast zero or more DataFrames to ``schema`` and union them."""
    empty_df = create_empty_df(spark, schema)
    return reduce(
        DataFrame.union, (cast_to_schema(df, empty_df.schema) for df in dfs), empty_df
    )


def stringify(df: DataFrame) -> DataFrame:
    """Convert every column to a string, preserving nulls."""
    return df.selectExpr(
        *(
            f"{as_text_sql(quoted(field.name), field.dataType)} AS {quoted(field.name)}"
            for field in df.schema
        )
    )


def fill_missing_strings(df: DataFrame) -> DataFrame:
    """Replace null and empty values in string columns with ``'nan'``, the convention for all-string tables."""
    return df.selectExpr(
        *(
            (
                f"{default_if_empty_sql(quoted(name))} AS {quoted(name)}"
                if dtype == "string"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def drop_blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop the rows whose ``column`` is null, empty or ``'nan'``."""
    return df.where(f"{quoted(column)} NOT IN ('', '{MISSING_VALUE}')")


def select_existing_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``fields`` in the given order, skipping any that are missing from ``df``."""
    return df.select([quoted(field) for field in fields if field in df.columns])


def drop_columns_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.endswith(suffix)))


def add_load_timestamp(
    df: DataFrame, loaded_at: datetime, first: bool = False
) -> DataFrame:
    """Set ``inserted_at`` to the load time. It is the last column, or the first if ``first`` is set."""
    inserted_at = lit(loaded_at).alias("inserted_at")
    df = df.drop("inserted_at")
    return df.select(inserted_at, "*") if first else df.select("*", inserted_at)
