"""Exact column statistics for validating the output of a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.casts import MISSING_VALUE, as_text_sql
from tallyhouse.functions.naming import literal, quoted
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.cleaning import create_empty_df
from tallyhouse.operators.joins import union_by_name


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its position, type, and row, non-null and distinct counts."""
    tables = tables or {"": create_empty_df(spark, "nothing string")}
    return union_by_name(_profile_table(name, df) for name, df in tables.items())


def profile_column_history(df: DataFrame) -> DataFrame:
    """Profile an all-string table with an evolving schema.

    Returns when each column was added and its counts of null, missing-value sentinel and populated values.
    """
    map_entries = ", ".join(
        f"{literal(name)}, {quoted(name)}"
        for name in df.columns
        if name != "inserted_at"
    )
    return aggregate(
        df.selectExpr(
            "inserted_at",
            f"explode(CAST(map({map_entries}) AS map<string, string>)) AS (column_name, cell)",
        ),
        ["column_name"],
        added_at="min(IF(cell IS NULL, NULL, inserted_at))",
        null_count="count_if(cell IS NULL)",
        nan_count=f"count_if(cell = '{MISSING_VALUE}')",
        value_count=f"count_if(cell <> '{MISSING_VALUE}')",
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    value_exprs = ", ".join(
        as_text_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    unpivoted_df = df.selectExpr(
        f"posexplode(array({value_exprs})) AS (position, value)"
    )
    positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    zero_counts = positions.selectExpr("int(id)", "string(NULL)", "0L")
    counts = aggregate(
        aggregate(unpivoted_df, ["position", "value"], copies="count(*)").union(
            zero_counts
        ),
        ["position"],
        row_count="sum(copies)",
        filled_count="sum(IF(value IS NULL, 0, copies))",
        distinct_count="count(value)",
    )
    names, types = (", ".join(map(literal, values)) for values in zip(*df.dtypes))
    return counts.selectExpr(
        f"{literal(table_name)} AS table_name",
        f"array({names})[position] AS column_name",
        "position + 1 AS column_position",
        f"array({types})[position] AS stored_type",
        "row_count",
        "filled_count",
        "distinct_count",
    )
