"""Equi-joins structured so that Spark can split skewed keys across tasks."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, xxhash64

from tallyhouse.functions.naming import quoted
from tallyhouse.functions.predicates import any_of, has_values
from tallyhouse.operators.sizing import (
    broadcast_if_small,
    collect_if_small,
    is_small_scan,
)

MAX_LITERAL_KEYS = 16


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on join keys with the same name on both sides.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a shuffle,
    which is not true of a side just aggregated by the join key. Null-safe equality hashes the key
    differently, which forces that shuffle. Spark still broadcasts ``table`` if it is small enough.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    table = table.withColumnsRenamed(aliases)
    if not nulls_match:
        table = table.where(
            " AND ".join(f"{alias} IS NOT NULL" for alias in aliases.values())
        )
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(table, expr(condition), how).drop(*aliases.values())


def left_join_children(rows: DataFrame, *children: tuple[DataFrame, str]) -> DataFrame:
    """Left-join ``rows`` to one-to-many child tables, given as ``(DataFrame, join key)`` pairs.

    Spark cannot split skewed partitions on the right side of a left join. Each child is therefore
    padded with a null row per unmatched key and inner-joined, which lets either side be split.
    """
    joined_df = rows
    for child_df, key in children:
        child_df = child_df.where(f"{key} IS NOT NULL")
        unmatched_keys = (
            rows.selectExpr(key, "false AS matched")
            .union(child_df.selectExpr(key, "true"))
            .groupBy(key)
            .agg(F.max("matched").alias("matched"))
            .where("NOT matched")
            .select(key)
        )
        joined_df = lookup(
            joined_df,
            union_by_name([child_df, unmatched_keys]),
            [key],
            "inner",
            nulls_match=True,
        )
    return joined_df


def anti_join_null_safe(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    stored_repeats: bool = False,
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``stored``, using null-safe equality.

    Set ``stored_repeats`` if ``stored`` may contain duplicate keys, to deduplicate them before the join.
    """
    columns = [quoted(key) for key in keys]
    candidates = _prefilter_by_row_hash(stored.select(columns), rows.select(columns))
    return lookup(
        rows,
        candidates.distinct() if stored_repeats else candidates,
        keys,
        "left_anti",
        nulls_match=True,
    )


def distinct_except(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` not in ``stored``, using one shuffle with map-side aggregation of both inputs."""
    candidates = _prefilter_by_row_hash(stored.select(rows.columns), rows)
    union_df = rows.withColumn("_is_new", lit(True)).union(
        candidates.withColumn("_is_new", lit(False))
    )
    return (
        union_df.groupBy(rows.columns)
        .agg(bool_and("_is_new").alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def _prefilter_by_row_hash(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter a large table by the row hashes of a small batch, so that it is scanned but not shuffled."""
    row_hash = xxhash64(*map(quoted, batch.columns))
    hashes_df = (
        None
        if is_small_scan(stored)
        else broadcast_if_small(batch.select(row_hash.alias("_fingerprint")))
    )
    return (
        stored
        if hashes_df is None
        else stored.join(hashes_df, row_hash == col("_fingerprint"), "left_semi")
    )


class KeySet:
    """A set of distinct keys, used to split DataFrames into matching and non-matching rows.

    Small sets become a literal predicate that is pushed down to the scan. Larger sets are broadcast
    against a large DataFrame if they fit the size limit, and otherwise use a shuffle join.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys.distinct()

    def members(self, rows: DataFrame) -> DataFrame:
        return (
            self._join(rows, "left_semi")
            if self._filter is None
            else rows.where(self._filter)
        )

    def others(self, rows: DataFrame) -> DataFrame:
        return (
            self._join(rows, "left_anti")
            if self._filter is None
            else rows.where(~self._filter)
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keys = self._keys if is_small_scan(rows) else self._measured_keys
        return lookup(rows, keys, self._keys.columns, how, nulls_match=True)

    @cached_property
    def _filter(self) -> Column | None:
        collected_keys = collect_if_small(self._keys, MAX_LITERAL_KEYS)
        return (
            None
            if collected_keys is None
            else any_of(map(has_values, collected_keys.to_pylist()))
        )

    @cached_property
    def _measured_keys(self) -> DataFrame:
        broadcast_keys = broadcast_if_small(self._keys)
        return self._keys if broadcast_keys is None else broadcast_keys


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
