"""Balanced partitioning of rows across tasks, so that several steps can reuse one shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.sizing import MEGABYTE, cores, collect_distinct_values
from tallyhouse.session import materialize

TASK_ID_COLUMN = "_task_no"
# Number of most frequent keys tracked per output partition. Enough to find every key with 2% of its rows.
_MAX_TRACKED_KEYS = 100
# Maximum factor by which a task may exceed its target size to avoid a buffered shuffle.
_MAX_STRETCH = 4


def task_count(df: DataFrame, row_count: int) -> int:
    """Estimate the task count for ``row_count`` uncompressed rows of ``df``'s schema at the advisory partition size.

    As in AQE, small inputs are still spread across the cores, down to one megabyte per task. Spark buffers a
    shuffle in memory above the bypass merge threshold, so a count moderately above it is capped at the threshold.
    """
    spark = df.sparkSession
    advisory_conf = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_conf
        )
    )
    size_bytes = row_count * df._jdf.schema().defaultSize()
    num_tasks = (
        size_bytes // max(MEGABYTE, min(advisory_bytes, size_bytes // cores(df) + 1))
        + 1
    )
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        bypass_threshold
        if bypass_threshold < num_tasks <= _MAX_STRETCH * bypass_threshold
        else num_tasks
    )


def repartition_by_task_id(
    df: DataFrame, num_tasks: int, task_id_expr: str
) -> DataFrame:
    """Repartition rows by the SQL expression ``task_id_expr``, modulo ``num_tasks``.

    The task ID is kept in ``TASK_ID_COLUMN``, so a grouping that includes it needs no further shuffle.
    """
    return df.withColumn(
        TASK_ID_COLUMN, expr(f"int(pmod({task_id_expr}, {num_tasks}))")
    ).repartitionById(num_tasks, TASK_ID_COLUMN)


def reduce_by_output_partition(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    folders: Sequence[Column],
    outline: DataFrame,
) -> DataFrame:
    """Reduce ``df`` to one row per key with ``reduce_fn``, clustering rows by output partition in the same shuffle.

    ``folders`` holds the output partition expressions, which must be functionally dependent on the keys.
    Partitions are assigned to tasks by cumulative row count: small ones stay in one task and large ones are
    split by key hash. Sizes are estimated from ``outline``, a DataFrame with the same keys that is cheaper
    to read and may have more rows. One row per output partition is broadcast.
    """
    df, outline = (
        input_df.withColumn("_folder_id", xxhash64(*folders))
        for input_df in (df, outline)
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    top_keys_expr = (
        f"approx_top_k({key_hash}, {_MAX_TRACKED_KEYS}, {_MAX_TRACKED_KEYS})"
    )
    stats_df = materialize(
        aggregate(
            outline, ["_folder_id"], _folder_size="count(*)", frequent=top_keys_expr
        )
    )
    (row_count,) = stats_df.selectExpr("coalesce(sum(_folder_size), 0)").first()
    num_tasks = task_count(df, row_count)
    rows_per_task = row_count // num_tasks + 1

    # Pre-aggregate hot keys on the map side, since they would otherwise overload a single task.
    if hot_key_hashes := collect_distinct_values(
        stats_df.selectExpr("inline(frequent)").where(f"count > {rows_per_task}"),
        "item",
    ):
        is_hot_key = expr(key_hash).isin(hot_key_hashes)
        df = df.where(~is_hot_key).unionByName(
            reduce_fn(df.where(is_hot_key), [*keys, "_folder_id"])
        )

    offset_expr = "sum(_folder_size) OVER (ORDER BY _folder_id) - _folder_size"
    offsets_df = stats_df.selectExpr(
        "_folder_id", "_folder_size", f"{offset_expr} AS _folder_start"
    )
    position_expr = f"_folder_start + IF(_folder_size > {rows_per_task}, pmod({key_hash}, _folder_size), _folder_size div 2)"
    joined_df = df.join(broadcast(offsets_df), "_folder_id", "left")
    partitioned_df = repartition_by_task_id(
        joined_df, num_tasks, f"({position_expr}) div {rows_per_task}"
    ).drop(*offsets_df.columns)
    return reduce_fn(partitioned_df, [*keys, TASK_ID_COLUMN]).drop(TASK_ID_COLUMN)
