"""Running aggregates, ranks and exact medians for groups of any size.

A window function processes each group in a single task. These operators range-partition the rows
about evenly instead, so a large group spans many tasks and only one total per partition is exchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize

# SQL templates that merge the aggregate over earlier partitions with the one within the current partition.
_MERGE_EXPRS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_preceding(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **measures: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    A measure is ``(function, expression)`` with function ``sum``, ``min`` or ``max``. A group's
    first row gets 0 for a sum and null otherwise. ``order`` must be unique within a group.
    """
    partitioned_df = materialize(
        frame.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = ["_range", *keys]
    agg_exprs = {
        name: f"{function}({expr})" for name, (function, expr) in measures.items()
    }

    # Only a partition's last group can continue into the next, so one row per partition is carried over.
    carry_window = (
        f"OVER ({'PARTITION BY ' if keys else ''}{', '.join(keys)} ORDER BY _range)"
    )
    carry_df = aggregate(
        _get_last_group_per_range(partitioned_df, keys), range_keys, **agg_exprs
    ).selectExpr(
        "lead(_range) OVER (ORDER BY _range) AS _range",
        *keys,
        *(
            f"{function}({name}) {carry_window} AS _carried_{name}"
            for name, (function, _) in measures.items()
        ),
    )

    local_window = f"OVER (PARTITION BY {', '.join(range_keys)} ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME})"
    merged_exprs = (
        _MERGE_EXPRS[function].format(
            f"_carried_{name}", f"{agg_exprs[name]} {local_window}"
        )
        + f" AS {name}"
        for name, (function, _) in measures.items()
    )
    return lookup(
        partitioned_df, broadcast(carry_df), range_keys, nulls_match=True
    ).selectExpr(*frame.columns, *merged_exprs)


def _get_last_group_per_range(
    partitioned_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with the maximum key in each range partition."""
    if not keys:
        return partitioned_df
    max_keys = aggregate(
        partitioned_df, ["_range"], _last=f"max(struct({', '.join(keys)}))"
    ).select("_range", "_last.*")
    return lookup(
        partitioned_df,
        broadcast(max_keys),
        ["_range", *keys],
        "left_semi",
        nulls_match=True,
    )


def compute_exact_medians(
    frame: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``row_count`` and exact ``median`` of the non-null values of ``value_col`` per key."""
    value_counts = aggregate(
        frame.where(f"{value_col} IS NOT NULL"), [*keys, value_col], copies="count(*)"
    )
    cumulative_df = with_preceding(
        value_counts, keys, [value_col], below=("sum", "copies")
    )
    with_totals = lookup(
        cumulative_df,
        aggregate(cumulative_df, keys, row_count="sum(copies)"),
        keys,
        nulls_match=True,
    )
    median_rows = with_totals.where(
        "2 * below <= row_count AND 2 * (below + copies) >= row_count"
    )
    return aggregate(
        median_rows, keys, row_count="max(row_count)", median=f"avg({value_col})"
    )
