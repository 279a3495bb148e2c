"""Size-aware helpers for collecting, broadcasting and repartitioning DataFrames.

This is the only module that collects rows to the driver or adds broadcast hints based on
measured size. Both are guarded by a limit.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.functions.naming import quoted
from tallyhouse.storage import Location

MEGABYTE = 2**20
MAX_METADATA_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * MEGABYTE
# Below this input size per core, a shuffle costs less than the work needed to avoid it.
LIGHT_BYTES_PER_CORE = 16 * MEGABYTE
_FIELD_BYTES = 16


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it has more than ``max_rows`` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def collect_metadata(
    df: DataFrame, description: str, max_rows: int = MAX_METADATA_ROWS
) -> pa.Table:
    """Collect metadata such as column names, partitions or watermarks. Raises rather than truncating."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(
            f"Found more {description} than a job can manage (at most {max_rows})."
        )
    return rows


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a day or a year."""
    return collect_metadata(df.select(column).distinct(), f"values of {column}")[
        column
    ].to_pylist()


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Add a broadcast hint to a DataFrame of primitive columns, or return ``None`` if it is too large.

    Spark cannot tell at planning time that a filtered or aggregated DataFrame is small, and would
    shuffle the other side of the join before runtime statistics are available.
    """
    length_exprs = (
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes_expr = " + ".join([str(_FIELD_BYTES * len(df.columns)), *length_exprs])
    (size_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else None


def is_small_scan(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are small for this cluster, using only plan statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return size_bytes < LIGHT_BYTES_PER_CORE * cores(df)


def repartition_if_needed(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan before expensive work, but only if it would leave at least half of the cores idle.

    A task reads whole row groups, and a single row group of compressed documents can take minutes to parse.
    """
    files = df._jdf.inputFiles()
    num_splits = len(files)
    if 0 < num_splits <= cores(df) / 2 and files[0].endswith(".parquet"):
        num_splits *= Location(df.sparkSession, unquote(files[0])).row_group_count()
    return (
        df.repartition(cores(df), *unique_key)
        if 0 < num_splits <= cores(df) / 2
        else df
    )


def cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
