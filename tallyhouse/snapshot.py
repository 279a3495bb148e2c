"""Shared setup for the predefined queries.

Each domain has a ``queries`` module whose functions take ``(spark, data_dir)``. Each one runs a job
against a snapshot of the lake, writes to an isolated warehouse, and returns the stored output.
"""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

# The snapshot's cutoff timestamp. The jobs themselves accept any run time.
RUN_AT = datetime(2025, 1, 5, 12, tzinfo=UTC)
RUN_DATE = RUN_AT.date()


def open_snapshot(spark: SparkSession, data_dir: str) -> tuple[Lake, Warehouse]:
    """Return the lake in ``data_dir`` and an empty warehouse in the cluster's shared directory."""
    return Lake(spark, data_dir), Warehouse.scratch(spark)
