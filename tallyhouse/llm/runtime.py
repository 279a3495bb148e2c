"""Runtime helpers for materializing intermediate tables and shipping this package to the executors."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import new_scratch_path
from tallyhouse.storage import Location

# Approximate Arrow batch size, which bounds Python worker memory regardless of row length.
BATCH_BYTES = 8 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in the shared scratch directory, and read it back.

    Downstream stages then survive executor loss and benefit from column pruning and size statistics.
    """
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare_python_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and make this package importable on the executors.

    If the package was loaded from an archive, it is assumed to have been submitted with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_path(spark)}.zip"
    Location(spark, path).publish(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)
