"""Input directories used as streaming file sources.

The streams keep their state in warehouse tables rather than in a state store. Rows may be
arbitrarily late, so no watermark could ever evict that state, whereas a table is read
only for the dates that a micro-batch affects.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sizing import cores
from tallyhouse.session import new_scratch_path
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.files import stream_message_folders
from tallyhouse.sources.schemas import TABLES
from tallyhouse.storage import Location

BatchHandler = Callable[[Warehouse, DataFrame, int], None]

# By default, Spark ignores files whose modification time is more than a week older than the newest file's.
# This value exceeds any possible gap between timestamps, which disables that check.
MAX_FILE_AGE = "100000000d"


@dataclass(frozen=True)
class Inbox:
    """A streaming input directory with its read and trigger options.

    Files are Parquet or, with ``raw_messages``, individual JSON order messages in date directories.
    A micro-batch includes all new files unless ``files_per_batch`` limits it. The stream stops once it
    has processed all available data, unless ``poll_every`` sets a trigger interval such as ``'1 minute'``.
    """

    path: str
    files_per_batch: int | None = None
    raw_messages: bool = False
    poll_every: str | None = None

    @classmethod
    def replaying(cls, df: DataFrame, source_path: str, batches: int) -> "Inbox":
        """Create an inbox that replays ``df``, in arbitrary order, in roughly ``batches`` micro-batches.

        If ``source_path`` has enough files it is read in place, so the stream must reapply any filters
        on ``df``. Otherwise the rows are first rewritten as smaller files in a scratch directory.
        """
        file_count = len(df.inputFiles())
        if file_count < batches:
            source_path = new_scratch_path(df.sparkSession)
            rows_per_file = math.ceil(df.count() / (batches * cores(df)))
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_path)
            file_count = Location(
                df.sparkSession, f"{source_path}/*.parquet"
            ).match_count()
        return cls(source_path, math.ceil(file_count / batches))

    def deliver(self, df: DataFrame) -> None:
        df.write.parquet(self.path, mode="append")

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read incoming rows as a stream, using the declared schema of the lake table ``table_name``."""
        reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not self.raw_messages:
            return reader.schema(TABLES[table_name]).parquet(self.path)
        if table_name != "order_messages":
            raise ValueError(
                f"Only order messages arrive as raw files, not {table_name}."
            )
        return stream_message_folders(reader, self.path)

    def drain(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        name: str,
        handler: BatchHandler,
    ) -> None:
        """Call ``handler`` on each micro-batch that the stream ``name`` has not processed yet.

        After a restart, Spark replays the uncommitted batch with the same ID, so handlers must
        be idempotent.
        """
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.trigger(**trigger).foreachBatch(
            lambda batch, batch_id: handler(
                Warehouse(batch.sparkSession, warehouse.root), batch, batch_id
            )
        )
        writer.start(
            checkpointLocation=warehouse.path("streams", name)
        ).awaitTermination()
