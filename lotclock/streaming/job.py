"""Base class and helpers for streaming jobs.

Feed lines can arrive arbitrarily late, so a watermark could never evict state. State that grows
with the number of listings is therefore persisted in tables, where each micro-batch is aggregated
before the shuffle and reads only the relevant dates. Fixed-size state stays in Spark's state
store.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotclock.storage.tables import KeyedTable


class StreamJob(ABC):
    """A streaming job that maintains tables under ``folder`` and resumes from its checkpoint.

    On restart, Spark replays the in-flight micro-batch with the same id and rows. Each table
    tracks its committed batch ids, so every batch is applied exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations that produce the input to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` or, if it is omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


def merge_batch(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    """Merge a batch's changes into the table, skipping batches that are already committed."""
    if table.notes().get("batch_id", -1) < batch_id:
        table.merge(changes, batch_id=batch_id)
