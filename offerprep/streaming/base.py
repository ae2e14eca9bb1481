"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerprep.storage.folders import scratch_scope
from offerprep.storage.tables import FILE_BYTES, CompactingTable


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables stored alongside its checkpoint.

    Spark replays a micro-batch if the job stopped before committing it, so ``store`` must
    be idempotent.
    """

    output_mode = "append"

    def __init__(self, rows: DataFrame, folder: str) -> None:
        self.spark: SparkSession = rows.sparkSession
        self.rows = rows
        self.folder = folder

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch of ``rows`` to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with the given trigger options, e.g. ``processingTime='5 minutes'``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch, f"batch{batch_id}")

        writer = self.rows.writeStream.foreachBatch(process_batch)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(
            outputMode=self.output_mode, checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def compact(self, file_bytes: int = FILE_BYTES) -> list[str]:
        """Compact the job's tables and return superseded folders that could not be deleted. The job must be stopped."""
        tables = [
            table for table in vars(self).values() if isinstance(table, CompactingTable)
        ]
        return [
            folder
            for table in tables
            for folder in table.compact(file_bytes, keep_newest=True)
        ]
