"""Base classes for streams with a table and checkpoint directory and exactly-once output.

No stream uses a watermark: payments can arrive weeks late and reports months late, and none of
them may be dropped.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.session import limit_streaming_partitions
from tillwatch.sources.commit_table import CommitTable
from tillwatch.sources.scratch import scratch_scope


class Stream(ABC):
    """A streaming query and its output table. Resumes from the checkpoint in `folder`."""

    schema: StructType | str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at the `every` interval, e.g. '1 minute'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(self.transform(*sources)).trigger(**trigger)
        with limit_streaming_partitions(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    @abstractmethod
    def transform(self, *sources: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the sources."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter: ...


class AppendingStream(Stream):
    """A stream that appends the output of `transform` directly to a Parquet sink."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self.folder}/table")


class MergingStream(Stream):
    """A stream that commits each micro-batch to a table, labelled with its batch ID."""

    key: ClassVar[tuple[str, ...]] = ()
    partition_by: ClassVar[str | None] = None
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = CommitTable(
            spark, f"{folder}/table", self.schema, self.key, self.partition_by
        )

    def merge(self, label: str, batch_df: DataFrame) -> None:
        """Commit the batch to `table`. Any other table must be written first, under `label` too."""
        self.table.commit(label, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode(self.output_mode).foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.table.has(label):
            # Spark only commits its state once the rows are consumed, even for a replayed batch.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.merge(label, batch_df)
