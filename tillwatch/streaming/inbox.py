"""Landing directories (inboxes) for Parquet deliveries, and stream backfills that use them."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.sources.filesystem import is_complete, list_names, mark_complete, rename
from tillwatch.streaming.base import Stream

# Spark does not list directories whose names begin with an underscore.
_ARCHIVE = "_archive"


@dataclass(frozen=True)
class Inbox:
    spark: SparkSession
    folder: str
    schema: StructType

    def stream(self) -> DataFrame:
        """Stream the inbox. Each batch reads all new files, so deliveries are never split."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def deliver(self, label: str, df: DataFrame) -> None:
        """Write a delivery atomically, skipping it if `label` was already delivered."""
        target_path = f"{self.folder}/{label}"
        archive_path = f"{self.folder}/{_ARCHIVE}/{label}"
        if not is_complete(self.spark, target_path) and not is_complete(
            self.spark, archive_path
        ):
            staging_path = f"{self.folder}/_writing-{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            mark_complete(self.spark, staging_path)
            rename(self.spark, staging_path, target_path)

    def archive_processed(self, query: StreamingQuery) -> None:
        """Wait for the active `query` to process the available deliveries, then archive them."""
        if not query.isActive:
            raise ValueError(
                "Only a running stream can tell which deliveries it has processed."
            )
        labels = list_names(self.spark, self.folder, "[!_]*")
        query.processAllAvailable()
        for label in labels if query.isActive else ():
            self.archive(label)

    def archive(self, label: str) -> None:
        """Move a processed delivery to a subdirectory excluded from the stream's file listing."""
        if is_complete(self.spark, f"{self.folder}/{label}"):
            rename(
                self.spark,
                f"{self.folder}/{label}",
                f"{self.folder}/{_ARCHIVE}/{label}",
            )


def backfill(stream: Stream, **feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Run `stream` over labelled deliveries, one feed per source, and return its output.

    The stream stops after each delivery and resumes from its checkpoint for the next. It can then
    continue with live deliveries to the same inboxes, `<stream folder>/inbox/<feed name>`.
    """
    for deliveries in zip(*(feed.items() for feed in feeds.values()), strict=True):
        delivered = []
        for feed_name, (label, df) in zip(feeds, deliveries, strict=True):
            inbox = Inbox(stream.spark, f"{stream.folder}/inbox/{feed_name}", df.schema)
            inbox.deliver(label, df)
            delivered.append((inbox, label))
        stream.start(*(inbox.stream() for inbox, _ in delivered)).awaitTermination()
        for inbox, label in delivered:
            inbox.archive(label)
    return stream.read()
