"""Streaming file source for batches delivered to a landing table's directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackmill.sources.landing import JSON_OPTIONS, SCHEMAS
from trackmill.storage.files import Location

Sink = Callable[[DataFrame], object]


@dataclass(frozen=True)
class Inbox:
    """Streams rows of a landing ``table`` from ``folder``, using ``progress`` as the checkpoint location.

    A delivery is a subdirectory of Parquet or JSON Lines files and must be published by an atomic rename. Each
    micro-batch reads all deliveries that arrived since the previous one. ``max_batch_bytes`` spreads a backlog over
    several micro-batches and may split a delivery, so set it only for sinks that accept out-of-order rows.
    """

    table: str
    folder: Location
    progress: Location
    file_format: str = "parquet"
    max_batch_bytes: int | None = None

    def follow(self, sink: Sink, trigger_interval: str | None = None) -> StreamingQuery:
        """Start streaming to ``sink`` at ``trigger_interval`` (e.g. '5 minutes'), or with ``availableNow`` if unset."""
        reader = self.folder.spark.readStream.format(self.file_format).schema(
            SCHEMAS[self.table]
        )
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        stream = reader.options(recursiveFileLookup="true", **JSON_OPTIONS).load(
            self.folder.path
        )
        return (
            stream.writeStream.foreachBatch(lambda batch_df, _: sink(batch_df))
            .option("checkpointLocation", self.progress.path)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def drain(self, sink: Sink) -> None:
        """Resume from the checkpoint, process all available deliveries, and stop."""
        self.follow(sink).awaitTermination()
