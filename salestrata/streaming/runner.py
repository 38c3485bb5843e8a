"""Run streaming queries that write to tables, with checkpoints stored alongside them."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salestrata.datasets import Dataset
from salestrata.sources.deliveries import STREAM_OPTIONS
from salestrata.sources.folders import Folder
from salestrata.sources.tables import IdempotencyKey


def read_history_stream(
    landing: Folder, dataset: Dataset, **source_options: str
) -> DataFrame:
    """Stream typed Bronze rows from the Parquet files in a landing directory."""
    reader = landing.spark.readStream.options(**(STREAM_OPTIONS | source_options))
    return reader.schema(dataset.history_schema).parquet(landing.path)


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and checkpoint directory.

    After a failure Spark replays the unfinished batch with the same idempotency key. A handler
    must either be idempotent or pass the key to the table that it writes.
    """

    rows: DataFrame
    handle: Callable[[DataFrame, IdempotencyKey], None]
    progress: Folder

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, for instance with ``processingTime="5 minutes"``."""
        # Batch IDs reset with a new checkpoint directory, so each one needs its own writer ID.
        if not self.progress.contains("writer"):
            self.progress.create_text("writer", f"stream-{uuid.uuid4().hex}")
        writer_id = self.progress.read_text("writer")
        sink = self.rows.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.handle(
                batch_df, IdempotencyKey(writer_id, str(batch_id))
            )
        )
        checkpoint = (self.progress / "checkpoint").path
        return sink.option("checkpointLocation", checkpoint).trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
