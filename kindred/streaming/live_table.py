"""Base class for incrementally maintained tables."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kindred.storage.files import Folder
from kindred.storage.scratch import scratch_scope
from kindred.storage.tables import EventLog, MergedTable, UpsertTable


class LiveTable(ABC):
    """A result table stored in a folder and updated incrementally, one batch at a time.

    The table assigns each batch a version and first logs its source: the checkpoint and batch id
    for a stream, or the rows for a backfill. The batch is then computed from the prior state and
    committed to each underlying table under that version, with ``result`` last. Replay after a
    failure at any point is therefore idempotent: tables that committed the batch skip it, and the
    rest receive the missing rows. Streaming runs and backfills may alternate.
    """

    result: MergedTable | UpsertTable
    # Use 'update' when ``prepare`` performs a stateful streaming aggregation.
    output_mode = "append"
    # Input id column used to deduplicate backfilled rows; None if there is no such column.
    serial: str | None = "event_id"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.backfilled = EventLog(spark, f"{self.folder}/_backfilled", self.serial)
        self._streamed = Folder(spark, f"{self.folder}/_streamed")
        self._checkpoint = Folder(spark, f"{self.folder}/_checkpoints/updates")

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.result.read()

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start streaming, resuming from any checkpoint. ``trigger`` is passed through to Spark."""
        self._finish_backfill()
        writer = stream.transform(self.prepare).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", self._checkpoint.path)
        return [writer.trigger(**trigger).foreachBatch(self._take_from_stream).start()]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data currently available in the stream and return the result."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def backfill(self, batches: Mapping[int, DataFrame]) -> DataFrame:
        """Process historical batches in ascending label order and return the result.

        Labels only determine the order. Rows that have already been backfilled are skipped.
        """
        if self.output_mode != "append" or self.serial is None:
            raise TypeError(
                f"{type(self).__name__} can only follow a stream; use catch_up"
            )
        if set(self._stream_batches().values()) - set(self.result.versions):
            raise RuntimeError(
                f"the stream into {self.folder} stopped mid-batch; restart it first"
            )
        self._finish_backfill()
        for label in sorted(batches):
            if not (new_rows := self.backfilled.unseen(batches[label])).isEmpty():
                self.backfilled.append(len(self.result.versions), new_rows, label=label)
                self._finish_backfill()
        return self.read()

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, before ``update``."""
        return rows

    @abstractmethod
    def update(self, batch_id: int, batch: DataFrame) -> None:
        """Commit a prepared batch that is not yet in ``result``."""

    def _finish_backfill(self) -> None:
        for version in set(self.backfilled.versions) - set(self.result.versions):
            with scratch_scope():
                self.update(version, self.prepare(self.backfilled.read_batch(version)))

    def _take_from_stream(self, batch: DataFrame, batch_id: int) -> None:
        source = (
            f"{json.loads(self._checkpoint.read_text('metadata'))['id']}-{batch_id}"
        )
        version = self._stream_batches().get(source)
        if version is None:
            version = len(self.result.versions)
            self._streamed.create_text(f"{version:012d}={source}", "")
        if version not in self.result.versions:
            with scratch_scope():
                self.update(version, batch)
        elif self.output_mode == "update":
            # The query stopped before committing its state, so consume the batch to rebuild it.
            batch.write.format("noop").mode("append").save()

    def _stream_batches(self) -> dict[str, int]:
        """Map each checkpoint id and micro-batch id pair to its table version."""
        entries = (
            name.split("=") for name in self._streamed.names() if name[0].isdigit()
        )
        return {source: int(version) for version, source in entries}
