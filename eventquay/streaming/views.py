"""Base class and helpers for materialized views maintained by a streaming query."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventquay.sources.event_table import EventTable
from eventquay.sources.keyed_table import KeyedTable
from eventquay.sources.landing import TRIGGER_INTERVAL_S
from eventquay.streaming import runner

# Aggregate expression over `with_batch_time` rows: true if the group first appears in this batch.
IS_NEW = "min(batch_time) = max(batch_time)"


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add a `batch_time` column that is unique per micro-batch and stable on replay."""
    return stream.withColumn("batch_time", F.current_timestamp())


class LiveView(ABC):
    """A materialized view that is updated after each micro-batch.

    The view's data, state and checkpoint are all stored in `folder`, so a new instance on the same
    folder resumes where the last one stopped. Rows may arrive in any order and with any batching.

    Per-key state lives in Spark's state store, where a batch accesses only its own keys. Each
    incremental write is tagged with the batch's label and runs before the data it reads is
    updated, so a replay either sees the old rows or is a no-op. Tables are compacted in the
    background, never within a batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[KeyedTable | EventTable] = []
        self._upkeep = runner.Upkeep(self._tidy)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the transformed stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: runner.Batch) -> None:
        """Update the view from a micro-batch. Implementations must be idempotent.

        The streaming state advances only if the whole batch is consumed, even during a replay.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""

    def start(
        self, stream: DataFrame, interval_s: float | None = TRIGGER_INTERVAL_S
    ) -> list[StreamingQuery]:
        """Start updating the view from `stream` until the returned queries are stopped."""
        batch_handler = self._upkeep.after(self.apply)
        checkpoint = f"{self.folder}/checkpoint"
        return [
            runner.start(self.prepare(stream), batch_handler, checkpoint, interval_s)
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data currently available in `stream` and return the updated view."""
        with self._upkeep:
            runner.drain(*self.start(stream, interval_s=None))
        return self.read()

    def _table(
        self, name: str, schema: str, keys: Sequence[str], shelf: str | None = None
    ) -> KeyedTable:
        self._tables.append(
            KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, shelf)
        )
        return self._tables[-1]

    def _tidy(self) -> None:
        for table in self._tables:
            table.tidy()
