"""Stream a landing folder into a feed, the Parquet dataset read by merges and live views.

The JSON is parsed only once, regardless of how many jobs consume the feed.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventquay.schema import ARRIVAL_COLUMNS, WIRE_FIELDS
from eventquay.sources.datasets import WIRE_EVENTS
from eventquay.sources.landing import (
    FILES_PER_BATCH,
    TRIGGER_INTERVAL_S,
    assign_line_numbers,
    read_event_stream,
)
from eventquay.storage.workspace import cached
from eventquay.streaming import runner


def start_feed(
    spark: SparkSession,
    source: str,
    data_dir: str,
    checkpoint: str,
    interval_s: float | None = TRIGGER_INTERVAL_S,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append the records that land in `source` to the `wire_events` dataset in `data_dir`.

    `line_no` numbers the records within each file. Delivery is at-least-once: a batch replayed
    after a crash appends exact duplicates, which feed consumers expect.
    """

    def append_batch(batch: runner.Batch) -> None:
        with cached(batch.rows) as records:
            numbered_df = assign_line_numbers(records).select(
                *WIRE_FIELDS, *ARRIVAL_COLUMNS
            )
            numbered_df.write.parquet(WIRE_EVENTS.path(data_dir), mode="append")

    event_stream = read_event_stream(spark, source, files_per_batch)
    return runner.start(event_stream, append_batch, checkpoint, interval_s)
