"""Checkpoint recovery drill: interrupt ingestion at critical points and inspect the target table.

Run it to validate a new cluster or file system before ingesting production events.
"""

from dataclasses import replace
from typing import NoReturn

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from eventquay.schema import EVENT_KEY
from eventquay.sources.archive import Replay
from eventquay.sources.datasets import LANDING_LINES
from eventquay.sources.event_table import EventTable
from eventquay.sources.landing import FILES_PER_BATCH
from eventquay.streaming.ingest import Ingestion
from eventquay.streaming.replays import prepared_replay

_INJECTED_FAILURE_MESSAGE = "planned failure of the recovery drill"


class _FailAfterWriteTable(EventTable):
    """A table that raises after each successful write, simulating a dropped connection."""

    def upsert(self, events: DataFrame, label: str = "") -> NoReturn:
        super().upsert(events, label)
        raise OSError(_INJECTED_FAILURE_MESSAGE)


def ingest_with_interruptions(replay: Replay, job: Ingestion) -> None:
    """Ingest `replay` into a Parquet table in three attempts that share one checkpoint.

    The first stops cleanly after half the files have landed. The second fails after a batch is
    written but before it is committed to the checkpoint. The third replays that batch and finishes.
    """
    replay.land(replay.waiting // 2)
    job.catch_up()

    replay.land()
    try:
        replace(job, target=_FailAfterWriteTable(job.spark, job.target.path)).catch_up()
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise

    job.catch_up()


def stream_checkpoint_resume(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Ingest the landing data with interruptions and return events with their deliveries."""
    with prepared_replay(LANDING_LINES.read(spark, data_dir), files_per_batch) as (
        replay,
        job,
    ):
        ingest_with_interruptions(replay, job)
    columns = (EVENT_KEY, "event_type", "timestamp", "price", "quantity", "session_id")
    return job.target.with_deliveries().select(*columns, "deliveries")
